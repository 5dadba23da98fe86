"""tideline: keyed event streams and changelog tables as Spark DataFrame jobs.

The package turns topic-shaped tables (rows carrying ``partition``, ``offset``
and ``record_ts``) into the results a streaming team needs: temporal joins of
events against changelog tables, running and windowed aggregates, top-k
rankings, late-data handling, duplicate-safe keyed sinks and ready-made
pipelines (leaderboards, vital-sign alerts, click attribution, derivatives
report loading).  Everything is expressed with the DataFrame API so Catalyst
plans it; Python runs only inside Arrow-batched pandas functions where a
caller supplies a custom scorer or translator.

Sub-packages:

* ``sources``   - typed parsing of raw topic payloads and report lines
* ``functions`` - column expressions (tokenizers, dates, distances, rounding)
* ``operators`` - reusable DataFrame operators (prefix scans, as-of joins,
  changelog snapshots, interval joins, windows, rankings, topic positions)
* ``sinks``     - keyed tables with conflict rules, quarantine, rolling files,
  text and topic folders, JDBC
* ``plans``     - end-to-end batch jobs, one function per query
* ``streaming`` - Structured Streaming forms of the stateful jobs
"""

__version__ = "0.1.0"
