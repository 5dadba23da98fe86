"""Secret scans that look at every distinct text once.

Texts are stored under their content's hash.  A ledger records which (text, rule
version) pairs were scanned and what was found; a scan reads only texts that the
ledger lacks, and the findings are then joined to every document that holds them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.session import read_table, run_dir

RULES_VERSION = "1"  # change it with any rule below: every text is then scanned again
# Kind, pattern, group that is measured, and its least length.  A match that is too short
# is dropped after the search, so it still hides what lies inside it.
BASE_RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
)
# Well-known token forms that no keyword need announce.
MORE_RULES = (
    ("pem", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----"), 0, 0),
    ("jwt", re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"), 0, 0),
    ("hub", re.compile(r"gh[pousr]_[A-Za-z0-9]{36,}"), 0, 0),
)
ORDER = {kind: i for i, (kind, *_) in enumerate(BASE_RULES + MORE_RULES)}
# A run of 32 hex digits holds every match of the hex rule that is long enough, and is far quicker to find.
LONG_HEX = re.compile(r"[0-9a-f]{32,}")
# Characters without which the keyword rule can't match.
ASSIGNS = re.compile(r"[:=]")
FOUND = "blob string, rules string, kind string, start long, end long"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters) of every finding, by start, then by kind as listed."""
    spans = []
    for kind, pattern, group, least in BASE_RULES + MORE_RULES:
        if kind == "assign" and not ASSIGNS.search(text):
            continue
        for m in (LONG_HEX if kind == "hex" else pattern).finditer(text):
            if m.end(group) - m.start(group) >= least:
                spans.append((kind, m.start(), m.end()))
    return sorted(spans, key=lambda s: (s[1], ORDER[s[0]]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Findings of each text; a text without any gives one row without a kind."""
    for batch in batches:
        rows = []
        for blob, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            rows += [(blob, RULES_VERSION, *span) for span in find_secrets(text.as_py())] or [(blob, RULES_VERSION, None, None, None)]
        kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [()] * 5, kinds, strict=True)], names=["blob", "rules", "kind", "start", "end"])


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Findings recorded so far; an absent ledger is an empty one."""
    try:
        return spark.read.schema(FOUND).parquet(ledger)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        # An empty local list would start Python workers of another kind, which then stay for a while.
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in T.StructType.fromDDL(FOUND)])


def update_ledger(docs: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """Scan the texts whose content the ledger lacks under the current rules, record them, and return the ledger.

    A run that breaks off records nothing that counts (files appear when the write
    commits), and the next run scans the same texts again.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    blobs = texts.groupBy(F.sha2("text", 256).alias("blob")).agg(F.any_value("text").alias("text"))
    done = read_ledger(spark, ledger).where(F.col("rules") == RULES_VERSION).select("blob").distinct()
    blobs.join(done, "blob", "left_anti").mapInArrow(_scan, FOUND).write.mode("append").parquet(ledger)
    return read_ledger(spark, ledger)


def scan_documents(docs: DataFrame, ledger: str, id_: str = "doc_id", text: str = "text") -> DataFrame:
    """Findings of every document: ``id_`` and ``found``, an array of (kind, start, end) in order.

    Offsets count characters, the end is exclusive.  Null texts count as empty.
    """
    found = update_ledger(docs, ledger, text).where((F.col("rules") == RULES_VERSION) & F.col("kind").isNotNull())
    place = F.create_map(*[F.lit(x) for pair in ORDER.items() for x in pair])[F.col("kind")]
    spans = found.distinct().groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", place.alias("place"), "end", "kind"))).alias("found"))
    named = docs.select(F.col(id_).alias("id"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("blob"))
    listed = F.transform(F.coalesce("found", F.array()), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return named.join(spans, "blob", "left").select(F.col("id").alias(id_), listed.alias("found"))


def _cut(mark: str, names: list[str]):
    """Put ``mark`` in place of the spans; overlapping ones count as one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = names.index("text")
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column(at).to_pylist(), batch.column(len(names)).to_pylist(), strict=True):
                if spans:
                    parts, last = [], -1
                    for s in spans:
                        if s["start"] >= last:
                            parts += [text[max(last, 0) : s["start"]], mark]
                        last = max(last, s["end"])
                    text = "".join(parts) + text[last:]
                texts.append(text)
            columns = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns[: len(names)])]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def redact(docs: DataFrame, ledger: str, mark: str = "[SECRET]") -> DataFrame:
    """Replace every finding in column ``text`` by ``mark``; rows and other columns stay as they are."""
    found = update_ledger(docs, ledger).where((F.col("rules") == RULES_VERSION) & F.col("kind").isNotNull())
    spans = found.distinct().groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("secret_spans"))
    joined = docs.join(spans, F.sha2("text", 256) == spans["blob"], "left").select(*[docs[f"`{c}`"] for c in docs.columns], spans["secret_spans"])
    return joined.mapInArrow(_cut(mark, docs.columns), docs.schema)


def _of(*kinds: str):
    """The findings of these kinds."""
    return F.filter("found", lambda s: s["kind"].isin(*kinds))


def _listed(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document, counted by kind and listed as ``kind:start:end``.

    Without ``ledger`` a new one is made for this run below the shared folder.
    """
    found = scan_documents(read_table(spark, base, "documents"), ledger or run_dir(spark, "secret-ledger"))
    kinds = [k for k, *_ in BASE_RULES]
    counts = [F.size(_of(k)).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(_listed(_of(*kinds)), 256).alias("base_sha256"), _listed("found").alias("spans"))
