"""Streams that keep several stored tables in step with what they have read.

Each micro-batch writes new files for the tables it changes and then commits them all in
one version, together with its number and with how far each topic has come.  A batch that
breaks off leaves the last version in place and runs again; one that was committed
is not applied twice.

Topics read together seldom end at the same time.  Rows that depend on another topic wait
in a table of their own until that topic has passed their time, so results don't depend on how
the topics are cut into batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline.sinks.keyed import merge_keyed, stored_rows
from tideline.sinks.versions import commit_version, latest_version
from tideline.streaming.common import run_available

END = 1 << 62  # a time after all others, in microseconds


@dataclass
class Tables:
    """The tables of one job while a batch works on them.

    ``seen`` holds the greatest time read of each topic or partition, in microseconds;
    ``ended`` is set once no more input will come.
    """

    spark: SparkSession
    path: str
    tables: dict = field(default_factory=dict)
    seen: dict[str, int] = field(default_factory=dict)
    ended: bool = False

    def read(self, name: str, schema: StructType | str | None = None, like: DataFrame | None = None) -> DataFrame:
        """Rows of a table, empty with ``schema`` before the first batch; see :func:`stored_rows` for ``like``."""
        table = self.tables.get(name)
        if table is None:
            return self.spark.createDataFrame([], schema)
        if "deal_by" in table:
            return stored_rows(self.spark, self.path, table, like)
        return self.spark.read.schema(StructType.fromJson(table["schema"])).parquet(*[f"{self.path}/data/{f}" for f in table["rows"]])

    def merge(self, name: str, df: DataFrame, keys: list[str], buckets: int | None = None) -> None:
        """Replace or add rows of a keyed table."""
        self.tables[name], _ = merge_keyed(df, self.path, self.tables.get(name), keys, buckets=buckets)

    def write(self, name: str, df: DataFrame, append: bool = True) -> DataFrame:
        """Append ``df`` to a plain table, or put it in the table's place.  Returns the written rows."""
        folder, old = uuid.uuid4().hex, self.tables.get(name, {"rows": []})
        df.write.parquet(f"{self.path}/data/{folder}")
        self.tables[name] = {"schema": df.schema.jsonValue(), "rows": [*(old["rows"] if append else []), folder]}
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/data/{folder}")

    def advance(self, rows: DataFrame, topic: str, time: str) -> None:
        """Note the greatest ``time`` of each value of the column ``topic``."""
        for name, last in rows.groupBy(topic).agg(F.max(F.unix_micros(time))).collect():
            if last is not None:
                self.seen[str(name)] = max(last, self.seen.get(str(name), last))

    def complete_to(self, topics: Iterable[str]) -> int:
        """Time up to which all ``topics`` have been read: every row before it is known."""
        return END if self.ended else min(self.seen.get(t, -END) for t in topics)


def read_result(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table as the last finished batch left it."""
    return Tables(spark, path, latest_version(spark, path)["tables"]).read(name)


def run_steps(stream: DataFrame, path: str, step: Callable[[DataFrame, Tables], None], end: bool = False) -> None:
    """Apply ``step`` to every micro-batch of the input available now.

    Call it again after a stop or when more input has arrived.  ``end`` says that no more
    will: ``step`` is then called once more, without rows, to settle what still waits.
    """
    spark = stream.sparkSession

    def apply(batch: DataFrame, number: int, ended: bool = False) -> None:
        last = latest_version(spark, path)
        if last.get("ended") if ended else number <= last.get("batch", -1):
            return
        if last.get("ended"):
            raise RuntimeError(f"more input has come for {path}, which was ended")
        tables = Tables(spark, path, dict(last.get("tables", {})), dict(last.get("seen", {})), ended)
        batch = batch.persist()
        step(batch, tables)
        batch.unpersist()
        commit_version(spark, path, {"batch": number, "ended": ended, "tables": tables.tables, "seen": tables.seen}, last)

    run_available(stream.writeStream.option("checkpointLocation", f"{path}/checkpoint").foreachBatch(apply))
    if end:
        apply(spark.createDataFrame([], stream.schema), latest_version(spark, path).get("batch", -1), True)
