"""Bank transaction topic: JSON values ``{"name", "amount", "time"}`` keyed by account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.json import is_json_object
from tideline.functions.numbers import INTEGER_TEXT
from tideline.functions.time import parse_zoned_iso
from tideline.session import read_table

TXN_SCHEMA = "name STRING, amount STRING, time STRING"


def parse_transactions(raw: DataFrame) -> DataFrame:
    """Parse transaction values; adds ``amount`` (BIGINT), ``time`` (TIMESTAMP),
    ``amount_text`` (the amount token as text) and ``reason`` (null when accepted).

    An amount is accepted as a JSON integer or a quoted integer; the time must
    be ISO-8601 with a zone.  Leaves are read as text first, so a quoted or
    malformed number never silently becomes null.
    """
    j = F.from_json(F.col("value"), TXN_SCHEMA)
    parsed = raw.withColumns({"__obj": is_json_object(F.col("value")), "__j": j})
    amount_text = F.when(F.col("__obj"), F.col("__j.amount"))
    amount = F.when(amount_text.rlike(INTEGER_TEXT), amount_text.try_cast("long"))
    time = parse_zoned_iso(F.col("__j.time"))
    reason = (
        F.when(~F.col("__obj"), F.lit("value is not a JSON object"))
        .when(amount_text.isNull(), F.lit("amount null or missing"))
        .when(amount.isNull(), F.lit("amount is not an integer"))
        .when(time.isNull(), F.lit("time is not ISO-8601 with a zone"))
    )
    return parsed.withColumns(
        {"amount_text": amount_text, "amount": amount, "time": time, "reason": reason}
    ).drop("__obj", "__j")


def transactions(spark: SparkSession, base: str) -> DataFrame:
    """All transaction records with parsed fields and a rejection reason."""
    return parse_transactions(read_table(spark, base, "account_txns"))
