"""JSON payload helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(text: Column) -> Column:
    """True when ``text`` parses as a JSON object (not an array, scalar or broken text)."""
    return F.json_object_keys(text).isNotNull()


def json_field_text(text: Column, field: str) -> Column:
    """One top-level field as text: numbers as written, strings unquoted; null if absent or null."""
    return F.get_json_object(text, f"$.{field}")
