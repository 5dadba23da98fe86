"""Record keys built from value fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_to_key(*fields: str) -> Column:
    """A struct key made of value fields (unwrap one with ``.getField``)."""
    return F.struct(*[F.col(f) for f in fields])


def hoist_key(key: Column, name: str) -> Column:
    """Wrap a scalar key in a struct with one field ``name`` (e.g. ``_id``)."""
    return F.struct(key.alias(name))
