"""Which ids a table has issued, removed rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Under this name an id column's metadata keeps the largest id of the versions before,
# so that the id of a removed row is never issued again. Parquet stores it with the table.
LAST_ID = "last_id"


def next_id(df: DataFrame, column: str = "id") -> int:
    """Largest id ever issued in the table, 0 if there was none."""
    value = df.agg(F.max(column)).first()[0]
    return max(int(value or 0), df.schema[column].metadata.get(LAST_ID, 0))


def remember_ids(df: DataFrame, before: DataFrame) -> DataFrame:
    """``df``, which replaces ``before``, with the memory of the ids issued there."""
    return df.withMetadata("id", {**df.schema["id"].metadata, LAST_ID: next_id(before)})
