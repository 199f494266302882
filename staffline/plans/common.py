"""Shared run settings of the HR jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from staffline.sources.tables import load_tables

# The clock every job uses unless told otherwise: the day the tables were exported.
AS_OF = dt.date(2024, 3, 15)
NOW = dt.datetime(2024, 3, 15, 0, 0, 0, tzinfo=dt.timezone.utc)

# Ids of the central approver and case handler in the demo seeding rules.
CENTRAL_APPROVER = 2


def midnight_utc(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Typed reads of the named tables from ``folder``."""
    return load_tables(spark, folder, names)
