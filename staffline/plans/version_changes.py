"""What a job changed, found by comparing the version it published with the one it read."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators.differences import changed_rows
from staffline.plans.checks import HR_NAMES, hr_tables
from staffline.plans.lifecycle import offboard
from staffline.sources.store import new_run_folder, publish
from staffline.sources.tables import load_tables, table_files


def changes_between(spark: SparkSession, old: str, new: str) -> DataFrame:
    """``table_name, row_key, change, columns`` for every HR row that differs between two versions.

    Tables whose files are the same in both are not read.
    """
    before, after = table_files(spark, old), table_files(spark, new)
    names = [name for name in HR_NAMES if before[name] != after[name]]
    if not names:
        return spark.createDataFrame([], "table_name string, row_key bigint, change string, columns array<string>")
    olds, news = load_tables(spark, old, names), load_tables(spark, new, names)
    found = [changed_rows(olds[name], news[name]).select(F.lit(name).alias("table_name"), F.col("id").alias("row_key"), "change", "columns") for name in names]
    return functools.reduce(DataFrame.unionByName, found)


def offboarding_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every row that closing the records of leavers changes, and its changed columns."""
    version = new_run_folder(spark, "offboarding_changes")
    changed, _ = offboard(hr_tables(spark, folder))
    publish(spark, version, folder, changed)
    return changes_between(spark, folder, version)
