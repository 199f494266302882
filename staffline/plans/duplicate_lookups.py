"""Merge roles, departments and leave types that were entered twice."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.functions.text import folded
from staffline.operators.gate import Gate, LoadRefused
from staffline.plans.common import tables
from staffline.sources.store import new_run_folder, publish, write_table

LOOKUPS = ("access_roles", "departments", "leave_types")
REFERRING = (
    ("access_roles", "user_accounts", "role_id"),
    ("departments", "employees", "department_id"),
    ("leave_types", "leave_balances", "leave_type_id"),
    ("leave_types", "leave_requests", "leave_type_id"),
)


def repeated_entries(t: dict[str, DataFrame]) -> DataFrame:
    """``table_name, removed_id, kept_id``: entries whose trimmed name another one with a smaller id has, ignoring case and accents."""
    same_name = Window.partitionBy(folded(F.trim("name")))
    frames = [
        t[table].filter("name IS NOT NULL").select(F.lit(table).alias("table_name"), F.col("id").alias("removed_id"), F.min("id").over(same_name).alias("kept_id"))
        for table in LOOKUPS
    ]
    return functools.reduce(DataFrame.unionByName, frames).filter("removed_id <> kept_id").distinct()


def merged_tables(t: dict[str, DataFrame], moves: dict[str, dict[int, int]]) -> tuple[dict[str, DataFrame], DataFrame]:
    """(all tables that change, ``removed_id, kept_id`` of leave balances) once ``moves`` of removed to kept ids are made.

    An employee's balances of a merged leave type become one row with the
    smallest id and their sum; all other balances stay as they are.
    """
    changed = {name: t[name].filter(~F.col("id").isin(list(moves[name]))) for name in LOOKUPS if moves[name]}
    for lookup, table, column in REFERRING:
        if moves[lookup]:
            # The reference tables are small by nature, so their few merged ids travel in the plan.
            kept = F.create_map(*[F.lit(i).cast("bigint") for move in moves[lookup].items() for i in move])
            changed[table] = t[table].withColumn(column, F.coalesce(F.try_element_at(kept, F.col(column)), F.col(column)))
    gone = t["leave_balances"].select(F.col("id").alias("removed_id"), F.col("id").alias("kept_id")).limit(0)
    if "leave_balances" in changed:
        balances, merged = changed["leave_balances"], F.col("leave_type_id").isin(sorted(set(moves["leave_types"].values())))
        joint = balances.filter(merged)
        pairs = joint.groupBy("employee_id", "leave_type_id").agg(F.min("id").alias("kept_id"), F.sum("balance_days").alias("total"))
        one = joint.join(pairs.select("kept_id", "total"), F.col("id") == F.col("kept_id")).withColumn("balance_days", F.col("total").cast("decimal(6,2)"))
        changed["leave_balances"] = balances.filter(~F.coalesce(merged, F.lit(False))).unionByName(one.select(*balances.columns))
        gone = joint.join(pairs, ["employee_id", "leave_type_id"]).filter("id <> kept_id").select(F.col("id").alias("removed_id"), "kept_id")
    return changed, gone


def merge_duplicate_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the merged tables together; return every removed row, the row that took its place and how many referred to it."""
    t = tables(spark, folder, *LOOKUPS, *dict.fromkeys(table for _, table, _ in REFERRING))
    run = new_run_folder(spark, "merge_duplicate_lookups")
    entries = write_table(repeated_entries(t), run, "repeated_entries")
    moves: dict[str, dict[int, int]] = {name: {} for name in LOOKUPS}
    for r in entries.collect():  # bounded by the reference tables
        moves[r["table_name"]][r["removed_id"]] = r["kept_id"]
    changed, gone = merged_tables(t, moves)

    def left_over(table: str) -> list:
        """References to a removed id, which must not remain."""
        return [("reference", column, F.col(column).isin(list(moves[lookup]))) for lookup, child, column in REFERRING if child == table and moves[lookup]]

    if not repeated_entries({**t, **changed}).isEmpty():
        raise LoadRefused({(name, "unique", "name"): len(moves[name]) for name in LOOKUPS if moves[name]})
    if changed:
        publish(spark, f"{run}/version", folder, changed, Gate(left_over))
    uses = [
        t[table].filter(F.col(column).isin(list(moves[lookup]))).groupBy(F.col(column).alias("removed_id")).agg(F.count(F.lit(1)).alias("uses")).withColumn("table_name", F.lit(lookup))
        for lookup, table, column in REFERRING
    ]
    referring = functools.reduce(DataFrame.unionByName, uses).groupBy("table_name", "removed_id").agg(F.sum("uses").alias("referring"))
    lookups = entries.join(referring, ["table_name", "removed_id"], "left").withColumn("referring", F.coalesce("referring", F.lit(0).cast("bigint")))
    balances = gone.select(F.lit("leave_balances").alias("table_name"), "removed_id", "kept_id", F.lit(0).cast("bigint").alias("referring"))
    return lookups.select("table_name", "removed_id", "kept_id", "referring").unionByName(balances)
