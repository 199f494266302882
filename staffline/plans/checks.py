"""Integrity reports over the HR tables and deletes that keep the references whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.text import normalised_status
from staffline.operators import integrity
from staffline.operators.deletes import propagate_delete, restrict_blockers
from staffline.operators.gate import refuse_if_broken
from staffline.plans.common import tables
from staffline.schema import HR_TABLES
from staffline.sources.store import publish, save
from staffline.sources.tables import typed_table_scan, table_path
from staffline.schema import LEAVE_REQUESTS

HR_NAMES = [s.name for s in HR_TABLES]


def hr_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return tables(spark, folder, *HR_NAMES)


def typed_table_scan_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Leave requests with exactly their declared columns and types; fails on a mismatch."""
    return typed_table_scan(spark, table_path(folder, "leave_requests"), LEAVE_REQUESTS)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_not_null(hr_tables(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_unique_keys(hr_tables(spark, folder))


def check_enum_domain(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_enum_domain(hr_tables(spark, folder))


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_type_bounds(hr_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_foreign_keys(hr_tables(spark, folder))


def check_load_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_load_keys(hr_tables(spark, folder))


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The summary of every violation."""
    return integrity.integrity_report(hr_tables(spark, folder))


def admit_tables(spark: SparkSession, folder: str, version: str) -> dict[str, DataFrame]:
    """Store the HR tables of ``folder`` as the new ``version``, unless the integrity report finds anything.

    Raises ``LoadRefused`` with the broken rules, and writes nothing then.
    """
    found = hr_tables(spark, folder)
    # At most one row for each rule and column.
    refuse_if_broken(integrity.integrity_report(found).collect())
    return publish(spark, version, folder, found)


CHECK_ENUM_DOMAIN_SQL = """
SELECT 'leave_requests' AS table_name, 'domain' AS rule, 'status' AS column_name, id AS row_key FROM leave_requests
WHERE status IS NOT NULL AND lower(strip_accents(status)) NOT IN ('pending', 'approved', 'rejected', 'cancelled')
UNION ALL
SELECT 'grievances', 'domain', 'status', id FROM grievances
WHERE status IS NOT NULL AND lower(strip_accents(status)) NOT IN ('open', 'in_review', 'resolved', 'dismissed')
UNION ALL
SELECT 'resignations', 'domain', 'status', id FROM resignations
WHERE status IS NOT NULL AND lower(strip_accents(status)) NOT IN ('submitted', 'accepted', 'retracted')
"""


# ---------------------------------------------------------------- deletes


def delete_terminated_employees(t: dict[str, DataFrame]):
    """Delete every employee whose status is TERMINATED and propagate along the references."""
    doomed = t["employees"].filter(normalised_status("status") == F.lit("TERMINATED")).select("id")
    return propagate_delete(t, "employees", doomed)


def delete_employees_impact(spark: SparkSession, folder: str) -> DataFrame:
    t = hr_tables(spark, folder)
    result = delete_terminated_employees(t)
    save(spark, folder, "delete_employees", result.tables)
    return result.impact


def delete_leave_types(t: dict[str, DataFrame], ids: list[int]):
    """Refuse the whole delete while any request uses one of ``ids``; else cascade to balances.

    Returns (report, changed tables or None).
    """
    spark = t["leave_types"].sparkSession
    wanted = spark.createDataFrame([(int(i),) for i in ids], "id bigint")
    blockers = restrict_blockers(t, "leave_types", wanted)
    total = blockers.agg(F.sum("blocking")).first()[0] or 0
    deleted = total == 0
    balances = t["leave_balances"].groupBy(F.col("leave_type_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    report = blockers.join(balances, "id", "left").select(
        F.col("id").alias("leave_type_id"),
        F.col("blocking").alias("blocking_requests"),
        F.lit(deleted).alias("deleted"),
        (F.coalesce("n", F.lit(0)) if deleted else F.lit(0)).cast("bigint").alias("balances_removed"),
    )
    changed = propagate_delete(t, "leave_types", wanted).tables if deleted else None
    return report, changed


def delete_leave_types_restricted(spark: SparkSession, folder: str, ids: tuple[int, ...] = (3, 8)) -> DataFrame:
    t = tables(spark, folder, "leave_types", "leave_requests", "leave_balances")
    full = dict(t)
    report, changed = delete_leave_types(full, list(ids))
    if changed is not None:
        save(spark, folder, "delete_leave_types", {k: v for k, v in changed.items() if k in ("leave_types", "leave_balances")})
    return report


def _only(t: dict[str, DataFrame], names: set[str]) -> tuple:
    return tuple(s for s in HR_TABLES if s.name in names)


def delete_departments(t: dict[str, DataFrame], ids: list[int]):
    spark = t["departments"].sparkSession
    wanted = spark.createDataFrame([(int(i),) for i in ids], "id bigint")
    result = propagate_delete(t, "departments", wanted, _only(t, {"departments", "employees"}))
    cleared = t["employees"].join(wanted.withColumnRenamed("id", "department_id"), "department_id", "left_semi").select(
        "id", F.col("department_id").alias("previous_department_id")
    )
    return result, cleared


def delete_departments_set_null(spark: SparkSession, folder: str, ids: tuple[int, ...] = (45, 46, 47, 48)) -> DataFrame:
    t = tables(spark, folder, "departments", "employees")
    result, cleared = delete_departments(t, list(ids))
    save(spark, folder, "delete_departments", result.tables)
    return cleared
