"""Reference data: access roles, departments, leave policies and the holiday calendar.

Each sync upserts a small literal batch by name (ignoring case and accents,
white space significant) and returns the whole table in its new state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators.merge import append_with_ids, insert_if_absent, upsert_by_name
from staffline.plans.common import AS_OF, tables
from staffline.sources.store import Added, save

# Standard access roles: (name, description).
STANDARD_ROLES = (("ADMIN", "System administrator"), ("EMPLOYEE", "Regular employee"))

# Standard departments, in batch order.
STANDARD_DEPARTMENTS = ("Engineering", "Human Resources", "Finance", "Operations")

# Standard leave policies: (name, description, accrual per month, carry forward, cap).
STANDARD_LEAVE_TYPES = (
    ("Annual", "General paid time off", "1.75", True, "45.00"),
    ("Sick", "Health-related leave", "1.00", True, "30.00"),
    ("Unpaid", "Unpaid leave", "0.00", False, None),
)

# Holiday templates: (name, month, day, optional, region), in the order they are added.
HOLIDAY_TEMPLATES = (
    ("New Year's Day", 1, 1, False, "Global"),
    ("Republic Day", 1, 26, False, "IN"),
    ("Labor Day", 5, 1, False, "Global"),
    ("Independence Day", 8, 15, False, "IN"),
    ("Gandhi Jayanti", 10, 2, False, "IN"),
    ("Dussehra", 10, 12, False, "IN"),
    ("Diwali", 10, 29, False, "IN"),
    ("Christmas", 12, 25, False, "Global"),
    ("Company Retreat", 4, 18, True, "Global"),
    ("Foundation Day", 7, 7, True, "Global"),
)


def sync_roles(spark: SparkSession, roles: DataFrame, batch=STANDARD_ROLES) -> DataFrame:
    b = spark.createDataFrame([(i, n, d) for i, (n, d) in enumerate(batch)], "ord int, name string, description string")
    return upsert_by_name(roles, b, ["description"])


def sync_access_roles(spark: SparkSession, folder: str) -> DataFrame:
    out = sync_roles(spark, tables(spark, folder, "access_roles")["access_roles"])
    return save(spark, folder, "sync_access_roles", {"access_roles": out})["access_roles"]


def sync_department_names(spark: SparkSession, departments: DataFrame, batch=STANDARD_DEPARTMENTS) -> DataFrame:
    b = spark.createDataFrame(list(enumerate(batch)), "ord int, name string")
    return upsert_by_name(departments, b, ["name"])


def sync_departments(spark: SparkSession, folder: str) -> DataFrame:
    out = sync_department_names(spark, tables(spark, folder, "departments")["departments"])
    return save(spark, folder, "sync_departments", {"departments": out})["departments"]


def sync_policies(spark: SparkSession, leave_types: DataFrame, batch=STANDARD_LEAVE_TYPES) -> DataFrame:
    b = spark.createDataFrame(
        [(i, n, d, a, c, m) for i, (n, d, a, c, m) in enumerate(batch)],
        "ord int, name string, description string, accrual_days_per_month string, carry_forward boolean, max_balance string",
    ).select(
        "ord", "name", "description",
        F.col("accrual_days_per_month").cast("decimal(5,2)"), "carry_forward", F.col("max_balance").cast("decimal(6,2)"),
    )
    return upsert_by_name(leave_types, b, ["description", "accrual_days_per_month", "carry_forward", "max_balance"])


def sync_leave_types(spark: SparkSession, folder: str) -> DataFrame:
    out = sync_policies(spark, tables(spark, folder, "leave_types")["leave_types"])
    return save(spark, folder, "sync_leave_types", {"leave_types": out})["leave_types"]


def holiday_candidates(spark: SparkSession, as_of: dt.date = AS_OF, templates=HOLIDAY_TEMPLATES) -> DataFrame:
    rows = [(i, n, dt.date(as_of.year, m, d), opt, reg) for i, (n, m, d, opt, reg) in enumerate(templates)]
    return spark.createDataFrame(rows, "ord int, name string, holiday_date date, is_optional boolean, region string")


def expand_holidays(spark: SparkSession, holidays: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Template holidays of ``as_of``'s year whose (name, date) is not yet present."""
    cand = holiday_candidates(spark, as_of)
    new = insert_if_absent(cand, holidays, [("holiday_date", "holiday_date", False), ("name", "name", True)])
    return append_with_ids(holidays, new, ["ord"]).select(*holidays.columns)


def expand_holiday_calendar(spark: SparkSession, folder: str) -> DataFrame:
    h = tables(spark, folder, "holidays")["holidays"]
    added = expand_holidays(spark, h)
    return save(spark, folder, "expand_holiday_calendar", {"holidays": Added(added)})["holidays"]
