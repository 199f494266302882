"""Organisation reports: headcount, tenure, span of control and the reporting tree."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.text import normalised_status
from staffline.operators.graph import chain_walk, subtree_sizes
from staffline.plans.common import AS_OF, tables


def headcount(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees per stored department id and normalised status, with the department's name."""
    counts = employees.groupBy(
        "department_id", normalised_status("status").alias("status")
    ).agg(F.count(F.lit(1)).alias("headcount"))
    names = departments.select(F.col("id").alias("department_id"), F.col("name").alias("department_name"))
    return counts.join(names, "department_id", "left").select("department_id", "department_name", "status", "headcount")


def headcount_by_department(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder, "employees", "departments")
    return headcount(t["employees"], t["departments"])


HEADCOUNT_BY_DEPARTMENT_SQL = """
SELECT e.department_id, d.name AS department_name, e.status, e.headcount
FROM (SELECT department_id, upper(trim(status)) AS status, count(*)::BIGINT AS headcount
      FROM employees GROUP BY 1, 2) e
LEFT JOIN departments d ON d.id = e.department_id
"""


def tenure(employees: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Length of service of current staff per stored department id, at ``as_of``."""
    current = employees.filter(F.col("hire_date").isNotNull() & (normalised_status("status") != F.lit("TERMINATED")))
    days = F.datediff(F.lit(as_of), F.col("hire_date"))
    return current.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.avg(days).cast("double").alias("avg_tenure_days"),
        F.max(days).cast("bigint").alias("max_tenure_days"),
    )


def tenure_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return tenure(tables(spark, folder, "employees")["employees"])


TENURE_BY_DEPARTMENT_SQL = """
SELECT department_id, count(*)::BIGINT AS headcount,
       avg(DATE '2024-03-15' - hire_date)::DOUBLE AS avg_tenure_days,
       max(DATE '2024-03-15' - hire_date)::BIGINT AS max_tenure_days
FROM employees
WHERE hire_date IS NOT NULL AND upper(trim(status)) <> 'TERMINATED'
GROUP BY department_id
"""


def span(employees: DataFrame) -> DataFrame:
    """Direct reports per manager id, active ones, and whether the manager exists."""
    reports = employees.filter(F.col("manager_id").isNotNull()).groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("direct_reports"),
        F.count(F.when(normalised_status("status") == F.lit("ACTIVE"), 1)).alias("active_reports"),
    )
    known = employees.select(F.col("id").alias("manager_id")).distinct().withColumn("manager_exists", F.lit(True))
    return reports.join(known, "manager_id", "left").select(
        "manager_id", "direct_reports", "active_reports", F.coalesce("manager_exists", F.lit(False)).alias("manager_exists")
    )


def span_of_control(spark: SparkSession, folder: str) -> DataFrame:
    return span(tables(spark, folder, "employees")["employees"])


SPAN_OF_CONTROL_SQL = """
SELECT r.manager_id, r.direct_reports, r.active_reports,
       EXISTS (SELECT 1 FROM employees m WHERE m.id = r.manager_id) AS manager_exists
FROM (SELECT manager_id, count(*)::BIGINT AS direct_reports,
             count(*) FILTER (WHERE upper(trim(status)) = 'ACTIVE')::BIGINT AS active_reports
      FROM employees WHERE manager_id IS NOT NULL GROUP BY manager_id) r
"""


def reporting_chain_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Length, top and ending of every employee's upward manager chain."""
    return chain_walk(tables(spark, folder, "employees")["employees"])


def subtree_headcount(employees: DataFrame) -> DataFrame:
    """Direct and all (direct or indirect) reports of every employee someone reports to."""
    direct = employees.groupBy(F.col("manager_id").alias("id")).agg(F.count(F.lit(1)).alias("direct_reports"))
    below = subtree_sizes(employees).filter("reports > 0")
    return below.join(direct, "id", "left").select("id", F.coalesce("direct_reports", F.lit(0)).alias("direct_reports"), F.col("reports").alias("all_reports"))


def org_subtree_headcount(spark: SparkSession, folder: str) -> DataFrame:
    return subtree_headcount(tables(spark, folder, "employees")["employees"])
