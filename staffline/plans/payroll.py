"""Payroll: pay periods, the demo payroll run, its outstanding cost, and pay reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.dates import month_start
from staffline.functions.text import sorted_problems
from staffline.operators.merge import append_with_ids, insert_if_absent
from staffline.plans.common import AS_OF, midnight_utc, tables
from staffline.plans.leave import cohort
from staffline.schema import SPECS
from staffline.sources.store import Added, save

# Demo pay rule: base pay, step per id % 20, bonus in the latest period, flat tax.
BASE_PAY = "60000.00"
PAY_STEP = "1500.00"
LATEST_PERIOD_BONUS = "500.00"
FLAT_TAX = "9000.00"
PAYSLIP_URL_PREFIX = "https://files.example.com/payslips/"


def period_list(as_of: dt.date, months: int = 2) -> list[tuple[dt.date, dt.date]]:
    """(first day, last day) of the ``months`` complete months before ``as_of``, oldest first."""
    out = []
    first = as_of.replace(day=1)
    for _ in range(months):
        last = first - dt.timedelta(days=1)
        first = last.replace(day=1)
        out.append((first, last))
    return out[::-1]


def _periods_column(as_of: dt.date, months: int) -> Column:
    """The periods as a literal array of structs; the latest carries ``latest = true``."""
    periods = period_list(as_of, months)
    return F.array(
        *[
            F.struct(F.lit(s).alias("period_start"), F.lit(e).alias("period_end"), F.lit(i == len(periods) - 1).alias("latest"))
            for i, (s, e) in enumerate(periods)
        ]
    )


def pay_rule(employee_id: Column, latest: Column) -> tuple[Column, Column, Column]:
    """(gross, tax, net) as decimal(12,2) under the demo pay rule."""
    gross = (
        F.lit(BASE_PAY).cast("decimal(12,2)")
        + F.lit(PAY_STEP).cast("decimal(12,2)") * (employee_id % 20).cast("decimal(12,2)")
        + F.when(latest, F.lit(LATEST_PERIOD_BONUS).cast("decimal(12,2)")).otherwise(F.lit("0.00").cast("decimal(12,2)"))
    ).cast("decimal(12,2)")
    tax = F.lit(FLAT_TAX).cast("decimal(12,2)")
    return gross, tax, (gross - tax).cast("decimal(12,2)")


def missing_slips(employees: DataFrame, payslips: DataFrame, as_of: dt.date = AS_OF, cap: int | None = 150, months: int = 2) -> DataFrame:
    """Payslips the run would add: cohort × periods, unless the same slip exists.

    The periods are a literal array exploded per employee, so no join pairs
    employees with periods.
    """
    staff = cohort(employees, cap)
    per = staff.select(F.col("id").alias("employee_id"), F.explode(_periods_column(as_of, months)).alias("p")).select(
        "employee_id", "p.period_start", "p.period_end", "p.latest"
    )
    # Only these periods' slips are read to see what exists.
    known = payslips.filter(F.col("period_start").isin([first for first, _ in period_list(as_of, months)]))
    fresh = insert_if_absent(
        per, known, [("employee_id", "employee_id", False), ("period_start", "period_start", False), ("period_end", "period_end", False)]
    )
    gross, tax, net = pay_rule(F.col("employee_id"), F.col("latest"))
    return fresh.select("employee_id", "period_start", "period_end", gross.alias("gross_amount"), net.alias("net_amount"), tax.alias("tax_amount"))


def payroll(employees: DataFrame, payslips: DataFrame, as_of: dt.date = AS_OF, cap: int | None = 150, months: int = 2) -> DataFrame:
    """The new payslips with file links, creation time and ids after the largest."""
    slips = missing_slips(employees, payslips, as_of, cap, months)
    url = F.concat(F.lit(PAYSLIP_URL_PREFIX), F.col("employee_id").cast("string"), F.lit("_"), F.date_format("period_end", "yyyyMM"), F.lit(".pdf"))
    rows = slips.select(
        "employee_id", "period_start", "period_end", "gross_amount", "net_amount", "tax_amount",
        url.alias("file_url"), F.lit(midnight_utc(as_of)).alias("created_at"),
    )
    return append_with_ids(payslips, rows, ["period_start", "employee_id"]).select(*SPECS["payslips"].column_names)


def payroll_run(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder, "employees", "payslips")
    added = payroll(t["employees"], t["payslips"])
    return save(spark, folder, "payroll_run", {"payslips": Added(added)})["payslips"]


def outstanding_cost(employees: DataFrame, departments: DataFrame, payslips: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Count and gross of the slips still missing, per department and period.

    Employees with a NULL or unknown department form one NULL group.
    """
    slips = missing_slips(employees, payslips, as_of, cap=None)
    depts = departments.select(F.col("id").alias("_did"), F.col("name").alias("department_name"))
    emp = employees.select(F.col("id").alias("employee_id"), "department_id")
    emp = emp.join(depts, emp["department_id"] == depts["_did"], "left").select(
        "employee_id", F.col("_did").alias("department_id"), "department_name"
    )
    return slips.join(emp, "employee_id", "left").groupBy("department_id", "department_name", "period_start").agg(
        F.count(F.lit(1)).alias("new_payslips"), F.sum("gross_amount").cast("decimal(22,2)").alias("total_gross")
    )


def outstanding_payroll_by_department(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder, "employees", "departments", "payslips")
    return outstanding_cost(t["employees"], t["departments"], t["payslips"])


OUTSTANDING_PAYROLL_BY_DEPARTMENT_SQL = """
WITH periods AS (
  SELECT DATE '2024-01-01' AS period_start, DATE '2024-01-31' AS period_end, 0 AS bonus
  UNION ALL SELECT DATE '2024-02-01', DATE '2024-02-29', 500),
cand AS (
  SELECT e.id AS employee_id, e.department_id, p.period_start, p.period_end,
         60000 + 1500 * (e.id % 20) + p.bonus AS gross
  FROM employees e, periods p
  WHERE NOT EXISTS (SELECT 1 FROM payslips s WHERE s.employee_id = e.id
                    AND s.period_start = p.period_start AND s.period_end = p.period_end))
SELECT d.id AS department_id, d.name AS department_name, c.period_start,
       count(*)::BIGINT AS new_payslips, sum(c.gross)::DECIMAL(22,2) AS total_gross
FROM cand c LEFT JOIN departments d ON d.id = c.department_id
GROUP BY 1, 2, 3
"""


def totals_by_month(payslips: DataFrame) -> DataFrame:
    return payslips.groupBy(month_start("period_start").alias("month")).agg(
        F.count(F.lit(1)).alias("slips"),
        F.countDistinct("employee_id").alias("employees"),
        F.sum("gross_amount").cast("decimal(22,2)").alias("gross"),
        F.sum("tax_amount").cast("decimal(22,2)").alias("tax"),
        F.sum("net_amount").cast("decimal(22,2)").alias("net"),
    )


def payroll_totals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return totals_by_month(tables(spark, folder, "payslips")["payslips"])


PAYROLL_TOTALS_BY_MONTH_SQL = """
SELECT date_trunc('month', period_start)::DATE AS month, count(*)::BIGINT AS slips,
       count(DISTINCT employee_id)::BIGINT AS employees,
       sum(gross_amount)::DECIMAL(22,2) AS gross, sum(tax_amount)::DECIMAL(22,2) AS tax,
       sum(net_amount)::DECIMAL(22,2) AS net
FROM payslips GROUP BY 1
"""


def _slip_departments(payslips: DataFrame, employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Slips with their employee's known department (NULL for unknown ones)."""
    depts = departments.select(F.col("id").alias("_did"), F.col("name").alias("department_name"))
    emp = employees.select(F.col("id").alias("_eid"), F.col("department_id").alias("_edept"))
    emp = emp.join(depts, emp["_edept"] == depts["_did"], "left").select("_eid", F.col("_did").alias("department_id"), "department_name")
    return payslips.join(emp, payslips["employee_id"] == emp["_eid"], "left")


def by_department_month(payslips: DataFrame, employees: DataFrame, departments: DataFrame) -> DataFrame:
    return _slip_departments(payslips, employees, departments).groupBy(
        "department_id", "department_name", month_start("period_start").alias("month")
    ).agg(F.count(F.lit(1)).alias("slips"), F.sum("gross_amount").cast("decimal(22,2)").alias("gross"))


def payroll_by_department_month(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder, "payslips", "employees", "departments")
    return by_department_month(t["payslips"], t["employees"], t["departments"])


PAYROLL_BY_DEPARTMENT_MONTH_SQL = """
SELECT d.id AS department_id, d.name AS department_name, date_trunc('month', s.period_start)::DATE AS month,
       count(*)::BIGINT AS slips, sum(s.gross_amount)::DECIMAL(22,2) AS gross
FROM payslips s LEFT JOIN employees e ON e.id = s.employee_id
LEFT JOIN departments d ON d.id = e.department_id
GROUP BY 1, 2, 3
"""


def consistency(payslips: DataFrame) -> DataFrame:
    """Slips with inconsistent amounts or periods, or repeating another slip's period."""
    key = ["employee_id", "period_start", "period_end"]
    repeats = (
        payslips.filter(F.col("employee_id").isNotNull() & F.col("period_start").isNotNull() & F.col("period_end").isNotNull())
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
    )
    j = payslips.join(repeats, key, "left")
    problems = sorted_problems(
        ("net_mismatch", ~F.col("net_amount").eqNullSafe(F.col("gross_amount") - F.col("tax_amount"))),
        ("negative", F.coalesce((F.col("gross_amount") < 0) | (F.col("net_amount") < 0) | (F.col("tax_amount") < 0), F.lit(False))),
        ("period_reversed", F.coalesce(F.col("period_end") < F.col("period_start"), F.lit(False))),
        ("period_span", F.coalesce(month_start("period_start") != month_start("period_end"), F.lit(False))),
        ("duplicate", F.col("_n").isNotNull()),
    )
    return j.select("id", problems.alias("problems")).filter(F.size("problems") > 0)


def payslip_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    return consistency(tables(spark, folder, "payslips")["payslips"])


def pay_quantiles(payslips: DataFrame, employees: DataFrame, month: dt.date = dt.date(2024, 2, 1), accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of gross pay per department for one month."""
    slips = payslips.filter(F.col("period_start").between(F.lit(month), F.last_day(F.lit(month))))
    emp = employees.select(F.col("id").alias("_eid"), "department_id")
    j = slips.join(emp, slips["employee_id"] == emp["_eid"], "left")
    q = F.percentile_approx(F.col("gross_amount").cast("double"), [0.5, 0.9], accuracy)
    return j.groupBy("department_id").agg(F.count(F.lit(1)).alias("slips"), q.alias("_q")).select(
        "department_id", "slips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_pay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder, "payslips", "employees")
    return pay_quantiles(t["payslips"], t["employees"])
