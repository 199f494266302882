"""Pay as it was: costs by the department of the time, and settled pay years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.functions.dates import month_start, utc_date
from staffline.functions.text import email_key
from staffline.operators.asof import state_at
from staffline.plans.common import tables
from staffline.schema import SPECS
from staffline.sources.store import new_run_folder, write_table

SLIP_KEY = ["employee_id", "period_start", "period_end"]


def department_cost_at_period_end(payslips: DataFrame, employees: DataFrame, feed: DataFrame) -> DataFrame:
    """Pay by month and by the department that each person's newest message up to the period's end named.

    Department and email compare trimmed and lower-cased. The department is
    NULL where no message had come by then, where it named none, and for
    unknown employees.
    """
    people = employees.filter("id IS NOT NULL").groupBy(F.col("id").alias("employee_id")).agg(F.min(email_key("email")).alias("person"))
    # The newest message of each person and day, so that those who share an email multiply days, not messages.
    changes = (
        feed.groupBy(email_key("email").alias("person"), utc_date("changed_at").alias("day"))
        .agg(F.max(F.struct("change_seq", F.lower(F.trim("department_name")).alias("department"))).alias("newest"))
        .join(people, "person")
    )
    totals = [F.count(F.lit(1)).alias("slips"), F.sum("gross_amount").alias("gross"), F.sum("net_amount").alias("net")]
    slips = payslips.withColumnRenamed("period_end", "day")
    held = state_at(slips, changes, ["employee_id"], "day", F.col("newest"), "state", totals).withColumn("month", month_start("day"))
    # Only people with several pay days in a month can count twice; the others need no memory for their ids.
    days = Window.partitionBy("employee_id").orderBy("day")
    again = F.lag("month").over(days).eqNullSafe(F.col("month")) | F.lead("month").over(days).eqNullSafe(F.col("month"))
    return (
        held.withColumn("again", again)
        .groupBy("month", F.when(F.col("day").isNotNull(), F.col("state.department")).alias("department"))
        .agg(
            F.sum("slips").alias("slips"),
            (F.count_if(F.col("employee_id").isNotNull() & ~F.col("again")) + F.countDistinct(F.when(F.col("again"), F.col("employee_id")))).alias("people"),
            F.sum("gross").cast("decimal(22,2)").alias("gross"),
            F.sum("net").cast("decimal(22,2)").alias("net"),
        )
    )


def payroll_by_department_at_period_end(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder, "payslips", "employees", "staff_changes")
    return department_cost_at_period_end(t["payslips"], t["employees"], t["staff_changes"])


PAYROLL_BY_DEPARTMENT_AT_PERIOD_END_SQL = """
WITH messages AS (
  SELECT DISTINCT lower(trim(email)) AS person, change_seq, lower(trim(department_name)) AS department, changed_at::DATE AS day
  FROM staff_changes
), slips AS (
  SELECT p.*, lower(trim(e.email)) AS person FROM payslips p LEFT JOIN employees e ON e.id = p.employee_id
), held AS (
  SELECT s.id, arg_max(struct_pack(d := m.department), m.change_seq).d AS department
  FROM slips s JOIN messages m ON m.person = s.person AND m.day <= s.period_end
  GROUP BY s.id
)
SELECT date_trunc('month', period_end)::DATE AS month, department, count(*) AS slips, count(DISTINCT employee_id) AS people,
       sum(gross_amount) AS gross, sum(net_amount) AS net
FROM slips LEFT JOIN held USING (id) GROUP BY 1, 2
"""


def latest_versions(payslips: DataFrame) -> DataFrame:
    """The slip that counts of each employee and period: the one created last, of several the largest id.

    Adds ``versions``, how many slips there are for the period, and the pay ``month``.
    """
    others = [c for c in SPECS["payslips"].column_names if c not in (*SLIP_KEY, "created_at", "id")]
    last = F.max(F.struct("created_at", "id", *others)).alias("last")
    slips = payslips.groupBy(*SLIP_KEY).agg(last, F.count(F.lit(1)).alias("versions"))
    return slips.select(*SLIP_KEY, "last.*", "versions", month_start("period_end").alias("month"))


def yearly_statements(slips: DataFrame) -> DataFrame:
    """Each person's totals and missing months by year, from ``latest_versions`` rows."""
    first, last = F.month(F.min("month")), F.month(F.max("month"))
    return slips.groupBy("employee_id", F.year("month").alias("year")).agg(
        F.count(F.lit(1)).alias("slips"),
        F.sum(F.col("versions") - 1).alias("replaced"),
        F.sum("gross_amount").cast("decimal(22,2)").alias("gross"),
        F.sum("tax_amount").cast("decimal(22,2)").alias("tax"),
        F.sum("net_amount").cast("decimal(22,2)").alias("net"),
        (last - first + 1 - F.countDistinct("month")).cast("int").alias("missing_months"),
    )


def pay_in_periods(slips: DataFrame, periods: DataFrame) -> DataFrame:
    """Totals of ``periods`` (``period, month``) from slips that are stored by month.

    Only the folders of the months that ``periods`` still holds after its own
    filters are read.
    """
    return slips.join(periods, "month").groupBy("period").agg(
        F.count(F.lit(1)).alias("slips"), F.sum("gross_amount").alias("gross"), F.sum("net_amount").alias("net")
    )


def annual_pay_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Write the slips that count, by pay month, and those they replace; return every person's yearly statement."""
    payslips = tables(spark, folder, "payslips")["payslips"]
    run = new_run_folder(spark, "annual_pay_statements")
    # One task a month and range of employees: files of a month stay few, and a month is no single task.
    by_month = latest_versions(payslips).repartition("month", F.pmod(F.xxhash64("employee_id"), F.lit(16)))
    slips = write_table(by_month, run, "payslips_by_month", partition_by=["month"])
    write_table(payslips.join(slips, "id", "left_anti"), run, "replaced_payslips")
    return yearly_statements(slips)


ANNUAL_PAY_STATEMENTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id, period_start, period_end ORDER BY created_at DESC, id DESC) AS version
  FROM payslips
)
SELECT employee_id, year(period_end)::INT AS year, count(*) FILTER (version = 1) AS slips, count(*) FILTER (version > 1) AS replaced,
       sum(gross_amount) FILTER (version = 1) AS gross, sum(tax_amount) FILTER (version = 1) AS tax, sum(net_amount) FILTER (version = 1) AS net,
       (max(month(period_end)) - min(month(period_end)) + 1 - count(DISTINCT month(period_end)))::INT AS missing_months
FROM ranked GROUP BY 1, 2
"""
