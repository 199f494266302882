"""Which month's earnings each day of leave was paid from.

Leave is earned month by month and used first in, first out. Every month earns
an employee the same number of days of a leave type, so the days earned by each
month form an evenly spaced line, and a request covers a piece of that line: from
the days taken before it to those days plus its own. The months that it draws
on follow from its two ends alone, without a join of requests and months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.functions.dates import calendar_days, month_start
from staffline.operators.merge import each_with
from staffline.plans.common import AS_OF, tables
from staffline.plans.leave import approved
from staffline.sources.store import new_run_folder, write_table

FIRST_MONTH = dt.date(2019, 1, 1)
LAST_MONTH = dt.date(2024, 2, 1)
# Days are counted in hundredths, the finest step of a monthly accrual.
UNIT = 100


def month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def as_month(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def earning_line(df: DataFrame) -> DataFrame:
    """Add ``first`` and ``months``: the month in which the row's earnings begin and how many there are.

    Needs ``hire_date``, ``per_month`` and ``year``, which is NULL where unused
    days are carried into the next year.
    """
    begin = F.greatest(month_number(F.lit(FIRST_MONTH)), month_number(F.col("hire_date")), F.col("year") * 12)
    end = F.least(month_number(F.lit(LAST_MONTH)), F.col("year") * 12 + 11)
    earns = F.col("hire_date").isNotNull() & (F.col("per_month") > 0)
    return df.withColumn("first", begin).withColumn("months", F.when(earns, F.greatest(F.lit(0), end - begin + 1)).otherwise(0))


def policies(leave_types: DataFrame) -> DataFrame:
    per_month = (F.col("accrual_days_per_month") * UNIT).cast("bigint").alias("per_month")
    return leave_types.dropDuplicates(["id"]).select(F.col("id").alias("leave_type_id"), per_month, "carry_forward")


def taken_leave(requests: DataFrame, employees: DataFrame, leave_types: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Approved requests that began before ``as_of``, with their place on the line of days taken.

    ``taken_before`` and ``taken`` are hundredths of days, by employee, leave
    type and, without carry-forward, calendar year.
    """
    hired = employees.groupBy(F.col("id").alias("employee_id")).agg(F.min("hire_date").alias("hire_date"))
    # A leave type is one of a few; the requests need not move to find theirs.
    kinds = F.broadcast(policies(leave_types))
    used = requests.filter(approved() & (F.col("start_date") < F.lit(as_of))).select(
        F.col("id").alias("request_id"), "employee_id", "leave_type_id", "start_date", (calendar_days("start_date", "end_date") * UNIT).alias("taken")
    )
    used = used.join(kinds, "leave_type_id", "left").withColumn("year", F.when(~F.coalesce("carry_forward", F.lit(True)), F.year("start_date")))

    # Two running sums, over days and within a day, so that nobody's requests make one long window.
    line = ["employee_id", "leave_type_id", "year"]
    days = used.groupBy(*line, "start_date").agg(F.sum("taken").alias("day_total"))
    earlier = Window.partitionBy(*line).orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("days_before", F.coalesce(F.sum("day_total").over(earlier), F.lit(0))).join(hired, "employee_id", "left")
    within = Window.partitionBy(*line, "start_date").orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)
    ranked = used.withColumn("day_before", F.coalesce(F.sum("taken").over(within), F.lit(0)))
    day = days.select(*[F.col(c).alias(f"_{c}") for c in (*line, "start_date")], "days_before", "hire_date")
    same_day = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*line, "start_date")]
    placed = ranked.join(day, same_day).withColumn("taken_before", F.col("days_before") + F.col("day_before"))
    return earning_line(placed).select("request_id", *line, "per_month", "first", "months", "taken_before", "taken")


def days_of(hundredths: Column) -> Column:
    return (hundredths / F.lit(UNIT).cast("decimal(5,0)")).cast("decimal(12,2)")


def charges(taken: DataFrame) -> DataFrame:
    """``request_id, month, employee_id, leave_type_id, days``; the days that no month covers have a NULL month."""
    rate, begin = F.col("per_month"), F.col("taken_before")
    end = begin + F.col("taken")
    earned = F.when(F.col("months") > 0, rate * F.col("months")).otherwise(0)
    covered = F.least(end, earned)
    drawn = F.transform(
        F.when(begin < covered, F.sequence(F.floor(begin / rate), F.floor((covered - 1) / rate))).otherwise(F.array().cast("array<bigint>")),
        lambda k: F.struct(as_month(F.col("first") + k).alias("month"), (F.least(covered, (k + 1) * rate) - F.greatest(begin, k * rate)).alias("part")),
    )
    beyond = F.struct(F.lit(None).cast("date").alias("month"), (end - F.greatest(begin, earned)).alias("part"))
    parts = F.filter(F.concat(drawn, F.array(beyond)), lambda p: p["part"] > 0)
    rows = taken.select("request_id", "employee_id", "leave_type_id", F.inline(parts))
    return rows.select("request_id", "month", "employee_id", "leave_type_id", days_of(F.col("part")).alias("days"))


def expired_days(taken: DataFrame, employees: DataFrame, leave_types: DataFrame, closed_before: int = AS_OF.year) -> DataFrame:
    """``employee_id, leave_type_id, month, days`` earned without carry-forward in a year that is over, and never used."""
    years = F.explode(F.sequence(F.lit(FIRST_MONTH.year), F.lit(closed_before - 1))).alias("year")
    people = employees.groupBy(F.col("id").alias("employee_id")).agg(F.min("hire_date").alias("hire_date"))
    lines = earning_line(each_with(people, policies(leave_types).filter("NOT carry_forward")).select("*", years)).filter("months > 0")
    used = taken.filter("year IS NOT NULL").groupBy("employee_id", "leave_type_id", "year").agg(F.sum("taken").alias("used"))
    months = F.explode(F.sequence(F.lit(0), F.col("months") - 1)).alias("k")
    left = lines.join(used, ["employee_id", "leave_type_id", "year"], "left").select("*", months)
    unused = F.least(F.col("per_month"), (F.col("k") + 1) * F.col("per_month") - F.coalesce("used", F.lit(0)))
    return left.filter(unused > 0).select("employee_id", "leave_type_id", as_month(F.col("first") + F.col("k")).alias("month"), days_of(unused).alias("days"))


def charge_leave_to_accrual(spark: SparkSession, folder: str) -> DataFrame:
    """Write the expired days and return what each request drew from which month."""
    t = tables(spark, folder, "employees", "leave_types", "leave_requests")
    run = new_run_folder(spark, "charge_leave_to_accrual")
    taken = write_table(taken_leave(t["leave_requests"], t["employees"], t["leave_types"]), run, "taken_leave")
    write_table(expired_days(taken, t["employees"], t["leave_types"]), run, "expired_days")
    return write_table(charges(taken), run, "charges")
