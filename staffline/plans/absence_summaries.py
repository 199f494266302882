"""How many different people were away: daily summaries that add up to any span of days.

Daily head counts cannot be added, since the same people are away for days. A
HyperLogLog sketch for each department and day can: the union of the sketches
of any days and departments estimates their distinct people, without the
requests. A sketch takes 16 KB however many people it has seen, with a standard
error below one per cent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.plans.common import tables
from staffline.plans.leave import approved_in_year
from staffline.sources.store import new_run_folder, write_table

SKETCH_BITS = 14


def daily_summaries(requests: DataFrame, employees: DataFrame, year: int = 2023) -> DataFrame:
    """``department_id, day, people``: a sketch of the employees of a department who were on approved leave that day.

    People without a department and unknown employees share the NULL department.
    """
    # Distinct days first: an employee adds at most a year of rows to the join, however many requests they have.
    away = approved_in_year(requests, year).select("employee_id", F.explode(F.sequence("s", "e")).alias("day")).distinct()
    homes = employees.groupBy(F.col("id").alias("employee_id")).agg(F.min("department_id").alias("department_id"))
    return away.join(homes, "employee_id", "left").groupBy("department_id", "day").agg(F.hll_sketch_agg("employee_id", SKETCH_BITS).alias("people"))


def people_away(summaries: DataFrame, *by: str) -> DataFrame:
    """The estimated number of different people in each group of summaries, or in all of them."""
    return summaries.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("people")).alias("absent_estimate"))


def calendar_spans(summaries: DataFrame) -> DataFrame:
    """Each summary once for its month, its quarter and its year, with the ``first_day`` and ``last_day`` of that span."""
    spans = [
        F.struct(F.trunc("day", unit).alias("first_day"), F.date_sub(F.add_months(F.trunc("day", unit), months), 1).alias("last_day"))
        for unit, months in (("month", 1), ("quarter", 3), ("year", 12))
    ]
    return summaries.select("*", F.inline(F.array(*spans)))


def away_between(summaries: DataFrame, first: dt.date, last: dt.date) -> int:
    """The estimated number of different people away on any day from ``first`` to ``last``, in all departments given."""
    return people_away(summaries.filter(F.col("day").between(first, last))).first()["absent_estimate"] or 0


def absent_people_by_department_span(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily summaries of 2023 and answer its months, quarters and the year from them."""
    t = tables(spark, folder, "leave_requests", "employees")
    stored = write_table(daily_summaries(t["leave_requests"], t["employees"]), new_run_folder(spark, "absence_summaries"), "absence_summaries")
    return people_away(calendar_spans(stored), "department_id", "first_day", "last_day")
