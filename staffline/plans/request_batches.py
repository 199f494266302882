"""Append leave requests in batches, each whole or not at all."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.dates import generated_leave_days, utc_date
from staffline.operators.gate import Gate
from staffline.operators.ids import assign_ids
from staffline.operators.merge import attach, with_defaults
from staffline.plans.common import NOW
from staffline.plans.leave import quarantine_flags
from staffline.schema import SPECS
from staffline.sources.store import Added, new_run_folder, publish, write_table

BATCH = ["day", "department_id"]


def judged_requests(new: DataFrame, employees: DataFrame, leave_types: DataFrame, now: dt.datetime = NOW) -> DataFrame:
    """New requests as they would be stored, with their batch and the ``reasons`` against each.

    Omitted columns take their declared defaults, and so does a NULL status.
    ``total_days`` is computed. ``id`` is a stand-in until the row is accepted.
    """
    spec = SPECS["leave_requests"]
    rows = with_defaults(new, "leave_requests", now).withColumns(
        {"status": F.coalesce("status", F.lit(spec.column("status").default)), "total_days": generated_leave_days("start_date", "end_date")}
    )
    rows = rows.withColumn("id", F.xxhash64(*rows.columns)).select(*spec.column_names)
    judged = quarantine_flags(rows, employees, leave_types).drop("_computed")
    homes = employees.groupBy(F.col("id").alias("_employee")).agg(F.min("department_id").alias("department_id"))
    return attach(judged, "employee_id", homes).drop("_employee").withColumn("day", utc_date("created_at"))


def batch_results(judged: DataFrame) -> DataFrame:
    """One row for each batch: its size, the rows and rules it breaks, and whether it is loaded."""
    broken = F.count_if(F.size("reasons") > 0)
    return judged.groupBy(*BATCH).agg(
        F.count(F.lit(1)).alias("requests"),
        broken.alias("broken"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons")))).alias("reasons"),
        (broken == 0).alias("loaded"),
    )


def load_request_batches(
    spark: SparkSession, source: str, new: DataFrame, employees: DataFrame, leave_types: DataFrame, last_id: int, now: dt.datetime = NOW
) -> DataFrame:
    """Append the batches of ``new`` that break no rule to the leave requests of ``source``.

    A batch holds the requests created on one day by people of one department.
    Its requests are loaded together, with ids after ``last_id``, the largest
    one ever issued, or are set aside together with their reasons. Returns
    ``batch_results``.
    """
    run = new_run_folder(spark, "load_request_batches")
    judged = write_table(judged_requests(new, employees, leave_types, now), run, "judged_requests")
    results = write_table(batch_results(judged), run, "batches")

    def of(loaded: Column) -> DataFrame:
        batches = results.filter(loaded).select(*[F.col(c).alias(f"_{c}") for c in BATCH])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in BATCH]
        return judged.join(batches, same, "left_semi")

    columns = SPECS["leave_requests"].column_names
    accepted = assign_ids(of(F.col("loaded")).select(*columns), ["created_at", "employee_id", "start_date", "end_date"], last_id)
    refused = of(~F.col("loaded")).drop("id")
    publish(spark, f"{run}/version", source, {"leave_requests": Added(accepted.select(*columns)), "refused_leave_requests": refused}, Gate())
    return results
