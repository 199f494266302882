"""Grievances and resignations: demo cases, handling times, notice periods, attrition."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.dates import month_start
from staffline.functions.text import folded, normalised_status, pick_by_index, same_text, text_in
from staffline.operators.merge import append_with_ids, insert_if_absent
from staffline.plans.common import AS_OF, CENTRAL_APPROVER, midnight_utc, tables
from staffline.schema import SPECS
from staffline.sources.store import Added, save

# Demo case rules: status by id % 4 for grievances and id % 3 for resignations.
DEMO_GRIEVANCE_STATUSES = ("OPEN", "IN_REVIEW", "RESOLVED", "DISMISSED")
DEMO_GRIEVANCE_DESCRIPTION = "Auto-seeded demo grievance"
DEMO_RESIGNATION_STATUSES = ("SUBMITTED", "ACCEPTED", "RETRACTED")
DEMO_RESIGNATION_REASON = "Pursuing other opportunities"
NOTICE_DAYS_AGO = 30
NOTICE_LENGTH_DAYS = 60


def demo_grievances(
    employees: DataFrame, grievances: DataFrame, ids: tuple[int, int] = (10, 19), handler: int = CENTRAL_APPROVER, as_of: dt.date = AS_OF
) -> DataFrame:
    """One 'Concern #<id>' case per employee in the id range, unless that title exists."""
    people = employees.filter(F.col("id").between(*ids)).select(F.col("id").alias("employee_id"))
    cand = people.select(
        "employee_id",
        F.concat(F.lit("Concern #"), F.col("employee_id").cast("string")).alias("title"),
        pick_by_index(F.col("employee_id") % 4, DEMO_GRIEVANCE_STATUSES).alias("status"),
    )
    new = insert_if_absent(cand, grievances, [("employee_id", "employee_id", False), ("title", "title", True)])
    rows = new.select(
        "employee_id",
        "title",
        F.lit(DEMO_GRIEVANCE_DESCRIPTION).alias("description"),
        "status",
        F.lit(handler).cast("bigint").alias("handler_id"),
        F.lit(midnight_utc(as_of)).alias("created_at"),
        F.lit(None).cast("timestamp").alias("resolved_at"),
    )
    return append_with_ids(grievances, rows, ["employee_id"]).select(*SPECS["grievances"].column_names)


def derive_grievances(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder, "employees", "grievances")
    added = demo_grievances(t["employees"], t["grievances"])
    return save(spark, folder, "derive_grievances", {"grievances": Added(added)})["grievances"]


def demo_resignations(
    employees: DataFrame, resignations: DataFrame, ids: tuple[int, int] = (20, 25), approver: int = CENTRAL_APPROVER, as_of: dt.date = AS_OF
) -> DataFrame:
    """One notice per employee in the id range, unless the same notice exists."""
    notice = as_of - dt.timedelta(days=NOTICE_DAYS_AGO)
    last = notice + dt.timedelta(days=NOTICE_LENGTH_DAYS)
    people = employees.filter(F.col("id").between(*ids)).select(F.col("id").alias("employee_id"))
    cand = people.select(
        "employee_id",
        F.lit(notice).alias("notice_date"),
        F.lit(last).alias("last_working_day"),
        pick_by_index(F.col("employee_id") % 3, DEMO_RESIGNATION_STATUSES).alias("status"),
    )
    new = insert_if_absent(
        cand, resignations,
        [("employee_id", "employee_id", False), ("notice_date", "notice_date", False), ("last_working_day", "last_working_day", False)],
    )
    rows = new.select(
        "employee_id",
        "notice_date",
        "last_working_day",
        F.lit(DEMO_RESIGNATION_REASON).alias("reason"),
        "status",
        F.lit(approver).cast("bigint").alias("approved_by"),
        F.lit(midnight_utc(as_of)).alias("created_at"),
    )
    return append_with_ids(resignations, rows, ["employee_id"]).select(*SPECS["resignations"].column_names)


def derive_resignations(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder, "employees", "resignations")
    added = demo_resignations(t["employees"], t["resignations"])
    return save(spark, folder, "derive_resignations", {"resignations": Added(added)})["resignations"]


def resolution_time(grievances: DataFrame) -> DataFrame:
    """Cases, open cases and timed resolution hours per handler."""
    timed = F.col("resolved_at").isNotNull() & (F.col("resolved_at") >= F.col("created_at"))
    hours = (F.unix_micros("resolved_at") - F.unix_micros("created_at")).cast("double") / F.lit(3_600_000_000.0)
    return grievances.groupBy("handler_id").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count(F.when(text_in("status", ["OPEN", "IN_REVIEW"]), 1)).alias("open_cases"),
        F.count(F.when(timed, 1)).alias("timed"),
        F.avg(F.when(timed, hours)).alias("avg_hours"),
        F.max(F.when(timed, hours)).alias("max_hours"),
    )


def grievance_resolution_time(spark: SparkSession, folder: str) -> DataFrame:
    return resolution_time(tables(spark, folder, "grievances")["grievances"])


GRIEVANCE_RESOLUTION_TIME_SQL = """
SELECT handler_id, count(*)::BIGINT AS cases,
       count(*) FILTER (WHERE lower(strip_accents(status)) IN ('open', 'in_review'))::BIGINT AS open_cases,
       count(*) FILTER (WHERE resolved_at IS NOT NULL AND resolved_at >= created_at)::BIGINT AS timed,
       avg(epoch_us(resolved_at) - epoch_us(created_at)) FILTER (WHERE resolved_at >= created_at) / 3600000000.0 AS avg_hours,
       max(epoch_us(resolved_at) - epoch_us(created_at)) FILTER (WHERE resolved_at >= created_at) / 3600000000.0 AS max_hours
FROM grievances GROUP BY handler_id
"""


def attrition(resignations: DataFrame) -> DataFrame:
    """Distinct leavers and accepted notices per month of the last working day."""
    return resignations.filter(same_text("status", F.lit("ACCEPTED"))).groupBy(month_start("last_working_day").alias("month")).agg(
        F.countDistinct("employee_id").alias("leavers"), F.count(F.lit(1)).alias("notices")
    )


def monthly_attrition(spark: SparkSession, folder: str) -> DataFrame:
    return attrition(tables(spark, folder, "resignations")["resignations"])


MONTHLY_ATTRITION_SQL = """
SELECT date_trunc('month', last_working_day)::DATE AS month, count(DISTINCT employee_id)::BIGINT AS leavers,
       count(*)::BIGINT AS notices
FROM resignations WHERE lower(strip_accents(status)) = 'accepted' GROUP BY 1
"""


def notice_stats(resignations: DataFrame) -> DataFrame:
    length = F.datediff("last_working_day", "notice_date")
    return resignations.groupBy("status").agg(
        F.count(F.lit(1)).alias("notices"),
        F.count(F.when(length < 0, 1)).alias("reversed"),
        F.min(length).cast("bigint").alias("min_days"),
        F.max(length).cast("bigint").alias("max_days"),
        F.avg(length).cast("double").alias("avg_days"),
    )


def notice_period_stats(spark: SparkSession, folder: str) -> DataFrame:
    return notice_stats(tables(spark, folder, "resignations")["resignations"])


NOTICE_PERIOD_STATS_SQL = """
SELECT status, count(*)::BIGINT AS notices,
       count(*) FILTER (WHERE last_working_day - notice_date < 0)::BIGINT AS reversed,
       min(last_working_day - notice_date)::BIGINT AS min_days, max(last_working_day - notice_date)::BIGINT AS max_days,
       avg(last_working_day - notice_date)::DOUBLE AS avg_days
FROM resignations GROUP BY status
"""


# Status rules per table: (normalised status set, rule name, condition that breaks it).
def status_transition_findings(grievances: DataFrame, requests: DataFrame, resignations: DataFrame) -> DataFrame:
    """Rows whose status disagrees with the timestamps and links a move into it leaves behind.

    This looks at each row as it is now: a case leaves OPEN/IN_REVIEW only by being
    resolved or dismissed at a time not before it was opened, and a closed
    case carries that time; a decided leave request has an approver and was
    updated no earlier than created; an accepted or retracted notice was
    handled by someone. Statuses outside the declared lists are reported as
    unknown states, since no move leads into them.
    """
    g_status = folded("status")
    g_rules = [
        ("unknown_status", ~F.coalesce(text_in("status", ["OPEN", "IN_REVIEW", "RESOLVED", "DISMISSED"]), F.lit(False))),
        ("open_with_resolution", g_status.isin("OPEN", "IN_REVIEW") & F.col("resolved_at").isNotNull()),
        ("closed_without_resolution_time", g_status.isin("RESOLVED", "DISMISSED") & F.col("resolved_at").isNull()),
        ("resolved_before_created", F.coalesce(F.col("resolved_at") < F.col("created_at"), F.lit(False))),
    ]
    r_status = folded("status")
    r_rules = [
        ("unknown_status", ~F.coalesce(text_in("status", ["PENDING", "APPROVED", "REJECTED", "CANCELLED"]), F.lit(False))),
        ("decided_without_approver", r_status.isin("APPROVED", "REJECTED") & F.col("approver_id").isNull()),
        ("updated_before_created", F.coalesce(F.col("updated_at") < F.col("created_at"), F.lit(False))),
        ("self_approved", r_status.isin("APPROVED", "REJECTED") & (F.col("approver_id") == F.col("employee_id"))),
    ]
    s_status = folded("status")
    s_rules = [
        ("unknown_status", ~F.coalesce(text_in("status", ["SUBMITTED", "ACCEPTED", "RETRACTED"]), F.lit(False))),
        ("accepted_without_approver", (s_status == F.lit("ACCEPTED")) & F.col("approved_by").isNull()),
    ]
    frames = []
    for name, df, rules in (("grievances", grievances, g_rules), ("leave_requests", requests, r_rules), ("resignations", resignations, s_rules)):
        arr = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules]), lambda x: x.isNotNull())
        frames.append(
            df.select(
                F.lit(name).alias("table_name"),
                F.col("id").alias("row_key"),
                F.col("status"),
                normalised_status("status").alias("normalised_status"),
                F.explode(arr).alias("problem"),
            )
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])
