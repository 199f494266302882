"""Leave jobs and reports: day counts, balances, requests, absence calendars.

Approved, pending and the other statuses compare ignoring case and accents
with white space significant, so 'approved' is approved and ' APPROVED'
is not.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.functions.dates import (
    calendar_days,
    day_number,
    generated_leave_days,
    leave_days_overflow,
    month_start,
    utc_date,
    weekdays_between,
)
from staffline.functions.text import entitlement, folded, pick_by_index, same_text, sorted_problems, text_in
from staffline.operators.merge import append_with_ids, each_with, flag_present, insert_if_absent
from staffline.plans.common import AS_OF, CENTRAL_APPROVER, NOW, midnight_utc, tables
from staffline.schema import LEAVE_REQUEST_STATUSES, SPECS
from staffline.sources.store import Added, checkpointed, save


def approved(status: str = "status"):
    return same_text(status, F.lit("APPROVED"))


# ---------------------------------------------------------------- day counts


def recompute_days(requests: DataFrame) -> DataFrame:
    """Stored against recomputed generated day count per request."""
    computed = generated_leave_days("start_date", "end_date")
    return requests.select(
        "id",
        F.col("total_days").alias("stored_days"),
        computed.alias("computed_days"),
        leave_days_overflow("start_date", "end_date").alias("overflow"),
        (~F.col("total_days").eqNullSafe(computed)).alias("mismatch"),
    )


def recompute_leave_days(spark: SparkSession, folder: str) -> DataFrame:
    return recompute_days(tables(spark, folder, "leave_requests")["leave_requests"])


RECOMPUTE_LEAVE_DAYS_SQL = """
WITH c AS (
  SELECT id, total_days AS stored_days,
         CASE WHEN start_date IS NULL OR end_date IS NULL THEN NULL
              ELSE greatest(1, (end_date - start_date) + 1) END AS d
  FROM leave_requests)
SELECT id, stored_days,
       CASE WHEN d <= 999 THEN d::DECIMAL(5,2) END AS computed_days,
       coalesce(d > 999, false) AS overflow,
       (stored_days IS DISTINCT FROM CASE WHEN d <= 999 THEN d::DECIMAL(5,2) END) AS mismatch
FROM c
"""


def taken_by_type_year(requests: DataFrame) -> DataFrame:
    """Approved requests and days per employee, leave type and start year."""
    return requests.filter(approved()).groupBy(
        "employee_id", "leave_type_id", F.year("start_date").cast("int").alias("year")
    ).agg(F.count(F.lit(1)).alias("requests"), F.sum(calendar_days("start_date", "end_date")).cast("bigint").alias("days"))


def leave_taken_by_type_year(spark: SparkSession, folder: str) -> DataFrame:
    return taken_by_type_year(tables(spark, folder, "leave_requests")["leave_requests"])


LEAVE_TAKEN_BY_TYPE_YEAR_SQL = """
SELECT employee_id, leave_type_id, year(start_date)::INT AS year, count(*)::BIGINT AS requests,
       sum(greatest(1, (end_date - start_date) + 1))::BIGINT AS days
FROM leave_requests
WHERE lower(strip_accents(status)) = 'approved'
GROUP BY 1, 2, 3
"""


def closed_days(holidays: DataFrame) -> DataFrame:
    """Company-wide fixed holidays: not optional, region NULL or Global."""
    company = F.col("region").isNull() | (F.lower(F.trim("region")) == F.lit("global"))
    return holidays.filter(~F.col("is_optional") & company).select("holiday_date").distinct()


def working_days(requests: DataFrame, holidays: DataFrame) -> DataFrame:
    """Calendar and working days (Mon-Fri, not a closed holiday) of each forward request.

    Weekdays come from closed-form arithmetic on day numbers. Closed weekdays
    are counted with running totals per calendar day: the total at a request's
    end less the total before its start. The totals span the company calendar,
    whose length does not depend on the number of requests.
    """
    closed = closed_days(holidays).filter(~F.dayofweek("holiday_date").isin(1, 7)).select(day_number("holiday_date").alias("n"))
    days = np.array([r["n"] for r in closed.collect()], np.int64)
    first = int(days.min()) if len(days) else 0
    # Entry 0 stands for every day before the first closed one.
    totals = np.concatenate(([0], np.cumsum(np.bincount(days - first)))) if len(days) else np.zeros(1, np.int64)

    def closed_until(day: Column) -> Column:
        return F.get(F.lit(totals), F.greatest(F.lit(0), F.least(F.lit(len(totals) - 1), day - F.lit(first - 1))))

    fwd = requests.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date")))
    s, e = day_number("start_date"), day_number("end_date")
    closed_in = closed_until(e) - closed_until(s - 1)
    return fwd.select(
        "id",
        (F.datediff("end_date", "start_date") + F.lit(1)).cast("bigint").alias("calendar_days"),
        (weekdays_between("start_date", "end_date") - closed_in).cast("bigint").alias("working_days"),
    )


def working_days_of_requests(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder, "leave_requests", "holidays")
    return working_days(t["leave_requests"], t["holidays"])


WORKING_DAYS_OF_REQUESTS_SQL = """
WITH closed AS (
  SELECT DISTINCT holiday_date AS d FROM holidays
  WHERE NOT is_optional AND (region IS NULL OR lower(trim(region)) = 'global')),
r AS (SELECT id, start_date, end_date FROM leave_requests
      WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date),
days AS (SELECT r.id, unnest(generate_series(r.start_date, r.end_date, INTERVAL 1 DAY))::DATE AS d FROM r)
SELECT r.id, ((r.end_date - r.start_date) + 1)::BIGINT AS calendar_days,
       (SELECT count(*) FROM days WHERE days.id = r.id AND isodow(days.d) <= 5
          AND days.d NOT IN (SELECT d FROM closed))::BIGINT AS working_days
FROM r
"""


def overlapping_pairs(requests: DataFrame) -> DataFrame:
    """Pairs of live requests of one employee whose ranges share a day.

    Of two overlapping requests, the one that starts later (or, on the same
    day, has the larger id) starts on a day inside the other's range. So each
    request is joined on (employee, day) with the requests that start on one
    of its days: every candidate pair overlaps and each pair appears once,
    with no all-against-all pairing inside an employee. A request's days are
    only spread up to the employee's last start, so an open-ended range
    adds no more rows than the employee's span of requests.
    """
    live = requests.filter(
        text_in("status", ["PENDING", "APPROVED"])
        & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("start_date") <= F.col("end_date"))
    ).select("id", "employee_id", "start_date", "end_date")
    last_start = live.groupBy("employee_id").agg(F.max("start_date").alias("_last_start"))
    spread = live.join(last_start, "employee_id").select(
        F.col("id").alias("a_id"),
        "employee_id",
        F.col("start_date").alias("a_start"),
        F.col("end_date").alias("a_end"),
        F.explode(F.sequence("start_date", F.least("end_date", "_last_start"))).alias("day"),
    )
    starts = live.select(
        F.col("id").alias("b_id"),
        "employee_id",
        F.col("start_date").alias("day"),
        F.col("end_date").alias("b_end"),
    )
    pairs = spread.join(starts, ["employee_id", "day"]).filter(
        (F.col("day") > F.col("a_start")) | (F.col("b_id") > F.col("a_id"))
    )
    end = F.least("a_end", "b_end")
    return pairs.select(
        F.least("a_id", "b_id").cast("bigint").alias("id_a"),
        F.greatest("a_id", "b_id").cast("bigint").alias("id_b"),
        F.col("employee_id").cast("bigint").alias("employee_id"),
        (F.datediff(end, F.col("day")) + F.lit(1)).cast("bigint").alias("overlap_days"),
    )


def overlapping_leave_requests(spark: SparkSession, folder: str) -> DataFrame:
    return overlapping_pairs(tables(spark, folder, "leave_requests")["leave_requests"])


OVERLAPPING_LEAVE_REQUESTS_SQL = """
WITH live AS (
  SELECT id, employee_id, start_date, end_date FROM leave_requests
  WHERE lower(strip_accents(status)) IN ('pending', 'approved')
    AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date)
SELECT a.id AS id_a, b.id AS id_b, a.employee_id,
       (least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) + 1)::BIGINT AS overlap_days
FROM live a JOIN live b ON a.employee_id = b.employee_id AND a.id < b.id
 AND a.start_date <= b.end_date AND b.start_date <= a.end_date
"""


# ---------------------------------------------------------------- workload and ageing


def pending_aging(requests: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    age = F.datediff(F.lit(as_of), utc_date("created_at"))
    return requests.filter(same_text("status", F.lit("PENDING"))).groupBy("approver_id").agg(
        F.count(F.lit(1)).alias("pending"),
        F.min("created_at").alias("oldest_created_at"),
        F.avg(age).cast("double").alias("avg_age_days"),
        F.count(F.when(age > 30, 1)).alias("over_30"),
    )


def pending_requests_aging(spark: SparkSession, folder: str) -> DataFrame:
    return pending_aging(tables(spark, folder, "leave_requests")["leave_requests"])


PENDING_REQUESTS_AGING_SQL = """
SELECT approver_id, count(*)::BIGINT AS pending, min(created_at) AS oldest_created_at,
       avg(DATE '2024-03-15' - (created_at AT TIME ZONE 'UTC')::DATE)::DOUBLE AS avg_age_days,
       count(*) FILTER (WHERE DATE '2024-03-15' - (created_at AT TIME ZONE 'UTC')::DATE > 30)::BIGINT AS over_30
FROM leave_requests WHERE lower(strip_accents(status)) = 'pending'
GROUP BY approver_id
"""


def workload(requests: DataFrame) -> DataFrame:
    """Requests per approver and creation month (UTC) by outcome."""
    s = folded("status")
    named = {"approved": "APPROVED", "rejected": "REJECTED", "pending": "PENDING", "cancelled": "CANCELLED"}
    known = s.isin(list(named.values()))
    return requests.filter(F.col("approver_id").isNotNull()).groupBy(
        "approver_id", month_start(utc_date("created_at")).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count(F.when(s == F.lit(v), 1)).alias(k) for k, v in named.items()],
        F.count(F.when(~F.coalesce(known, F.lit(False)), 1)).alias("other"),
    )


def approver_workload(spark: SparkSession, folder: str) -> DataFrame:
    return workload(tables(spark, folder, "leave_requests")["leave_requests"])


APPROVER_WORKLOAD_SQL = """
SELECT approver_id, date_trunc('month', (created_at AT TIME ZONE 'UTC'))::DATE AS month,
       count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE lower(strip_accents(status)) = 'approved')::BIGINT AS approved,
       count(*) FILTER (WHERE lower(strip_accents(status)) = 'rejected')::BIGINT AS rejected,
       count(*) FILTER (WHERE lower(strip_accents(status)) = 'pending')::BIGINT AS pending,
       count(*) FILTER (WHERE lower(strip_accents(status)) = 'cancelled')::BIGINT AS cancelled,
       count(*) FILTER (WHERE status IS NULL OR lower(strip_accents(status))
                        NOT IN ('approved', 'rejected', 'pending', 'cancelled'))::BIGINT AS other
FROM leave_requests WHERE approver_id IS NOT NULL
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- absence calendars


def _year_bounds(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year, 12, 31)


def approved_in_year(requests: DataFrame, year: int) -> DataFrame:
    lo, hi = _year_bounds(year)
    s = F.greatest(F.col("start_date"), F.lit(lo))
    e = F.least(F.col("end_date"), F.lit(hi))
    return (
        # Plain date bounds first, so the scan can skip row groups outside the year.
        requests.filter((F.col("start_date") <= F.lit(hi)) & (F.col("end_date") >= F.lit(lo)))
        .filter(approved() & (F.col("start_date") <= F.col("end_date")))
        .select("employee_id", s.alias("s"), e.alias("e"))
    )


def year_calendar(spark: SparkSession, year: int) -> DataFrame:
    lo, hi = _year_bounds(year)
    n = (hi - lo).days + 1
    return spark.range(n).select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias("day"))


def _coverage(intervals: DataFrame, calendar: DataFrame, name: str) -> DataFrame:
    """Per calendar day, how many ``s..e`` intervals cover it, by +1/-1 events and a running sum."""
    events = intervals.select(F.col("s").alias("day"), F.lit(1).alias("delta")).unionByName(
        intervals.select(F.date_add("e", 1).alias("day"), F.lit(-1).alias("delta"))
    )
    per_day = events.groupBy("day").agg(F.sum("delta").alias("delta"))
    # The calendar is one year of days, so a single ordered window over it is small.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(per_day, "day", "left").select(
        "day", F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("bigint").alias(name)
    )


def daily_absence(requests: DataFrame, year: int = 2023) -> DataFrame:
    """Per day of ``year``: distinct employees on approved leave and covering requests.

    Requests are clipped to the year, so one employee yields at most one
    (employee, day) row per day of it: the distinct pairs are reduced
    map-side and hash-spread by employee and day, and an employee with a
    large share of all requests still adds at most 366 rows. Covering
    requests come from +1/-1 events and a running sum over the calendar.
    """
    spark = requests.sparkSession
    cal = year_calendar(spark, year)
    spans = approved_in_year(requests, year)
    reqs = _coverage(spans, cal, "requests")
    days = (
        spans.filter(F.col("employee_id").isNotNull())
        .select("employee_id", F.explode(F.sequence("s", "e")).alias("day"))
        .distinct()
    )
    people = days.groupBy("day").agg(F.count(F.lit(1)).alias("absent"))
    return (
        reqs.join(people, "day", "left")
        .select("day", F.coalesce("absent", F.lit(0)).cast("bigint").alias("absent"), "requests")
    )


def daily_absence_count(spark: SparkSession, folder: str) -> DataFrame:
    return daily_absence(tables(spark, folder, "leave_requests")["leave_requests"], 2023)


DAILY_ABSENCE_COUNT_SQL = """
WITH cal AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY))::DATE AS day),
a AS (SELECT employee_id, start_date, end_date FROM leave_requests
      WHERE lower(strip_accents(status)) = 'approved' AND start_date <= end_date)
SELECT cal.day, count(DISTINCT a.employee_id)::BIGINT AS absent, count(a.employee_id)::BIGINT AS requests
FROM cal LEFT JOIN a ON cal.day BETWEEN a.start_date AND a.end_date
GROUP BY cal.day
"""


def approx_absence(requests: DataFrame, year: int = 2023, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct employees on approved leave per day, one HyperLogLog pass."""
    spark = requests.sparkSession
    days = approved_in_year(requests, year).select("employee_id", F.explode(F.sequence("s", "e")).alias("day"))
    est = days.groupBy("day").agg(F.approx_count_distinct("employee_id", rsd).alias("absent_estimate"))
    return year_calendar(spark, year).join(est, "day", "left").select(
        "day", F.greatest(F.coalesce("absent_estimate", F.lit(0)), F.lit(0)).cast("bigint").alias("absent_estimate")
    )


def approx_daily_absence(spark: SparkSession, folder: str) -> DataFrame:
    return approx_absence(tables(spark, folder, "leave_requests")["leave_requests"], 2023)


def absence_by_department_month(requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Approved leave days per department and calendar month, split at month ends."""
    fwd = requests.filter(approved() & (F.col("start_date") <= F.col("end_date"))).select(
        "employee_id",
        "start_date",
        "end_date",
        F.explode(F.sequence(month_start("start_date"), month_start("end_date"), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    piece = (
        F.datediff(F.least("end_date", F.last_day("month")), F.greatest("start_date", "month")) + F.lit(1)
    )
    depts = employees.select(F.col("id").alias("employee_id"), "department_id")
    return fwd.join(depts, "employee_id", "left").groupBy("department_id", "month").agg(
        F.sum(piece).cast("bigint").alias("days"), F.countDistinct("employee_id").alias("employees")
    )


def absence_days_by_department_month(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder, "leave_requests", "employees")
    return absence_by_department_month(t["leave_requests"], t["employees"])


ABSENCE_DAYS_BY_DEPARTMENT_MONTH_SQL = """
WITH a AS (SELECT employee_id, start_date, end_date FROM leave_requests
           WHERE lower(strip_accents(status)) = 'approved' AND start_date <= end_date),
d AS (SELECT a.employee_id, unnest(generate_series(a.start_date, a.end_date, INTERVAL 1 DAY))::DATE AS day FROM a)
SELECT e.department_id, date_trunc('month', d.day)::DATE AS month, count(*)::BIGINT AS days,
       count(DISTINCT d.employee_id)::BIGINT AS employees
FROM d LEFT JOIN employees e ON e.id = d.employee_id
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- balances


def overdraw(balances: DataFrame, requests: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Balances below the approved leave taken this year for the same employee and type."""
    taken = (
        requests.filter(approved() & (F.col("start_date").between(F.lit(dt.date(as_of.year, 1, 1)), F.lit(dt.date(as_of.year, 12, 31)))))
        .groupBy("employee_id", "leave_type_id")
        .agg(F.sum(calendar_days("start_date", "end_date")).cast("bigint").alias("taken_days"))
    )
    return balances.join(taken, ["employee_id", "leave_type_id"]).filter(F.col("balance_days") < F.col("taken_days")).select(
        "id", "employee_id", "leave_type_id", "balance_days", "taken_days"
    )


def leave_overdraw_check(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder, "leave_balances", "leave_requests")
    return overdraw(t["leave_balances"], t["leave_requests"])


LEAVE_OVERDRAW_CHECK_SQL = """
WITH taken AS (
  SELECT employee_id, leave_type_id, sum(greatest(1, (end_date - start_date) + 1))::BIGINT AS taken_days
  FROM leave_requests
  WHERE lower(strip_accents(status)) = 'approved' AND year(start_date) = 2024
  GROUP BY 1, 2)
SELECT b.id, b.employee_id, b.leave_type_id, b.balance_days, t.taken_days
FROM leave_balances b JOIN taken t USING (employee_id, leave_type_id)
WHERE b.balance_days < t.taken_days
"""


def reset_balances(balances: DataFrame, leave_types: DataFrame, now: dt.datetime = NOW) -> DataFrame:
    """Every balance of a known type takes its entitlement; ``updated_at`` moves only on change."""
    types = leave_types.select(F.col("id").alias("_tid"), F.col("name").alias("_tname"))
    j = balances.join(types, balances["leave_type_id"] == types["_tid"], "left")
    target = F.when(F.col("_tid").isNotNull(), entitlement("_tname")).otherwise(F.col("balance_days"))
    changed = ~F.col("balance_days").eqNullSafe(target)
    return j.select(
        "id",
        "employee_id",
        "leave_type_id",
        target.cast("decimal(6,2)").alias("balance_days"),
        F.when(changed, F.lit(now)).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def reset_leave_balances(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder, "leave_balances", "leave_types")
    out = reset_balances(t["leave_balances"], t["leave_types"])
    return save(spark, folder, "reset_leave_balances", {"leave_balances": out})["leave_balances"]


RESET_LEAVE_BALANCES_SQL = """
SELECT b.id, b.employee_id, b.leave_type_id,
       (CASE WHEN t.id IS NULL THEN b.balance_days
             WHEN lower(strip_accents(t.name)) = 'annual' THEN 15.00
             WHEN lower(strip_accents(t.name)) = 'sick' THEN 8.00
             ELSE 0.00 END)::DECIMAL(6,2) AS balance_days,
       CASE WHEN t.id IS NOT NULL AND b.balance_days IS DISTINCT FROM
                 (CASE WHEN lower(strip_accents(t.name)) = 'annual' THEN 15.00
                       WHEN lower(strip_accents(t.name)) = 'sick' THEN 8.00 ELSE 0.00 END)::DECIMAL(6,2)
            THEN TIMESTAMPTZ '2024-03-15 00:00:00+00' ELSE b.updated_at END AS updated_at
FROM leave_balances b LEFT JOIN leave_types t ON t.id = b.leave_type_id
"""


def _policies(leave_types: DataFrame) -> DataFrame:
    return leave_types.select(F.col("id").alias("leave_type_id"), F.col("name").alias("_tname"))


def missing_balances(employees: DataFrame, leave_types: DataFrame, balances: DataFrame, now: dt.datetime = NOW) -> DataFrame:
    """New balance rows for every employee and policy pair without one, at the entitlement."""
    pairs = each_with(employees.select(F.col("id").alias("employee_id")), _policies(leave_types))
    missing = pairs.join(balances.select("employee_id", "leave_type_id"), ["employee_id", "leave_type_id"], "left_anti")
    rows = missing.select(
        "employee_id", "leave_type_id", entitlement("_tname").alias("balance_days"), F.lit(now).alias("updated_at")
    )
    return append_with_ids(balances, rows, ["employee_id", "leave_type_id"]).select(*SPECS["leave_balances"].column_names)


def backfill_leave_balances(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder, "employees", "leave_types", "leave_balances")
    added = missing_balances(t["employees"], t["leave_types"], t["leave_balances"])
    return save(spark, folder, "backfill_leave_balances", {"leave_balances": Added(added)})["leave_balances"]


def open_named_balances(
    balances: DataFrame,
    accounts: DataFrame,
    leave_types: DataFrame,
    usernames: DataFrame | None = None,
    now: dt.datetime = NOW,
) -> DataFrame:
    """Open Annual and Sick balances for named accounts, then reset all their balances.

    ``usernames`` is a one-column DataFrame; by default the usernames of the
    accounts linked to employees 1 and 2.
    """
    if usernames is None:
        usernames = accounts.filter(F.col("employee_id").isin(1, 2)).select("username")
    u = usernames.select(F.col(usernames.columns[0]).alias("_u")).distinct()
    people = (
        accounts.filter(F.col("employee_id").isNotNull())
        .join(u, folded(accounts["username"]) == folded(u["_u"]), "left_semi")
        .select("employee_id")
        .distinct()
    )
    opened_types = leave_types.filter(text_in("name", ["Annual", "Sick"])).select(F.col("id").alias("leave_type_id"), F.col("name").alias("_tname"))
    wanted = each_with(people, opened_types)
    new_pairs = wanted.join(balances.select("employee_id", "leave_type_id"), ["employee_id", "leave_type_id"], "left_anti")
    rows = new_pairs.select("employee_id", "leave_type_id", entitlement("_tname").alias("balance_days"), F.lit(now).alias("updated_at"))
    added = append_with_ids(balances, rows, ["employee_id", "leave_type_id"]).select(*balances.columns)
    merged = balances.unionByName(added)
    scope = people.withColumn("_mine", F.lit(True))
    flagged = merged.join(scope, "employee_id", "left")
    types = leave_types.select(F.col("id").alias("_tid"), F.col("name").alias("_tname"))
    j = flagged.join(types, flagged["leave_type_id"] == types["_tid"], "left")
    applies = F.col("_mine").isNotNull() & F.col("_tid").isNotNull()
    target = F.when(applies, entitlement("_tname")).otherwise(F.col("balance_days")).cast("decimal(6,2)")
    return j.select(
        "id",
        "employee_id",
        "leave_type_id",
        target.alias("balance_days"),
        F.when(~F.col("balance_days").eqNullSafe(target), F.lit(now)).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def open_named_leave_balances(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder, "leave_balances", "user_accounts", "leave_types")
    out = open_named_balances(t["leave_balances"], t["user_accounts"], t["leave_types"])
    return save(spark, folder, "open_named_leave_balances", {"leave_balances": out})["leave_balances"]


def accrual_projection(
    balances: DataFrame, leave_types: DataFrame, requests: DataFrame, as_of: dt.date = AS_OF, months: int = 12
) -> DataFrame:
    """Month-end balance for each of the next ``months`` months under each policy.

    Each month adds the policy's accrual, caps at ``max_balance`` when set,
    and subtracts approved leave starting that month; leave from ``as_of`` to
    the end of the current month counts in the first month. In January a policy
    without carry-forward starts again from zero. The months are a short
    per-row array folded with ``aggregate``, inside the JVM.
    """
    first = (as_of.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    month_list = []
    m = first
    for _ in range(months):
        month_list.append(m)
        m = (m + dt.timedelta(days=32)).replace(day=1)
    future = requests.filter(
        approved() & (F.col("start_date") >= F.lit(as_of)) & (F.col("start_date") < F.lit(m))
    ).groupBy("employee_id", "leave_type_id", F.greatest(month_start("start_date"), F.lit(first)).alias("m")).agg(
        F.sum(calendar_days("start_date", "end_date")).cast("decimal(10,2)").alias("taken")
    )
    taken = future.groupBy("employee_id", "leave_type_id").agg(
        F.map_from_entries(F.collect_list(F.struct("m", "taken"))).alias("taken_by_month")
    )
    types = leave_types.select(
        F.col("id").alias("leave_type_id"),
        F.col("accrual_days_per_month").cast("decimal(10,2)").alias("accrual"),
        "carry_forward",
        F.col("max_balance").cast("decimal(10,2)").alias("cap"),
    )
    j = balances.join(types, "leave_type_id", "left").join(taken, ["employee_id", "leave_type_id"], "left")
    j = j.withColumn("_months", F.array(*[F.lit(x) for x in month_list]))
    step = """
      (CASE WHEN cap IS NULL THEN {base} + coalesce(accrual, 0) ELSE least({base} + coalesce(accrual, 0), cap) END)
      - coalesce(element_at(taken_by_month, m), 0)
    """.format(base="(CASE WHEN month(m) = 1 AND NOT coalesce(carry_forward, true) THEN CAST(0 AS DECIMAL(10,2)) ELSE acc.bal END)")
    fold = f"""
      aggregate(_months,
        named_struct('bal', CAST(balance_days AS DECIMAL(10,2)),
                     'out', CAST(array() AS ARRAY<STRUCT<month: DATE, projected_days: DECIMAL(10,2)>>)),
        (acc, m) -> named_struct(
           'bal', CAST({step} AS DECIMAL(10,2)),
           'out', concat(acc.out, array(named_struct('month', m, 'projected_days', CAST({step} AS DECIMAL(10,2)))))),
        acc -> acc.out)
    """
    return j.select("id", "employee_id", "leave_type_id", F.explode(F.expr(fold)).alias("p")).select(
        "id", "employee_id", "leave_type_id", "p.month", "p.projected_days"
    )


def leave_accrual_projection(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder, "leave_balances", "leave_types", "leave_requests")
    return accrual_projection(t["leave_balances"], t["leave_types"], t["leave_requests"])


# ---------------------------------------------------------------- request loads


def quarantine_flags(requests: DataFrame, employees: DataFrame, leave_types: DataFrame) -> DataFrame:
    """Requests with ``reasons`` (sorted rule names, empty when valid)."""
    emp = employees.select("id").distinct()
    typ = leave_types.select("id").distinct()
    j = flag_present(requests, "employee_id", emp, "_has_emp")
    j = flag_present(j, "leave_type_id", typ, "_has_type")
    j = flag_present(j, "approver_id", emp, "_has_appr")
    required = ["employee_id", "leave_type_id", "start_date", "end_date", "status", "created_at", "updated_at"]
    not_null = F.lit(False)
    for c in required:
        not_null = not_null | F.col(c).isNull()
    domain = F.col("status").isNotNull() & ~text_in("status", LEAVE_REQUEST_STATUSES)
    orphan = (
        (F.col("employee_id").isNotNull() & ~F.col("_has_emp"))
        | (F.col("leave_type_id").isNotNull() & ~F.col("_has_type"))
        | (F.col("approver_id").isNotNull() & ~F.col("_has_appr"))
    )
    computed = generated_leave_days("start_date", "end_date")
    overflow = leave_days_overflow("start_date", "end_date")
    mismatch = ~F.col("total_days").eqNullSafe(computed)
    reasons = sorted_problems(
        ("not_null", not_null),
        ("domain", domain),
        ("foreign_key", orphan),
        ("overflow", overflow),
        ("days_mismatch", ~overflow & mismatch),
    )
    return j.select(*requests.columns, reasons.alias("reasons"), computed.alias("_computed"))


def quarantine_requests(requests: DataFrame, employees: DataFrame, leave_types: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean requests with recomputed ``total_days``, quarantined ``id, reasons``)."""
    flagged = checkpointed(quarantine_flags(requests, employees, leave_types))
    clean = flagged.filter(F.size("reasons") == 0).select(
        *[F.col("_computed").alias("total_days") if c == "total_days" else F.col(c) for c in requests.columns]
    )
    bad = flagged.filter(F.size("reasons") > 0)
    return clean, bad


def quarantine_invalid_leave_requests(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder, "leave_requests", "employees", "leave_types")
    clean, bad = quarantine_requests(t["leave_requests"], t["employees"], t["leave_types"])
    changed = {"leave_requests": clean, "leave_requests_quarantine": bad.drop("_computed")}
    written = save(spark, folder, "quarantine_invalid_leave_requests", changed)
    return written["leave_requests_quarantine"].select("id", "reasons")


# Demo request rules: type by id % 3, status by id % 4.
DEMO_REQUEST_TYPES = ("Annual", "Sick", "Unpaid")
DEMO_REQUEST_STATUSES = ("PENDING", "APPROVED", "REJECTED", "APPROVED")
DEMO_REQUEST_REASON = "Auto-seeded demo request"


def cohort(employees: DataFrame, cap: int | None) -> DataFrame:
    """Employees whose id is at most the smaller of ``cap`` and the employee count.

    This compares an id with a row count, as the demo rule does, so gaps in
    ids shrink the cohort. ``cap=None`` keeps every employee.
    """
    if cap is None:
        return employees
    limit = min(cap, employees.count())
    return employees.filter(F.col("id") <= F.lit(limit))


def demo_requests(
    employees: DataFrame,
    leave_types: DataFrame,
    requests: DataFrame,
    as_of: dt.date = AS_OF,
    cap: int | None = 150,
    approver: int = CENTRAL_APPROVER,
) -> DataFrame:
    """The demo leave requests still missing for the cohort, with fresh ids."""
    now = midnight_utc(as_of)
    people = cohort(employees, cap).select(F.col("id").alias("employee_id"))
    start = F.date_sub(F.lit(as_of), (F.col("employee_id") % 20 + 5).cast("int"))
    cand = people.select(
        "employee_id",
        pick_by_index(F.col("employee_id") % 3, DEMO_REQUEST_TYPES).alias("_type_name"),
        start.alias("start_date"),
        F.date_add(start, 2).alias("end_date"),
        pick_by_index(F.col("employee_id") % 4, DEMO_REQUEST_STATUSES).alias("status"),
    )
    types = leave_types.select(F.col("id").alias("_tid"), F.col("name").alias("_tname"))
    type_ids = types.groupBy(folded("_tname").alias("_tkey")).agg(F.min("_tid").alias("leave_type_id"))
    cand = cand.join(type_ids, folded(cand["_type_name"]) == type_ids["_tkey"], "left")
    new = insert_if_absent(cand, requests, [("employee_id", "employee_id", False), ("start_date", "start_date", False), ("end_date", "end_date", False)])
    rows = new.select(
        "employee_id",
        F.col("leave_type_id").cast("bigint"),
        "start_date",
        "end_date",
        F.lit("3.00").cast("decimal(5,2)").alias("total_days"),
        "status",
        F.lit(DEMO_REQUEST_REASON).alias("reason"),
        F.lit(approver).cast("bigint").alias("approver_id"),
        F.lit(now).alias("created_at"),
        F.lit(now).alias("updated_at"),
    )
    return append_with_ids(requests, rows, ["employee_id"]).select(*SPECS["leave_requests"].column_names)


def derive_leave_requests(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder, "employees", "leave_types", "leave_requests")
    added = demo_requests(t["employees"], t["leave_types"], t["leave_requests"])
    return save(spark, folder, "derive_leave_requests", {"leave_requests": Added(added)})["leave_requests"]
