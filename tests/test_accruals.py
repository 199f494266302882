"""Leave charged to the months that earned it, against a day-by-day ledger."""

import datetime as dt
from collections import Counter
from fractions import Fraction

import pytest

from staffline.plans.accruals import charge_leave_to_accrual, charges, expired_days, taken_leave
from staffline.plans.common import tables


def ledger(employees, leave_types, requests):
    """(days drawn by request and month, days left by employee, type and month), one request after another."""
    earned = {}
    months = [dt.date(y, m, 1) for y in range(2019, 2025) for m in range(1, 13) if (y, m) <= (2024, 2)]
    for e in employees:
        for t in leave_types:
            for month in months:
                if e["hire_date"] and month >= e["hire_date"].replace(day=1) and t["accrual_days_per_month"]:
                    earned[e["id"], t["id"], month] = Fraction(t["accrual_days_per_month"])
    carried = {t["id"]: t["carry_forward"] for t in leave_types}
    drawn = Counter()
    used = [r for r in requests if r["status"].casefold() == "approved" and r["start_date"] < dt.date(2024, 3, 15)]
    for r in sorted(used, key=lambda r: (r["start_date"], r["id"])):
        days = Fraction(max(1, (r["end_date"] - r["start_date"]).days + 1))
        for month in months if carried.get(r["leave_type_id"], True) else [m for m in months if m.year == r["start_date"].year]:
            key = r["employee_id"], r["leave_type_id"], month
            part = min(days, earned.get(key, 0))
            if part:
                drawn[r["id"], month] += part
                earned[key] -= part
                days -= part
        if days:
            drawn[r["id"], None] += days
    left = {key: days for key, days in earned.items() if days and not carried[key[1]] and key[2].year < 2024}
    return drawn, left


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_a_ledger(spark, data_root, folder):
    t = tables(spark, f"{data_root}/{folder}", "employees", "leave_types", "leave_requests")
    # Rows that repeat an id would be told apart by nothing.
    t = {name: df.dropDuplicates(["id"]) for name, df in t.items()}
    drawn, left = ledger(*(t[name].collect() for name in ("employees", "leave_types", "leave_requests")))
    taken = taken_leave(t["leave_requests"], t["employees"], t["leave_types"])
    assert {(r["request_id"], r["month"]): Fraction(r["days"]) for r in charges(taken).collect()} == drawn
    expired = expired_days(taken, t["employees"], t["leave_types"]).collect()
    assert {(r["employee_id"], r["leave_type_id"], r["month"]): Fraction(r["days"]) for r in expired} == left
    assert left and any(month is None for _, month in drawn)


def test_rows_sum_to_the_days_taken(spark, sf01):
    found = charge_leave_to_accrual(spark, sf01)
    t = tables(spark, sf01, "leave_requests")["leave_requests"].filter("lower(status) = 'approved' AND start_date < '2024-03-15'")
    days = t.selectExpr("sum(greatest(1, datediff(end_date, start_date) + 1))").first()[0]
    assert found.selectExpr("sum(days)").first()[0] == days
    assert found.count() == found.select("request_id", "month").distinct().count()
