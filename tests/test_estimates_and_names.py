"""Estimated head counts within their error, and similar names against all pairs."""

import datetime as dt
import random

import pytest

from staffline.operators.similar import nearly_equal
from staffline.plans.absence_summaries import away_between, calendar_spans, daily_summaries, people_away
from staffline.plans.common import tables
from staffline.plans.duplicate_hires import possible_duplicates
from staffline.sources.store import new_run_folder, write_table


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_spans_within_the_stated_error(spark, data_root, folder):
    t = tables(spark, f"{data_root}/{folder}", "leave_requests", "employees")
    stored = write_table(daily_summaries(t["leave_requests"], t["employees"]), new_run_folder(spark, "test"), "summaries")
    homes = {r["id"]: r["department_id"] for r in t["employees"].groupBy("id").agg({"department_id": "min"}).toDF("id", "department_id").collect()}
    away = {}
    approved = t["leave_requests"].filter("collate(status, 'UNICODE_CI_AI') = 'APPROVED' AND start_date <= '2023-12-31' AND end_date >= '2023-01-01'")
    for r in approved.select("employee_id", "start_date", "end_date").collect():
        day, last = max(r["start_date"], dt.date(2023, 1, 1)), min(r["end_date"], dt.date(2023, 12, 31))
        while day <= last:
            away.setdefault((homes.get(r["employee_id"]), day), set()).add(r["employee_id"])
            day += dt.timedelta(1)

    def close(found, people):
        return abs(found - len(people)) <= (2 if len(people) < 40 else 0.05 * len(people))

    def between(first, last, department=...):
        return set().union(*(people for (home, day), people in away.items() if first <= day <= last and department in (..., home)))

    spans = people_away(calendar_spans(stored), "department_id", "first_day", "last_day").collect()
    assert {(r["first_day"], r["last_day"]) for r in spans} >= {(dt.date(2023, 2, 1), dt.date(2023, 2, 28)), (dt.date(2023, 1, 1), dt.date(2023, 12, 31))}
    months = {(r["department_id"], r["first_day"].month) for r in spans if r["first_day"].month == r["last_day"].month}
    assert months == {(home, day.month) for home, day in away}
    for r in random.Random(1).sample(spans, 60):
        assert close(r["absent_estimate"], between(r["first_day"], r["last_day"], r["department_id"]))
    for first, last in ((dt.date(2023, 3, 9), dt.date(2023, 3, 9)), (dt.date(2023, 1, 20), dt.date(2023, 8, 2))):
        assert close(away_between(stored, first, last), between(first, last))


def test_similar_texts_equal_all_pairs(spark):
    pick = random.Random(8)
    texts = [["".join(pick.choices("abé👩", k=pick.randrange(6))) for _ in range(120)] + [None, "", "x"] for _ in range(2)]
    left, right = (spark.createDataFrame([(t,) for t in side], "name string") for side in texts)
    found = sorted(map(tuple, nearly_equal(left, right, "name").collect()))
    pairs = {(a, b, distance(a, b)) for a in texts[0] for b in texts[1] if a is not None and b is not None}
    assert found == sorted(p for p in pairs if p[2] <= 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_hires_equal_all_pairs(spark, data_root, folder):
    t = tables(spark, f"{data_root}/{folder}", "staff_changes", "employees")

    def name(r):
        return None if r["first_name"] is None or r["last_name"] is None else f"{r['first_name'].strip(' ').lower()} {r['last_name'].strip(' ').lower()}"

    latest = {}
    for r in t["staff_changes"].collect():
        key = r["email"] and r["email"].strip(" ").lower()
        if key and (key not in latest or r["change_seq"] > latest[key]["change_seq"]):
            latest[key] = r
    employees = t["employees"].collect()
    for r in employees:
        latest.pop(r["email"] and r["email"].strip(" ").lower(), None)
    expected = [
        (email, r["id"], d)
        for email, message in latest.items()
        for r in employees
        if name(message) and name(r) and abs(len(name(message)) - len(name(r))) <= 1 and (d := distance(name(message), name(r))) <= 1
    ]
    assert sorted(map(tuple, possible_duplicates(t["staff_changes"], t["employees"]).collect())) == sorted(expected)
    assert expected
