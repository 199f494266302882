"""Status logs and past states against plain walks over the same rows."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staffline.operators.asof import state_at
from staffline.operators.blocks import in_disorder, with_previous, with_run_number
from staffline.plans.common import tables
from staffline.plans.pay_history import department_cost_at_period_end, latest_versions, pay_in_periods, payroll_by_department_at_period_end
from staffline.plans import staff
from staffline.plans.staff import state_periods
from staffline.plans.status_moves import HISTORIES, MOVES, history_findings
from staffline.sources.store import new_run_folder, write_table


def test_previous_row_across_blocks(spark):
    pick = random.Random(2)
    # One group holds half of all rows and one has no name.
    rows = [(pick.choice(["hot", "hot", "a", None]), n, pick.randrange(9)) for n in pick.sample(range(500), 200)]
    found = with_previous(spark.createDataFrame(rows, "k string, n long, v int"), ["k"], "n", ["v", "n"], "before", block_bits=4)
    last, expected = {}, []
    for k, n, v in sorted(rows, key=lambda r: r[1]):
        expected.append((n, last.get(k)))
        last[k] = (v, n)
    assert sorted((r["n"], r["before"] and tuple(r["before"])) for r in found.collect()) == expected


def test_runs_across_blocks(spark):
    pick = random.Random(5)
    rows = [(pick.choice(["hot", "hot", "a", None]), n, pick.choice([1, 1, 1, 2, None])) for n in pick.sample(range(500), 300)]
    found = with_run_number(spark.createDataFrame(rows, "k string, n long, v int"), ["k"], "n", ["v"], "run", "begins", block_bits=3)
    last, runs, expected = {}, Counter(), []
    for k, n, v in sorted(rows, key=lambda r: r[1]):
        begins = k not in last or last[k] != v
        runs[k] += begins
        last[k] = v
        expected.append((n, runs[k], begins))
    assert sorted((r["n"], r["run"], r["begins"]) for r in found.collect()) == expected


@pytest.mark.parametrize("block_bits", [2, 5, 20])
def test_rows_in_disorder_across_blocks(spark, block_bits):
    pick = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    # Mostly in order; a few rows come late, some of them by several blocks, and some times are unknown or equal.
    late = lambda: pick.choice([0] * 12 + [3, 90])
    rows = [(pick.choice(["hot", "hot", "a", "b", None]), n, None if pick.random() < 0.01 else start + dt.timedelta(hours=n // 2 + late())) for n in range(400)]
    found = in_disorder(spark.createDataFrame(rows, "k string, n long, t timestamp"), ["k"], "n", "t", block_bits)
    assert found.columns == ["k", "n", "t"]
    at = {n: t or dt.datetime.min for _, n, t in rows}
    expected = {n for k, n, _ in rows if any(k == k2 and (n < m and at[m] < at[n] or m < n and at[n] < at[m]) for k2, m, _ in rows)}
    assert sorted(r["n"] for r in found.collect()) == sorted(expected)
    assert 0 < len(expected) < 400


def test_only_messages_in_disorder_are_counted(spark, monkeypatch):
    counted = []
    count = staff.count_later_but_earlier
    monkeypatch.setattr(staff, "count_later_but_earlier", lambda points, *names: counted.append(points.count()) or count(points, *names))
    start = dt.datetime(2024, 1, 1)
    rows = [(n, ["a", "b", None][n % 3], start + dt.timedelta(hours=n if n != 40 else 45)) for n in range(100)]
    feed = spark.createDataFrame(rows + rows[:50], "change_seq long, email string, received_at timestamp")
    assert [tuple(r) for r in staff.late_messages(feed).collect()] == [(40, "b", start + dt.timedelta(hours=45), 1)]
    assert staff.late_messages(feed.filter("change_seq <> 40")).collect() == []
    assert counted == [2, 0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_does_not_depend_on_blocks(spark, data_root, folder):
    feed = tables(spark, f"{data_root}/{folder}", "staff_changes")["staff_changes"]
    whole, cut = (Counter(map(tuple, state_periods(feed, bits).collect())) for bits in (40, 4))
    assert whole == cut
    assert whole


def walk(table, history, current):
    """The problems of every row's log, one change after another."""
    moves = MOVES[table]
    first = next(iter(moves))
    found, last = [], {}

    def tidy(status):
        return None if status is None else status.strip(" ").upper()

    def may(a, b):
        return b in moves.get(a, ())

    for r in sorted(history, key=lambda r: r["id"]):
        old, new = tidy(r["old_status"]), tidy(r["new_status"])
        problems = []
        if r["row_id"] not in last:
            problems += ["entry_missing"] if old is not None else []
        elif old != last[r["row_id"]]:
            problems.append("unlogged_change" if may(last[r["row_id"]], old) else "wrong_old_status")
        if old is None and new in moves and new != first:
            problems.append("entered_late")
        if old in moves and new in moves and old != new and not may(old, new):
            back = not moves[old] and moves[new] or may(new, old)
            problems.append("reopened" if back else "move_not_allowed")
        if new not in moves:
            problems.append("unknown_status")
        found += [(r["row_id"], r["id"], p) for p in problems]
        last[r["row_id"]] = new
    for r in current:
        if tidy(r["status"]) != last.get(r["id"]):
            found.append((r["id"], None, "unlogged_change" if r["id"] in last else "history_missing"))
    return Counter(found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", list(HISTORIES))
def test_status_moves_match_a_walk(spark, data_root, folder, table):
    t = tables(spark, f"{data_root}/{folder}", table, HISTORIES[table])
    # Rows that repeat an id have no order of their own.
    history, current = t[HISTORIES[table]].dropDuplicates(["id"]), t[table].dropDuplicates(["id"])
    history, current = (write_table(df, new_run_folder(spark, "test"), "rows") for df in (history, current))
    found = history_findings(table, history, current, block_bits=6)
    expected = walk(table, history.collect(), current.collect())
    assert Counter((r["row_key"], r["change_id"], r["problem"]) for r in found.collect()) == expected
    assert expected


def test_state_at_a_day(spark):
    pick = random.Random(4)
    day = dt.date(2024, 1, 1)
    changes = [(pick.choice("aab"), day + dt.timedelta(pick.randrange(30)), n, pick.choice(["x", "y", None])) for n in range(80)]
    asked = [(k, day + dt.timedelta(n)) for k in "abc" for n in range(-2, 33)] * 2
    found = state_at(
        spark.createDataFrame(asked, "k string, day date"), spark.createDataFrame(changes, "k string, day date, n int, s string"), ["k"], "day", F.struct("n", "s"), "held"
    ).collect()
    expected = {(k, d): max(((n, s) for key, at, n, s in changes if key == k and at <= d), key=lambda c: c[0], default=None) for k, d in asked}
    assert {(r["k"], r["day"]): r["held"] and tuple(r["held"]) for r in found} == expected
    assert len(found) == len(expected)


def test_totals_come_with_the_state(spark):
    day = dt.date(2024, 1, 1)
    asked = spark.createDataFrame([("a", day, 1), ("a", day, 2), ("b", day, 5), (None, day, 7)], "k string, day date, v int")
    changes = spark.createDataFrame([("a", day - dt.timedelta(3), 1)], "k string, day date, n int")
    found = state_at(asked, changes, ["k"], "day", F.struct("n"), "held", [F.sum("v").alias("total")]).collect()
    assert {(r["k"], r["held"] and r["held"]["n"], r["total"]) for r in found} == {("a", 1, 3), ("b", None, 5), (None, None, 7)}


def test_pay_by_department_of_the_time_with_odd_rows(spark):
    pick = random.Random(7)
    day = dt.date(2024, 1, 1)
    # Two employees share an email, one is listed twice, one has no id and one no messages.
    employees = [(1, " A@x.org"), (2, "a@x.org "), (3, "b@x.org"), (3, "b@x.org"), (None, "a@x.org"), (4, "nobody@x.org")]
    feed = [(n, pick.choice(["a@x.org", "A@X.org ", "b@x.org", None]), pick.choice([" Sales", "sales", "Labs", None]), dt.datetime(2024, 1, 1) + dt.timedelta(hours=pick.randrange(2000))) for n in range(60)]
    slips = [(pick.choice([1, 2, 3, 3, 3, 4, 9, None]), pick.choice([day + dt.timedelta(pick.randrange(-5, 90)), None]), pick.randrange(1000), pick.randrange(900)) for _ in range(300)]
    emails = {i: e.strip().lower() for i, e in employees if i is not None}
    expected = {}
    for who, end, gross, net in slips:
        known = [(n, d and d.strip().lower()) for n, e, d, at in feed if end and e and e.strip().lower() == emails.get(who) and at.date() <= end]
        total = expected.setdefault((end and end.replace(day=1), max(known, key=lambda m: m[0])[1] if known else None), [0, set(), 0, 0])
        total[0] += 1
        total[1] |= {who} - {None}
        total[2] += gross
        total[3] += net
    found = department_cost_at_period_end(
        spark.createDataFrame(slips, "employee_id long, period_end date, gross_amount int, net_amount int").selectExpr("employee_id", "period_end", "cast(gross_amount AS decimal(12,2)) AS gross_amount", "cast(net_amount AS decimal(12,2)) AS net_amount"),
        spark.createDataFrame(employees, "id long, email string"),
        spark.createDataFrame(feed, "change_seq long, email string, department_name string, changed_at timestamp"),
    ).collect()
    assert {(r["month"], r["department"]): [r["slips"], r["people"], r["gross"], r["net"]] for r in found} == {k: [n, len(who), g, net] for k, (n, who, g, net) in expected.items()}
    assert len(found) == len(expected)


def test_payslips_are_read_once(spark, sf01):
    plan = payroll_by_department_at_period_end(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("/payslips.parquet") == 1


def test_only_asked_months_are_read(spark, sf01):
    slips = write_table(latest_versions(tables(spark, sf01, "payslips")["payslips"]), new_run_folder(spark, "test"), "by_month", ["month"])
    periods = spark.sql("SELECT date'2022-01-01' + make_ym_interval(0, CAST(id AS INT)) AS month, concat('Q', 1 + id div 3) AS period FROM range(12)")
    periods = write_table(periods, new_run_folder(spark, "test"), "periods").filter("period = 'Q2'")
    report = pay_in_periods(slips, periods)
    assert "dynamicpruning" in report._jdf.queryExecution().executedPlan().toString()
    assert report.first()["slips"] == slips.filter("month BETWEEN date'2022-04-01' AND date'2022-06-30'").count() > 0
