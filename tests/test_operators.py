"""Operators on small hand-built tables, checked against brute-force Python versions."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staffline.functions.dates import calendar_days, generated_leave_days, leave_days_overflow, weekdays_between
from staffline.operators.graph import chain_walk, subtree_sizes
from staffline.operators.ids import assign_ids
from staffline.operators.integrity import check_enum_domain, check_foreign_keys, check_type_bounds, check_unique_keys
from staffline.operators.merge import insert_if_absent, upsert_by_name
from staffline.plans import leave, payroll, staff
from staffline.plans.org import subtree_headcount
from staffline.schema import SPECS
from staffline.sources.tables import SchemaMismatch, conform

D = dt.date


def walk(managers: dict[int, int | None], start: int):
    seen = [start]
    cur = start
    while True:
        m = managers[cur]
        if m is None:
            return len(seen) - 1, seen[-1], "root"
        if m not in managers:
            return len(seen) - 1, seen[-1], "orphan"
        if m in seen:
            return len(seen) - 1, None, "loop"
        seen.append(m)
        cur = m


def graph_rows():
    # A root tree, an orphan chain, a two-ring with a tail, a self-loop, and a long chain.
    managers = {1: None, 2: 1, 3: 2, 4: 2, 5: 99, 6: 5, 7: 8, 8: 7, 9: 7, 10: 9, 11: 11, 12: 11}
    for i in range(20, 60):
        managers[i] = i - 1 if i > 20 else 1
    return managers


def test_chain_walk_matches_brute_force(spark):
    managers = graph_rows()
    emp = spark.createDataFrame([(k, v) for k, v in managers.items()], "id bigint, manager_id bigint")
    got = {r["id"]: (r["depth"], r["top_id"], r["ends"]) for r in chain_walk(emp).collect()}
    want = {k: walk(managers, k) for k in managers}
    assert got == want


def test_subtree_headcount_matches_brute_force(spark):
    managers = graph_rows()
    emp = spark.createDataFrame([(k, v, "ACTIVE") for k, v in managers.items()], "id bigint, manager_id bigint, status string")
    got = {r["id"]: (r["direct_reports"], r["all_reports"]) for r in subtree_headcount(emp).collect()}
    reports: dict[int, set[int]] = {}
    for x in managers:
        depth, _, _ = walk(managers, x)
        cur = x
        for _ in range(depth):
            cur = managers[cur]
            reports.setdefault(cur, set()).add(x)
    want = {}
    for y, xs in reports.items():
        xs.discard(y)
        if xs:
            want[y] = (sum(1 for v in managers.values() if v == y), len(xs))
    assert got == want
    assert got[7] == (2, 3)  # 7 and 8 report to each other; 9 and 10 hang off the ring


def test_subtrees_of_a_long_chain(spark):
    n = 5000
    emp = spark.range(n).select("id", F.when(F.col("id") > 0, F.col("id") - 1).alias("manager_id"))
    assert subtree_sizes(emp).filter(F.col("reports") != n - 1 - F.col("id")).isEmpty()


def test_generated_leave_days(spark):
    df = spark.createDataFrame(
        [(D(2024, 3, 1), D(2024, 3, 1)), (D(2024, 3, 5), D(2024, 3, 1)), (D(2024, 2, 27), D(2024, 3, 1)), (D(2020, 1, 1), D(2022, 12, 31)), (None, D(2024, 1, 1))],
        "s date, e date",
    )
    rows = df.select(generated_leave_days("s", "e").alias("d"), leave_days_overflow("s", "e").alias("o"), calendar_days("s", "e").alias("c")).collect()
    assert [r["d"] for r in rows] == [Decimal("1.00"), Decimal("1.00"), Decimal("4.00"), None, None]
    assert [r["o"] for r in rows] == [False, False, False, True, False]
    assert rows[3]["c"] == 1096


def test_weekdays_between_brute_force(spark):
    rnd = random.Random(7)
    pairs = []
    for _ in range(200):
        s = D(2018, 1, 1) + dt.timedelta(days=rnd.randrange(2500))
        pairs.append((s, s + dt.timedelta(days=rnd.randrange(40))))
    df = spark.createDataFrame(pairs, "s date, e date")
    got = [r[0] for r in df.select(weekdays_between("s", "e")).collect()]
    want = [sum(1 for i in range((e - s).days + 1) if (s + dt.timedelta(days=i)).weekday() < 5) for s, e in pairs]
    assert got == want


def test_assign_ids_dense_and_ordered(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k")).repartition(7)
    out = assign_ids(df, ["k"], 1000).collect()
    assert sorted((r["id"], r["k"]) for r in out) == [(1001 + k, k) for k in range(500)]


def test_insert_if_absent_keeps_batch_repeats(spark):
    # Made-up people for the test.
    target = spark.createDataFrame([(1, "Ana@example.com")], "id bigint, email string")
    cand = spark.createDataFrame([("ana@example.com",), ("bo@example.com",), ("bo@example.com",), (" ana@example.com",)], "email string")
    got = sorted(r["email"] for r in insert_if_absent(cand, target, [("email", "email", True)]).collect())
    assert got == [" ana@example.com", "bo@example.com", "bo@example.com"]


def test_upsert_by_name_updates_every_match_and_appends(spark):
    roles = spark.createDataFrame([(1, "EMPLOYEE", "old"), (2, "employee", None), (5, "Employee ", "x")], "id bigint, name string, description string")
    batch = spark.createDataFrame([(0, "ADMIN", "admins"), (1, "EMPLOYEE", "staff")], "ord int, name string, description string")
    got = sorted(tuple(r) for r in upsert_by_name(roles, batch, ["description"]).collect())
    assert got == [(1, "EMPLOYEE", "staff"), (2, "employee", "staff"), (5, "Employee ", "x"), (6, "ADMIN", "admins")]


def _tables(spark, **frames):
    out = {}
    for name, rows in frames.items():
        out[name] = spark.createDataFrame(rows, SPECS[name].struct)
    return out


def test_unique_and_domain_and_length_checks(spark):
    ts = dt.datetime(2024, 1, 1)
    # Made-up accounts for the test.
    t = _tables(
        spark,
        user_accounts=[
            (1, "jose", "José@example.com", "h", 1, None, True, ts),
            (2, "jose2", "jose@example.com", "h", 1, None, True, ts),
            (3, "ann", "ann@example.com", "h", 1, 7, True, ts),
        ],
        access_roles=[(1, "R" * 51, None)],
    )
    found = {(r["table_name"], r["column_name"], r["row_key"]) for r in check_unique_keys(t, (SPECS["user_accounts"],)).collect()}
    assert found == {("user_accounts", "email", 1), ("user_accounts", "email", 2)}
    lengths = {(r["table_name"], r["column_name"], r["row_key"]) for r in check_type_bounds(t, (SPECS["access_roles"],)).collect()}
    assert lengths == {("access_roles", "name", 1)}
    req = _tables(spark, leave_requests=[(i, 1, 1, D(2024, 1, 1), D(2024, 1, 2), None, s, None, None, ts, ts) for i, s in enumerate(["DONE", "approved", " REJECTED", None, "Pendíng"])])
    dom = sorted(r["row_key"] for r in check_enum_domain(req, (SPECS["leave_requests"],)).collect())
    assert dom == [0, 2]


def test_foreign_keys_find_orphans_not_nulls(spark):
    ts = dt.datetime(2024, 1, 1)
    t = _tables(
        spark,
        departments=[(1, "Engineering")],
        employees=[(1, "a", "b", "a@x", D(2020, 1, 1), 1, None, "ACTIVE", ts, ts), (2, "c", "d", "c@x", D(2020, 1, 1), 5, 9999, "ACTIVE", ts, ts)],
    )
    found = sorted((r["column_name"], r["row_key"]) for r in check_foreign_keys(t, (SPECS["departments"], SPECS["employees"])).collect())
    assert found == [("department_id", 2), ("manager_id", 2)]


def test_typed_scan_rejects_missing_or_narrowing(spark):
    df = spark.createDataFrame([(1, "x")], "id bigint, name string")
    with pytest.raises(SchemaMismatch):
        conform(df, SPECS["departments"].__class__("departments", SPECS["leave_types"].columns))
    bad = spark.createDataFrame([(Decimal("1.5"), "x")], "id decimal(10,1), name string")
    with pytest.raises(SchemaMismatch):
        conform(bad, SPECS["departments"])
    ok = spark.createDataFrame([(1, "x", "extra")], "id int, name string, other string")
    assert conform(ok, SPECS["departments"]).dtypes == [("id", "bigint"), ("name", "string")]


def test_overlaps_and_absence_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(1, 400):
        s = D(2022, 12, 1) + dt.timedelta(days=rnd.randrange(420))
        e = s + dt.timedelta(days=rnd.randrange(-3, 50))
        status = rnd.choice(["APPROVED", "approved", "PENDING", " APPROVED", "REJECTED"])
        rows.append((i, rnd.randrange(1, 12), 1, s, e, None, status, None, None, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1)))
    rows.append((1000, 3, 1, D(2023, 1, 1), D(2023, 1, 1), None, "APPROVED", None, None, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1)))
    rows.append((1001, 3, 1, D(2023, 1, 1), D(2023, 1, 1), None, "APPROVED", None, None, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1)))
    # An open-ended range overlaps every later request of its employee.
    rows.append((1002, 5, 1, D(2023, 2, 1), D(2999, 12, 31), None, "PENDING", None, None, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1)))
    req = spark.createDataFrame(rows, SPECS["leave_requests"].struct)

    live = [r for r in rows if r[6].lower() in ("approved", "pending") and r[3] <= r[4]]
    want = set()
    for a in live:
        for b in live:
            if a[1] == b[1] and a[0] < b[0] and a[3] <= b[4] and b[3] <= a[4]:
                want.add((a[0], b[0], a[1], (min(a[4], b[4]) - max(a[3], b[3])).days + 1))
    got = {tuple(r) for r in leave.overlapping_pairs(req).collect()}
    assert got == want

    appr = [r for r in rows if r[6].lower() == "approved" and r[3] <= r[4]]
    got_days = {r["day"]: (r["absent"], r["requests"]) for r in leave.daily_absence(req, 2023).collect()}
    assert len(got_days) == 365
    for k in range(365):
        d = D(2023, 1, 1) + dt.timedelta(days=k)
        cover = [r for r in appr if r[3] <= d <= r[4]]
        assert got_days[d] == (len({r[1] for r in cover}), len(cover))
    approx = {r["day"]: r["absent_estimate"] for r in leave.approx_absence(req, 2023).collect()}
    for d, (exact, _) in got_days.items():
        assert abs(approx[d] - exact) <= max(2, 0.05 * exact)


def test_late_messages_match_brute_force(spark):
    base = dt.datetime(2023, 1, 1)
    rnd = random.Random(11)
    feed = []
    for seq in range(1, 200):
        email = rnd.choice(["a@x.org", " A@x.org", "b@x.org", "c@x.org"])
        recv = base + dt.timedelta(hours=seq + (rnd.randrange(60) if rnd.random() < 0.2 else 0))
        row = (seq, email, "f", "l", None, None, None, None, None, "ACTIVE", None, base, recv)
        feed.append(row)
        if rnd.random() < 0.1:
            feed.append(row)
    df = spark.createDataFrame(feed, SPECS["staff_changes"].struct)
    msgs = {(r[0], r[1].strip().lower(), r[12]) for r in feed}
    want = {}
    for seq, key, recv in msgs:
        n = sum(1 for s2, k2, r2 in msgs if k2 == key and s2 > seq and r2 < recv)
        if n:
            want[seq] = n
    got = {r["change_seq"]: r["overtaken_by"] for r in staff.late_messages(df).collect()}
    assert got == want


def test_pay_periods_and_rule():
    assert payroll.period_list(D(2024, 3, 31)) == [(D(2024, 1, 1), D(2024, 1, 31)), (D(2024, 2, 1), D(2024, 2, 29))]
    assert payroll.period_list(D(2024, 1, 15)) == [(D(2023, 11, 1), D(2023, 11, 30)), (D(2023, 12, 1), D(2023, 12, 31))]
