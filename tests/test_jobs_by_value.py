"""Checks, loads and demo jobs against their rules worked out in plain Python, on whole tables."""

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from staffline.plans import cases, checks, dimensions, leave, payroll, staff
from staffline.plans.common import AS_OF, NOW
from staffline.schema import HR_TABLES
from staffline.sources.tables import load_tables
from tests.plain import fold, published_version, tidy

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def t(spark, folder):
    return {name: df.collect() for name, df in load_tables(spark, folder, [*(s.name for s in HR_TABLES), "staff_changes"]).items()}


def counted(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def key_groups(rows, key):
    """Rows by their folded key; those with a NULL part have none."""
    groups = defaultdict(list)
    for r in rows:
        if all(r[c] is not None for c in key):
            groups[tuple(fold(r[c]) if isinstance(r[c], str) else r[c] for c in key)].append(r)
    return groups


def findings(t):
    found = []
    for spec in HR_TABLES:
        rows = t[spec.name]
        for r in rows:
            found += [(spec.name, "not_null", c, r["id"]) for c in spec.required if r[c] is None]
            found += [(spec.name, "domain", c, r["id"]) for c, allowed in spec.enums.items() if r[c] is not None and fold(r[c]).upper() not in allowed]
            for c in spec.columns:
                text = r[c.name] if isinstance(r[c.name], str) else ""
                if len(text) > (c.max_chars or math.inf) or len(text.encode()) > (c.max_bytes or math.inf):
                    found.append((spec.name, "length", c.name, r["id"]))
        for key in spec.unique_keys:
            found += [(spec.name, "unique", ",".join(key), r["id"]) for group in key_groups(rows, key).values() if len(group) > 1 for r in group]
        for fk in spec.foreign_keys:
            parents = {r["id"] for r in t[fk.parent]}
            found += [(spec.name, "foreign_key", fk.column, r["id"]) for r in rows if r[fk.column] is not None and r[fk.column] not in parents]
    return found


def test_integrity_checks(spark, folder, t):
    expected = findings(t)
    for rule, query in {"not_null": checks.check_not_null, "length": checks.check_type_bounds, "unique": checks.check_unique_keys, "foreign_key": checks.check_foreign_keys}.items():
        assert counted(query(spark, folder)) == Counter(f for f in expected if f[1] == rule)
    groups = defaultdict(list)
    for table, rule, column, row in expected:
        groups[table, rule, column].append(row)
    assert counted(checks.integrity_report(spark, folder)) == Counter((*key, len(rows), min(r for r in rows if r is not None)) for key, rows in groups.items())


def test_load_keys(spark, folder, t):
    expected = Counter()
    for spec in HR_TABLES:
        if spec.load_key:
            for group in key_groups(t[spec.name], spec.load_key).values():
                expected.update((spec.name, "load_key", ",".join(spec.load_key), r["id"], len(group)) for r in group if len(group) > 1)
    assert counted(checks.check_load_keys(spark, folder)) == expected


def test_quarantined_requests(spark, folder, t):
    broken = defaultdict(set)
    for table, rule, column, row in findings(t):
        if table == "leave_requests" and rule in ("not_null", "domain", "foreign_key"):
            broken[row].add(rule)
    for r in t["leave_requests"]:
        days = max(1, (r["end_date"] - r["start_date"]).days + 1)
        if days > 999:
            broken[r["id"]].add("overflow")
        elif r["total_days"] != days:
            broken[r["id"]].add("days_mismatch")
    found = {r["id"]: r["reasons"] for r in leave.quarantine_invalid_leave_requests(spark, folder).collect()}
    assert found == {i: sorted(rules) for i, rules in broken.items()}


def test_account_email_mismatch(spark, folder, t):
    people = {r["id"]: r for r in t["employees"]}
    links = Counter(r["employee_id"] for r in t["user_accounts"])
    expected = Counter()
    for r in t["user_accounts"]:
        if person := people.get(r["employee_id"]):
            problems = ["active_terminated"] if r["is_active"] and tidy(person["status"]) == "TERMINATED" else []
            problems += ["email"] if fold(r["email"]) != fold(person["email"]) else []
            problems += ["shared_employee"] if links[r["employee_id"]] > 1 else []
            if problems:
                expected[r["id"], r["employee_id"], tuple(problems)] += 1
    assert counted(staff.account_email_mismatch(spark, folder)) == expected


def test_payslip_consistency(spark, folder, t):
    slips = Counter((r["employee_id"], r["period_start"], r["period_end"]) for r in t["payslips"])
    expected = Counter()
    for r in t["payslips"]:
        start, end = r["period_start"], r["period_end"]
        problems = {
            "duplicate": slips[r["employee_id"], start, end] > 1,
            "negative": min(r["gross_amount"], r["net_amount"], r["tax_amount"]) < 0,
            "net_mismatch": r["net_amount"] != r["gross_amount"] - r["tax_amount"],
            "period_reversed": end < start,
            "period_span": (start.year, start.month) != (end.year, end.month),
        }
        if any(problems.values()):
            expected[r["id"], tuple(p for p, found in problems.items() if found)] += 1
    assert counted(payroll.payslip_consistency_check(spark, folder)) == expected


def test_pay_quantiles(spark, folder, t):
    homes = {r["id"]: r["department_id"] for r in t["employees"]}
    groups = defaultdict(list)
    for r in t["payslips"]:
        if (r["period_start"].year, r["period_start"].month) == (2024, 2):
            groups[homes.get(r["employee_id"])].append(float(r["gross_amount"]))
    found = payroll.approx_pay_quantiles(spark, folder).collect()
    assert {r["department_id"]: r["slips"] for r in found} == {home: len(pay) for home, pay in groups.items()}
    for r in found:
        pay = sorted(groups[r["department_id"]])
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i for i, p in enumerate(pay, 1) if p == value]
            assert min(abs(i - q * len(pay)) for i in ranks) <= max(1, 0.01 * len(pay))


def test_feed_departments(spark, folder, t):
    names = Counter(fold(r["name"]) for r in t["departments"])
    messages = defaultdict(set)
    for r in t["staff_changes"]:
        if r["department_name"] is not None:
            messages[r["department_name"]].add(r["change_seq"])
    matches = {name: names[fold(name)] for name in messages}
    expected = Counter((name, "ambiguous" if n else "unknown", n, len(messages[name])) for name, n in matches.items() if n != 1)
    assert counted(staff.feed_department_resolution(spark, folder)) == expected


def test_deleted_lookups(spark, folder, t):
    for ids in ((3, 8), (8,), (900,)):
        blocking = {i: sum(r["leave_type_id"] == i for r in t["leave_requests"]) for i in ids}
        deleted = not any(blocking.values())
        balances = {i: sum(r["leave_type_id"] == i for r in t["leave_balances"]) if deleted else 0 for i in ids}
        assert counted(checks.delete_leave_types_restricted(spark, folder, ids)) == Counter((i, blocking[i], deleted, balances[i]) for i in ids)
    cleared = Counter((r["id"], r["department_id"]) for r in t["employees"] if r["department_id"] in (45, 46, 47, 48))
    assert counted(checks.delete_departments_set_null(spark, folder)) == cleared


def distinct_messages(t):
    return sorted(set(t["staff_changes"]), key=lambda r: r["change_seq"])


def index(rows, column):
    found = defaultdict(list)
    for r in rows:
        found[fold(r[column])].append(r)
    return found


def test_load_named_staff(spark, folder, t):
    people, departments = index(t["employees"], "email"), index(t["departments"], "name")
    moved, new = {}, {}
    for r in distinct_messages(t):
        homes = departments.get(fold(r["department_name"]), []) if r["department_name"] is not None else []
        known = people.get(fold(r["email"]), [])
        if len(homes) > 1 or len(known) > 1:
            continue
        home = homes[0]["id"] if homes else None
        if known:
            moved[known[0]["id"]] = home
        else:
            first = new.setdefault(fold(r["email"]), [r, None])
            first[1] = home
    expected = Counter()
    for r in t["employees"]:
        home = moved.get(r["id"], r["department_id"])
        row = r.asDict() | ({"department_id": home, "updated_at": NOW.replace(tzinfo=None)} if home != r["department_id"] else {})
        expected[tuple(row.values())] += 1
    last = max(r["id"] for r in t["employees"])
    now = NOW.replace(tzinfo=None)
    for n, (r, home) in enumerate(new.values(), last + 1):
        expected[n, r["first_name"], r["last_name"], r["email"], AS_OF, home, None, "ACTIVE", now, now] += 1
    assert counted(staff.load_named_staff(spark, folder)) == expected


def test_load_named_staff_accounts(spark, folder, t):
    accounts, roles, people = t["user_accounts"], index(t["access_roles"], "name"), index(t["employees"], "email")
    names, emails, links = index(accounts, "username"), index(accounts, "email"), defaultdict(list)
    for r in accounts:
        links[r["employee_id"]].append(r)
    taken, fresh = {}, []
    for r in distinct_messages(t):
        if r["username"] is None or r["password_hash"] is None:
            continue
        role, person = roles.get(fold(r["role_name"]), []) if r["role_name"] is not None else [], people.get(fold(r["email"]), [])
        if len(role) > 1 or len(person) > 1:
            continue
        role, person = (found[0]["id"] if found else None for found in (role, person))
        matches = [*names.get(fold(r["username"]), []), *emails.get(fold(r["email"]), []), *(links[person] if person is not None else [])]
        ids = {m["id"] for m in matches}
        if len(ids) == 1:
            taken[ids.pop()] = {"password_hash": r["password_hash"], "role_id": role, "employee_id": person, "is_active": True}
        elif not ids:
            fresh.append((r, role, person))
    by_name, by_email = defaultdict(set), defaultdict(set)
    for r, _, _ in fresh:
        by_name[fold(r["username"])].add(fold(r["email"]))
        by_email[fold(r["email"])].add(fold(r["username"]))
    new = {}
    for r, role, person in fresh:
        if len(by_name[fold(r["username"])]) == 1 and len(by_email[fold(r["email"])]) == 1:
            new.setdefault(fold(r["username"]), [r, None])[1] = (r["password_hash"], role, person)
    expected = Counter(tuple((r.asDict() | taken.get(r["id"], {})).values()) for r in accounts)
    for n, (r, (secret, role, person)) in enumerate(new.values(), max(r["id"] for r in accounts) + 1):
        expected[n, r["username"], r["email"], secret, role, person, True, NOW.replace(tzinfo=None)] += 1
    assert counted(staff.load_named_staff_accounts(spark, folder)) == expected


def test_provisioned_accounts(spark, folder, t):
    linked = {r["employee_id"] for r in t["user_accounts"]}
    role = next((r["id"] for r in t["access_roles"] if fold(r["name"]) == "employee"), None)
    names = [(r, r["email"].split("@")[0].lower()) for r in sorted(t["employees"], key=lambda r: r["id"]) if r["id"] not in linked]
    uses = Counter(fold(name) for _, name in names) + Counter(fold(r["username"]) for r in t["user_accounts"])
    found = staff.provision_missing_accounts(spark, folder).orderBy("id").collect()
    assert [(r["username"], r["email"], r["role_id"], r["employee_id"], r["clash"]) for r in found] == [
        (name, r["email"], role, r["id"], uses[fold(name)] > 1) for r, name in names
    ]
    assert [r["id"] for r in found] == list(range(found[0]["id"], found[0]["id"] + len(found))) if found else True
    assert not found or found[0]["id"] == max(r["id"] for r in t["user_accounts"]) + 1


def test_open_named_balances(spark, folder, t):
    owners = sorted({r["employee_id"] for r in t["user_accounts"] if r["employee_id"] in (1, 2)})
    days = {r["id"]: Decimal({"annual": 15, "sick": 8}.get(fold(r["name"]), 0)) for r in t["leave_types"]}
    now, held = NOW.replace(tzinfo=None), {(r["employee_id"], r["leave_type_id"]) for r in t["leave_balances"]}
    expected = Counter()
    for r in t["leave_balances"]:
        new = days.get(r["leave_type_id"], r["balance_days"]) if r["employee_id"] in owners else r["balance_days"]
        expected[r["id"], r["employee_id"], r["leave_type_id"], new, now if new != r["balance_days"] else r["updated_at"]] += 1
    missing = [(e, k) for e in owners for k in sorted(days) if days[k] and (e, k) not in held]
    for n, (e, k) in enumerate(missing, max(r["id"] for r in t["leave_balances"]) + 1):
        expected[n, e, k, days[k], now] += 1
    assert counted(leave.open_named_leave_balances(spark, folder)) == expected


def appended(t):
    """The rows that each demo job adds, in id order and without their ids."""
    now = NOW.replace(tzinfo=None)
    ids = sorted(r["id"] for r in t["employees"])
    cohort = [i for i in ids if i <= min(150, len(ids))]
    kinds = {fold(r["name"]): r["id"] for r in reversed(sorted(t["leave_types"], key=lambda r: r["id"]))}
    emails = {fold(r["email"]) for r in t["employees"]}
    homes = {fold(r["name"]): r["id"] for r in reversed(sorted(t["departments"], key=lambda r: r["id"]))}
    days = {r["id"]: Decimal({"annual": 15, "sick": 8}.get(fold(r["name"]), 0)) for r in t["leave_types"]}

    def keys(table, *columns):
        return {tuple(r[c] for c in columns) for r in t[table]}

    requests, slips = keys("leave_requests", "employee_id", "start_date", "end_date"), keys("payslips", "employee_id", "period_start", "period_end")
    notices, balances = keys("resignations", "employee_id", "notice_date", "last_working_day"), keys("leave_balances", "employee_id", "leave_type_id")
    titles = {(r["employee_id"], fold(r["title"])) for r in t["grievances"]}
    holidays = {(fold(r["name"]), r["holiday_date"]) for r in t["holidays"]}
    notice = AS_OF - dt.timedelta(30)
    out = defaultdict(list)
    for i in cohort:
        start = AS_OF - dt.timedelta(i % 20 + 5)
        if (i, start, start + dt.timedelta(2)) not in requests:
            kind, status = kinds[("annual", "sick", "unpaid")[i % 3]], ("PENDING", "APPROVED", "REJECTED", "APPROVED")[i % 4]
            out["leave_requests"].append((i, kind, start, start + dt.timedelta(2), Decimal(3), status, "Auto-seeded demo request", 2, now, now))
    for month, end, more in ((1, 31, 0), (2, 29, 500)):
        period = dt.date(2024, month, 1), dt.date(2024, month, end)
        for i in cohort:
            if (i, *period) not in slips:
                gross = Decimal(60000 + 1500 * (i % 20) + more)
                out["payslips"].append((i, *period, gross, gross - 9000, Decimal(9000), f"https://files.example.com/payslips/{i}_2024{month:02d}.pdf", now))
    for i in ids:
        if 10 <= i <= 19 and (i, f"concern #{i}") not in titles:
            status = ("OPEN", "IN_REVIEW", "RESOLVED", "DISMISSED")[i % 4]
            out["grievances"].append((i, f"Concern #{i}", "Auto-seeded demo grievance", status, 2, now, None))
        if 20 <= i <= 25 and (i, notice, notice + dt.timedelta(60)) not in notices:
            status = ("SUBMITTED", "ACCEPTED", "RETRACTED")[i % 3]
            out["resignations"].append((i, notice, notice + dt.timedelta(60), "Pursuing other opportunities", status, 2, now))
        out["leave_balances"] += [(i, k, days[k], now) for k in sorted(days) if (i, k) not in balances]
    for k in range(1, 101):
        if f"emp{k}@example.com" not in emails:
            home = homes.get(("engineering", "human resources", "finance", "operations")[k % 4])
            out["employees"].append((f"Emp{k}", f"User{k}", f"emp{k}@example.com", AS_OF, home, None, "ACTIVE", now, now))
    for name, month, day, optional, region in dimensions.HOLIDAY_TEMPLATES:
        if (fold(name), dt.date(2024, month, day)) not in holidays:
            out["holidays"].append((name, dt.date(2024, month, day), optional, region))
    return out


JOBS = {
    "leave_requests": leave.derive_leave_requests,
    "payslips": payroll.payroll_run,
    "grievances": cases.derive_grievances,
    "resignations": cases.derive_resignations,
    "leave_balances": leave.backfill_leave_balances,
    "employees": staff.backfill_numbered_roster,
    "holidays": dimensions.expand_holiday_calendar,
}


@pytest.mark.parametrize("table", list(JOBS))
def test_appending_jobs_and_their_second_run(spark, folder, t, table):
    job = JOBS[table]
    found = [tuple(r) for r in job(spark, folder).orderBy("id").collect()]
    last = max(r["id"] for r in t[table])
    rows = appended(t)[table]
    if table == "employees":  # which of several departments of one name is taken is open
        names = {r["id"]: fold(r["name"]) for r in t["departments"]}
        found, rows = ([(*r[: k + 4], names.get(r[k + 4]), *r[k + 5 :]) for r in side] for side, k in ((found, 1), (rows, 0)))
    assert found == [(n, *row) for n, row in enumerate(rows, last + 1)]
    assert job(spark, published_version(spark, job.__name__)).count() == 0
