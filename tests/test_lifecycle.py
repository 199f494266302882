"""Hiring, leaving and the constrained import against plain Python versions of their rules, on whole tables."""

import datetime as dt
import unicodedata

import pytest

from staffline.plans import imports, lifecycle
from staffline.plans.checks import hr_tables
from staffline.schema import HR_TABLES
from staffline.sources.store import save
from staffline.sources.tables import load_tables

AS_OF = dt.date(2024, 3, 15)


def fold(text):
    """Ignoring case and accents."""
    return None if text is None else "".join(c for c in unicodedata.normalize("NFD", text.casefold()) if not unicodedata.combining(c))


def tight(text):
    return None if text is None else fold(text.strip(" "))


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def rows(spark, folder):
    return {name: [r.asDict() for r in df.collect()] for name, df in load_tables(spark, folder).items()}


def test_leavers_hand_on_their_work(spark, folder, rows):
    def state(row):
        return (row["status"] or "").strip().upper()

    people = {r["id"]: r for r in rows["employees"]}
    leavers = {r["employee_id"] for r in rows["resignations"] if state(r) == "ACCEPTED" and r["last_working_day"] < AS_OF} & set(people)

    def heir(person):
        seen = set()
        while person in people and person not in seen:
            seen.add(person)
            if person not in leavers and state(people[person]) != "TERMINATED":
                return person
            person = people[person]["manager_id"]
        return None

    want = set()

    def hand_on(table, row, column, own):
        if row[column] in leavers:
            new = heir(row[column])
            new = None if new == own else new
            want.add((table, row["id"], column, str(row[column]), None if new is None else str(new)))

    for r in rows["employees"]:
        if r["id"] not in leavers:
            hand_on("employees", r, "manager_id", r["id"])
        elif state(r) != "TERMINATED":
            want.add(("employees", r["id"], "status", r["status"], "TERMINATED"))
    want |= {("user_accounts", r["id"], "is_active", "true", "false") for r in rows["user_accounts"] if r["employee_id"] in leavers and r["is_active"]}
    for r in rows["leave_requests"]:
        if r["employee_id"] in leavers and state(r) in ("PENDING", "APPROVED") and r["start_date"] >= AS_OF:
            want.add(("leave_requests", r["id"], "status", r["status"], "CANCELLED"))
        elif state(r) == "PENDING":
            hand_on("leave_requests", r, "approver_id", r["employee_id"])
    for r in rows["grievances"]:
        if state(r) in ("OPEN", "IN_REVIEW"):
            hand_on("grievances", r, "handler_id", r["employee_id"])
    for r in rows["resignations"]:
        if state(r) == "SUBMITTED":
            hand_on("resignations", r, "approved_by", r["employee_id"])

    t = load_tables(spark, folder)
    changed, values = lifecycle.offboard(t, AS_OF)
    assert {tuple(r) for r in values.collect()} == want
    assert {w[2] for w in want} >= {"status", "is_active", "manager_id"}
    again, values = lifecycle.offboard({**t, **changed}, AS_OF)
    assert values.isEmpty()
    assert changed["leave_requests"].count() == len(rows["leave_requests"])


def test_hires_come_in_whole_or_not_at_all(spark, folder, rows):
    newest = {}
    for r in sorted(rows["staff_changes"], key=lambda r: r["change_seq"]):
        newest[tight(r["email"])] = r
    employed = {tight(r["email"]): r["id"] for r in sorted(rows["employees"], key=lambda r: -r["id"])}
    hires = {e: r for e, r in newest.items() if e not in employed and tight(r["status"]) != "TERMINATED"}
    taken = {tight(r["username"]) for r in rows["user_accounts"]}
    mails = {tight(r["email"]) for r in rows["user_accounts"]}
    logins = [tight(r["username"]) for r in hires.values()]

    def refused(e, r):
        login = tight(r["username"])
        return login is None or r["password_hash"] is None or login in taken or e in mails or logins.count(login) > 1

    accepted = sorted((r["change_seq"], e) for e, r in hires.items() if not refused(e, r))
    ids = {e: n for n, (_, e) in enumerate(accepted, max(r["id"] for r in rows["employees"]) + 1)}
    assert accepted and len(accepted) < len(hires)

    def smallest(table, name):
        return min((r["id"] for r in rows[table] if name is not None and tight(r["name"]) == tight(name)), default=None)

    want = set()
    for e, r in hires.items():
        boss = tight(r["manager_email"])
        manager = employed.get(boss) or (ids.get(boss) if boss != e else None)
        own = ids.get(e)
        want.add((r["email"].strip().lower(), r["change_seq"], own is None, own, smallest("departments", r["department_name"]), smallest("access_roles", r["role_name"]), manager))
    t = load_tables(spark, folder)
    changed, decision = lifecycle.onboard(t)
    assert {tuple(r) for r in decision.collect()} == want

    run = save(spark, folder, "hires", changed)
    assert run["employees"].count() == run["user_accounts"].count() == len(accepted)
    assert run["leave_balances"].count() == len(accepted) * len(rows["leave_types"])
    after = {name: t[name].unionByName(run[name]) if name in run else t[name] for name in t}
    assert lifecycle.onboard(after)[1].filter("NOT refused").isEmpty()


def test_import_admits_rows_in_order_and_settles(spark, folder, rows):
    spare = {"description", "department_id", "manager_id", "role_id", "max_balance", "total_days", "reason", "approver_id", "file_url", "region", "handler_id", "resolved_at", "approved_by"}
    want, loaded = {}, {}
    for spec in HR_TABLES:
        nullable = (spare | {"employee_id"} if spec.name == "user_accounts" else spare) - ({"description"} if spec.name == "grievances" else set())
        held, here = set(), {}
        for r in sorted(rows[spec.name], key=lambda r: r["id"]):
            reasons, cleared = set(), set()
            if any(v is None for c, v in r.items() if c not in nullable):
                reasons.add("not_null")
            for c in spec.columns:
                v = r[c.name]
                if v is not None and ((c.max_chars and len(v) > c.max_chars) or (c.max_bytes and len(v.encode()) > c.max_bytes)):
                    reasons.add("length")
            if spec.enums and r["status"] is not None and fold(r["status"]).upper() not in spec.enums["status"]:
                reasons.add("domain")
            if spec.name == "leave_requests" and r["start_date"] and r["end_date"] and (r["end_date"] - r["start_date"]).days + 1 > 999:
                reasons.add("overflow")
            for fk in spec.foreign_keys:
                if fk.parent != spec.name and r[fk.column] is not None and r[fk.column] not in loaded[fk.parent]:
                    if fk.column in nullable:
                        cleared.add(fk.column)
                    else:
                        reasons.add("foreign_key")
            if not reasons:
                keys = [(k, *[fold(r[c]) if isinstance(r[c], str) else r[c] for c in k]) for k in spec.unique_keys if not cleared & set(k)]
                keys = [k for k in keys if None not in k]
                if held & set(keys):
                    reasons.add("unique")
                else:
                    held |= set(keys)
                    here[r["id"]] = r
            want[spec.name, r["id"]] = (sorted(reasons), set() if reasons else cleared)
        loaded[spec.name] = set(here)
        if spec.name == "employees":
            for r in here.values():
                if r["manager_id"] is not None and r["manager_id"] not in here:
                    want["employees", r["id"]][1].add("manager_id")
    changed, report = imports.load_into_empty(hr_tables(spark, folder))
    found = {(r["table_name"], r["row_key"]): (r["reasons"], r["cleared"]) for r in report.collect()}
    assert found == {k: (a, sorted(b)) for k, (a, b) in want.items() if a or b}
    assert {s for a, _ in want.values() for s in a} >= {"not_null", "domain", "foreign_key", "unique", "length"}
    run = save(spark, folder, "import", changed)
    assert {name: run[name].count() for name in loaded} == {name: len(ids) for name, ids in loaded.items()}
    assert imports.load_into_empty({name: run[name] for name in loaded})[1].isEmpty()


def test_later_claims_free_the_keys_of_late_rows(spark):
    # Made up for the test: 2 loses to 1, which leaves y to 3; 3 then keeps z from 4.
    claims = [(1, "a", "x"), (2, "A", "y"), (3, "b", "y"), (4, "c", "Y"), (5, None, "z"), (6, None, "w")]
    late = imports.later_claims(spark.createDataFrame(claims, "id bigint, name string, mail string"), [("name",), ("mail",)])
    assert sorted(r["id"] for r in late.collect()) == [2, 4]
