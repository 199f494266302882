"""Merged lookups, reconciled feeds and compared versions against plain Python on whole tables."""

from collections import Counter

import pytest

from staffline.operators.differences import changed_rows
from staffline.plans.common import tables
from staffline.plans.dimensions import sync_departments
from staffline.plans.duplicate_lookups import LOOKUPS, REFERRING, merge_duplicate_lookups
from staffline.plans.erasure import LEFT_BEFORE, PERSONAL, erase_former_staff
from staffline.plans.lifecycle import offboard_leavers
from staffline.plans.version_changes import offboarding_changes
from staffline.sources.store import Added, save
from staffline.sources.tables import load_tables
from tests.plain import fold, published_version


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_lookups(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    names = [*LOOKUPS, *{table for _, table, _ in REFERRING}]
    before = {name: df.collect() for name, df in tables(spark, folder, *names).items()}
    expected, moves = [], {}
    for lookup in LOOKUPS:
        groups = {}
        for r in before[lookup]:
            groups.setdefault(fold(r["name"].strip(" ")), set()).add(r["id"])
        moves[lookup] = {i: min(ids) for ids in groups.values() for i in ids if i != min(ids)}
        uses = Counter(r[column] for table, child, column in REFERRING if table == lookup for r in before[child])
        expected += [(lookup, i, kept, uses[i]) for i, kept in moves[lookup].items()]
    merged = set(moves["leave_types"].values())
    pairs = {}
    for r in before["leave_balances"]:
        pair = r["employee_id"], moves["leave_types"].get(r["leave_type_id"], r["leave_type_id"])
        pairs.setdefault(pair if pair[1] in merged else r["id"], []).append(r)
    expected += [("leave_balances", r["id"], min(x["id"] for x in rows), 0) for rows in pairs.values() for r in rows if r["id"] != min(x["id"] for x in rows)]
    assert sorted(map(tuple, merge_duplicate_lookups(spark, folder).collect())) == sorted(expected)

    version = published_version(spark, "merge_duplicate_lookups") + "/version"
    after = load_tables(spark, version, names)
    totals = {min(r["id"] for r in rows): sum(r["balance_days"] for r in rows) for rows in pairs.values()}
    assert {r["id"]: r["balance_days"] for r in after["leave_balances"].collect()} == totals
    employees = {r["id"]: r["department_id"] for r in after["employees"].collect()}
    assert employees == {r["id"]: moves["departments"].get(r["department_id"], r["department_id"]) for r in before["employees"]}
    assert merge_duplicate_lookups(spark, version).count() == 0


def test_removed_ids_are_never_issued_again(spark, sf01):
    departments = load_tables(spark, sf01, ["departments"])["departments"]
    last = departments.selectExpr("max(id)").first()[0]
    save(spark, sf01, "test-removed", {"departments": departments.filter(f"id < {last} AND lower(name) NOT IN ('hr', 'engineering', 'sales', 'finance')")})
    version = published_version(spark, "test-removed")
    # An append in between must not forget it.
    save(spark, version, "test-appended", {"departments": Added(departments.limit(0))})
    ids = {r["id"] for r in sync_departments(spark, published_version(spark, "test-appended")).collect()}
    assert max(ids) > last and last not in ids


def test_changed_rows(spark):
    old = spark.range(3000).selectExpr("id", "id % 7 AS a", "if(id % 5 = 0, null, string(id)) AS b")
    new = old.filter("id NOT IN (5, 900)").selectExpr("id", "if(id = 8, 99, a) AS a", "if(id IN (8, 10), 'new', b) AS b")
    new = new.unionByName(spark.sql("SELECT 5000L AS id, 1L AS a, NULL AS b")).repartition(5)
    for buckets in (1, 16, 4096):
        found = {r["id"]: (r["change"], r["columns"]) for r in changed_rows(old, new, buckets=buckets).collect()}
        assert found == {5: ("deleted", []), 900: ("deleted", []), 8: ("updated", ["a", "b"]), 10: ("updated", ["b"]), 5000: ("inserted", [])}
    assert changed_rows(old, old.repartition(3)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erased_people(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    t = {name: df.collect() for name, df in tables(spark, folder, *PERSONAL, "staff_changes").items()}
    last = {}
    for r in t["resignations"]:
        if (r["status"] or "").strip(" ").upper() == "ACCEPTED":
            last[r["employee_id"]] = max(r["last_working_day"], last.get(r["employee_id"], r["last_working_day"]))
    former = {r["id"] for r in t["employees"] if (r["status"] or "").strip(" ").upper() == "TERMINATED" and last.get(r["id"], LEFT_BEFORE) < LEFT_BEFORE}
    expected = set()
    for table, (owner, values) in PERSONAL.items():
        for r in t[table]:
            new = {c: f"erased-{r['id']}" if v == "placeholder" else v for c, v in values.items()}
            if r[owner] in former and (changed := sorted(c for c, v in new.items() if r[c] != v)):
                expected.add((table, r["id"], tuple(changed)))

    def person(email):
        return email and email.strip(" ").lower()

    emails = {person(r["email"]) for r in t["employees"] if r["id"] in former} - {person(r["email"]) for r in t["employees"] if r["id"] not in former}
    for r in t["staff_changes"]:
        if person(r["email"]) in emails:
            expected.add(("staff_changes", r["change_seq"], ()))
        elif person(r["manager_email"]) in emails - {None}:
            expected.add(("staff_changes", r["change_seq"], ("manager_email",)))
    found = [(r["table_name"], r["row_key"], tuple(r["erased"])) for r in erase_former_staff(spark, folder).collect()]
    assert Counter(found).keys() == expected and (former or "odd" in folder)
    version = published_version(spark, "erase_former_staff") + "/version"
    assert erase_former_staff(spark, version).count() == 0
    assert load_tables(spark, version, ["payslips"])["payslips"].count() == len(t["payslips"])


def test_offboarding_changes_equal_its_own_list(spark, sf01):
    found = {(r["table_name"], r["row_key"], c) for r in offboarding_changes(spark, sf01).collect() for c in r["columns"] if c != "updated_at"}
    assert found == {(r["table_name"], r["row_key"], r["column_name"]) for r in offboard_leavers(spark, sf01).collect()}
