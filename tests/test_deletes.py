"""Delete propagation against a brute-force version on built rows."""

import datetime as dt
import random

from staffline.operators.deletes import propagate_delete
from staffline.schema import EMPLOYEES, LEAVE_REQUESTS, SPECS

T0 = dt.datetime(2023, 1, 1)
D0 = dt.date(2023, 1, 1)


def test_cascade_and_set_null_match_brute_force(spark):
    rnd = random.Random(4)
    emps = []
    for i in range(1, 60):
        mgr = None if rnd.random() < 0.4 else rnd.choice([2, 5, 7, 99])
        emps.append((i, None, f"L{i}", f"e{i}@x.org", None, None, mgr, "ACTIVE", T0, T0))
    reqs = []
    for i in range(1, 400):
        # Most requests have no approver yet; one approver carries most of the rest.
        appr = None if rnd.random() < 0.6 else (2 if rnd.random() < 0.7 else rnd.choice([5, 7, 8]))
        reqs.append((i, rnd.choice([1, 2, 3, 5, 9]), 1, D0, D0, None, "PENDING", None, appr, T0, T0))
    tables = {
        "employees": spark.createDataFrame(emps, SPECS["employees"].struct),
        "leave_requests": spark.createDataFrame(reqs, SPECS["leave_requests"].struct),
    }
    ids = spark.createDataFrame([(2,), (5,), (5,)], "id bigint")
    res = propagate_delete(tables, "employees", ids, (EMPLOYEES, LEAVE_REQUESTS))
    gone = {2, 5}

    want_emps = {(e[0], None if e[6] in gone else e[6]) for e in emps if e[0] not in gone}
    got_emps = {(r["id"], r["manager_id"]) for r in res.tables["employees"].collect()}
    assert got_emps == want_emps

    kept = [r for r in reqs if r[1] not in gone]
    want_reqs = {(r[0], r[1], None if r[8] in gone else r[8]) for r in kept}
    got_reqs = {(r["id"], r["employee_id"], r["approver_id"]) for r in res.tables["leave_requests"].collect()}
    assert got_reqs == want_reqs

    impact = {(r["table_name"], r["column_name"], r["action"]): r["rows"] for r in res.impact.collect()}
    assert impact[("employees", "id", "delete")] == sum(1 for e in emps if e[0] in gone)
    assert impact[("employees", "manager_id", "set_null")] == sum(1 for e in emps if e[0] not in gone and e[6] in gone)
    assert impact[("leave_requests", "employee_id", "cascade")] == len(reqs) - len(kept)
    assert impact[("leave_requests", "approver_id", "set_null")] == sum(1 for r in kept if r[8] in gone)
