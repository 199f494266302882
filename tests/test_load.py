"""The full load from empty tables, its resumption, and the leave projection."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from staffline.plans import load
from staffline.plans.common import AS_OF
from staffline.plans.leave import accrual_projection
from staffline.schema import SPECS

# Two people made up for the test.
PEOPLE = [
    (1, "ann@x.org", "Ann", "Archer", "HR", "ADMIN", "ann", "hash", None, "ACTIVE", dt.date(2020, 1, 6)),
    (2, "bob@x.org", "Bob", "Baker", "Engineering", "EMPLOYEE", "bob", "hash", None, "ACTIVE", dt.date(2021, 3, 1)),
]


@pytest.fixture(scope="module")
def empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="empty-")
    for name in SPECS:
        rows = [(*p, dt.datetime(2024, 1, p[0]), dt.datetime(2024, 1, p[0])) for p in PEOPLE] if name == "staff_changes" else []
        spark.createDataFrame(rows, SPECS[name].struct).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_load_from_empty_tables_is_complete_and_resumes(spark, empty_tables):
    run = tempfile.mkdtemp(prefix="load-")
    load.full_load(spark, empty_tables, run, stop_after=8)
    with pytest.raises(load.DifferentDate):
        load.full_load(spark, empty_tables, run, as_of=AS_OF + dt.timedelta(days=1))
    counts = {r["table_name"]: r["rows"] for r in load.table_counts(load.full_load(spark, empty_tables, run)).collect()}
    assert counts == {
        "access_roles": 2,
        "departments": 4,
        "leave_types": 3,
        "employees": 102,
        "user_accounts": 102,
        "holidays": 10,
        "leave_balances": 306,
        "leave_requests": 102,
        "payslips": 204,
        "grievances": 10,
        "resignations": 6,
        "staff_set_aside": 0,
        "accounts_set_aside": 0,
    }


def test_projection_takes_leave_from_today_on_and_resets_in_january(spark):
    balances = spark.sql("SELECT 1L AS id, 7L AS employee_id, 1L AS leave_type_id, 5.00BD AS balance_days")
    types = spark.sql("SELECT 1L AS id, 2.00BD AS accrual_days_per_month, false AS carry_forward, 10.00BD AS max_balance")
    days = [("2024-03-14", "2024-03-14"), ("2024-03-20", "2024-03-21"), ("2024-05-06", "2024-05-06")]
    rows = [(7, 1, "APPROVED", dt.date.fromisoformat(a), dt.date.fromisoformat(b)) for a, b in days]
    requests = spark.createDataFrame(rows, "employee_id long, leave_type_id long, status string, start_date date, end_date date")
    found = accrual_projection(balances, types, requests, dt.date(2024, 3, 15)).orderBy("month").collect()
    # 5 + 2 - 2 days of the current month, + 2 - 1, then up to the cap of 10 and anew from January.
    assert [r["projected_days"] for r in found] == [Decimal(n) for n in (5, 6, 8, 10, 10, 10, 10, 10, 10, 2, 4, 6)]
