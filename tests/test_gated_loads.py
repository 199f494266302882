"""Loads that break a declared rule publish nothing."""

import datetime as dt
from decimal import Decimal

import pytest

from staffline.operators.gate import Gate, LoadRefused
from staffline.plans.checks import admit_tables
from staffline.plans.request_batches import load_request_batches
from staffline.schema import SPECS
from staffline.sources.store import Added, new_run_folder, publish
from staffline.sources.tables import load_tables

DAY = dt.datetime(2024, 3, 5, 9, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def source(spark):
    """Made-up tables: two employees, one leave type and one stored request; all others are empty."""
    folder = new_run_folder(spark, "test-source")
    people = [(i, "A", "B", f"{i}@x.org", dt.date(2020, 1, 1), i if i < 3 else None, None, "ACTIVE", DAY, DAY) for i in (1, 2, 3)]
    rows = {
        "departments": [(1, "HR"), (2, "Sales")],
        "employees": people,
        "leave_types": [(1, "Annual", None, Decimal(2), True, None)],
        "leave_requests": [(4, 1, 1, dt.date(2024, 1, 1), dt.date(2024, 1, 1), Decimal(1), "APPROVED", None, 2, DAY, DAY)],
    }
    for name, spec in SPECS.items():
        spark.createDataFrame(rows.get(name, []), spec.struct).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def published(spark, folder):
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/manifest")
    return root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(root)


def test_rows_are_counted_as_they_are_written(spark, source):
    rows = spark.createDataFrame([(3, "x" * 101), (4, None), (5, None), (6, "fine")], SPECS["departments"].struct)
    target = new_run_folder(spark, "test-version")
    with pytest.raises(LoadRefused) as refused:
        publish(spark, target, source, {"departments": Added(rows)}, Gate())
    assert refused.value.broken == {("departments", "not_null", "name"): 2, ("departments", "length", "name"): 1}
    assert not published(spark, target)
    publish(spark, f"{target}-2", source, {"departments": Added(rows.filter("name = 'fine'"))}, Gate())
    assert load_tables(spark, f"{target}-2", ["departments"])["departments"].count() == 3


def test_tables_with_violations_are_not_admitted(spark, source, data_root):
    target = new_run_folder(spark, "test-version")
    with pytest.raises(LoadRefused) as refused:
        admit_tables(spark, f"{data_root}/sf0.001", target)
    assert {rule for _, rule, _ in refused.value.broken} >= {"foreign_key", "unique", "length"}
    assert not published(spark, target)
    admit_tables(spark, source, f"{target}-2")
    assert load_tables(spark, f"{target}-2", ["employees"])["employees"].count() == 3


def test_a_batch_is_loaded_whole_or_not_at_all(spark, source):
    def request(employee, status=None, kind=1, end=dt.date(2024, 4, 2), day=0):
        return (employee, kind, dt.date(2024, 4, 1), end, status, None, None, DAY + dt.timedelta(day))

    new = [
        request(1), request(1, "APPROVED"),  # one department and day, all fine
        request(2), request(2, "DONE"), request(2, kind=9, end=dt.date(2030, 1, 1)),
        request(2, day=1),
        request(3), request(99, day=1),  # no department, and nobody known
    ]
    names = "employee_id long, leave_type_id long, start_date date, end_date date, status string, reason string, approver_id long, created_at timestamp"
    t = load_tables(spark, source, ["employees", "leave_types"])
    results = load_request_batches(spark, source, spark.createDataFrame(new, names), t["employees"], t["leave_types"], last_id=70)
    day, after = DAY.date(), DAY.date() + dt.timedelta(1)
    assert sorted(map(tuple, results.collect()), key=str) == sorted(
        [
            (day, 1, 2, 0, [], True),
            (day, 2, 3, 2, ["domain", "foreign_key", "overflow"], False),
            (after, 2, 1, 0, [], True),
            (day, None, 1, 0, [], True),
            (after, None, 1, 1, ["foreign_key"], False),
        ],
        key=str,
    )
    version = results.inputFiles()[0].rsplit("/batches.parquet", 1)[0] + "/version"
    stored = load_tables(spark, version)
    rows = stored["leave_requests"].orderBy("id").collect()
    assert [r["id"] for r in rows] == [4, 71, 72, 73, 74]
    assert {r["status"] for r in rows[1:]} == {"PENDING", "APPROVED"} and {r["total_days"] for r in rows[1:]} == {2}
    assert stored["refused_leave_requests"].count() == 4
