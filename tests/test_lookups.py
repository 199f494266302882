"""Lookups by reference: the same rows whichever way the looked-up table travels."""

import pytest
from pyspark.sql import functions as F
from staffline.operators.merge import attach
from staffline.plans.leave import quarantine_flags
from staffline.schema import SPECS


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("sent_whole", [0, 2, 3])
def test_copies_of_looked_up_rows_are_never_sent_whole(spark, sent_whole):
    rows = spark.createDataFrame([(i, None if i % 5 == 0 else i % 4) for i in range(40)], "id bigint, boss bigint")
    names = {1: "a", 2: "b", 9: "c"}
    found = attach(rows, "boss", spark.createDataFrame(list(names.items()), "key bigint, name string"), sent_whole)
    assert sorted(map(tuple, found.select("id", "name").collect())) == [(i, names.get(i % 4) if i % 5 else None) for i in range(40)]
    whole = sent_whole >= len(names)
    assert ("BroadcastHashJoin" in plan(found), "explode" in plan(found)) == (whole, not whole)


def test_rows_are_not_sorted_to_look_something_up(spark):
    """A task would hold its share of the rows for that, which grows with the table."""
    rows = spark.range(40).withColumn("boss", F.col("id") % 4)
    found = attach(rows, "boss", spark.range(3).select(F.col("id").alias("key")), sent_whole=0)
    assert "ShuffledHashJoin" in plan(found) and "Sort" not in plan(found)


def test_requests_are_judged_where_they_are(spark):
    """Without a shuffle of the requests, or copies of the employees, for each of the references."""
    t = {name: spark.createDataFrame([], SPECS[name].struct) for name in ("leave_requests", "employees", "leave_types")}
    judged = plan(quarantine_flags(t["leave_requests"], t["employees"], t["leave_types"]))
    assert "explode" not in judged and "SortMergeJoin" not in judged
