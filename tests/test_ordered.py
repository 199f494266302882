import datetime as dt
import random

import pytest

from staffline.operators import ordered
from staffline.operators.ordered import count_later_but_earlier, running_count


@pytest.fixture()
def small_batches(spark):
    """Tiny Arrow batches and many partitions, so groups cross batch and partition borders."""
    old_batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_aqe = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old_batch)
    spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    spark.conf.set("spark.sql.adaptive.enabled", old_aqe)


def test_running_count_matches_brute_force(small_batches):
    spark = small_batches
    rnd = random.Random(5)
    rows = []
    for i in range(600):
        # One hot group holds most rows; a NULL group and small groups are odd rows.
        g = "hot" if rnd.random() < 0.7 else rnd.choice([None, "a", "b", "c"])
        rows.append((g, rnd.randrange(50), i, rnd.randrange(2)))
    df = spark.createDataFrame(rows, "g string, t int, i int, flag int")
    got = {r["i"]: r["n"] for r in running_count(df, ["g"], ["t", "i"], "flag", "n").collect()}
    want = {}
    for g, t, i, _ in rows:
        want[i] = sum(f for g2, t2, i2, f in rows if g2 == g and (t2, i2) < (t, i))
    assert got == want


def test_running_count_empty(small_batches):
    df = small_batches.createDataFrame([], "g string, t int, flag int")
    assert running_count(df, ["g"], ["t"], "flag", "n").count() == 0


def test_count_later_but_earlier_hot_key_and_ties(small_batches):
    spark = small_batches
    rnd = random.Random(9)
    base = dt.datetime(2023, 1, 1)
    pts = []
    for seq in range(3, 400):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["x", "y"])
        # Coarse times make many equal arrival times; they must not count.
        pts.append((key, seq * 3, base + dt.timedelta(hours=rnd.randrange(40))))
    df = spark.createDataFrame(pts, "k string, seq bigint, recv timestamp")
    got = {(r["k"], r["seq"]): r["n"] for r in count_later_but_earlier(df, ["k"], "seq", "recv", "n").collect()}
    want = {(k, s): sum(1 for k2, s2, r2 in pts if k2 == k and s2 > s and r2 < r) for k, s, r in pts}
    assert got == want


def test_more_rows_are_sorted_by_more_tasks(spark, monkeypatch):
    partitions = []

    def counted(*args):
        partitions.append(args[-1])
        return running_count(*args)

    monkeypatch.setattr(ordered, "running_count", counted)
    monkeypatch.setattr(ordered, "SORTED_ROWS", 16)
    rows = [(i % 2, i, (i * 7) % 64) for i in range(64)]
    df = spark.createDataFrame(rows, "k int, seq bigint, recv bigint")
    got = {r["seq"]: r["n"] for r in count_later_but_earlier(df, ["k"], "seq", "recv", "n").collect()}
    assert got == {seq: sum(k == k2 and seq2 > seq and recv2 < recv for k2, seq2, recv2 in rows) for k, seq, recv in rows}
    assert partitions == [64 * 6 // 16 + 1]
