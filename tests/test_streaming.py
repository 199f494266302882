"""Streamed feed state against the same computation over the whole table as a batch."""

import datetime as dt
import os
import random
import shutil
import tempfile

import pytest

from staffline.schema import SPECS
from staffline.sources.tables import load_tables
from staffline.streaming import accounts
from staffline.streaming.accounts import LINK_WAITING_ACCOUNTS_SQL, link_accounts, link_waiting_accounts_stream
from staffline.streaming.feeds import ingest_feed, newest_person_state, status_counts, stream_status_counts
from tests.oracle import assert_same, duck


def test_streamed_state_equals_batch_state(spark):
    rnd = random.Random(21)
    base = dt.datetime(2023, 1, 1)
    rows = []
    # Made-up people and changes for the test.
    for seq in range(1, 300):
        email = rnd.choice(["a@x.org", " A@X.org", "b@x.org", "c@x.org", "d@x.org"])
        late = rnd.random() < 0.1
        recv = base + dt.timedelta(hours=seq + (48 if late else 0))
        row = (seq, email, f"f{seq}", "l", None, None, None, None, None, "ACTIVE", None, base + dt.timedelta(hours=seq), recv)
        rows.append(row)
        if rnd.random() < 0.1:
            rows.append(row)
    rows.sort(key=lambda r: r[12])
    df = spark.createDataFrame(rows, SPECS["staff_changes"].struct)
    folder = tempfile.mkdtemp(prefix="feed-")
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/staff_changes")
    run = tempfile.mkdtemp(prefix="run-")
    first = {tuple(r) for r in ingest_feed(spark, f"{folder}/staff_changes", run).collect()}
    again = {tuple(r) for r in ingest_feed(spark, f"{folder}/staff_changes", run).collect()}
    want = {tuple(r) for r in newest_person_state(df).collect()}
    assert first == want
    assert again == want


def _in_pieces(df, folder, order):
    """Eight files split by ``order``, the latest rows in the oldest file."""
    parts = tempfile.mkdtemp(prefix="parts-")
    df.repartitionByRange(8, order).write.mode("overwrite").parquet(parts)
    files = sorted(f for f in os.listdir(parts) if f.endswith(".parquet"))
    os.makedirs(folder)
    for n, name in enumerate(files):
        yield os.path.join(parts, name), os.path.join(folder, name), 1_700_000_000 - 1000 * n


def _stream_with_restart(pieces, run):
    """Run once on half of the files, then again with the rest."""
    pieces = list(pieces)
    for half in (pieces[4:], pieces[:4]):
        for source, target, time in half:
            shutil.copy(source, target)
            os.utime(target, (time, time))
        result = {tuple(r) for r in run().collect()}
    return result


def test_files_against_arrival_order_lose_nobody(spark, sf01):
    feed = load_tables(spark, sf01, ["staff_changes"])["staff_changes"]
    folder, run = tempfile.mkdtemp(prefix="feed-") + "/staff_changes", tempfile.mkdtemp(prefix="run-")
    found = _stream_with_restart(_in_pieces(feed, folder, "received_at"), lambda: ingest_feed(spark, folder, run))
    assert found == {tuple(r) for r in newest_person_state(feed).collect()}


def test_status_counts_survive_a_restart(spark, sf01):
    requests = load_tables(spark, sf01, ["leave_requests"])["leave_requests"]
    folder, run = tempfile.mkdtemp(prefix="requests-") + "/leave_requests", tempfile.mkdtemp(prefix="run-")
    found = _stream_with_restart(_in_pieces(requests, folder, "created_at"), lambda: stream_status_counts(spark, folder, run))
    assert found == {tuple(r) for r in status_counts(requests).collect()}


def test_accounts_wait_for_their_employee_across_restarts(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    folder, run = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="run-")

    def arrive(accounts=(), employees=()):
        """Add made-up rows ``(id, employee, hour)`` and ``(id, hour)`` to both tables, then run the stream to their end."""
        rows = {
            "user_accounts": [(i, f"u{i}", f"{i}@x.org", "h", None, employee, True, start + dt.timedelta(hours=hour)) for i, employee, hour in accounts],
            "employees": [
                (i, "A", "B", f"{i}@x.org", None, None, None, "ACTIVE", start + dt.timedelta(hours=hour), None) for i, hour in employees
            ],
        }
        for name, new in rows.items():
            spark.createDataFrame(new, SPECS[name].struct).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
        found = link_accounts(spark, f"{folder}/user_accounts", f"{folder}/employees", run, disorder="1 hour").collect()
        return {r["id"]: r["outcome"] for r in found}

    # Three accounts come first; one of them belongs to nobody.
    assert arrive([(1, 10, 0), (2, 20, 1), (3, 30, 1), (4, None, 1)], [(5, 0)]) == {1: "waiting", 2: "waiting", 3: "waiting"}
    assert arrive([(5, 10, 2)], [(10, 1)]) == {1: "waited", 2: "waiting", 3: "waiting", 5: "at_once"}
    # Exactly twelve hours are in time. The last rows move the clock on, which ends the wait of account 3.
    arrive([], [(20, 13)])
    arrive([(6, 60, 40)], [(60, 40)])
    assert arrive([(7, 60, 41)], [(61, 41)]) == {1: "waited", 2: "waited", 3: "timed_out", 5: "at_once", 6: "at_once", 7: "at_once"}


def test_no_employee_needs_a_python_call(spark, sf01, monkeypatch):
    monkeypatch.setattr(accounts, "run_to_state", lambda updates, *_, **__: updates)
    linked = link_accounts(spark, f"{sf01}/user_accounts.parquet", f"{sf01}/employees.parquet", "unused")
    plan = linked._jdf.queryExecution().analyzed().toString()
    assert linked.isStreaming and "Join LeftOuter" in plan and "InPySpark" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_linked_accounts_match_sql(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    assert_same(link_waiting_accounts_stream(spark, folder), duck(folder), LINK_WAITING_ACCOUNTS_SQL)
