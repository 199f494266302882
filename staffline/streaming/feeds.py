"""Streaming jobs: the staff feed's current state and running leave status counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.dates import month_start, utc_date
from staffline.functions.text import email_key, normalised_status
from staffline.schema import LEAVE_REQUESTS, STAFF_CHANGES
from staffline.sources.store import new_run_folder, write_table
from staffline.sources.tables import table_path
from staffline.streaming.state import run_to_state, table_stream


def newest_person_state(feed: DataFrame) -> DataFrame:
    """Per person (trimmed, lower-cased email): newest message by ``change_seq`` and message count.

    Works on a stream or a batch. Redelivered copies are dropped by
    ``change_seq`` first, so ``messages`` counts distinct changes; the newest
    message wins whatever order messages or files arrive in. A copy may come
    at any time, so a stream remembers every ``change_seq``: that state is
    spread evenly over all tasks and kept on disk.
    """
    distinct = feed.dropDuplicates(["change_seq"])
    latest = F.max(F.struct("change_seq", "first_name", "last_name", "department_name", "status", "changed_at"))
    agg = distinct.groupBy(email_key("email").alias("email_key")).agg(latest.alias("_n"), F.count(F.lit(1)).alias("messages"))
    return agg.select(
        "email_key",
        F.col("_n.change_seq").alias("change_seq"),
        F.col("_n.first_name").alias("first_name"),
        F.col("_n.last_name").alias("last_name"),
        F.col("_n.department_name").alias("department_name"),
        F.col("_n.status").alias("status"),
        F.col("_n.changed_at").alias("changed_at"),
        F.col("messages").cast("bigint"),
    )


def ingest_feed(spark: SparkSession, feed_path: str, run_folder: str) -> DataFrame:
    """Stream the feed into ``run_folder``; resumable from its checkpoint."""
    stream = table_stream(spark, feed_path, STAFF_CHANGES)
    return run_to_state(newest_person_state(stream), ["email_key"], run_folder)


def ingest_staff_changes_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "ingest_staff_changes_stream")
    path = table_path(folder, "staff_changes")
    ingest_feed(spark, path, run)
    # A restart from the same checkpoint finds nothing new and changes nothing.
    state = ingest_feed(spark, path, run)
    return write_table(state, run, "current_staff")


def status_counts(requests: DataFrame) -> DataFrame:
    """Requests per creation month (UTC) and trimmed, upper-cased status; stream or batch."""
    return requests.groupBy(
        month_start(utc_date("created_at")).alias("month"), normalised_status("status").alias("status")
    ).agg(F.count(F.lit(1)).alias("requests"))


def stream_status_counts(spark: SparkSession, requests_path: str, run_folder: str) -> DataFrame:
    stream = table_stream(spark, requests_path, LEAVE_REQUESTS)
    return run_to_state(status_counts(stream), ["month", "status"], run_folder)


def streaming_leave_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "streaming_leave_status_counts")
    path = table_path(folder, "leave_requests")
    stream_status_counts(spark, path, run)
    state = stream_status_counts(spark, path, run)
    return write_table(state, run, "leave_status_counts")
