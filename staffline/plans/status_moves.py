"""Do cases and requests only move between allowed statuses?

Every leave request, grievance and resignation has a log of its status changes.
Each logged change is compared with the one before it and with the moves that
the table allows, and the last one with the row as it is now. Statuses compare
trimmed and ignoring case, so a change of spelling is no move.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.text import normalised_status, sorted_problems
from staffline.operators.blocks import BLOCK_BITS, with_previous
from staffline.plans.cases import status_transition_findings
from staffline.plans.common import tables

# Where each status may lead. The first one of a table is that of a new row.
MOVES: dict[str, dict[str, tuple[str, ...]]] = {
    "leave_requests": {"PENDING": ("APPROVED", "REJECTED", "CANCELLED"), "APPROVED": ("CANCELLED",), "REJECTED": (), "CANCELLED": ()},
    "grievances": {"OPEN": ("IN_REVIEW", "RESOLVED", "DISMISSED"), "IN_REVIEW": ("RESOLVED", "DISMISSED"), "RESOLVED": (), "DISMISSED": ()},
    "resignations": {"SUBMITTED": ("ACCEPTED", "RETRACTED"), "ACCEPTED": ("RETRACTED",), "RETRACTED": ()},
}
HISTORIES = {"leave_requests": "leave_request_history", "grievances": "grievance_history", "resignations": "resignation_history"}


def may_follow(moves: Mapping[str, tuple[str, ...]], old: Column, new: Column) -> Column:
    return F.concat_ws(">", old, new).isin([f"{a}>{b}" for a, after in moves.items() for b in after])


def history_findings(table: str, history: DataFrame, current: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """One row for each problem of each logged change, and of each row whose log does not lead to its status.

    ``entry_missing``: the log does not begin with the row's entry.
    ``entered_late``: the row was entered with another status than a new one.
    ``unlogged_change``: the old status is not where the change before led, but
    may follow from it; ``wrong_old_status``: it may not.
    ``reopened``: a closed row changed to a status that it could have had before;
    ``move_not_allowed``: any other change that the table does not allow.
    ``unknown_status``: the new status is not among the declared ones.
    For rows as they are now: ``unlogged_change`` if the status is not the last
    one logged, and ``history_missing``. Logs of deleted rows are checked too.
    """
    moves = MOVES[table]
    first, known = next(iter(moves)), list(moves)
    closed = [status for status, after in moves.items() if not after]
    changes = history.select(
        F.col("row_id").alias("row_key"),
        F.col("id").alias("change_id"),
        "old_status",
        F.col("new_status").alias("status"),
        normalised_status("old_status").alias("old"),
        normalised_status("new_status").alias("new"),
    )
    followed = with_previous(changes, ["row_key"], "change_id", ["new"], "before", block_bits)
    old, new, before = F.col("old"), F.col("new"), F.col("before.new")
    entry, broken = F.col("before").isNull(), F.col("before").isNotNull() & ~old.eqNullSafe(before)
    both_known = old.isin(known) & new.isin(known)
    refused = F.coalesce(both_known & (old != new) & ~may_follow(moves, old, new), F.lit(False))
    reopened = F.coalesce(old.isin(closed) & ~new.isin(closed) | may_follow(moves, new, old), F.lit(False))
    problems = sorted_problems(
        ("entry_missing", entry & old.isNotNull()),
        ("entered_late", old.isNull() & new.isin(known) & (new != first)),
        ("unlogged_change", broken & may_follow(moves, before, old)),
        ("wrong_old_status", broken & ~may_follow(moves, before, old)),
        ("reopened", refused & reopened),
        ("move_not_allowed", refused & ~reopened),
        ("unknown_status", ~F.coalesce(new.isin(known), F.lit(False))),
    )
    logged = followed.select("row_key", "change_id", "old_status", "status", F.explode(problems).alias("problem"))

    last = changes.groupBy("row_key").agg(F.max_by("new", "change_id").alias("last"), F.max_by("status", "change_id").alias("old_status"))
    now = current.select(F.col("id").alias("row_key"), "status").join(last, "row_key", "left")
    differs = ~normalised_status("status").eqNullSafe(F.col("last"))
    unlogged = now.filter(differs).select(
        "row_key",
        F.lit(None).cast("bigint").alias("change_id"),
        "old_status",
        "status",
        F.when(F.col("last").isNull(), "history_missing").otherwise("unlogged_change").alias("problem"),
    )
    return logged.unionByName(unlogged).select(F.lit(table).alias("table_name"), "*")


def status_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Problems in the status logs of all three tables, and rows whose other columns contradict their status."""
    t = tables(spark, folder, *HISTORIES, *HISTORIES.values())
    found = [history_findings(table, t[history], t[table]) for table, history in HISTORIES.items()]
    states = status_transition_findings(t["grievances"], t["leave_requests"], t["resignations"])
    unlogged = [F.lit(None).cast("bigint").alias("change_id"), F.lit(None).cast("string").alias("old_status")]
    rows = states.select("table_name", "row_key", *unlogged, "status", "problem")
    return functools.reduce(DataFrame.unionByName, [*found, rows])
