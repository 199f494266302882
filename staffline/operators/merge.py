"""Keyed writes: insert-if-absent, appends with fresh ids, upserts by name, lookups.

Every write returns DataFrames; nothing is changed in place. Text keys
match ignoring case and accents with white space significant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions.text import folded
from staffline.operators.dealing import dealt
from staffline.operators.ids import assign_ids
from staffline.schema import NOW, SPECS, TODAY
from staffline.sources.issued import next_id

# Tasks that share the rows of one join key.
SPREAD = 8
# Looked-up rows that are sent whole to every executor, some 100 bytes each.
SENT_WHOLE = 1_000_000


def key_condition(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str, bool]]) -> Column:
    """AND of ``left.a == right.b`` per pair; text pairs compare folded."""
    cond = None
    for a, b, text in pairs:
        c = (folded(left[a]) == folded(right[b])) if text else (left[a] == right[b])
        cond = c if cond is None else cond & c
    return cond


def insert_if_absent(candidates: DataFrame, target: DataFrame, pairs: list[tuple[str, str, bool]]) -> DataFrame:
    """Candidates whose load key is not in ``target``; repeats within the batch are kept.

    Plain (not NULL-safe) equality, as a correlated NOT EXISTS has: a
    candidate with a NULL key part is never considered present.
    """
    tgt = target.select(*[F.col(b).alias(f"_t_{b}") for _, b, _ in pairs])
    renamed = [(a, f"_t_{b}", text) for a, b, text in pairs]
    return candidates.join(tgt, key_condition(candidates, tgt, renamed), "left_anti")


def append_with_ids(target: DataFrame, rows: DataFrame, order_by: list[str | Column]) -> DataFrame:
    """``rows`` numbered after the largest id of ``target``, in ``order_by`` order."""
    return assign_ids(rows, order_by, next_id(target))


def with_defaults(rows: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    """``rows`` and every column of ``table`` they omit, at its declared default; ``id`` is left out."""
    moment = {NOW: now, TODAY: now.date()}
    omitted = [c for c in SPECS[table].columns if c.name != "id" and c.name not in rows.columns]
    values = [F.lit(moment.get(c.default, c.default)).cast(c.dtype).alias(c.name) for c in omitted]
    return rows.select("*", *values)


def each_with(rows: DataFrame, dim: DataFrame) -> DataFrame:
    """Every row of ``rows`` once per row of the reference table ``dim``.

    ``dim`` is a fixed table of policies or roles that does not grow with the
    data. It is carried into the plan as a literal array that each row
    explodes, so the large side is neither shuffled nor joined.
    """
    found = dim.collect()
    fields = dim.schema.fields
    if not found:
        return rows.select(*rows.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in fields]).filter(F.lit(False))
    arr = F.array(*[F.struct(*[F.lit(r[f.name]).cast(f.dataType).alias(f.name) for f in fields]) for r in found])
    return rows.select(*rows.columns, F.explode(arr).alias("_each")).select(*rows.columns, *[F.col(f"_each.{f.name}").alias(f.name) for f in fields])


def attach(df: DataFrame, column: str, found: DataFrame, sent_whole: int = SENT_WHOLE) -> DataFrame:
    """Left join of ``df`` with ``found`` on ``column``; ``found`` has one row per value of its first column.

    Up to ``sent_whole`` rows of ``found`` go to every executor, and ``df`` stays
    where it is. Of more rows, each task gets a part. One manager may stand in a
    third of all rows, so the rows of a value are then dealt over ``SPREAD`` tasks by
    their ``id``, and each task gets its own copy of the value's row. NULLs match
    nothing and are dealt the same way. A task holds its part of ``found`` in memory,
    and the rows of ``df`` pass by it unsorted.
    """
    value = F.col(found.columns[0]).cast("bigint").alias("_key")
    size = found.count()
    if size <= sent_whole:
        return df.withColumn("_key", F.col(column).cast("bigint")).join(F.broadcast(found.select(value, "*")), "_key", "left").drop("_key")
    row = F.xxhash64("id")
    rows = df.withColumn("_null", F.col(column).isNull()).withColumn("_task", F.pmod(row, F.lit(SPREAD)).cast("int"))
    rows = rows.withColumn("_key", F.coalesce(F.col(column).cast("bigint"), row))
    copies = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_task")
    known = found.select(F.lit(False).alias("_null"), value, "*", copies)
    by = ["_null", "_key", "_task"]
    rows, known = (dealt(side, by, size * SPREAD) for side in (rows, known))
    # Spark's estimate of a table's size leaves the copies out, and could send them all to every executor.
    return rows.join(known.hint("shuffle_hash"), by, "left").drop(*by)


def flag_present(df: DataFrame, column: str, ids: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's ``column`` is one of ``ids`` (one column of distinct values)."""
    found = attach(df, column, ids.select(F.col(ids.columns[0]).alias("_value")))
    return found.withColumn(flag, F.col("_value").isNotNull()).drop("_value")


def lookup_by_name(values: DataFrame, value_col: str, dim: DataFrame, dim_name: str = "name") -> DataFrame:
    """Resolve distinct text values against a dimension by folded name.

    Returns ``value_col`` (as stored), ``matches`` (number of matching
    dimension rows) and ``match_id`` (the smallest matching id). The distinct
    values are few compared with the rows carrying them, so the collated
    join runs on small inputs and callers join the result back on the
    exact stored value.
    """
    distinct = values.select(value_col).filter(F.col(value_col).isNotNull()).distinct()
    d = dim.select(F.col("id").alias("_dim_id"), F.col(dim_name).alias("_dim_name"))
    joined = distinct.join(d, folded(distinct[value_col]) == folded(d["_dim_name"]), "left")
    return joined.groupBy(value_col).agg(
        F.count("_dim_id").alias("matches"), F.min("_dim_id").alias("match_id")
    )


def upsert_by_name(
    target: DataFrame,
    batch: DataFrame,
    update_cols: list[str],
    name_col: str = "name",
    order_col: str = "ord",
) -> DataFrame:
    """Merge a small literal batch into a dimension keyed by folded name.

    Every existing row whose name matches a batch row takes the batch's
    ``update_cols`` (NULLs included) and keeps its id; unmatched batch rows
    are appended with ids after the largest, in ``order_col`` order.
    Returns the whole table in its new state, with the target's columns.
    """
    b = batch.select(*[F.col(c).alias(f"_b_{c}") for c in batch.columns])
    cond = folded(target[name_col]) == folded(b[f"_b_{name_col}"])
    matched = target.join(b, cond, "left")
    cols = []
    for c in target.columns:
        if c in update_cols:
            cols.append(F.when(F.col(f"_b_{order_col}").isNotNull(), F.col(f"_b_{c}")).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    updated = matched.select(*cols)
    fresh = batch.join(target, folded(batch[name_col]) == folded(target[name_col]), "left_anti")
    fill = [F.col(c).cast(target.schema[c].dataType).alias(c) if c in batch.columns else F.lit(None).cast(target.schema[c].dataType).alias(c)
            for c in target.columns if c != "id"]
    added = append_with_ids(target, fresh.select(order_col, *fill), [order_col]).select(*target.columns)
    return updated.unionByName(added)
