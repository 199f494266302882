"""Order statistics inside groups that stay exact and parallel when one group is huge.

A window partitioned by a key puts the whole key into one task, so a key
holding a large share of the rows serialises the job on one executor. The
operators here sort globally instead: range partitioning splits a big group
over many partitions, each partition counts locally, and a table of at most
two rows per partition carries the counts across partition borders.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.sources.store import checkpointed, shared_root

# Rows that one task sorts, whatever the size of the table.
SORTED_ROWS = 1 << 20


def _group_ids(pdf: pd.DataFrame, group_cols: list[str]):
    """1-based ids of the runs of equal group keys in a sorted batch; NULLs equal NULLs."""
    starts = pd.Series(False, index=pdf.index)
    for c in group_cols:
        col = pdf[c]
        prev = col.shift()
        starts |= ~((col == prev) | (col.isna() & prev.isna()))
    starts.iloc[0] = True
    return starts.cumsum().to_numpy()


def _key_at(pdf: pd.DataFrame, group_cols: list[str], i: int) -> tuple:
    return tuple(None if pd.isna(v) else v for v in pdf[group_cols].iloc[i].tolist())


def running_count(df: DataFrame, group_cols: list[str], sort_cols: list[str], flag_col: str, out_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: rows with ``flag_col`` = 1 that come before each row in its group.

    Rows are ordered by ``sort_cols`` inside a group; ``sort_cols`` must make
    the order total. They are sorted in
    ``partitions`` tasks, by default as many as other shuffles have. One Arrow pass over the globally sorted rows yields each
    row's count within its partition and, per partition, the flag totals of
    its first and last group, the only groups that can cross its borders.
    That output is checkpointed, so the counts and the totals come from the
    same partition contents even when tasks are retried.
    """
    spark = df.sparkSession
    shared_root(spark)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(partitions, *group_cols, *sort_cols).sortWithinPartitions(*group_cols, *sort_cols)
    in_schema = ordered.schema
    names = [f.name for f in in_schema.fields]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in in_schema.fields]
        + [
            T.StructField("_pid", T.IntegerType(), False),
            T.StructField("_local", T.LongType(), False),
            T.StructField("_edge", T.IntegerType(), False),
            T.StructField("_total", T.LongType(), False),
        ]
    )

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        first_key = last_key = None
        first_total = last_total = 0
        first_closed = False
        for pdf in batches:
            if pdf.empty:
                continue
            flags = pdf[flag_col].astype("int64").to_numpy()
            gid = _group_ids(pdf, group_cols)
            sums = pd.Series(flags).groupby(gid).sum()
            before = pd.Series(flags).groupby(gid).cumsum().to_numpy() - flags
            head = _key_at(pdf, group_cols, 0)
            if first_key is None:
                first_key = last_key = head
            if head == last_key:
                # The batch's first group continues the previous batch's last one.
                before[gid == 1] += last_total
                last_total += int(sums.loc[1])
            else:
                first_closed = True
                last_key, last_total = head, int(sums.loc[1])
            if not first_closed:
                first_total += int(sums.loc[1])
            if gid[-1] > 1:
                first_closed = True
                last_key, last_total = _key_at(pdf, group_cols, len(pdf) - 1), int(sums.loc[gid[-1]])
            out = pdf.copy()
            out["_pid"] = pid
            out["_local"] = before
            out["_edge"] = -1
            out["_total"] = 0
            yield out
        if first_key is None:
            return
        edges = [(0, first_key, first_total)] + ([(1, last_key, last_total)] if first_closed else [])
        rows = []
        for edge, key, total in edges:
            values = dict.fromkeys(names)
            values.update(zip(group_cols, key))
            rows.append({**values, "_pid": pid, "_local": 0, "_edge": edge, "_total": total})
        yield pd.DataFrame(rows, columns=[*names, "_pid", "_local", "_edge", "_total"])

    counted = checkpointed(ordered.mapInPandas(counts, out_schema))
    local = counted.filter(F.col("_edge") < 0)
    edge_rows = counted.filter(F.col("_edge") >= 0).select("_pid", "_edge", *group_cols, "_total")
    # A group's offset in a partition is what it holds in all earlier
    # partitions; a group has at most one edge row per partition.
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        edge_rows.withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0)))
        .filter(F.col("_edge") == 0)
        .select("_pid", *group_cols, "_offset")
    )
    # At most one row per partition: small by construction, so broadcast it.
    joined = local.join(
        F.broadcast(offsets.withColumnRenamed("_pid", "_opid").select("_opid", *[F.col(c).alias(f"_o_{c}") for c in group_cols], "_offset")),
        [local["_pid"] == F.col("_opid")] + [local[c].eqNullSafe(F.col(f"_o_{c}")) for c in group_cols],
        "left",
    )
    return joined.select(
        *[local[c] for c in df.columns],
        (local["_local"] + F.coalesce(F.col("_offset"), F.lit(0))).cast("bigint").alias(out_col),
    )


def count_later_but_earlier(
    points: DataFrame, key_cols: list[str], seq_col: str, time_col: str, out_col: str
) -> DataFrame:
    """For every point, the points of its key with a larger ``seq_col`` and a strictly smaller ``time_col``.

    Pairs are never formed. For a pair ``a.seq < b.seq`` of one key there is
    exactly one bit level ``l`` where both share ``seq >> (l + 1)`` and
    ``a`` has bit ``l`` clear while ``b`` has it set (the highest differing
    bit). Each point therefore appears once per level, as a query where its
    bit is clear and as data where it is set, and a running count of data
    rows by time inside every (key, level, block) answers all queries of the
    level. Rows grow by the bit length of the ``seq_col`` range, about
    ``log2(n)``. ``seq_col`` must be unique within a key.
    """
    bounds = points.agg(F.min(seq_col).alias("lo"), F.max(seq_col).alias("hi"), F.count(F.lit(1)).alias("rows")).first()
    if bounds["lo"] is None:
        return points.select(*key_cols, seq_col, time_col, F.lit(0).cast("bigint").alias(out_col)).limit(0)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    levels = max(1, (hi - lo).bit_length())
    rel = (F.col(seq_col) - F.lit(lo)).cast("bigint")
    expanded = points.select(
        *key_cols,
        F.col(seq_col).alias("_seq"),
        F.col(time_col).alias("_time"),
        F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("_level"),
        rel.alias("_rel"),
    ).select(
        *key_cols,
        "_seq",
        "_time",
        "_level",
        F.expr("shiftright(_rel, _level + 1)").alias("_block"),
        F.expr("shiftright(_rel, _level) & 1").cast("int").alias("_flag"),
    )
    # At equal times a query sorts before data, so only strictly earlier data counts.
    partitions = max(points.sparkSession.sparkContext.defaultParallelism, bounds["rows"] * levels // SORTED_ROWS + 1)
    counted = running_count(expanded, [*key_cols, "_level", "_block"], ["_time", "_flag", "_seq"], "_flag", "_before", partitions)
    per_point = counted.groupBy(*key_cols, "_seq", "_time").agg(
        F.sum(F.when(F.col("_flag") == 0, F.col("_before")).otherwise(F.lit(0))).cast("bigint").alias(out_col)
    )
    return per_point.withColumnRenamed("_seq", seq_col).withColumnRenamed("_time", time_col)
