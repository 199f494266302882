"""What came before each row of its group, and runs of equal rows, however long the group is.

A window over a whole group puts it into one task. Here a group is cut into
blocks of consecutive sequence numbers, which hold a bounded number of rows
since the numbers are unique. Each block is looked at alone, and a summary of
one row for each block carries the state from block to block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A block spans two to this many sequence numbers.
BLOCK_BITS = 20


def with_previous(rows: DataFrame, keys: list[str], seq: str, columns: list[str], name: str, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Add the struct ``name``: ``columns`` of the row before in the same group, NULL for the group's first row.

    ``seq`` orders a group and is unique within it. NULL keys equal each other.
    """
    value = F.struct(*columns)
    blocked = rows.withColumn("_block", F.shiftright(F.col(seq).cast("bigint"), block_bits))
    within = Window.partitionBy(*keys, "_block").orderBy(seq)
    lasts = blocked.groupBy(*keys, "_block").agg(F.max_by(value, F.col(seq)).alias("_last"))
    carried = F.lag("_last").over(Window.partitionBy(*keys).orderBy("_block"))
    # Groups that lie in one block, which most do, leave nothing to join.
    earlier = lasts.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_block").alias("_at"), carried.alias("_earlier")).filter("_earlier IS NOT NULL")
    same_block = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys] + [F.col("_block") == F.col("_at")]
    found = blocked.withColumn("_before", F.lag(value).over(within)).join(earlier, same_block, "left")
    return found.select(*[F.col(c) for c in rows.columns], F.coalesce("_before", "_earlier").alias(name))


def with_run_number(rows: DataFrame, keys: list[str], seq: str, columns: list[str], number: str, begins: str, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Add ``number``, counting from 1 a group's runs of rows equal in ``columns``, and ``begins``, true for the first row of a run.

    ``seq`` orders a group and is unique within it. NULLs equal each other.
    """
    value = F.struct(*columns)
    within = Window.partitionBy(*keys, "_block").orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    blocked = rows.withColumn("_block", F.shiftright(F.col(seq).cast("bigint"), block_bits))
    before = F.lag(value).over(Window.partitionBy(*keys, "_block").orderBy(seq))
    marked = blocked.withColumn("_before", before).withColumn("_changed", F.col("_before").isNotNull() & ~F.col("_before").eqNullSafe(value))
    counted = marked.withColumn("_changes", F.count_if("_changed").over(within))

    blocks = counted.groupBy(*keys, "_block").agg(
        F.min_by(value, F.col(seq)).alias("_first"), F.max_by(value, F.col(seq)).alias("_last"), F.max("_changes").alias("_inside")
    )
    across = Window.partitionBy(*keys).orderBy("_block")
    entered = blocks.withColumn("_entered", F.lag("_last").over(across)).withColumn("_opens", ~F.col("_entered").eqNullSafe(F.col("_first")))
    ended = F.sum(F.col("_opens").cast("bigint") + F.col("_inside")).over(across.rowsBetween(Window.unboundedPreceding, 0))
    # Groups that lie in one block, which most do, leave nothing to join.
    later = entered.withColumn("_start", ended - F.col("_inside")).filter("_entered IS NOT NULL")
    carried = later.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_block").alias("_at"), "_start", "_opens")
    same_block = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys] + [F.col("_block") == F.col("_at")]
    return counted.join(carried, same_block, "left").select(
        *[F.col(c) for c in rows.columns],
        (F.coalesce("_start", F.lit(1)) + F.col("_changes")).cast("bigint").alias(number),
        F.when(F.col("_before").isNull(), F.coalesce("_opens", F.lit(True))).otherwise(F.col("_changed")).alias(begins),
    )


def in_disorder(rows: DataFrame, keys: list[str], seq: str, time: str, block_bits: int = BLOCK_BITS) -> DataFrame:
    """The ``rows`` for which another one of the group has a larger ``seq`` and an earlier ``time``, or a smaller and a later one.

    ``seq`` is unique within a group. NULL keys equal each other, and a NULL
    ``time`` comes before all others.
    """
    # As a struct, keys that are NULL equal each other in joins, too, and rows stay where the windows need them.
    others = [c for c in rows.columns if c not in keys]
    at = F.coalesce(F.unix_micros(time), F.lit(-(1 << 63))).alias("_time")
    blocked = rows.select(F.struct(*keys).alias("_group"), F.shiftright(F.col(seq).cast("bigint"), block_bits).alias("_block"), at, *others)
    spans = blocked.groupBy("_group", "_block").agg(F.min("_time").alias("_first"), F.max("_time").alias("_last"))
    across = Window.partitionBy("_group")
    earlier = F.max("_last").over(across.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    later = F.min("_first").over(across.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1))
    # Blocks whose times do not reach into those of others, which are most, leave nothing to join.
    mixed = spans.withColumn("_earlier", earlier).withColumn("_later", later).filter("_earlier > _first OR _later < _last")

    within = Window.partitionBy("_group", "_block")
    before = F.max("_time").over(within.orderBy(seq).rowsBetween(Window.unboundedPreceding, 0))
    after = F.min("_time").over(within.orderBy(F.desc(seq)).rowsBetween(Window.unboundedPreceding, 0))
    found = blocked.withColumn("_before", before).withColumn("_after", after).join(mixed.drop("_first", "_last"), ["_group", "_block"], "left")
    disorder = found.filter("greatest(_before, _earlier) > _time OR least(_after, _later) < _time")
    return disorder.select(*[F.col("_group")[c].alias(c) if c in keys else F.col(c) for c in rows.columns])
