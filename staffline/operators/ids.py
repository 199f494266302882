"""Dense surrogate ids for appended rows.

New rows get ids ``start_after + 1, start_after + 2, ...`` in a given order,
without a single-partition window: the rows are range-partitioned and sorted
by the order key, checkpointed so that partition contents are fixed, counted
per partition (one small row per partition), and each row's id is its
partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.sources.store import checkpointed

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def assign_ids(df: DataFrame, order_by: list[str | Column], start_after: int, id_col: str = "id") -> DataFrame:
    """Number the rows of ``df`` densely after ``start_after`` in ``order_by`` order.

    ``order_by`` must be a total order on the rows for the numbering to be
    repeatable. The result has ``id_col`` first, then the other columns.
    """
    ordered = checkpointed(df.orderBy(*order_by))
    tagged = ordered.withColumn("_mono", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mono", _POS_BITS))
    counts = sorted((r["_part"], r["count"]) for r in tagged.groupBy("_part").count().collect())
    if not counts:
        return df.select(F.lit(None).cast("bigint").alias(id_col), *[c for c in df.columns if c != id_col]).limit(0)
    offsets = [start_after + done for done in accumulate([0] + [n for _, n in counts[:-1]])]
    base = np.zeros(counts[-1][0] + 1, np.int64)  # offset by partition number, looked up by position
    base[[part for part, _ in counts]] = offsets
    pos = F.col("_mono") - F.shiftleft(F.col("_part"), _POS_BITS)
    new_id = (F.get(F.lit(base), F.col("_part").cast("int")) + pos + F.lit(1)).cast("bigint")
    rest = [c for c in df.columns if c != id_col]
    return tagged.select(new_id.alias(id_col), *rest)

