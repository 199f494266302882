"""What changed between two states of a table, comparing rows only where something did."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.operators.merge import SENT_WHOLE
from staffline.sources.store import checkpointed

BUCKETS = 4096


def _hashed(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.select(F.col(key).alias("_key"), F.xxhash64(*sorted(df.columns)).alias("_row"), F.pmod(F.xxhash64(key), F.lit(buckets)).alias("_bucket"))


def checksums(df: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    """``bucket, rows, checksum`` of each bucket of keys, whatever the order of rows and files.

    Small enough to keep beside a stored table: one row for each bucket.
    """
    total = F.sum(F.col("_row").cast("decimal(20,0)")).alias("checksum")
    return _hashed(df, key, buckets).groupBy(F.col("_bucket").alias("bucket")).agg(F.count(F.lit(1)).alias("rows"), total)


def changed_rows(old: DataFrame, new: DataFrame, key: str = "id", buckets: int = BUCKETS) -> DataFrame:
    """``key, change, columns``: ``inserted``, ``updated`` or ``deleted`` rows, and which columns were updated.

    Both tables have the same columns and one row for each ``key``. Only the
    buckets whose checksums differ are looked at; of their rows, hashes are compared
    first, and whole rows only where those differ.
    """
    before, after = (checksums(df, key, buckets) for df in (old, new))
    sums = before.join(after.toDF("bucket", "rows_after", "checksum_after"), "bucket", "full")
    same = F.col("rows").eqNullSafe(F.col("rows_after")) & F.col("checksum").eqNullSafe(F.col("checksum_after"))
    differing = [r["bucket"] for r in sums.filter(~same).select("bucket").collect()]  # at most one for each bucket
    concerned = F.pmod(F.xxhash64(key), F.lit(buckets)).isin(differing)
    hashes = [_hashed(df.filter(concerned), key, buckets).select("_key", (F.col("_row").cast("decimal(20,0)") * sign).alias("_row")) for df, sign in ((old, 1), (new, -1))]
    changed = checkpointed(hashes[0].unionByName(hashes[1]).groupBy("_key").agg(F.sum("_row").alias("_row")).filter("_row <> 0").select("_key"))
    changed = F.broadcast(changed) if changed.count() <= SENT_WHOLE else changed
    sides = [df.join(changed, F.col(key) == F.col("_key"), "left_semi").select(F.col(key), F.struct(*[c for c in old.columns if c != key]).alias(side)) for df, side in ((old, "_old"), (new, "_new"))]
    paired = sides[0].join(sides[1], key, "full")
    updated = F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in sorted(old.columns) if c != key])
    change = F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNull(), "deleted").otherwise("updated")
    found = paired.select(key, change.alias("change"), F.filter(updated, lambda c: c.isNotNull()).alias("columns"))
    return found.withColumn("columns", F.when(F.col("change") == "updated", F.col("columns")).otherwise(F.array().cast("array<string>"))).filter(
        "change <> 'updated' OR size(columns) > 0"
    )
