"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. New rows are
reduced to one row per distinct text, anti-joined with the index, which is
read bucket by bucket without a shuffle, and what is left is appended. The
index keeps with each digest the document that brought it, so repeating a
batch, after a failure say, gives the same answer and adds nothing.

Defined cases: a NULL text counts as empty, and all empty texts are equal. A
NULL ``doc_id`` never stays while an equal text has an id. Rows that repeat a
``doc_id`` with an equal text count in ``group_size`` and share its decision;
``keep_first_copies`` returns one of them. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.sources.store import new_run_folder, write_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space replaced by one space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256))


class DigestIndex:
    """``digest, keep_id`` of every distinct text accepted so far, stored in ``folder``.

    ``buckets`` counts when the index is new; afterwards the stored number holds.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64) -> None:
        self.spark = spark
        root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        layout = f"{folder}/layout"
        if files.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{layout}/_SUCCESS")):
            buckets = spark.read.parquet(layout).first()["buckets"]
        else:
            spark.range(1).select(F.lit(buckets).alias("buckets")).write.mode("overwrite").parquet(layout)
        self.buckets = buckets
        self.name = f"text_digests_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}/digests'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, digests: DataFrame) -> None:
        """Add ``digest, keep_id`` rows, one new file per bucket."""
        digests.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.name)


def deduplicate(docs: DataFrame, index: DigestIndex, folder: str) -> DataFrame:
    """Decide for every row of ``docs`` (``doc_id, text``) whether it stays, and extend the index.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``: the document
    that stays for this text (from an earlier batch if the index knew it), the
    rows of this batch with this text, and whether this row stays. ``folder``
    takes the small tables of digests in between.
    """
    digests = write_table(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), folder, "digests")
    # The map side reduces copies before the shuffle, so a text that fills a
    # third of the table costs one row per task here.
    texts = write_table(
        digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), folder, "texts"
    )
    index.append(texts.join(index.read(), "digest", "left_anti"))
    known = index.read().withColumnRenamed("keep_id", "known_id")
    # Stored before the last join: both of its sides are then plain scans, and
    # Spark splits the partition of a digest that very many rows share.
    answers = write_table(texts.join(known, "digest").select("digest", F.col("known_id").alias("keep_id"), "group_size"), folder, "answers")
    return digests.join(answers, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def keep_first_copies(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``deduplicate`` keeps, with all their columns."""

    def record(digest_hex: Column) -> Column:
        return F.concat_ws(":", F.col("doc_id").cast("string"), digest_hex)

    stay = decisions.filter("kept").select(record(F.col("text_sha256")).alias("record"))
    rows = docs.select(record(F.lower(F.hex(text_digest(F.col("text"))))).alias("record"), F.struct("*").alias("row"))
    once = Window.partitionBy("record").orderBy("record")
    return rows.join(stay, "record", "left_semi").withColumn("copy", F.row_number().over(once)).filter("copy = 1").select("row.*")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group of equal texts."""
    folder = new_run_folder(spark, "exact_duplicates")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return deduplicate(docs, DigestIndex(spark, f"{folder}/index"), folder)


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
), groups AS (
  SELECT text_sha256, min(doc_id) AS keep_id, count(*) AS group_size FROM texts GROUP BY text_sha256
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM texts JOIN groups USING (text_sha256)
"""
