"""What each quality filter removes, for every order in which the filters can run.

A filter that runs late finds its documents gone already, so its count says
more about the order than about the filter. The audit reduces all documents to
counts per combination of failed filters (a mask with one bit a filter). A
recursive query then extends every sequence of filters by each unused one and
tells, for each mask, what this step does to the documents that have it. The
recursion works on masks alone and so stays as small for any corpus.

Defined cases: a NULL text counts as empty and a NULL language as the part
``''``. Of rows with equal texts, those with the smallest ``doc_id`` pass the
``repeated`` filter, also where that id itself repeats; a NULL id comes after
all others. A document with several rows of labels has what any of them says.
An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.sources.store import new_run_folder, write_table

WORD_BREAK = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LAST_ID = 2**63 - 1

# The filter that needs the whole table rather than a text of its own.
REPEATED = "E"


def text_failures() -> dict[str, Column]:
    """Whether ``text`` with its ``words`` fails, by the filter's letter."""
    text, n_words = F.col("text"), F.size("words")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {
        "A": n_words < 100,
        "B": 100 * F.size(F.array_distinct("words")) < 80 * n_words,
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, good, toxic, docs``: how many documents fail the same filters.

    Texts travel as digests. A text that fills a third of the table costs one
    row a task when its copies meet, because counts are taken before that.
    """
    text = F.coalesce("text", F.lit(""))
    own = docs.select(
        F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        text.alias("text"),
        F.array_remove(F.split(text, WORD_BREAK), "").alias("words"),
    )
    letters = text_failures()
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(letters.values())), F.lit(0))
    judged = own.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = judged.join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])

    kind = ["digest", "part", "mask", "good", "toxic"]
    copies = known.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("docs"))
    texts = copies.groupBy(*kind).agg(F.sum("docs").alias("docs"), F.min(F.struct("doc_id", "docs")).alias("first"))
    # At most one row for each part and pair of labels shares a digest here.
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    passing = F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.docs")).otherwise(0)
    split = texts.withColumn("smallest", smallest).select(
        "part",
        "good",
        "toxic",
        F.inline(
            F.array(
                F.struct(F.col("mask"), passing.alias("docs")),
                F.struct(F.col("mask").bitwiseOR(F.lit(1 << len(letters))).alias("mask"), (F.col("docs") - passing).alias("docs")),
            )
        ),
    )
    return split.filter("docs > 0").groupBy("part", "mask", "good", "toxic").agg(F.sum("docs").alias("docs"))


EVERY_ORDER = """
WITH RECURSIVE steps(mask, prefix, applied, step, kept, removed, redundant, alone) AS (
  SELECT CAST(id AS INT), '', 0, 0, true, false, false, false FROM range(1 << :filters)
  UNION ALL
  SELECT
    mask,
    prefix || letter,
    applied | bit,
    step + 1,
    mask & (applied | bit) = 0,
    mask & bit <> 0 AND mask & applied = 0,
    mask & bit <> 0 AND mask & applied <> 0,
    mask = bit
  FROM steps
  LATERAL VIEW inline(transform(sequence(1, :filters), i -> struct(substr(:letters, i, 1), shiftleft(1, i - 1)))) AS letter, bit
  WHERE applied & bit = 0 AND step < :filters
),
prefixes AS (
  SELECT
    part,
    prefix,
    step,
    sum(if(kept, docs, 0)) AS kept,
    sum(if(removed, docs, 0)) AS removed,
    sum(if(redundant, docs, 0)) AS redundant,
    sum(if(alone, docs, 0)) AS unique_fails,
    sum(if(removed AND good, docs, 0)) AS good_lost,
    sum(if(removed AND toxic, docs, 0)) AS toxic_lost
  FROM steps JOIN {cells} USING (mask)
  WHERE step > 0
  GROUP BY part, prefix, step
),
orders AS (
  SELECT prefix AS filter_order, left(prefix, n) AS prefix
  FROM steps LATERAL VIEW explode(sequence(1, :filters)) AS n
  WHERE step = :filters AND mask = 0
)
SELECT
  part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
  sum(removed) OVER (PARTITION BY part, right(prefix, 1)) AS shapley
FROM prefixes JOIN orders USING (prefix)
"""


def every_order(cells: DataFrame, letters: str) -> DataFrame:
    """One row for each part, order of the filters and step, from ``failure_masks`` rows.

    Bit ``i`` of a mask belongs to the ``i``-th letter. ``shapley`` sums what a
    filter removes over all orders.
    """
    return cells.sparkSession.sql(EVERY_ORDER, args={"filters": len(letters), "letters": letters}, cells=cells)


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five filters in all 120 orders over all documents, for each language."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    cells = write_table(failure_masks(docs, labels), new_run_folder(spark, "filter_audit"), "failure_masks")
    return every_order(cells, "".join(text_failures()) + REPEATED)
