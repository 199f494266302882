"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next one's ``docs``, so a stage that
fails is repeated alone. All but the last keep the columns of ``documents``.
Empty tables pass through every stage; NULL texts count as empty, and the
language stage removes them. ``sf_dir`` holds the tables that the classifiers
learn from: ``documents`` with its ``lang``, and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.llm import exact_dedup, language_id, packing, simhash, toxicity
from staffline.sources.store import new_run_folder, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    known = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return toxicity.keep_clean(docs, toxicity.learn(known, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in a language that covers enough of it."""
    return language_id.keep_identified(docs, language_id.learn(spark.read.parquet(f"{sf_dir}/documents.parquet")))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    folder = new_run_folder(spark, "remove_exact_copies")
    index = exact_dedup.DigestIndex(spark, f"{folder}/index")
    return exact_dedup.keep_first_copies(docs, exact_dedup.deduplicate(docs, index, folder))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class."""
    return simhash.keep_first_of_class(docs, simhash.near_duplicate_classes(docs, new_run_folder(spark, "remove_near_copies")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences that hold what is left, whole."""
    return packing.pack_texts(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; every stage's result stays in the run's folder."""
    folder = new_run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), folder, name)
    return docs
