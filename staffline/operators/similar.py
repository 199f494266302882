"""Pairs of texts that differ by at most one character, without comparing all with all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_one_left_out(text: Column) -> Column:
    """Hashes of the text and of all texts that lack one of its characters.

    Two texts at distance 0 or 1 share at least one of these: the shorter text
    itself, or what both have left without the character that differs.
    """
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))
    keys = F.when(F.length(text) > 0, F.concat(F.array(text), shorter)).otherwise(F.array(text))
    return F.array_distinct(F.transform(keys, lambda key: F.xxhash64(key)))


def nearly_equal(left: DataFrame, right: DataFrame, text: str) -> DataFrame:
    """``left_text, right_text, distance`` for all distinct texts of both sides at distance 0 or 1.

    The distance counts inserted, deleted and replaced characters. Both sides
    are reduced to distinct texts first, so a text that many rows share is
    compared once; NULL texts match nothing.
    """
    sides = []
    for name, rows in (("left_text", left), ("right_text", right)):
        texts = rows.select(F.col(text).alias(name)).filter(F.col(name).isNotNull()).distinct()
        sides.append(texts.select(name, F.explode(with_one_left_out(F.col(name))).alias("key")))
    pairs = sides[0].join(sides[1], "key").select("left_text", "right_text").distinct()
    return pairs.withColumn("distance", F.levenshtein("left_text", "right_text")).filter("distance <= 1")
