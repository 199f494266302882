"""Held-out folds and bounded samples of labelled rows for training."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

STEPS = 1 << 30
# Fewer training texts than this of one kind are topped up.
LEAST_TEXTS = 8


def held_out(folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def sample_by_kind(rows: DataFrame, kind: str, most: int | Mapping[object, int]) -> DataFrame:
    """About ``most`` rows for each value of ``kind``, picked by a hash of ``doc_id``.

    Only counts per kind are shuffled. The final limit holds even where one
    ``doc_id`` fills much of the table.
    """
    counts = {r[kind]: r["count"] for r in rows.filter(F.col(kind).isNotNull()).groupBy(kind).count().collect()}
    wanted = {value: most if isinstance(most, int) else most.get(value, 0) for value in counts}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(kind) == F.lit(value), F.lit(wanted[value] / n)).otherwise(share)
    return rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(STEPS)) < share * STEPS).limit(2 * sum(wanted.values()))


def with_shortest(found: list[Row], labelled: DataFrame, texts: DataFrame, kind: str) -> list[Row]:
    """``found``, with the shortest of ``texts`` (``doc_id, text`` and ``kind``) for each kind of ``labelled`` that it hardly has.

    A limit on the length of training texts would otherwise lose a kind whose
    texts are all long.
    """
    counts = Counter(r[kind] for r in found)
    kinds = [r[kind] for r in labelled.select(kind).filter(F.col(kind).isNotNull()).distinct().collect()]
    scarce = [value for value in kinds if counts[value] < LEAST_TEXTS]
    kept = [r for r in found if r[kind] not in scarce]
    for value in scarce:
        own = texts.filter((F.col(kind) == F.lit(value)) & F.col("text").isNotNull())
        kept += own.orderBy(F.length("text"), "doc_id").limit(LEAST_TEXTS).collect()
    return kept
