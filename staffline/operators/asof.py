"""The state that held at a given day, from a log of changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def state_at(asked: DataFrame, changes: DataFrame, keys: list[str], day: str, state: Column, name: str, totals: Sequence[Column] = ()) -> DataFrame:
    """For every distinct ``keys, day`` of ``asked``, the greatest ``state`` of the same keys up to that day.

    ``changes`` has the ``keys``, the ``day`` of each change and the columns of
    ``state``, a struct that begins with what orders the changes. Changes are
    reduced to one for each key and day before they meet the questions, which
    are distinct days as well. However many changes one key has, its part of
    the join is thus no longer than its days. ``totals`` are aggregates of the
    rows of ``asked`` with the same keys and day; they come with the answer, so
    that ``asked`` need not be joined to it.
    """
    daily = changes.groupBy(*keys, day).agg(F.max(state).alias(name), F.lit(False).alias("_asked"))
    questions = asked.groupBy(*keys, day).agg(F.lit(True).alias("_asked"), *totals)
    until_now = Window.partitionBy(*keys).orderBy(day, "_asked").rowsBetween(Window.unboundedPreceding, 0)
    return daily.unionByName(questions, allowMissingColumns=True).withColumn(name, F.max(name).over(until_now)).filter("_asked").drop("_asked")
