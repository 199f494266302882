"""Stop a load whose rows break a declared rule before anybody can see them."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from staffline.operators.integrity import domain_flags, length_flags, not_null_flags
from staffline.schema import SPECS


class LoadRefused(ValueError):
    """A load breaks declared rules; ``broken`` maps ``(table, rule, column)`` to the number of rows."""

    def __init__(self, broken: dict[tuple[str, str, str], int]) -> None:
        self.broken = broken
        super().__init__("; ".join(f"{table}.{column} breaks {rule} in {rows} rows" for (table, rule, column), rows in sorted(broken.items())))


Flags = list[tuple[str, str, Column]]


def declared_rules(table: str) -> Flags:
    """The not-null, domain and length rules of a table, as ``(rule, column, broken)``."""
    spec = SPECS.get(table)
    return [flag for rules in (not_null_flags, domain_flags, length_flags) for flag in rules(spec)] if spec else []


class Gate:
    """Counts rows that break a rule while they are written. ``rules`` gives those of a table.

    The counts come with the write itself, without another pass. Repeated
    tasks can raise a count, but none is ever 0 while a written row breaks its
    rule. Keys and references need other rows; the integrity report checks those.
    """

    def __init__(self, rules: Callable[[str], Flags] = declared_rules) -> None:
        self.rules = rules
        self.watched: list[tuple[list[tuple[str, str, str]], Observation]] = []

    def watch(self, table: str, rows: DataFrame) -> DataFrame:
        """``rows``, counted as they pass. Tables without rules pass as they are."""
        flags = self.rules(table)
        if not flags:
            return rows
        counts = Observation()
        self.watched.append(([(table, rule, column) for rule, column, _ in flags], counts))
        return rows.observe(counts, *[F.count_if(broken).alias(f"rule{i}") for i, (_, _, broken) in enumerate(flags)])

    def close(self) -> None:
        """Raise ``LoadRefused`` if a written row broke a rule."""
        broken = {}
        for rules, counts in self.watched:
            found = counts.get
            broken |= {rule: found[f"rule{i}"] for i, rule in enumerate(rules) if found.get(f"rule{i}")}
        if broken:
            raise LoadRefused(broken)


def refuse_if_broken(report: Iterable) -> None:
    """Raise ``LoadRefused`` for the rows of an integrity report, if it has any."""
    broken = {(r["table_name"], r["rule"], r["column_name"]): r["violations"] for r in report}
    if broken:
        raise LoadRefused(broken)
