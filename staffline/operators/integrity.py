"""Table-wide integrity checks: not-null, unique and load keys, domains, lengths, references.

Each check returns findings ``(table_name, rule, column_name, row_key)`` as a
DataFrame, computed over whole tables with one scan per table where the rule
allows it. Keys compare text the way the source database does: ignoring
case and accents, with white space significant. Rows pass by the counts of
their keys unsorted, so a key shared by a large share of rows costs its task
no memory.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.functions.text import folded, text_in
from staffline.operators.dealing import TASK_ROWS, dealt
from staffline.schema import HR_TABLES, TableSpec

FINDING_COLUMNS = ["table_name", "rule", "column_name", "row_key"]


def _empty(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([], "table_name string, rule string, column_name string, row_key bigint")


def _union(frames: list[DataFrame], like: DataFrame) -> DataFrame:
    if not frames:
        return _empty(like)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _flag_scan(df: DataFrame, table: str, flags: list[tuple[str, str, Column]]) -> DataFrame:
    """One pass over ``df``: a finding per (row, rule, column) whose flag is true."""
    arr = F.filter(
        F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(name).alias("column_name"))) for rule, name, cond in flags]),
        lambda x: x.isNotNull(),
    )
    return df.select(F.explode(arr).alias("_f"), F.col("id").cast("bigint").alias("row_key")).select(
        F.lit(table).alias("table_name"), "_f.rule", "_f.column_name", "row_key"
    )


def not_null_flags(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """Required columns holding NULL; empty strings are not NULL."""
    return [("not_null", c, F.col(c).isNull()) for c in spec.required]


def domain_flags(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """Status values outside their declared list; NULL is not a domain violation."""
    return [("domain", c, F.col(c).isNotNull() & ~text_in(c, dom)) for c, dom in spec.enums.items()]


def length_flags(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """Text longer than its declared length (code points), or TEXT over its byte limit."""
    flags = []
    for c in spec.columns:
        if c.max_chars is not None:
            flags.append(("length", c.name, F.coalesce(F.char_length(c.name) > F.lit(c.max_chars), F.lit(False))))
        elif c.max_bytes is not None:
            flags.append(("length", c.name, F.coalesce(F.octet_length(c.name) > F.lit(c.max_bytes), F.lit(False))))
    return flags


def row_rule_findings(tables: Mapping[str, DataFrame], specs: tuple[TableSpec, ...], rules) -> DataFrame:
    """Findings of rules that look at one row at a time, with one scan per table for all of them."""
    frames = []
    for spec in specs:
        if spec.name not in tables:
            continue
        flags = [f for rule in rules for f in rule(spec)]
        if flags:
            frames.append(_flag_scan(tables[spec.name], spec.name, flags))
    return _union(frames, next(iter(tables.values())))


def check_not_null(tables: Mapping[str, DataFrame], specs: tuple[TableSpec, ...] = HR_TABLES) -> DataFrame:
    """NULLs in columns the schema declares required; empty strings are not NULL."""
    return row_rule_findings(tables, specs, [not_null_flags])


def check_enum_domain(tables: Mapping[str, DataFrame], specs: tuple[TableSpec, ...] = HR_TABLES) -> DataFrame:
    """Status values outside their declared list; NULL is not a domain violation."""
    return row_rule_findings(tables, specs, [domain_flags])


def check_type_bounds(tables: Mapping[str, DataFrame], specs: tuple[TableSpec, ...] = HR_TABLES) -> DataFrame:
    """Text longer than its declared length (code points), or TEXT over 65,535 UTF-8 bytes."""
    return row_rule_findings(tables, specs, [length_flags])


def _keyed_rows(df: DataFrame, number: int, key: tuple[str, ...], parts: int) -> tuple[bool, DataFrame]:
    """Rows of one key as ``key_number, row_key, part0, part1, ...[, text]``.

    Numeric and date parts are longs, filled up with zeros to ``parts`` columns; a
    text part is folded. Rows with a NULL part are dropped: such keys never
    clash. Returns whether the key has a text part.
    """
    text = [k for k in key if isinstance(df.schema[k].dataType, T.StringType)]
    if len(text) > 1:
        raise ValueError(f"at most one text column per key is supported, got {text}")
    values = [F.unix_date(k) if isinstance(df.schema[k].dataType, T.DateType) else F.col(k) for k in key if k not in text]
    values += [F.lit(0)] * (parts - len(values))
    cols = [
        F.lit(number).alias("key_number"),
        F.col("id").cast("bigint").alias("row_key"),
        *[v.cast("bigint").alias(f"part{i}") for i, v in enumerate(values)],
        *[folded(k).alias("text") for k in text],
    ]
    return bool(text), df.dropna(subset=list(key)).select(*cols)


def repeated_key_rows(keys: list[tuple[str, tuple[str, ...], DataFrame]], task_rows: int = TASK_ROWS) -> DataFrame:
    """Rows whose key is held by another row of the same table: ``table_name, column_name, row_key, group_size``.

    All numeric keys share one aggregation and one join back, and all text
    keys another, however many tables and keys are checked. Every row of every
    table is shuffled for that, so it carries the number of its key, not the names.
    A task counts the keys of up to ``task_rows`` rows and keeps the repeated ones;
    the rows pass by them unsorted.
    """
    parts = max(len(key) for _, key, _ in keys)
    groups: dict[bool, list[DataFrame]] = {False: [], True: []}
    for number, (_, key, df) in enumerate(keys):
        has_text, rows = _keyed_rows(df, number, key, parts)
        groups[has_text].append(rows)
    found = []
    for has_text, frames in groups.items():
        if not frames:
            continue
        rows = functools.reduce(DataFrame.unionByName, frames)
        by = [c for c in rows.columns if c != "row_key"]
        rows = dealt(rows, by, rows.count(), task_rows)
        sizes = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") > 1)
        found.append(rows.join(sizes.hint("shuffle_hash"), by, "inner").select("key_number", "row_key", "group_size"))
    names = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("column_name")) for table, key, _ in keys])
    named = functools.reduce(DataFrame.unionByName, found).withColumn("_key", F.get(names, F.col("key_number")))
    return named.select("_key.table_name", "_key.column_name", "row_key", "group_size")


def check_unique_keys(tables: Mapping[str, DataFrame], specs: tuple[TableSpec, ...] = HR_TABLES) -> DataFrame:
    """Every row of every group that repeats a primary or unique key."""
    keys = [(spec.name, key, tables[spec.name]) for spec in specs for key in spec.unique_keys]
    return repeated_key_rows(keys).select("table_name", F.lit("unique").alias("rule"), "column_name", "row_key")


def check_load_keys(tables: Mapping[str, DataFrame], specs: tuple[TableSpec, ...] = HR_TABLES) -> DataFrame:
    """Rows repeating the load key of tables that have a load key but no unique key.

    Repeats are legal there, so this is a report with the size of each group.
    """
    keys = [(spec.name, spec.load_key, tables[spec.name]) for spec in specs if spec.load_key is not None]
    return repeated_key_rows(keys).select(
        "table_name", F.lit("load_key").alias("rule"), "column_name", "row_key", F.col("group_size").cast("bigint")
    )


def references(tables: Mapping[str, DataFrame], specs: tuple[TableSpec, ...] = HR_TABLES) -> DataFrame:
    """All non-null references: ``table_name, column_name, parent, row_key, value``; each table is scanned once."""
    frames = []
    for spec in specs:
        if not spec.foreign_keys:
            continue
        links = [
            F.struct(F.lit(fk.column).alias("column_name"), F.lit(fk.parent).alias("parent"), F.col(fk.column).cast("bigint").alias("value"))
            for fk in spec.foreign_keys
        ]
        rows = tables[spec.name].select(F.col("id").cast("bigint").alias("row_key"), F.explode(F.array(*links)).alias("_link"))
        frames.append(rows.select(F.lit(spec.name).alias("table_name"), "_link.column_name", "_link.parent", "row_key", "_link.value"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.filter(F.col("value").isNotNull())


def parent_ids(tables: Mapping[str, DataFrame], parents: set[str]) -> DataFrame:
    frames = [tables[p].select(F.lit(p).alias("parent"), F.col("id").cast("bigint").alias("value")) for p in sorted(parents)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_foreign_keys(tables: Mapping[str, DataFrame], specs: tuple[TableSpec, ...] = HR_TABLES) -> DataFrame:
    """Child rows whose non-null reference matches no parent id.

    Distinct referenced values are tested against the parents first, so a
    value carried by many rows (a central approver) is tested once; only
    the orphan values, usually few, are joined back to the child rows.
    """
    refs = references(tables, specs)
    parents = {fk.parent for s in specs for fk in s.foreign_keys}
    known = parent_ids(tables, parents)
    orphan_values = refs.select("parent", "value").distinct().join(known, ["parent", "value"], "left_anti")
    found = refs.join(orphan_values, ["parent", "value"], "left_semi")
    return found.select("table_name", F.lit("foreign_key").alias("rule"), "column_name", "row_key")


def all_findings(tables: Mapping[str, DataFrame], specs: tuple[TableSpec, ...] = HR_TABLES) -> DataFrame:
    """Every finding of every rule; the row-local rules share one scan per table."""
    return (
        row_rule_findings(tables, specs, [not_null_flags, domain_flags, length_flags])
        .unionByName(check_unique_keys(tables, specs))
        .unionByName(check_foreign_keys(tables, specs))
    )


def integrity_report(tables: Mapping[str, DataFrame], specs: tuple[TableSpec, ...] = HR_TABLES) -> DataFrame:
    """One row per (table, rule, column) with findings: their count and smallest row key."""
    return all_findings(tables, specs).groupBy("table_name", "rule", "column_name").agg(
        F.count(F.lit(1)).alias("violations"), F.min("row_key").alias("first_row_key")
    )
