"""Import of the exported HR tables into an empty database that enforces its constraints."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.dates import generated_leave_days, leave_days_overflow
from staffline.functions.text import folded, sorted_problems
from staffline.operators.integrity import domain_flags, length_flags, not_null_flags
from staffline.operators.merge import flag_present
from staffline.plans.checks import hr_tables
from staffline.schema import HR_TABLES, TableSpec
from staffline.sources.store import checkpointed, save


def later_claims(rows: DataFrame, keys: list[tuple[str, ...]]) -> DataFrame:
    """``id`` of the rows that come too late when rows are admitted in ``id`` order.

    A row is late if an admitted row holds one of its ``keys``; a late row keeps
    no other from its keys. Keys with a NULL part are free. Only rows that share a
    key take part. A round settles every row that is first in all of its
    groups and those behind it, so one key per table takes one round.
    """
    values = [F.when(F.forall(F.array(*[F.col(c).isNull() for c in key]), lambda x: ~x), F.concat_ws(",", *key)) for key in keys]
    claim = F.posexplode(F.array(*values)).alias("key", "value")
    claims = rows.select("id", claim).filter("value IS NOT NULL").withColumn("value", folded("value"))
    shared = claims.groupBy("key", "value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    open_claims = checkpointed(claims.join(shared, ["key", "value"], "left_semi"))
    late = [open_claims.select("id").limit(0)]
    while not open_claims.isEmpty():
        first = open_claims.groupBy("key", "value").agg(F.min("id").alias("first"))
        placed = checkpointed(open_claims.join(first, ["key", "value"]))
        admitted = placed.groupBy("id").agg(F.bool_and(F.col("id") == F.col("first")).alias("admitted")).filter("admitted").select("id")
        taken = placed.filter("id <> first").join(admitted.withColumnRenamed("id", "first"), "first", "left_semi")
        late.append(checkpointed(taken.select("id").distinct()))
        settled = admitted.unionByName(late[-1])
        open_claims = checkpointed(open_claims.join(settled, "id", "left_anti"))
    return functools.reduce(DataFrame.unionByName, late)


def _judge(spec: TableSpec, table: DataFrame, loaded: dict[str, DataFrame]) -> DataFrame:
    """The table's rows with the ``reasons`` to refuse them and the references to be ``cleared``."""
    rows, orphan = table, {}
    for fk in spec.foreign_keys:
        if fk.parent in loaded:
            rows = flag_present(rows, fk.column, loaded[fk.parent], f"has_{fk.column}")
            orphan[fk.column] = F.col(fk.column).isNotNull() & ~F.col(f"has_{fk.column}")
    problems = [(rule, broken) for rule, _, broken in not_null_flags(spec) + domain_flags(spec) + length_flags(spec)]
    problems += [("foreign_key", missing) for c, missing in orphan.items() if c in spec.required]
    if "total_days" in spec.column_names:
        problems.append(("overflow", leave_days_overflow("start_date", "end_date")))
    cleared = [(c, missing) for c, missing in orphan.items() if c not in spec.required]
    none = F.array().cast("array<string>")
    rows = checkpointed(
        rows.select(*table.columns, sorted_problems(*problems).alias("reasons"), (sorted_problems(*cleared) if cleared else none).alias("cleared"))
    )

    keys = [key for key in spec.unique_keys if key != ("id",)]
    if keys:
        late = later_claims(_loadable(rows, table.columns), keys).withColumn("late", F.lit(True))
        rows = rows.join(late, "id", "left").withColumn("reasons", F.when(F.col("late"), F.array(F.lit("unique"))).otherwise(F.col("reasons")))
        rows = checkpointed(rows.drop("late"))
    for fk in spec.foreign_keys:
        if fk.parent == spec.name:  # settled once it is known which rows of the table are loaded
            rows = flag_present(rows, fk.column, rows.filter(F.size("reasons") == 0).select("id"), "known")
            more = F.when(F.col(fk.column).isNotNull() & ~F.col("known"), F.array(F.lit(fk.column))).otherwise(none)
            rows = rows.withColumn("cleared", F.array_sort(F.concat("cleared", more))).drop("known")
            rows = checkpointed(rows)
    return rows.withColumn("cleared", F.when(F.size("reasons") == 0, F.col("cleared")).otherwise(none))


def _loadable(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The rows that nothing speaks against, without their cleared references."""
    kept = [F.when(~F.array_contains("cleared", c), F.col(c)).alias(c) for c in columns]
    return rows.filter(F.size("reasons") == 0).select(*kept)


def load_into_empty(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """(loaded tables and ``<table>_refused`` rows with their reasons, what was refused or cleared).

    Tables load parents first. A row that breaks a rule of its own, lacks a
    required parent or comes second for a unique key is refused; other references
    without a loaded parent become NULL. Stored leave days are computed anew.
    Loading the result again refuses and clears nothing. Ids must be unique.
    """
    parents = {fk.parent for spec in HR_TABLES for fk in spec.foreign_keys}
    loaded: dict[str, DataFrame] = {}
    changed: dict[str, DataFrame] = {}
    reports = []
    for spec in HR_TABLES:
        rows = _judge(spec, tables[spec.name], loaded)
        fit = _loadable(rows, spec.column_names)
        if "total_days" in spec.column_names:
            fit = fit.withColumn("total_days", generated_leave_days("start_date", "end_date"))
        if spec.name in parents:
            loaded[spec.name] = checkpointed(fit.select("id"))
        changed[spec.name] = fit
        changed[f"{spec.name}_refused"] = rows.filter(F.size("reasons") > 0).drop("cleared")
        told = rows.filter((F.size("reasons") > 0) | (F.size("cleared") > 0))
        reports.append(told.select(F.lit(spec.name).alias("table_name"), F.col("id").alias("row_key"), "reasons", "cleared"))
    return changed, functools.reduce(DataFrame.unionByName, reports)


def import_hr_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the eleven loaded tables together and return every row refused or cleared."""
    changed, report = load_into_empty(hr_tables(spark, folder))
    save(spark, folder, "import_hr_export", changed)
    return report
