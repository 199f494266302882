"""Delete propagation along the declared references.

Deleting parent rows applies the references' delete actions in one pass per
child table: first any ``restrict`` reference is checked and one blocker
cancels the whole delete; then ``cascade`` references remove owned rows,
and ``set_null`` references clear links on the rows that remain. No table
that receives a cascade is itself a parent, so one hop settles everything.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.operators.merge import flag_present
from staffline.schema import HR_TABLES, TableSpec
from staffline.sources.store import checkpointed


@dataclass
class DeleteResult:
    tables: dict[str, DataFrame]  # changed tables only, in their new state
    impact: DataFrame  # table_name, column_name, action, rows
    blockers: DataFrame | None  # restrict references: parent id and blocking rows


def restrict_blockers(tables: Mapping[str, DataFrame], parent: str, ids: DataFrame, specs=HR_TABLES) -> DataFrame:
    """Per deleted id, the rows of restricting references that still point to it."""
    ids = ids.select(F.col("id").cast("bigint").alias("id")).distinct()
    counts = None
    for spec in specs:
        for fk in spec.foreign_keys:
            if fk.parent != parent or fk.on_delete != "restrict":
                continue
            c = tables[spec.name].groupBy(F.col(fk.column).alias("id")).agg(F.count(F.lit(1)).alias("n"))
            counts = c if counts is None else counts.unionByName(c)
    if counts is None:
        return ids.select("id", F.lit(0).cast("bigint").alias("blocking"))
    per_id = counts.groupBy("id").agg(F.sum("n").alias("blocking"))
    return ids.join(per_id, "id", "left").select("id", F.coalesce("blocking", F.lit(0)).cast("bigint").alias("blocking"))


def propagate_delete(
    tables: Mapping[str, DataFrame],
    parent: str,
    ids: DataFrame,
    specs: tuple[TableSpec, ...] = HR_TABLES,
) -> DeleteResult:
    """Remove ``ids`` from ``parent`` and apply cascade and set-null to every child.

    Restricting references are not checked here; callers use
    ``restrict_blockers`` first. Returns the changed tables and the number
    of rows each reference loses (zeros included).
    """
    doomed = ids.select(F.col("id").cast("bigint").alias("_gone")).distinct()
    changed: dict[str, DataFrame] = {}
    impact_rows: list[DataFrame] = []

    for spec in specs:
        cascades = [fk for fk in spec.foreign_keys if fk.parent == parent and fk.on_delete == "cascade"]
        nulls = [fk for fk in spec.foreign_keys if fk.parent == parent and fk.on_delete == "set_null"]
        is_parent = spec.name == parent
        if not (cascades or nulls or is_parent):
            continue
        df = tables[spec.name]
        flagged = df
        drop_flags = []
        if is_parent:
            flagged = flagged.join(doomed, flagged["id"] == doomed["_gone"], "left").withColumn("_d_id", F.col("_gone").isNotNull()).drop("_gone")
            drop_flags.append("_d_id")
        for fk in cascades:
            flag = f"_d_{fk.column}"
            flagged = flag_present(flagged, fk.column, doomed, flag)
            drop_flags.append(flag)
        removed = F.lit(False)
        for f_ in drop_flags:
            removed = removed | F.col(f_)
        flagged = flagged.withColumn("_removed", removed)
        null_flags = []
        for fk in nulls:
            flag = f"_n_{fk.column}"
            flagged = flag_present(flagged, fk.column, doomed, flag).withColumn(flag, F.col(flag) & ~F.col("_removed"))
            null_flags.append((fk.column, flag))

        flagged = checkpointed(flagged)  # read twice: for the new table and for the counts
        new_cols = []
        for c in df.columns:
            col = F.col(c)
            for fk_col, flag in null_flags:
                if fk_col == c:
                    col = F.when(F.col(flag), F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c))
            new_cols.append(col.alias(c))
        changed[spec.name] = flagged.filter(~F.col("_removed")).select(*new_cols)

        aggs = []
        labels = []
        if is_parent:
            aggs.append(F.count(F.when(F.col("_d_id"), 1)))
            labels.append(("id", "delete"))
        for fk in cascades:
            aggs.append(F.count(F.when(F.col(f"_d_{fk.column}"), 1)))
            labels.append((fk.column, "cascade"))
        for fk_col, flag in null_flags:
            aggs.append(F.count(F.when(F.col(flag), 1)))
            labels.append((fk_col, "set_null"))
        counted = flagged.agg(*[a.alias(f"c{i}") for i, a in enumerate(aggs)])
        stack = ", ".join(f"'{col}', '{act}', c{i}" for i, (col, act) in enumerate(labels))
        impact_rows.append(
            counted.selectExpr(f"stack({len(labels)}, {stack}) as (column_name, action, rows)").select(
                F.lit(spec.name).alias("table_name"), "column_name", "action", F.col("rows").cast("bigint")
            )
        )

    impact = impact_rows[0]
    for f_ in impact_rows[1:]:
        impact = impact.unionByName(f_)
    return DeleteResult(changed, impact, None)
