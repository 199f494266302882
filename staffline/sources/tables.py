"""Typed reads of the HR tables and literal row sources.

A table is read with exactly its declared columns, in declared order, cast
to the declared types. The read fails before any job runs when a declared
column is missing or stored with a type it cannot be read as without loss.
Parquet scans keep column pruning and filter pushdown: the typed projection
is a plain ``select`` over the file scan.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from staffline.schema import SPECS, TableSpec

_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with an incompatible type."""


def lossless(stored: T.DataType, declared: T.DataType) -> bool:
    """True when every value of ``stored`` converts to ``declared`` unchanged."""
    if stored == declared:
        return True
    if type(stored) in _INTEGRAL_WIDTH and type(declared) in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[type(stored)] <= _INTEGRAL_WIDTH[type(declared)]
    if isinstance(stored, T.DecimalType) and isinstance(declared, T.DecimalType):
        return stored.scale <= declared.scale and (stored.precision - stored.scale) <= (declared.precision - declared.scale)
    if type(stored) in _INTEGRAL_WIDTH and isinstance(declared, T.DecimalType):
        digits = {1: 3, 2: 5, 4: 10, 8: 19}[_INTEGRAL_WIDTH[type(stored)]]
        return declared.precision - declared.scale >= digits
    if isinstance(stored, T.TimestampNTZType) and isinstance(declared, T.TimestampType):
        return True  # wall-clock UTC values; converted below without shifting
    if isinstance(stored, T.StringType) and isinstance(declared, T.StringType):
        return True
    return False


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project ``df`` onto the spec: declared columns, order and types; extras dropped."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [c.name for c in spec.columns if c.name not in fields]
    if missing:
        raise SchemaMismatch(f"{spec.name}: missing declared columns {missing}")
    bad = [
        f"{c.name} ({fields[c.name].simpleString()} -> {c.dtype.simpleString()})"
        for c in spec.columns
        if not lossless(fields[c.name], c.dtype)
    ]
    if bad:
        raise SchemaMismatch(f"{spec.name}: columns not readable as declared: {bad}")
    cols = []
    for c in spec.columns:
        src = F.col(c.name)
        if fields[c.name] == c.dtype:
            cols.append(src)
        elif isinstance(fields[c.name], T.TimestampNTZType):
            # Stored wall-clock values are UTC: shift them to the session zone, then tag them.
            cols.append(F.convert_timezone(F.lit("UTC"), F.current_timezone(), src).cast("timestamp").alias(c.name))
        else:
            cols.append(src.cast(c.dtype).alias(c.name))
    return df.select(*cols)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def typed_table_scan(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read one Parquet table with its declared columns and types (fails on mismatch)."""
    return conform(spark.read.parquet(path), spec)


def table_files(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The Parquet folders of each table: by the version's manifest, or one ``<name>.parquet`` each."""
    try:
        rows = spark.read.parquet(f"{folder.rstrip('/')}/manifest").collect()
    except AnalysisException:  # a plain folder of tables
        return {name: [table_path(folder, name)] for name in SPECS}
    return {r["table_name"]: list(r["files"]) for r in rows}


def load_tables(spark: SparkSession, folder: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """The named tables (by default all) of a plain folder or a version; HR tables conform to their specs."""
    files = table_files(spark, folder)
    tables = {}
    for name in files if names is None else names:
        parts = [spark.read.parquet(path) for path in files[name]]
        if name in SPECS:
            parts = [conform(part, SPECS[name]) for part in parts]
        tables[name] = functools.reduce(DataFrame.unionByName, parts)
    return tables
