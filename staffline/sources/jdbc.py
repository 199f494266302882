"""Import and export of HR tables through JDBC, in parallel by id range.

Reads split the ``id`` range into ``num_partitions`` slices, one query per
slice, so that each executor pulls its own share. The bounds come from one
``min``/``max`` query pushed to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.schema import SPECS
from staffline.sources.tables import conform


def id_bounds(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> tuple[int, int] | None:
    q = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` id-range slices and conform it to its spec."""
    props = dict(properties or {})
    bounds = id_bounds(spark, url, table, props)
    if bounds is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        lo, hi = bounds
        df = spark.read.jdbc(
            url,
            table,
            column="id",
            lowerBound=lo,
            upperBound=hi + 1,
            numPartitions=max(1, min(num_partitions, hi - lo + 1)),
            properties=props,
        )
    df = df.toDF(*[c.lower() for c in df.columns])
    spec = SPECS.get(table)
    return conform(df, spec) if spec is not None else df


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "append",
    batch_size: int = 10000,
    max_connections: int | None = None,
) -> None:
    """Write ``df`` to ``table``; each partition inserts over its own connection.

    ``max_connections`` caps concurrent writers so a large cluster does not
    exhaust the database's connection limit.
    """
    out = df if max_connections is None else df.coalesce(max_connections)
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    out.write.mode(mode).jdbc(url, table, properties=props)


__all__ = ["read_jdbc_table", "write_jdbc_table", "id_bounds"]
