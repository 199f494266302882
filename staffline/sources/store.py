"""Where jobs write new table versions, and how a version is committed.

Loads read the tables they change, and overwriting a Parquet folder that is
being read loses data, so every job writes its rows into a new folder. A
version's manifest names the Parquet folders that together hold each table. It
is written last: until then the version does not exist for any reader, and
from then on all of its tables do. An append writes only the new rows and
lists them after the folders that hold the rest.

Run folders live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from staffline.sources.issued import remember_ids
from staffline.sources.tables import load_tables, table_files


class NoSharedFolder(RuntimeError):
    """The session names no shared folder for checkpoints and job output."""


@dataclasses.dataclass(frozen=True)
class Added:
    """Rows that a version adds to a table, whose stored rows stay where they are."""

    rows: DataFrame


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir`` or ``setCheckpointDir``."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    root = root or sc.getCheckpointDir()
    if not root:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared folder, so that a lost executor loses none of it."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no other run uses: ``<shared root>/staffline/<job>/<time>-<random>``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/staffline/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as ``<folder>/<name>.parquet`` and return the stored copy.

    Reading the written files back cuts the lineage, so later steps and
    retried tasks start from durable data rather than recomputing the job.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


class WriteGate(Protocol):
    """What may still refuse a version after its rows are written: see ``staffline.operators.gate``."""

    def watch(self, table: str, rows: DataFrame) -> DataFrame: ...

    def close(self) -> None: ...


def publish(
    spark: SparkSession, folder: str, source: str, changed: Mapping[str, DataFrame | Added], gate: WriteGate | None = None
) -> dict[str, DataFrame]:
    """Write ``changed`` as the version ``folder`` of the tables in ``source``.

    A DataFrame replaces its table, ``Added`` rows join it, and every other
    table stays as ``source`` has it. A replaced table remembers the ids of
    its removed rows. Where ``gate`` refuses the written rows,
    no version appears. Returns the rows written per table.
    """
    files = table_files(spark, source)
    written = {}
    for name, table in changed.items():
        more = isinstance(table, Added)
        # Apart from the tables of a plain folder, so that nobody takes the rows for a whole table.
        rows = table.rows if more else table
        if not more and name in files and "id" in rows.columns:
            rows = remember_ids(rows, load_tables(spark, source, [name])[name])
        written[name] = write_table(gate.watch(name, rows) if gate else rows, f"{folder}/rows", name)
        files[name] = [*(files[name] if more else []), f"{folder}/rows/{name}.parquet"]
    if gate:
        gate.close()
    manifest = spark.createDataFrame(list(files.items()), "table_name string, files array<string>")
    manifest.coalesce(1).write.parquet(f"{folder}/manifest")
    return written


def save(
    spark: SparkSession, source: str, job: str, changed: Mapping[str, DataFrame | Added], gate: WriteGate | None = None
) -> dict[str, DataFrame]:
    """Publish what a job changed in ``source`` as a new version in a folder of its own."""
    return publish(spark, new_run_folder(spark, job), source, changed, gate)
