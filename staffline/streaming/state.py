"""Running keyed aggregates from a streamed table, kept as a current-state table.

A streaming aggregation runs in update mode; each micro-batch's changed
keys are written to ``<run>/updates/batch_id=<n>``, overwriting that batch's
folder if the batch is replayed after a failure, so a restart from the
checkpoint neither loses nor double counts. The current state is the newest
update of every key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.sources.tables import conform
from staffline.schema import TableSpec

# State grows with the distinct keys, so it lives on disk rather than in memory; a join keeps one store a task, not four.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def table_stream(spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int = 10_000) -> DataFrame:
    """A Parquet table (file or folder) read as a stream, conformed to its declared schema.

    The stored schema is taken from the files once, so a mistyped column
    fails before the stream starts.
    """
    stored = spark.read.parquet(path).schema
    reader = spark.readStream.schema(stored).option("maxFilesPerTrigger", files_per_batch)
    if path.rstrip("/").endswith(".parquet") and not _is_folder(spark, path):
        # A stream watches a folder: watch the file's folder, picking out this one file.
        folder, name = path.rstrip("/").rsplit("/", 1)
        raw = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        raw = reader.parquet(path)
    return conform(raw, spec)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def run_to_state(updates: DataFrame, keys: list[str], run_folder: str, newest: Column | str = "batch_id", mode: str = "update") -> DataFrame:
    """Run ``updates`` (a streaming aggregate, or with ``mode="append"`` a join) until the input is drained; return the state.

    Uses ``availableNow`` so a run processes everything present and stops;
    running it again with the same ``run_folder`` resumes from the checkpoint
    and processes only what arrived since. ``newest`` orders the updates of a
    key, where one batch can bring several.
    """
    spark = updates.sparkSession
    out = f"{run_folder}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    before = {setting: spark.conf.get(setting, None) for setting in DISK_STATE}
    for setting, value in DISK_STATE.items():
        spark.conf.set(setting, value)
    query = (
        updates.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{run_folder}/checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    for setting, value in before.items():
        if value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, value)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return current_state(spark, out, keys, newest)


def current_state(spark: SparkSession, updates_folder: str, keys: list[str], newest: Column | str = "batch_id") -> DataFrame:
    """The newest written update of every key."""
    stored = spark.read.parquet(updates_folder)
    values = [c for c in stored.columns if c not in keys and c != "batch_id"]
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), newest).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
