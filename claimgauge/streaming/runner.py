"""Helpers for reading file streams and starting checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimgauge.session import configured
from claimgauge.sources.files import HadoopPath
from claimgauge.sources.schemas import Schema, to_ddl
from claimgauge.sources.stored import IncrementalTable, TableSpec

FILES_PER_BATCH = 1000
# By default, Spark ignores files a week older than the newest one, which can skip late copies with a preserved mtime.
MAX_FILE_AGE = "36500d"

# State is never evicted, so store it on disk rather than on the executor heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: Schema,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, regardless of their modification times."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(to_ddl(schema)).parquet(source_dir)


def start(
    writer: DataStreamWriter, name: str, target_dir: HadoopPath, every: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint in the target directory.

    ``every`` is the trigger interval, such as ``"10 minutes"``. If it is None, the query processes all
    available data and stops. For a stateful query, the number of shuffle partitions is permanently fixed
    at the session's setting when the query first starts.
    """
    writer = writer.option(
        "checkpointLocation", str(target_dir / "_checkpoints" / name)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    missing_conf = {
        key: value
        for key, value in STATE_STORE_CONF.items()
        if target_dir.spark.conf.get(key, None) is None
    }
    with configured(target_dir.spark, missing_conf):
        return writer.start()


def for_each_update(
    aggregated_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch's updated rows to ``write_batch``, then deletes its shuffle files.

    Otherwise, Spark retains the shuffle files of stateful operators until the driver runs garbage collection.
    """

    def write_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, batch_id)
        batch_df.rdd.cleanShuffleDependencies(blocking=True)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(
        write_and_clean_up
    )


def get_batch_table(table: TableSpec, target_dir: HadoopPath) -> IncrementalTable:
    """Return a table partitioned by ``batch_id``. A replayed micro-batch overwrites its own partition."""
    return table.parts_at(target_dir, "batch_id", "bigint")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across several writes, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
