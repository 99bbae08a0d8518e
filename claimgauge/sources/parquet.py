"""Shared Parquet writer that produces compact files and cleans up shuffle files on the executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimgauge.columns import MEASURE_COLUMNS
from claimgauge.session import SHUFFLE_CLEANUP_CONF, configured
from claimgauge.sources.files import HadoopPath

# Let each task keep one file open per output partition. Otherwise Spark first sorts the task's rows by partition,
# which spills several times their stored size. Spark still falls back to sorting beyond this many partitions.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "100"}

PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    # Each open file buffers one row group in memory.
    "parquet.block.size": 8 << 20,
    "parquet.page.size": 256 << 10,
    # Measures have high cardinality, so dictionary encoding would increase both memory use and file size.
    **{f"parquet.enable.dictionary#{name}": False for name in MEASURE_COLUMNS},
}


def write_parquet(
    df: DataFrame,
    path: HadoopPath,
    mode: str = "error",
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write a DataFrame to ``path`` as Parquet. Session config is restored once all concurrent writes finish."""
    with configured(df.sparkSession, CONCURRENT_WRITERS_CONF | SHUFFLE_CLEANUP_CONF):
        df.write.options(**PARQUET_WRITE_OPTIONS, **options).parquet(
            str(path), mode=mode, partitionBy=list(partition_by)
        )
