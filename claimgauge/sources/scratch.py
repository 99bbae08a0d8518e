"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextlib import ExitStack
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from claimgauge.sources.files import HadoopPath
from claimgauge.sources.parquet import write_parquet

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> HadoopPath:
    """Create an empty scratch directory that all executors can access.

    It is deleted when the enclosing :func:`materialize_with_cleanup` call ends, or else when the application exits.
    """
    scratch_dir = (
        HadoopPath(spark, _get_checkpoint_dir(spark)) / f"claimgauge-{uuid.uuid4().hex}"
    )
    cleanup = scratch_dir.create_for_session()
    if scope := _scope.get():
        scope.callback(cleanup)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back to truncate lineage and get accurate size statistics."""
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate results it materialized."""
    scratch_dir = create_scratch_folder(spark)
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        return _write_and_read_back(build_df(), scratch_dir)


def _write_and_read_back(rows: DataFrame, scratch_dir: HadoopPath) -> DataFrame:
    path = scratch_dir / "rows"
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimgauge-"))
    return sc.getCheckpointDir()
