"""Helpers for collecting Spark stage metrics."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    """Metrics of a completed stage. ``memory`` is peak execution memory (sorts, joins, aggregations) in bytes."""

    memory: int
    rows_written: int
    rows_shuffled: int = 0


@contextmanager
def finished_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Collect metrics for the stages run in the block. The list is populated on exit."""
    sc, stages = spark.sparkContext._jsc.sc(), []
    first_stage_id = sc.dagScheduler().nextStageId()
    yield stages
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = sc.statusStore().lastStageAttempt(stage_id)
            stages.append(
                StageMetrics(
                    stage.peakExecutionMemory(),
                    stage.outputRecords(),
                    stage.shuffleWriteRecords(),
                )
            )
