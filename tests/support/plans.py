"""Helpers for inspecting Spark physical plans."""

from __future__ import annotations

import io
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Operators that evaluate every pair of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def planned(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each Parquet write in the block.

    The DataFrame returned by a job that writes its output only scans that output, so it lacks the job's plan.
    """
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_and_write)
        yield plans


@contextmanager
def shuffled_columns() -> Iterator[list[list[set[str]]]]:
    """Capture the columns of every planned shuffle for each Parquet write in the block."""
    columns_per_write = []
    original_write = DataFrameWriter.parquet

    def iter_shuffle_columns(node: JavaObject) -> Iterator[set[str]]:
        if node.nodeName() == "Exchange":
            yield set(node.schema().fieldNames())
        for index in range(node.children().size()):
            yield from iter_shuffle_columns(node.children().apply(index))

    def capture_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        plan = writer._df._jdf.queryExecution().executedPlan()
        columns_per_write.append(
            list(
                iter_shuffle_columns(
                    plan.initialPlan()
                    if plan.nodeName() == "AdaptiveSparkPlan"
                    else plan
                )
            )
        )
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_and_write)
        yield columns_per_write


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows its file scan reads after data skipping."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@contextmanager
def rows_read_by_batch(spark: SparkSession) -> Iterator[Counter[int]]:
    """Count the input rows of the block's streaming stages by micro-batch ID. The counter is populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    rows_read = Counter()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield rows_read
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = sc.statusStore().lastStageAttempt(stage_id)
            if batch_match := re.search(
                r"batch = (\d+)", stage.description().toString()
            ):
                rows_read[int(batch_match[1])] += stage.inputRecords()


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final plan after adaptive query execution."""
    df.collect()
    return planned(df).rsplit("== Initial Plan ==", 1)[0]
