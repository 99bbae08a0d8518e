"""Run pipeline stages with checkpoints in a target directory, so an interrupted run can resume.

Each stage attempt writes to a new directory, then commits by writing a marker file that points to it. Output is
never overwritten or deleted, so earlier results remain readable until their owner removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from claimgauge.sources.files import HadoopPath

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

LATEST_MARKER = "_LATEST"


@dataclass(frozen=True)
class StageResult:
    """A completed stage's output location, row count, and fingerprint of its input and settings (``follows``)."""

    stage: str
    location: str
    rows: int
    follows: str


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    source_dir: str,
    target_dir: str,
    settings: Mapping[str, object] | None = None,
) -> list[StageResult]:
    """Run the stages on ``documents`` in order, reusing checkpoints whose input and settings are unchanged.

    The source counts as changed if the name, size or modification time of any file differs. A stage counts as changed
    if the ``repr`` of its ``settings`` entry differs. Empty results are also checkpointed.
    """
    source = HadoopPath(spark, source_dir) / "documents.parquet"
    input_path = str(source)
    fingerprint = source.state()
    results = []
    for name, stage in stages:
        stage_dir = HadoopPath(spark, target_dir) / name
        fingerprint = f"{fingerprint} {(settings or {}).get(name)!r}"
        result = _load_latest_result(stage_dir)
        if result is None or result.follows != fingerprint:
            output_path = str(stage_dir / uuid.uuid4().hex)
            stage(spark, spark.read.parquet(input_path), source_dir).write.parquet(
                output_path
            )
            result = StageResult(
                name, output_path, spark.read.parquet(output_path).count(), fingerprint
            )
            (stage_dir / LATEST_MARKER).write_text(json.dumps(asdict(result)))
        input_path = fingerprint = result.location
        results.append(result)
    return results


def _load_latest_result(stage_dir: HadoopPath) -> StageResult | None:
    """Return the latest committed result, or None if the marker is missing or truncated or the output was deleted."""
    try:
        result = StageResult(
            **json.loads((stage_dir / LATEST_MARKER).read_text() or "")
        )
    except json.JSONDecodeError:
        return None
    return result if HadoopPath(stage_dir.spark, result.location).exists() else None
