"""Helpers for injecting a crash at a specific write and inspecting a job's output files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from claimgauge.sources.files import HadoopPath


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def crashing_at(marker: str, *, written: bool = False) -> Iterator[None]:
    """Inject a crash at the first write to a path ending in ``marker`` and assert that the block raises it.

    The crash occurs just before the write, or just after it if ``written`` is true.
    """
    original_write_text = HadoopPath.write_text

    def write_or_crash(path: HadoopPath, text: str) -> None:
        should_crash = str(path).endswith(marker)
        if written or not should_crash:
            original_write_text(path, text)
        if should_crash:
            raise SimulatedCrash("crashed on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopPath, "write_text", write_or_crash)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="crashed on purpose"
        ):
            yield


def list_data_files(directory: HadoopPath) -> set[Path]:
    """List Parquet files recursively. Spark names each new file uniquely, so a rewrite changes the result."""
    files = set(Path(str(directory)).rglob("*.parquet"))
    assert files, f"{directory} holds no data"
    return files
