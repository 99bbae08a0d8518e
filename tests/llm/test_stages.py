import pytest
from pyspark.sql.functions import length, raise_error, upper

from claimgauge.llm.stages import LATEST_MARKER, run_stages
from claimgauge.sources.files import HadoopPath
from tests.llm.support import documents, collect_sorted

NON_EMPTY_STAGE = (
    "filled",
    lambda spark, docs, source: docs.filter(length("text") > 0),
)
UPPERCASE_STAGE = (
    "upper",
    lambda spark, docs, source: docs.withColumn("text", upper("text")),
)
FAILING_STAGE = (
    "upper",
    lambda spark, docs, source: docs.withColumn(
        "text", raise_error("lost").cast("string")
    ),
)


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(*stages, texts=None, **settings):
        if texts is not None:
            documents(spark, texts).write.parquet(
                str(tmp_path / "documents.parquet"), mode="append"
            )
        return run_stages(
            spark, stages, str(tmp_path), str(tmp_path / "target"), settings
        )

    return run_pipeline


def read_texts(spark, result):
    return [row.text for row in collect_sorted(spark.read.parquet(result.location))]


def test_failed_run_resumes_after_last_completed_stage(spark, run, tmp_path):
    with pytest.raises(Exception, match="lost"):
        run(NON_EMPTY_STAGE, FAILING_STAGE, texts=["a", "", None, "b"])
    results = run(NON_EMPTY_STAGE, UPPERCASE_STAGE)
    assert len(list(tmp_path.glob("target/filled/*/"))) == 1
    assert ([result.rows for result in results], read_texts(spark, results[-1])) == (
        [2, 2],
        ["A", "B"],
    )
    assert run(NON_EMPTY_STAGE, FAILING_STAGE) == results


def test_changed_input_reruns_all_stages_and_preserves_previous_outputs(spark, run):
    before = run(NON_EMPTY_STAGE, UPPERCASE_STAGE, texts=[None])
    after = run(NON_EMPTY_STAGE, UPPERCASE_STAGE, texts=["c"])
    assert (read_texts(spark, before[-1]), read_texts(spark, after[-1])) == ([], ["C"])


def test_truncated_marker_reruns_its_stage_and_downstream_stages(spark, run, tmp_path):
    before = run(NON_EMPTY_STAGE, UPPERCASE_STAGE, texts=["a"])
    # Simulate a partially written marker file.
    HadoopPath(spark, str(tmp_path / "target" / "filled" / LATEST_MARKER)).write_text(
        '{"stage": "fil'
    )
    after = run(NON_EMPTY_STAGE, UPPERCASE_STAGE)
    assert not {result.location for result in before} & {
        result.location for result in after
    }
    assert read_texts(spark, after[-1]) == ["A"]


def test_changed_settings_rerun_affected_stage(run):
    before = run(NON_EMPTY_STAGE, UPPERCASE_STAGE, texts=["a"], upper=1)
    after = run(NON_EMPTY_STAGE, UPPERCASE_STAGE, upper=2)
    assert before[0] == after[0] and before[1].location != after[1].location
