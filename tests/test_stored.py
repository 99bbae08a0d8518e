"""Tests for stored tables: overwrites, upserts and recovery from interrupted writes."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import isnull

from claimgauge.session import configured, run_concurrently
from claimgauge.sources.files import HadoopPath
from claimgauge.sources.scratch import materialize, materialize_with_cleanup
from claimgauge.sources.stored import STAGED_PARTITIONS, StoredTable, TableSpec
from tests.support.compare import assert_rows_equal
from tests.support.faults import SimulatedCrash, crashing_at, list_data_files
from tests.support.plans import written_plans

NOTES_TABLE = TableSpec(
    "notes",
    {"shelf": "int", "name": "string", "note": "string"},
    ("shelf",),
    key=("shelf", "name"),
)
INITIAL_ROWS_SQL = "VALUES (1, 'a', 'old'), (1, NULL, 'old'), (2, 'b', 'old'), (3, 'c', 'old') AS t(shelf, name, note)"
CHANGES_SQL = "VALUES (1, NULL, 'new'), (2, 'b', NULL), (4, 'd', 'new'), (5, 'e', NULL) AS t(shelf, name, note)"
EXPECTED_UPSERTED_ROWS = [
    (1, "a", "old"),
    (1, None, "new"),
    (3, "c", "old"),
    (4, "d", "new"),
]


@pytest.fixture
def notes(spark, target):
    return NOTES_TABLE.at(target).overwrite(spark.sql(INITIAL_ROWS_SQL))


def test_empty_overwrite_drops_old_partitions_and_preserves_schema(spark, notes):
    df = notes.overwrite(
        spark.sql(INITIAL_ROWS_SQL).filter("false"), stamp="second"
    ).read()
    assert (df.dtypes, df.count(), notes.stamp()) == (
        list(NOTES_TABLE.schema.items()),
        0,
        "second",
    )


@pytest.mark.parametrize(
    "table",
    [
        NOTES_TABLE,
        replace(NOTES_TABLE, rebalance=False),
        replace(NOTES_TABLE, partition_by=()),
    ],
)
def test_failed_overwrite_preserves_existing_rows(spark, target, table):
    notes = table.at(target).overwrite(spark.sql(INITIAL_ROWS_SQL))
    failing_df = spark.range(9).selectExpr(
        "id AS shelf", "'a' AS name", "if(id < 8, 'new', raise_error('lost')) AS note"
    )
    with pytest.raises(Exception, match="lost"):
        notes.overwrite(failing_df.coalesce(1))
    assert_rows_equal(notes.read(), spark.sql(INITIAL_ROWS_SQL).collect())
    assert (
        notes.overwrite(spark.sql(INITIAL_ROWS_SQL).filter("shelf = 1")).read().count()
        == 2
    )


def test_version_changes_only_when_rows_change(spark, notes):
    initial_version = notes.version()
    notes.upsert(spark.sql(CHANGES_SQL).filter("false")).restamp("other")
    assert (notes.version(), notes.stamp()) == (initial_version, "other")
    assert notes.upsert(spark.sql(CHANGES_SQL)).version() != initial_version
    assert notes.stamp() == "other"


def test_upsert_matches_null_keys_and_skips_unaffected_partitions(spark, notes):
    unaffected_files = list_data_files(notes.path / "shelf=3")
    for _ in range(2):
        assert_rows_equal(
            notes.upsert(spark.sql(CHANGES_SQL), deleted=isnull("note")).read(),
            EXPECTED_UPSERTED_ROWS,
        )
    assert list_data_files(notes.path / "shelf=3") == unaffected_files
    assert_rows_equal(
        spark.read.parquet(str(notes.path)).select(*NOTES_TABLE.schema),
        EXPECTED_UPSERTED_ROWS,
    )


def test_large_upsert_shuffles_stored_rows_once(spark, notes):
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), written_plans() as plans:
        notes.upsert(spark.sql(CHANGES_SQL), deleted=isnull("note"))
    assert "".join(plans).count("Exchange") == 1
    assert_rows_equal(notes.read(), EXPECTED_UPSERTED_ROWS)


def test_upsert_with_lost_partition_stays_readable_and_completes_on_retry(
    spark, notes, monkeypatch
):
    def truncate_partition_and_crash(table, df, _mode):
        df.drop("shelf").limit(0).write.parquet(
            str(table.path / "shelf=1"), mode="overwrite"
        )
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "_write", truncate_partition_and_crash)
        notes.upsert(spark.sql(CHANGES_SQL), deleted=isnull("note"))
    assert_rows_equal(notes.read(), EXPECTED_UPSERTED_ROWS)
    assert_rows_equal(
        notes.upsert(spark.sql(CHANGES_SQL), deleted=isnull("note")).read(),
        EXPECTED_UPSERTED_ROWS,
    )
    assert_rows_equal(
        spark.read.parquet(str(notes.path)).select(*NOTES_TABLE.schema),
        EXPECTED_UPSERTED_ROWS,
    )


def test_staged_upsert_is_fully_readable_without_bucket_spec(spark, target):
    bucketed_table = (
        replace(NOTES_TABLE, bucket_by=("name",))
        .at(target)
        .overwrite(spark.sql(INITIAL_ROWS_SQL))
    )
    with crashing_at(STAGED_PARTITIONS, written=True):
        bucketed_table.upsert(spark.sql(CHANGES_SQL), deleted=isnull("note"))
    assert_rows_equal(NOTES_TABLE.at(target).read(), EXPECTED_UPSERTED_ROWS)


def test_unbucketed_overwrite_clears_stale_bucketed_partitions(spark, target):
    replace(NOTES_TABLE, bucket_by=("name",)).at(target).overwrite(
        spark.sql(INITIAL_ROWS_SQL)
    )
    assert_rows_equal(
        NOTES_TABLE.at(target)
        .overwrite(spark.sql(INITIAL_ROWS_SQL).filter("shelf = 3"))
        .read(),
        [(3, "c", "old")],
    )


def test_only_committed_parts_are_read(spark, target):
    parts = NOTES_TABLE.parts_at(target, "edition", "int")
    assert parts.read().count() == 0
    parts.part(1).overwrite(spark.sql(INITIAL_ROWS_SQL))
    parts.part(1).overwrite(spark.sql(INITIAL_ROWS_SQL).filter("shelf = 3"))
    parts.part(2).overwrite(spark.sql(INITIAL_ROWS_SQL).filter("false"))
    spark.sql(INITIAL_ROWS_SQL).write.partitionBy("shelf").parquet(
        str(parts.part(3).path)
    )
    assert parts.finished() == ["1", "2"]
    assert_rows_equal(parts.read(), [(1, 3, "c", "old")])


def test_pending_upserts_are_merged_on_read_until_compaction(spark, notes):
    def make_change_df(name: str, note: str):
        return spark.sql(f"VALUES (1, {name}, {note}) AS t(shelf, name, note)")

    initial_files = list_data_files(notes.path)
    versions = {notes.version()}
    for change_df in (
        make_change_df("NULL", "'newer'"),
        make_change_df("'z'", "'new'"),
        make_change_df("NULL", "NULL"),
        make_change_df("NULL", "NULL"),
    ):
        versions.add(notes.upsert_pending(change_df).version())
    expected = [
        (1, "a", "old"),
        (1, None, None),
        (1, "z", "new"),
        (2, "b", "old"),
        (3, "c", "old"),
    ]
    assert_rows_equal(notes.read(), expected)
    assert (list_data_files(notes.path), len(versions)) == (initial_files, 5)

    with crashing_at(STAGED_PARTITIONS, written=True):
        notes.fold()
    assert_rows_equal(notes.read(), expected)
    assert notes.upsert_pending(make_change_df("'z'", "'last'")).pending_upserts() == 1
    expected[2] = (1, "z", "last")
    assert_rows_equal(
        spark.read.parquet(str(notes.fold().path)).select(*NOTES_TABLE.schema), expected
    )


def test_compaction_keeps_latest_upsert_per_key_in_one_shuffle(spark, notes):
    for note in ("'first'", "'second'", "NULL"):
        notes.upsert_pending(
            spark.sql(f"VALUES (1, NULL, {note}) AS t(shelf, name, note)")
        )
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), written_plans() as plans:
        notes.fold()
    assert "".join(plans).count("Exchange") == 1
    assert_rows_equal(
        notes.read(),
        [(1, "a", "old"), (1, None, None), (2, "b", "old"), (3, "c", "old")],
    )


def test_overwrite_discards_pending_upserts(spark, notes):
    notes.upsert_pending(spark.sql(CHANGES_SQL))
    assert_rows_equal(
        notes.overwrite(spark.sql(INITIAL_ROWS_SQL)).read(),
        spark.sql(INITIAL_ROWS_SQL).collect(),
    )


def test_cleanup_removes_intermediate_results_from_other_threads(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.extend(
            run_concurrently(spark, materialize, [spark.range(2), spark.range(3)])
        )
        return intermediate_dfs[0].union(intermediate_dfs[1])

    existing_df = materialize(spark.range(1))
    assert materialize_with_cleanup(spark, compute).count() == 5
    assert not any(
        HadoopPath(spark, file).exists()
        for df in intermediate_dfs
        for file in df.inputFiles()
    )
    assert existing_df.count() == materialize(existing_df).count() == 1
