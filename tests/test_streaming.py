"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import os
from datetime import date, datetime
from itertools import batched

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimgauge import Settings
from claimgauge.commands import follow, merge_batches
from claimgauge.crosscheck import load_query
from claimgauge.datasets.fact import FACT, load_loss_rows, build_monthly_fact
from claimgauge.sources.schemas import SOURCE_SCHEMAS
from claimgauge.sources.stored import FINISHED_MARKER, STAGED_PARTITIONS, TableSpec
from claimgauge.sources.tables import Sources
from claimgauge.streaming.finalization import EVENT_SCHEMA
from claimgauge.streaming.log import BatchLog
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    assert_dataframes_equal,
)
from tests.support.faults import crashing_at, list_data_files
from tests.support.odd import generate_edge_case_tables
from tests.support.plans import count_scanned_rows
from tests.support.tables import HOLDINGS, claim, month, make_registry, write_rows

EDGE_CASE_TABLES = generate_edge_case_tables(seed=2, claim_count=600)
SCHEMAS = {**SOURCE_SCHEMAS, "registry_events": EVENT_SCHEMA}


class StreamHarness:
    """Write files to a source directory one at a time and stream them into a target directory."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.deliveries = 0
        self.source = str(base_dir / "source")

    def deliver(self, table, *batches):
        for rows in batches:
            self.deliveries += 1
            path = (
                self.folder
                / "source"
                / f"{table}.parquet"
                / f"{self.deliveries}.parquet"
            )
            write_rows(path, SCHEMAS[table], rows)
            os.utime(path, (self.deliveries, self.deliveries))

    def deliver_lookups(self):
        for table in EDGE_CASE_TABLES.keys() - {"claims"}:
            self.deliver(table, EDGE_CASE_TABLES[table])

    def catch_up(self, stream, leave_pending=False, **settings):
        run_settings = Settings(target_dir=str(self.folder / "target"), **settings)
        return follow(
            self.spark,
            self.source,
            run_settings,
            stream=stream,
            files_per_batch=1,
            leave_pending=leave_pending,
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def split_into_thirds(rows):
    return list(batched(rows, len(rows) // 3 + 1))


def test_streamed_fact_matches_full_rebuild_after_crash(inbox):
    inbox.deliver_lookups()
    inbox.deliver(
        "claims",
        [claim(0, accounting_type="deposit")],
        *split_into_thirds(EDGE_CASE_TABLES["claims"]),
    )
    with crashing_at(STAGED_PARTITIONS, written=True):
        inbox.catch_up("fact")
    assert_matches_sql(
        inbox.catch_up("fact"), load_query("monthly_loss_fact"), inbox.source
    )


def test_late_claim_rewrites_one_file_and_batch_merge_resumes_from_stream(spark, inbox):
    lookups = {
        "holdings": HOLDINGS,
        "registries": [make_registry(1, None)],
        "patients": [(1, "", 0, date(2005, 8, 1))],
    }
    for table in SOURCE_SCHEMAS.keys() - {"claims"}:
        inbox.deliver(table, lookups.get(table, []))
    inbox.deliver(
        "claims",
        [claim(patient_id, patient_id=patient_id) for patient_id in range(100)],
    )
    inbox.catch_up("fact")
    fact_path = inbox.folder / "target" / FACT.name
    files_before = list_data_files(fact_path)
    inbox.deliver("claims", [claim(200)])
    inbox.catch_up("fact")
    assert len(files_before - list_data_files(fact_path)) == 1 < len(files_before)

    later_settings = Settings(
        run_date=date(2023, 9, 1), target_dir=str(fact_path.parent)
    )
    assert merge_batches(spark, inbox.source, later_settings).count() == 2
    rebuilt_df = build_monthly_fact(Sources(spark, inbox.source), later_settings)
    assert_dataframes_equal(
        spark.read.parquet(str(fact_path)).select(*FACT.schema), rebuilt_df
    )


def test_rolling_stream_handles_batch_replay_and_later_run_date(inbox):
    first_batch, second_batch, third_batch = split_into_thirds(
        EDGE_CASE_TABLES["claims"]
    )
    inbox.deliver_lookups()
    inbox.deliver("claims", first_batch)
    initial_df = inbox.catch_up("rolling", run_date=date(2023, 1, 15))
    assert initial_df.agg(F.max("report_month")).first()[0] == month("2022-12")

    inbox.deliver("claims", second_batch, [], third_batch, first_batch)
    with crashing_at(f"rolling_avg_bill/batch_id=3/{FINISHED_MARKER}", written=True):
        inbox.catch_up("rolling")
    assert_matches_sql(
        inbox.catch_up("rolling"), load_query("series_by_service_type"), inbox.source
    )


def test_rolling_stream_advances_run_date_without_new_claims_and_rejects_grace_period_change(
    inbox,
):
    # Cover both sides of a bitmask block boundary, plus a month far outside the calendar range.
    service_dates = [
        f"{year}-{month_num:02}-10"
        for year in (2021, 2022, 2023)
        for month_num in (1, 4, 5, 12)
    ] + ["9999-12-31", None]
    inbox.deliver("registries", [make_registry(1, "2022-05-20")])
    inbox.deliver(
        "claims",
        *split_into_thirds(
            [
                claim(i, day, patient_id=i % 3)
                for i, day in enumerate(service_dates[::-1] * 2)
            ]
        ),
    )
    inbox.catch_up("rolling", run_date=date(2021, 3, 1))
    assert_matches_sql(
        inbox.catch_up("rolling"), load_query("series_by_service_type"), inbox.source
    )
    with pytest.raises(ValueError, match="grace period"):
        inbox.catch_up("rolling", grace_months=2)


def test_lookup_change_invalidates_streamed_fact(spark, inbox):
    for table in SOURCE_SCHEMAS.keys() - {"claims"}:
        inbox.deliver(
            table,
            {"holdings": HOLDINGS, "registries": [make_registry(1, None)]}.get(
                table, []
            ),
        )
    inbox.deliver("claims", [claim(1), claim(2, holding_id=2)])
    inbox.catch_up("fact", leave_pending=True)
    settings = Settings(target_dir=str(inbox.folder / "target"))

    def get_total_loss_and_fact_usage():
        loss_df = load_loss_rows(spark, inbox.source, settings)
        return loss_df.agg(F.sum("loss")).first()[0], any(
            FACT.name in path for path in loss_df.inputFiles()
        )

    assert get_total_loss_and_fact_usage() == (100, True)
    inbox.deliver("holdings", [(2, False, False, "large")])
    assert get_total_loss_and_fact_usage() == (200, False)
    merge_batches(spark, inbox.source, settings)
    assert get_total_loss_and_fact_usage() == (200, True)


def test_file_with_old_modification_time_is_not_skipped(inbox):
    inbox.deliver("claims", [claim(1)])
    os.utime(f"{inbox.source}/claims.parquet/1.parquet")
    inbox.catch_up("dedup")
    inbox.deliver("claims", [claim(2)])
    assert_rows_equal(inbox.catch_up("dedup").select("record_id"), [(1,), (2,)])


def test_batch_log_compacts_batches_and_appends_idempotently(spark, target):
    log = BatchLog(
        TableSpec("seen", {"id": "bigint"}), target, lambda df: df, col("id") % 4
    )
    for batch_id in range(16):
        for _ in range(1 + (batch_id % 4 == 3)):
            log.append(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
        history_df = log.before(batch_id + 1)
        assert (
            len({path.rpartition("/")[0] for path in history_df.inputFiles()})
            == (batch_id + 1).bit_count()
        )
        assert sorted(row.id for row in history_df.collect()) == list(
            range(batch_id + 1)
        )


def test_batch_log_prunes_scan_for_small_batch(spark, target):
    log = BatchLog(
        TableSpec("seen", {"id": "bigint"}), target, lambda df: df, col("id") % 1000
    )
    log.append(0, spark.range(1_000_000))
    pruned_df = log.before(1, near=spark.range(507, 508))
    assert count_scanned_rows(pruned_df) <= 50_000
    assert sorted(row.id for row in pruned_df.collect()) == list(
        range(507, 1_000_000, 1000)
    )
    assert log.before(1, near=spark.range(0)).isEmpty()


def test_long_running_stream_reads_few_log_directories(inbox, monkeypatch):
    original_before, dir_counts = BatchLog.before, []

    def record_dir_count(log, batch_id, **kwargs):
        history_df = original_before(log, batch_id, **kwargs)
        dir_counts.append(
            len({path.rpartition("/")[0] for path in history_df.inputFiles()})
        )
        return history_df

    monkeypatch.setattr(BatchLog, "before", record_dir_count)
    inbox.deliver("registries", *([make_registry(i, "2021-04-30")] for i in range(12)))
    inbox.deliver("claims", *([claim(i, registry_id=11 - i)] for i in range(12)))
    assert_rows_equal(
        inbox.catch_up("routing").select("record_id", "route"),
        [(i, "on_time") for i in range(12)],
    )
    assert len(dir_counts) == 12 and max(dir_counts) <= 3


def test_dedup_removes_duplicates_across_restarts_and_keeps_corrections(spark, inbox):
    near_duplicates = [
        claim(1),
        claim(1, holding_name=""),
        claim(1, holding_name=None),
        claim(1, holding_name="holding "),
    ]
    inbox.deliver("claims", EDGE_CASE_TABLES["claims"], near_duplicates * 3)
    inbox.catch_up("dedup")
    inbox.deliver("claims", [claim(2, None), *EDGE_CASE_TABLES["claims"]])
    assert_dataframes_equal(
        inbox.catch_up("dedup"), Sources(spark, inbox.source).claims.distinct()
    )


def test_claim_is_unmatched_until_its_registry_arrives(inbox):
    def assert_routes(*expected):
        assert_rows_equal(
            inbox.catch_up("routing").select("record_id", "route"),
            enumerate(expected, 1),
        )

    inbox.deliver("registries", [make_registry(1, "2021-04-30")])
    inbox.deliver(
        "claims", [claim(1), claim(2, registry_id=2), claim(3, registry_id=None)]
    )
    assert_routes("on_time", "unmatched", "unmatched")
    inbox.deliver(
        "registries", [make_registry(2, "2021-04-01"), make_registry(2, "2021-05-01")]
    )
    assert_routes("on_time", "late", "unmatched")


def test_routing_is_independent_of_arrival_order_and_batch_replay(inbox):
    inbox.deliver("claims", *split_into_thirds(EDGE_CASE_TABLES["claims"]))
    inbox.deliver("registries", [], *split_into_thirds(EDGE_CASE_TABLES["registries"]))
    with crashing_at(f"routed_claims/batch_id=2/{FINISHED_MARKER}", written=True):
        inbox.catch_up("routing")
    assert_matches_sql(
        inbox.catch_up("routing"), load_query("claim_routes"), inbox.source
    )


def test_out_of_order_event_does_not_revert_finalization(inbox):
    january = datetime(2021, 1, 31, 23, 59)
    march = datetime(2021, 3, 1)
    inbox.deliver("registry_events", [(1, "finished", march), (2, "received", march)])
    inbox.deliver(
        "registry_events",
        [(1, "created", january), (1, "received", march), (2, "created", march)],
    )
    with crashing_at(STAGED_PARTITIONS, written=True):
        inbox.catch_up("finalization")
    inbox.deliver("registry_events", [(-(2**62), "received", january)])
    assert_rows_equal(
        inbox.catch_up("finalization"),
        [
            (1, 3, march, "finished", month("2021-03"), 2),
            (2, 2, march, "created", month("2021-03"), 0),
            (-(2**62), 1, january, "received", month("2021-01"), 0),
        ],
    )


def test_alerts_are_raised_updated_and_cleared(inbox):
    on_budget_claims = [claim(1, "2021-05-01", 1200), claim(2, "2022-03-31", 312)]
    dental_claims = [
        claim(3, "2021-05-01", 1200, service_type_id=2),
        claim(4, "2022-01-01", 120, service_type_id=2),
    ]
    no_baseline_claims = [claim(5, "2022-01-01", clinic_id=11)]
    inbox.deliver("claims", on_budget_claims + dental_claims + no_baseline_claims)
    assert_rows_equal(inbox.catch_up("alerts"), [])

    inbox.deliver("claims", [claim(6, "2022-02-01", 1)])
    assert_rows_equal(
        inbox.catch_up("alerts"), [(10, 1, month("2022-03"), 1200, 313, 312, 1)]
    )

    inbox.deliver("claims", [claim(7, "2022-01-01", 105)])
    with crashing_at(STAGED_PARTITIONS):
        inbox.catch_up("alerts")
    assert_rows_equal(
        inbox.catch_up("alerts"), [(10, 1, month("2022-01"), 1200, 105, 104, 3)]
    )

    inbox.deliver("claims", [claim(8, "2022-01-01", -106)])
    assert_rows_equal(inbox.catch_up("alerts"), [])
