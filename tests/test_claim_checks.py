"""Tests for the task memory usage of claim-level quality checks."""

from __future__ import annotations

from claimgauge.quality import claims
from claimgauge.session import configured
from tests.support.plans import written_plans
from tests.support.tables import claim, write_sources


def test_claims_are_quarantined_without_being_sorted(spark, tmp_path):
    source = write_sources(tmp_path, claims=[claim(1), claim(2, registry_id=9)])
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), written_plans() as plans:
        quarantined_df = claims.claims_quarantine(spark, source)
    assert [(row.record_id, row.reasons) for row in quarantined_df.collect()] == [
        (2, "no_registry")
    ]
    assert plans and not any("Sort" in plan for plan in plans)


def test_version_deduplication_uses_small_tasks(spark, tmp_path, monkeypatch):
    task_sizes = []
    original_arrange = claims.TableSpec.arrange

    def capture_and_arrange(table, df):
        task_sizes.append(spark.conf.get(claims.TASK_BYTES))
        return original_arrange(table, df)

    monkeypatch.setattr(claims.TableSpec, "arrange", capture_and_arrange)
    with configured(spark, {claims.TASK_BYTES: "256m"}):
        latest_df = claims.claims_latest_version(
            spark, write_sources(tmp_path, claims=[claim(1), claim(1, loss=120)])
        )
        assert (task_sizes, spark.conf.get(claims.TASK_BYTES)) == (["8m"], "256m")
    assert [(row.loss, row.versions) for row in latest_df.collect()] == [(120, 2)]
