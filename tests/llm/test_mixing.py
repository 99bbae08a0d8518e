import math
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimgauge.llm.mixing import (
    mix,
    compute_sampling_rates,
    compute_source_sizes,
    with_copy_counts,
    with_named_weights,
)
from claimgauge.llm.queries import compute_production_rates, source_mix
from claimgauge.session import configured
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, source string, size long"


def reference_targets(sizes):
    """Allocate target sizes by weight, capping each source at 3x its size and redistributing the excess."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((1, 2, 3))
        )
    )
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[source] for source in sizes if source not in capped)
        targets = {
            source: remaining * weights[source] / total_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_source_mix_matches_reference_on_corpus_with_edge_cases(
    spark, corpus, tmp_path
):
    edge_cases = [
        (-1 - n, text, "wordless" if n < 3 else None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = corpus.select("doc_id", "text", "source").union(
        table(spark, edge_cases, "doc_id long, text string, source string")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_sorted(source_mix(spark, str(tmp_path)))
    docs = collect_sorted(docs)
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len((doc.text or "").encode().split())
    targets = reference_targets(sizes)
    for row, doc in zip(rows, docs, strict=True):
        rate = targets[doc.source] / max(sizes[doc.source], 1)
        assert (row.size, row.source_size) == (
            len((doc.text or "").encode().split()),
            sizes[doc.source],
        )
        assert row.target == pytest.approx(targets[doc.source])
        assert row.taken in (math.floor(rate) * row.size, math.ceil(rate) * row.size)


def test_thousands_of_sources_are_weighted_in_code_point_order(spark):
    sizes = {f"{letter}{n}": n**3 for letter in "Za～😀" for n in range(600)} | {
        None: 7
    }
    docs = table(spark, [(0, *source) for source in sizes.items()], SCHEMA)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rates = compute_production_rates(docs, col("size"))
    assert dict(rates.select("source", "target").collect()) == pytest.approx(
        reference_targets(sizes)
    )


def test_sampling_approximates_targets_and_is_deterministic(spark):
    rows = [
        (n, "hot" if n % 10 < 7 else ("rare", None, "unwanted")[n % 10 - 7], 10)
        for n in range(30_000)
    ]
    docs = with_conflicting_columns(
        table(spark, rows, SCHEMA), "rate", "copies", "_plan", "_source"
    )
    rates = compute_sampling_rates(
        with_named_weights(
            compute_source_sizes(docs, col("size")), {"hot": 2, "rare": 5, None: 1}
        )
    )
    mixed_df = mix(docs, rates)
    assert mixed_df.columns == docs.columns
    sampled_sizes = dict(mixed_df.groupBy("source").agg(F.sum("size")).collect())
    assert sampled_sizes == pytest.approx(
        {"hot": 140_000, "rare": 90_000, None: 70_000}, rel=0.02
    )
    copy_counts = (
        with_copy_counts(docs.repartition(3), rates)
        .filter("copies > 0")
        .select("doc_id", "copies")
    )
    assert Counter(mixed_df.toArrow()["doc_id"].to_pylist()) == dict(
        copy_counts.collect()
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None), (1, "a", 0), (1, "a", 0)]])
def test_zero_total_size_yields_no_copies(spark, rows):
    docs = table(spark, rows, SCHEMA)
    assert [
        row.copies
        for row in with_copy_counts(
            docs, compute_production_rates(docs, col("size"))
        ).collect()
    ] == [0] * len(rows)
