import random
import zlib
from collections import defaultdict
from itertools import accumulate, count

from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from claimgauge.llm.queries import shard_manifest
from claimgauge.llm.sharding import assign_shards, write_shards
from claimgauge.session import configured
from tests.llm.support import (
    collect_sorted,
    uses_python_udf,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, size long, text string"


def shard_documents(docs, num_shards):
    return assign_shards(docs, num_shards, col("size"), col("text"), col("doc_id"))


def assert_shard_layout(rows, num_shards):
    sizes, slots = [0] * num_shards, defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.size or 0
        slots[row.shard].append(row.slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    target_size = sum(sizes) / num_shards
    tolerance = max(0.001 * target_size, max(row.size or 0 for row in rows) / 2)
    assert all(
        abs(prefix_sum - target_size * n) <= tolerance
        for n, prefix_sum in enumerate(accumulate(sizes), 1)
    )


def test_corpus_shard_manifest(spark, corpus, corpus_dir):
    manifest = shard_manifest(spark, corpus_dir)
    assert not uses_python_udf(manifest)
    assert (
        manifest._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    rows = collect_sorted(manifest)
    assert_shard_layout(rows, 40)
    encoded_texts = [doc.text.encode() for doc in collect_sorted(corpus)]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(text) + 16, zlib.crc32(text)) for text in encoded_texts
    ]


def test_only_hot_key_is_split_and_result_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    texts = ["hot" if n % 3 == 0 else f"pair {n // 3}" for n in range(9000)]
    rows = [(n, rng.randrange(1, 50), text) for n, text in enumerate(texts)]
    docs = table(spark, [*rows, (-1, 200, None)], SCHEMA)
    sharded_rows = collect_sorted(shard_documents(docs, 7))
    assert_shard_layout(sharded_rows, 7)
    shards_by_text = defaultdict(set)
    for row in sharded_rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot"
    ]
    with configured(spark, {"spark.sql.shuffle.partitions": "70"}):
        repartitioned_df = shard_documents(docs.repartition(5), 7)
    assert collect_sorted(repartitioned_df) == sharded_rows
    assert (
        repartitioned_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 200
    )


def test_zero_tolerance_matches_global_sort_with_prefix_sums(spark):
    """Each target shard boundary falls between two maximum-size rows, so no other split point is close enough."""
    ids = spark.range(1200).select(
        col("id").alias("doc_id"), col("id").cast("string").alias("text")
    )
    sorted_rows = sorted(
        ids.withColumn("key", xxhash64("text")).collect(),
        key=lambda row: row.key % (1 << 64),
    )
    sizes = [(3, 1, 1, 3)[position % 4] for position in range(len(sorted_rows))]
    expected, slot_counters = {}, defaultdict(count)
    for row, prefix_sum in zip(
        sorted_rows, accumulate(sizes[:-1], initial=0), strict=True
    ):
        shard = prefix_sum * 6 // sum(sizes)
        expected[row.doc_id] = (shard, next(slot_counters[shard]))
    docs = table(
        spark,
        sorted(
            (row.doc_id, size, row.text)
            for row, size in zip(sorted_rows, sizes, strict=True)
        ),
        SCHEMA,
    )
    sharded_rows = assign_shards(
        docs, 6, col("size"), col("text"), col("doc_id"), tolerance=0
    ).collect()
    assert {row.doc_id: (row.shard, row.slot) for row in sharded_rows} == expected


def test_edge_case_rows_and_conflicting_columns(spark):
    docs = table(
        spark, [(None, None, None), (1, 5, ""), (1, 5, ""), (2, 10**12, "x")], SCHEMA
    )
    sharded_rows = shard_documents(
        with_conflicting_columns(docs, "shard", "_key", "_piece", "key"), 10
    ).collect()
    assert_shard_layout(sharded_rows, 10)
    assert [row["_key"] for row in sharded_rows] == ["extra"] * 4


def test_written_shards_contain_all_rows(spark, tmp_path):
    sharded_df = shard_documents(
        table(spark, [(n, 10, str(n)) for n in range(100)], SCHEMA), 4
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "shards")).select(*sharded_df.columns)
    ) == collect_sorted(sharded_df)


def test_empty_table(spark):
    assert shard_documents(table(spark, [], SCHEMA), 4).collect() == []
