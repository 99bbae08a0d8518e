import operator
from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, greatest

from claimgauge.llm.batches import blocks
from claimgauge.llm.expressions import range_index, prefix_scan
from tests.llm.support import table


def test_prefix_scan_computes_running_sum_and_max_across_blocks(spark):
    arrays = [
        [(n * 7919) % 101 for n in range(length)] for length in (0, 1, 17, 18, 19, 5000)
    ]
    df = table(spark, [(values,) for values in arrays], "values array<int>")
    values = col("values")
    scanned_df = df.select(
        values, prefix_scan(values, operator.add), prefix_scan(values, greatest)
    )
    for input_values, totals, maxima in scanned_df.collect():
        assert totals == list(accumulate(input_values))
        assert maxima == list(accumulate(input_values, max))


@pytest.mark.parametrize("splitters", [[], [3], [0, 2, 2, 5, 9, 1 << 62]])
def test_range_index_matches_bisect_right(spark, splitters):
    rows = spark.range(-1, 11).select("id", range_index(col("id"), splitters)).collect()
    assert all(index == bisect_right(splitters, key) for key, index in rows)


def test_blocks_cover_each_value_once_without_splitting_it():
    texts = pa.array(["a" * 500, "", None, "b" * 5000, "c", "d" * 900])
    text_blocks = [texts[block].to_pylist() for block in blocks(texts, 1000)]
    assert len(text_blocks) > 1
    assert sum(text_blocks, []) == texts.to_pylist()
    assert list(blocks(texts[:0])) == []
