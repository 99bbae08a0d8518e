"""A Bloom filter on ids that separates non-matching wide rows at scan time to avoid shuffling them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from claimgauge.llm.expressions import unique_column_name
from claimgauge.sources.scratch import materialize

# Maximum number of 64-bit words, which bounds the broadcast size. Saturation only raises the false positive rate.
BLOOM_FILTER_WORDS = 1 << 20


def split_by_bloom_filter(
    df: DataFrame, id_col: str, ids_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches of integer ``id_col`` in single-column ``ids_df``."""
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    build_hash = _hash(col(ids_df.columns[0]))
    bloom_df = materialize(
        ids_df.groupBy(_bloom_word_index(build_hash).alias(word_col)).agg(
            bit_or(_bloom_bit_mask(build_hash)).alias(bits_col)
        )
    )
    probe_hash = _hash(col(id_col))
    probed_df = df.join(
        broadcast(bloom_df), _bloom_word_index(probe_hash) == col(word_col), "left"
    )
    might_match = (
        col(bits_col)
        .bitwiseAND(_bloom_bit_mask(probe_hash))
        .eqNullSafe(_bloom_bit_mask(probe_hash))
    )
    return probed_df.filter(might_match).drop(word_col, bits_col), probed_df.filter(
        ~might_match
    ).drop(word_col, bits_col)


def _hash(row_id: Column) -> Column:
    return xxhash64(row_id.cast("long"))


def _bloom_word_index(id_hash: Column) -> Column:
    return pmod(id_hash, lit(BLOOM_FILTER_WORDS))


def _bloom_bit_mask(id_hash: Column) -> Column:
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(id_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (40, 46, 52)
    )
    return first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
