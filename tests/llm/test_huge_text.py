"""Verify that a 20 MB document, many times the block size, is processed without truncation."""

import pytest
from pyspark.sql.functions import size

from claimgauge.llm import bpe, byte_bpe
from claimgauge.llm.language import fit_language_model, identify_languages
from claimgauge.llm.near_duplicates import find_near_duplicate_groups
from claimgauge.llm.quality import fit_quality_model, score_quality
from claimgauge.llm.queries import (
    RANKS_FILE,
    load_production_vocabulary,
    resolve_tokenizer_path,
)
from claimgauge.sources.scratch import materialize
from tests.llm.support import documents, table

# Each of these words is one token in both vocabularies.
START = " international development"
END = " responsibility"
STARTS, ENDS = 250_000, 900_000


@pytest.fixture(scope="module")
def huge(spark):
    return materialize(documents(spark, [START * STARTS + END * ENDS]))


def test_language_id_and_quality_scoring_handle_large_document(spark, huge):
    rows = [(0, START, "start", 0), (1, END, "end", 1)]
    labeled_df = table(
        spark, rows, "doc_id long, text string, lang string, quality int"
    )
    assert identify_languages(huge, fit_language_model(labeled_df)).select(
        "lang_pred"
    ).collect() == [("end",)]
    assert (
        score_quality(huge, fit_quality_model(labeled_df, labeled_df))
        .filter("score BETWEEN 0 AND 1")
        .count()
        == 1
    )


def test_both_encoders_tokenize_entire_document(huge):
    bpe_df = bpe.encode(huge, load_production_vocabulary())
    byte_bpe_df = byte_bpe.encode(
        huge, byte_bpe.load_ranks(resolve_tokenizer_path(RANKS_FILE))
    )
    assert (
        bpe_df.union(byte_bpe_df).select(size("token_ids")).collect()
        == [(2 * STARTS + ENDS,)] * 2
    )


def test_shingles_cover_entire_document(huge):
    assert find_near_duplicate_groups(huge).collect() == [(0, 7, 0, True)]
