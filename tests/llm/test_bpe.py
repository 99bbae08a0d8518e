import hashlib
import json
import os
import random
import sys
import unicodedata
from pathlib import Path

import pytest
from tokenizers import Tokenizer, normalizers

from claimgauge.llm.bpe import decode, encode
from claimgauge.llm.normal_forms import normalizer
from claimgauge.llm.queries import (
    VOCABULARY_FILE,
    load_production_vocabulary,
    token_digests,
)
from claimgauge.llm.vocabulary import (
    SUPPORTED_NORMALIZERS,
    UnsupportedVocabularyError,
    load_vocabulary,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    table,
    with_conflicting_columns,
)


def vocabulary_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def generate_fuzz_texts(count):
    fragments = [
        *"aaa  \n\t.!'sΣİé́  \x1c\x85１2😀<|",
        "'ll",
        "'S",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
    ]
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)]


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_edge_case_texts_match_tokenizers_library(spark, name):
    reference = Tokenizer.from_file(vocabulary_path(name))
    vocabulary = load_vocabulary(vocabulary_path(name))
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(2000),
        *("a" * n + "!" * n for n in range(40)),
        "<|ENDOFTEXT|> </w>",
    ]
    docs = with_conflicting_columns(documents(spark, texts), "token_ids", "decoded")
    rows = decode(encode(docs, vocabulary, block_bytes=10_000), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row.token_ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        ), row.text
        assert row.decoded == reference.decode(row.token_ids, skip_special_tokens=False)
        assert name == VOCABULARY_FILE or row.decoded == (row.text or "")


@pytest.mark.parametrize("form", SUPPORTED_NORMALIZERS)
def test_normalization_matches_tokenizers_library_for_all_characters(form):
    characters = [
        chr(code)
        for code in range(sys.maxunicode + 1)
        if code != 0x0A and not 0xD800 <= code < 0xE000
    ]
    decomposed = [
        unicodedata.normalize("NFD", char)
        for char in characters
        if unicodedata.decomposition(char)
    ]
    combining_sequences = [
        f"a\u0345{char}\u0334\u0301"
        for char in characters
        if unicodedata.combining(char)
    ]
    text = "\n".join([*characters, *decomposed, *combining_sequences])
    actual, expected = (
        normalize(text)
        for normalize in (normalizer(form), getattr(normalizers, form)().normalize_str)
    )
    assert [
        pair
        for pair in zip(actual.split("\n"), expected.split("\n"), strict=True)
        if pair[0] != pair[1]
    ] == []


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_recent_unicode_characters_match_tokenizers_library(spark, name):
    reference = Tokenizer.from_file(vocabulary_path(name))
    rng = random.Random(0)
    alphabet = "aE1 .'s\u0301\u0334\u07fd\u088f\u1c89\ua7ce\U00011935\U00011930\U00011de0\U00016ea0\U000323b0"
    texts = ["".join(rng.choices(alphabet, k=12)) for _ in range(500)]
    for row in encode(
        documents(spark, texts), load_vocabulary(vocabulary_path(name))
    ).collect():
        assert (
            row.token_ids == reference.encode(row.text, add_special_tokens=False).ids
        ), ascii(row.text)


def test_corpus_digests_match_tokenizers_library(spark, corpus, corpus_dir):
    reference = Tokenizer.from_file(vocabulary_path(VOCABULARY_FILE))
    for row, doc in zip(
        collect_sorted(token_digests(spark, corpus_dir)),
        collect_sorted(corpus),
        strict=True,
    ):
        ids = reference.encode(doc.text, add_special_tokens=False).ids
        contents = (
            " ".join(map(str, ids)),
            reference.decode(ids, skip_special_tokens=False),
        )
        assert row[1:] == (
            len(ids),
            *(hashlib.sha256(content.encode()).hexdigest() for content in contents),
        )


def test_decode_skips_invalid_token_ids(spark):
    df = table(
        spark,
        [(0, None), (1, []), (2, [0, None, -5, 1_000_000, 1])],
        "doc_id long, token_ids array<int>",
    )
    assert [
        row.decoded for row in collect_sorted(decode(df, load_production_vocabulary()))
    ] == ["", "", '! "']


def test_encode_preserves_duplicate_rows(spark):
    docs = table(spark, [(0, "the same words")] * 2, "doc_id long, text string")
    first, second = encode(docs.coalesce(1), load_production_vocabulary()).collect()
    assert first == second and len(first.token_ids) == 3


def test_empty_table(spark):
    assert encode(documents(spark, []), load_production_vocabulary()).collect() == []


def test_rejects_unsupported_normalizer(tmp_path):
    spec = json.loads(
        Path(vocabulary_path(VOCABULARY_FILE)).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "StripAccents"}})
    )
    with pytest.raises(UnsupportedVocabularyError, match="StripAccents"):
        load_vocabulary(tmp_path / "other.json")
