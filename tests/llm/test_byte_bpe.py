import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from claimgauge.llm.byte_bpe import decode, encode, load_ranks, round_trip
from claimgauge.llm.merge_tree import MergeTree, build_merge_table, build_token_bytes
from claimgauge.llm.queries import RANKS_FILE, byte_token_digests
from claimgauge.llm.vocabulary import (
    SPACE_PREFIXED_WORD_PATTERN,
    UnsupportedVocabularyError,
)
from claimgauge.llm.word_split import build_word_splitter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    table,
    with_conflicting_columns,
)


def load_test_ranks(name=RANKS_FILE):
    return load_ranks(Path(os.environ["TOKENIZER_DIR"]) / name)


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test",
        pat_str=SPACE_PREFIXED_WORD_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_and_duplicate_texts_match_tiktoken_and_round_trip(spark, name):
    ranks = load_test_ranks(name)
    rng = random.Random(0)
    fragments = [
        *"aaa  \n\t\r.!'sΣİé́  \x1c\x85１2😀-",
        "'ll",
        "'S",
        "the",
        "<|endoftext|>",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)
    ]
    long_word = "".join(rng.choices("etaoinshr", k=30_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        long_word,
        " " + "a" * 20_001,
        *(" " + "-" * n + "0" * n for n in range(150)),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "token_ids", "decoded")
    rows = decode(
        encode(docs.union(docs.filter("doc_id < 5")), ranks, block_bytes=10_000), ranks
    ).collect()
    assert len(rows) == len(texts) + 5
    reference = build_tiktoken_encoding(ranks)
    for row in rows:
        assert row.token_ids == reference.encode_ordinary(row.text or ""), row.text
        assert row.decoded == (row.text or "").encode()


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]"])
def test_unicode_character_classes_match_tiktoken(kind):
    all_chars = "".join(
        chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000
    )
    single_byte_ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=single_byte_ranks, special_tokens={}
    )
    assert not set(build_word_splitter(kind)(all_chars)) ^ set(
        bytes(reference.encode_ordinary(all_chars)).decode()
    )


def test_word_splitting_matches_tiktoken_for_newer_unicode_letters(spark):
    ranks = load_test_ranks()
    texts = [
        f"a{chr(code)}'s 1{chr(code)}! {chr(code)}"
        for code in (*range(0xA7C0, 0xA800), *range(0x323A0, 0x323C0))
    ]
    rows = collect_sorted(encode(documents(spark, texts), ranks))
    assert [row.token_ids for row in rows] == list(
        map(build_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


def join_token_pairs(tree, left_sequences, right_sequences):
    interleaved = [
        tokens
        for pair in zip(left_sequences, right_sequences, strict=True)
        for tokens in pair
    ]
    return tree.join(pa.array(interleaved, pa.list_(pa.int32()))).to_pylist()


def test_join_is_a_monoid_for_arbitrary_rank_order():
    rng = random.Random(1)
    for _ in range(25):
        random_tokens = {
            bytes(rng.choices(b"abc", k=rng.randrange(2, 5))) for _ in range(25)
        }
        tokens = [
            *(bytes([byte]) for byte in range(256)),
            *rng.sample(sorted(random_tokens), len(random_tokens)),
        ]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        tree, reference = MergeTree(
            build_token_bytes(ranks), build_merge_table(ranks)
        ), build_tiktoken_encoding(ranks)
        operands = [
            [bytes(rng.choices(b"abc", k=rng.randrange(20))) for _ in range(40)]
            for _ in range(2)
        ]
        operands.append(
            [
                b"c",
                *(bytes(rng.choices(b"abc", k=2)) * length for length in range(1, 40)),
            ]
        )
        left, middle, right = (
            tree.reduce(pa.array(operand)).to_pylist() for operand in operands
        )
        words = pa.array(map(b"".join, zip(*operands, strict=True)))
        word_tokens = tree.reduce(words).to_pylist()
        assert (
            join_token_pairs(tree, join_token_pairs(tree, left, middle), right)
            == join_token_pairs(tree, left, join_token_pairs(tree, middle, right))
            == word_tokens
        )
        expected = [
            reference.encode_ordinary(word.decode()) for word in words.to_pylist()
        ]
        assert tree.encode_words(words).to_pylist() == expected


def test_corpus_digests_match_tiktoken(spark, corpus, corpus_dir):
    reference = build_tiktoken_encoding(load_test_ranks())
    for row, doc in zip(
        collect_sorted(byte_token_digests(spark, corpus_dir)),
        collect_sorted(corpus),
        strict=True,
    ):
        ids = reference.encode_ordinary(doc.text)
        contents = (struct.pack(f"<{len(ids)}I", *ids), reference.decode_bytes(ids))
        assert row[1:] == (
            len(ids),
            *(hashlib.sha256(content).hexdigest() for content in contents),
        )


def test_decode_skips_invalid_token_ids_and_preserves_invalid_utf8(spark):
    ranks = load_test_ranks()
    token_id_lists = [None, [], [0, None, -5, 1_000_000, 1], [ranks[b"\xff"]]]
    df = table(spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>")
    assert [row.decoded for row in collect_sorted(decode(df, ranks))] == [
        b"",
        b"",
        b'!"',
        b"\xff",
    ]


def test_empty_tables_and_texts(spark):
    assert round_trip(documents(spark, []), load_test_ranks()).collect() == []
    assert round_trip(documents(spark, [None]), load_test_ranks()).first()[2:] == (
        b"",
        b"",
    )


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "short.tiktoken").write_text("IQ== 0\n")
    with pytest.raises(UnsupportedVocabularyError):
        load_ranks(tmp_path / "short.tiktoken")
