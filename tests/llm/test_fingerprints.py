import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, regexp_extract_all

from claimgauge.llm.fingerprints import (
    SENTENCE_PATTERN,
    SENTENCE_TERMINATORS,
    find_first_difference,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    uses_python_udf,
    table,
    with_conflicting_columns,
)

LINES = [f"Line {n} starts. It ends with {n}!\n" for n in range(200)]
TEXT = "".join(LINES)


def compare_text_pairs(spark, pairs):
    pairs_df = table(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "doc_id long, one string, other string",
    )
    trees_df = pairs_df.select(
        "doc_id",
        build_merkle_tree("one").alias("one"),
        build_merkle_tree("other").alias("other"),
    )
    left, right = col("one"), col("other")
    return [
        row[1:]
        for row in collect_sorted(
            trees_df.select(
                "doc_id",
                tree_similarity(left, right),
                find_first_difference(left, right),
            )
        )
    ]


def test_root_hashes_match_iff_texts_are_equal(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "a\nb\n",
        "b\na",
        "a\n\nb",
        "a. b",
        "a.  b",
        "a.\n" * 30_000,
        "a. " * 30_000,
        TEXT,
    ] * 2
    trees_df = with_fingerprints(
        with_conflicting_columns(documents(spark, texts), "tree", "fingerprint")
    )
    assert not uses_python_udf(trees_df)
    rows = collect_sorted(trees_df.select("doc_id", "fingerprint", "tree.n_chars"))
    assert [row.n_chars for row in rows] == [len(text or "") for text in texts]
    pairs = {
        (text or "", row.fingerprint) for text, row in zip(texts, rows, strict=True)
    }
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({root for _, root in pairs})
    )


def test_sentence_pattern_covers_all_unicode_characters(spark):
    all_chars = "".join(
        chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000
    )
    texts = [all_chars, all_chars[::-1], "aя中😀" * 100_000]
    rows = collect_sorted(
        documents(spark, texts).select(
            "doc_id", regexp_extract_all("text", lit(SENTENCE_PATTERN), 0)
        )
    )
    reference_pattern = re.compile(
        rf"[^{SENTENCE_TERMINATORS}]*[{SENTENCE_TERMINATORS}]*\s*", re.ASCII
    )
    for text, (_, sentences) in zip(texts, rows, strict=True):
        assert list(map(len, sentences)) == [
            len(sentence) for sentence in reference_pattern.findall(text) if sentence
        ]


def reference_chunks(sentence):
    content = sentence.encode()
    while content:
        char_boundaries = [
            end
            for end in range(1, min(len(content), 256) + 1)
            if not b"\x80" <= content[end : end + 1] <= b"\xbf"
        ]
        is_marker = [byte % 16 == 3 for byte in content[:256]]
        chunk_boundaries = [
            end
            for end in char_boundaries
            if end >= 64 and is_marker[end - 13 : end] == [False] * 12 + [True]
        ]
        end = chunk_boundaries[0] if chunk_boundaries else char_boundaries[-1]
        yield content[:end].decode()
        content = content[end:]


def reference_merkle_tree(text):
    """Return the Merkle root hash of a text and a Counter of its leaf chunks."""

    def hash_node(level, parts):
        return hashlib.sha256(f"{level}:{''.join(parts)}".encode()).hexdigest()[:32]

    sections, leaves = [[]], []
    for paragraph in filter(None, re.findall("[^\n]*\n*", text)):
        sentences = re.findall(r"[^.!?。]*[.!?。]*\s*", paragraph, re.ASCII)
        chunks = [
            chunk for sentence in sentences for chunk in reference_chunks(sentence)
        ]
        leaves += chunks
        sections[-1].append(
            hash_node("paragraph", (hash_node("sentence", chunk) for chunk in chunks))
        )
        if paragraph.endswith("\n\n") or sections[-1][-1] < "2":
            sections.append([])
    return hash_node(
        "document", (hash_node("section", hashes) for hashes in sections if hashes)
    ), Counter(leaves)


def test_root_hashes_and_similarity_match_reference_for_multilingual_text(spark):
    rng = random.Random(0)
    cjk_text = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(3000))
    punctuated_text = "。".join(
        cjk_text[start : start + 15] for start in range(0, 3000, 15)
    )
    pairs = [
        (text, text[:1000] + "改" + text[1001:]) for text in (punctuated_text, cjk_text)
    ]
    pairs += [
        (cjk_text, "改改" + cjk_text),
        ("spam " * 2000, "spam " * 1500 + TEXT[:2500]),
    ]
    pairs += [
        (text or "", TEXT[:300] + (text or "")) for text in (*EDGE_CASE_TEXTS, TEXT)
    ]
    similarities = [similarity for similarity, _ in compare_text_pairs(spark, pairs)]
    assert min(similarities[:3]) > 0.9 and 0.7 < similarities[3] < 0.75

    rows = collect_sorted(
        with_fingerprints(documents(spark, [left for left, _ in pairs])).drop("tree")
    )
    for (left, right), similarity, row in zip(pairs, similarities, rows, strict=True):
        (root, left_leaves), (_, right_leaves) = reference_merkle_tree(
            left
        ), reference_merkle_tree(right)
        n_shared_chars = sum(map(len, (left_leaves & right_leaves).elements()))
        assert (row.fingerprint, similarity) == (
            root,
            pytest.approx(2 * n_shared_chars / (len(left) + len(right) + 1)),
        )


def test_insertion_changes_only_surrounding_sections(spark):
    rows = collect_sorted(
        with_fingerprints(
            documents(spark, [TEXT, "".join([*LINES[:3], "New.\n", *LINES[3:]])])
        )
    )
    before, after = ({section.hash for section in row.tree.children} for row in rows)
    assert len(before) > 10
    assert len(before - after) <= 1


def test_similarity_and_first_difference(spark):
    edited_text = TEXT.replace("ends with 150", "stops at 150")
    identical, empty, edited, appended, disjoint, swapped = compare_text_pairs(
        spark,
        [
            (TEXT, TEXT),
            (None, ""),
            (TEXT, edited_text),
            (TEXT, TEXT + "More"),
            (TEXT, ""),
            ("a\nb\n", "b\na\n"),
        ],
    )
    assert identical == empty == (1, None)
    assert 0.99 < edited[0] < 1 and edited[1] == TEXT.index("It ends with 150")
    assert appended[1] == len(TEXT)
    assert disjoint == (0, 0)
    assert swapped[0] < 1


def test_locate_edits_returns_added_and_removed_spans(spark):
    before = [TEXT, TEXT, None, "Gone é."]
    after = [
        TEXT,
        TEXT.replace("Line 7 starts", "😀 Line seven").replace(LINES[120], ""),
        "Now some",
    ]
    edits = locate_edits(
        *(with_fingerprints(documents(spark, texts)) for texts in (before, after))
    ).collect()
    texts = {"removed": before, "added": after}
    assert {
        (row.doc_id, row.side, texts[row.side][row.doc_id][row.start : row.end])
        for row in edits
    } == {
        (1, "removed", "Line 7 starts. "),
        (1, "added", "😀 Line seven. "),
        (1, "removed", "Line 120 starts. "),
        (1, "removed", "It ends with 120!\n"),
        (2, "added", "Now some"),
        (3, "removed", "Gone é."),
    }


def test_empty_table(spark):
    trees_df = with_fingerprints(documents(spark, []))
    assert trees_df.collect() == locate_edits(trees_df, trees_df).collect() == []
