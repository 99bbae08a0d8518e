"""Build and compare Merkle trees of documents using only built-in Spark functions.

The hierarchy is document, section, paragraph, sentence. Every node has a ``hash`` and spans ``n_chars`` code
points. Equal root hashes mean equal texts, and edits are located by descending into the branches that differ.

A paragraph is a line plus its trailing line breaks. A section ends at a blank line, and also after roughly one
paragraph in eight, selected by its hash, so inserting a paragraph does not shift other boundaries. Long sentences
are likewise split by content-defined chunking, which bounds the leaf size in any script.
"""

from __future__ import annotations

import operator
import sys
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from claimgauge.llm.expressions import array_sum, let, prefix_scan, text_or_empty
from claimgauge.operators.joins import join_null_safe
from claimgauge.sources.scratch import materialize

PARAGRAPH_PATTERN = r"[^\n]++\n*+|\n++"
# The full stops, exclamation marks and question marks of the major scripts, and the ellipsis.
SENTENCE_TERMINATORS = ".!?。．！？｡؟۔।॥։።။។…"
# Match runs of non-terminators. Java tests character class members one by one unless they are single bytes, so a
# negated class is eight times slower than using one class for ASCII and one per range between non-ASCII terminators.
ASCII_BODY_CHARS = "".join(
    rf"\x{code:02x}" for code in range(0x80) if chr(code) not in SENTENCE_TERMINATORS
)
NON_ASCII_BOUNDARIES = (
    0x7F,
    *sorted(ord(char) for char in SENTENCE_TERMINATORS if not char.isascii()),
    sys.maxunicode + 1,
)
NON_ASCII_BODY_RANGES = [
    rf"\x{{{low + 1:x}}}-\x{{{high - 1:x}}}"
    for low, high in pairwise(NON_ASCII_BOUNDARIES)
    if high - low > 1
]
SENTENCE_BODY_PATTERN = "|".join(
    f"[{members}]+" for members in (ASCII_BODY_CHARS, *NON_ASCII_BODY_RANGES)
)
SENTENCE_PATTERN = rf"(?:{SENTENCE_BODY_PATTERN})++[{SENTENCE_TERMINATORS}]*+\s*+|[{SENTENCE_TERMINATORS}]++\s*+"
# Chunks are matched on a sentence's bytes and never split a character. A chunk ends at the first boundary byte that
# follows twelve non-boundary bytes, or else at the maximum length. Every sixteenth byte value is a boundary byte.
SHORTEST_PIECE, LONGEST_PIECE = 64, 256
CHUNK_BOUNDARY_BYTES = "".join(rf"\x{byte:02x}" for byte in range(3, 0x100, 16))
CHUNK_BOUNDARY_PATTERN = f".{{{SHORTEST_PIECE},{LONGEST_PIECE}}}?(?<=[{CHUNK_BOUNDARY_BYTES}])(?<=[^{CHUNK_BOUNDARY_BYTES}]{{12}}.)"
CHUNK_PATTERN = (
    rf"(?s)(?:{CHUNK_BOUNDARY_PATTERN}|.{{1,{LONGEST_PIECE}}})(?![\x80-\xbf])"
)
LEVELS = ("section", "paragraph", "sentence")
HASH_DIGITS = 32
# An eighth of all hashes sort below this.
SECTION_BOUNDARY_MARKER = "2"


def build_merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of a text. Null text is treated as empty and yields a root with no children."""

    def build_sentence(content: Column) -> Column:
        return struct(
            _hash("sentence", content).alias("hash"), length(content).alias("n_chars")
        )

    def build_paragraph(content: Column) -> Column:
        return _build_parent_node(
            "paragraph", transform(_split_sentences(content), build_sentence)
        )

    def build_section_nodes(contents: Column) -> Column:
        return let(
            transform(contents, build_paragraph),
            lambda paragraphs: _build_sections(paragraphs, contents),
        )

    return _build_parent_node(
        "document",
        let(
            regexp_extract_all(text_or_empty(text), lit(PARAGRAPH_PATTERN), 0),
            build_section_nodes,
        ),
    )


def with_fingerprints(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add each text's ``tree`` and its root hash, ``fingerprint``. All rows are preserved."""
    return docs.withColumn("tree", build_merkle_tree(text_col)).withColumn(
        "fingerprint", col("tree")["hash"]
    )


def tree_similarity(left_tree: Column, right_tree: Column) -> Column:
    """Return the fraction (0 to 1) of two trees' text that is in shared leaves. Only equal root hashes score 1.

    A repeated leaf counts as shared up to the smaller of its occurrence counts in the two trees.
    """

    def sum_lengths(leaves: Column) -> Column:
        return array_sum(
            transform(leaves, lambda leaf: substring_index(leaf, ":", 1).cast("int"))
        )

    def compute_dice_score(left: Column, right: Column) -> Column:
        return (
            2
            * sum_lengths(array_intersect(left, right))
            / (sum_lengths(left) + sum_lengths(right) + 1)
        )

    score = let(
        _get_leaf_keys(left_tree),
        lambda left: let(
            _get_leaf_keys(right_tree), lambda right: compute_dice_score(left, right)
        ),
    )
    return when(left_tree["hash"] == right_tree["hash"], 1.0).otherwise(score)


def find_first_difference(left_tree: Column, right_tree: Column) -> Column:
    """Return the zero-based code point offset of the first differing leaf, or null if the trees are equal.

    Descends a single branch and skips subtrees whose hashes match.
    """

    def descend(left: Column, right: Column, levels: int) -> Column:
        def compute_offset(mismatch_index: Column) -> Column:
            offset = array_sum(F.slice(left["children"]["n_chars"], 1, mismatch_index))
            if levels == 1:
                return offset
            pair = array(
                get(left["children"], mismatch_index),
                get(right["children"], mismatch_index),
            )
            return offset + coalesce(
                let(pair, lambda nodes: descend(nodes[0], nodes[1], levels - 1)), lit(0)
            )

        hash_matches = zip_with(
            left["children"]["hash"],
            right["children"]["hash"],
            lambda a, b: a.eqNullSafe(b),
        )
        return let(array_position(hash_matches, False).cast("int") - 1, compute_offset)

    return when(
        left_tree["hash"] != right_tree["hash"],
        descend(left_tree, right_tree, len(LEVELS)),
    )


def locate_edits(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the sentences found in only one version of a document, as ``doc_id``, ``side``, ``start``, ``end``.

    Both inputs need ``doc_id`` and ``tree`` columns. ``side`` is ``removed``, with offsets into the old text, or
    ``added``, with offsets into the new text. At each level only nodes with no match on the other side are
    expanded, so moved or repeated text is not reported. A document present on only one side is reported in
    full. Ids are compared with null-safe equality, and rows that share an id are treated as one document.
    """

    def select_roots(trees_df: DataFrame, side: str) -> DataFrame:
        return trees_df.select(
            "doc_id",
            lit(side).alias("side"),
            lit(0).alias("start"),
            col("tree").alias("node"),
        )

    def find_unmatched(nodes_df: DataFrame) -> DataFrame:
        nodes_df = materialize(nodes_df.withColumn("hash", col("node")["hash"]))
        sides_df = nodes_df.groupBy("doc_id", "hash").agg(
            (F.min("side") != F.max("side")).alias("on_both")
        )
        return join_null_safe(
            nodes_df, sides_df.filter("on_both"), ["doc_id", "hash"], "left_anti"
        )

    nodes_df = find_unmatched(
        select_roots(before_df, "removed").union(select_roots(after_df, "added"))
    )
    for _ in LEVELS:
        children = col("node")["children"]
        children_with_offsets = zip_with(
            children,
            prefix_scan(children["n_chars"], operator.add),
            lambda child, end: struct(
                (col("start") + end - child["n_chars"]).alias("start"),
                child.alias("node"),
            ),
        )
        nodes_df = find_unmatched(
            nodes_df.select("doc_id", "side", inline(children_with_offsets))
        )
    return nodes_df.select(
        "doc_id", "side", "start", (col("start") + col("node")["n_chars"]).alias("end")
    )


def compare_versions(docs: DataFrame) -> DataFrame:
    """Compute the similarity of each row's ``tree`` to its ``edited`` text and to its ``next_tree``."""
    tree = col("tree")
    edited_tree = col("edited_tree")
    return docs.withColumn("edited_tree", build_merkle_tree("edited")).select(
        "doc_id",
        tree["n_chars"].cast("long").alias("n_chars"),
        sha2(text_or_empty("edited"), 256).alias("edited_sha256"),
        tree["hash"].alias("fingerprint"),
        edited_tree["hash"].alias("edited_fingerprint"),
        tree_similarity(tree, edited_tree).alias("near_edited"),
        tree_similarity(tree, col("next_tree")).alias("near_next"),
        find_first_difference(tree, edited_tree).alias("first_edit"),
    )


def _split_sentences(paragraph: Column) -> Column:
    def split_into_chunks(sentence: Column) -> Column:
        byte_chunks = regexp_extract_all(
            decode(sentence.cast("binary"), "ISO-8859-1"), lit(CHUNK_PATTERN), 0
        )
        chunks = transform(
            byte_chunks, lambda chunk: encode(chunk, "ISO-8859-1").cast("string")
        )
        return when(octet_length(sentence) > SHORTEST_PIECE, chunks).otherwise(
            array(sentence)
        )

    return flatten(
        transform(
            regexp_extract_all(paragraph, lit(SENTENCE_PATTERN), 0), split_into_chunks
        )
    )


def _hash(level: str, content: Column) -> Column:
    """Hash the content prefixed with its level name, so that text cannot collide with a list of child hashes."""
    return substring(sha2(concat(lit(f"{level}:"), content), 256), 1, HASH_DIGITS)


def _build_parent_node(level: str, children: Column) -> Column:
    def build_node(nodes: Column) -> Column:
        return struct(
            _hash(level, array_join(nodes["hash"], "")).alias("hash"),
            array_sum(nodes["n_chars"]).cast("int").alias("n_chars"),
            nodes.alias("children"),
        )

    return let(children, build_node)


def _build_sections(paragraphs: Column, contents: Column) -> Column:
    def get_section_end(paragraph: Column, i: Column) -> Column:
        is_last = i + 1 == size(paragraphs)
        return when(
            is_last
            | contents[i].endswith("\n\n")
            | (paragraph["hash"] < SECTION_BOUNDARY_MARKER),
            i + 1,
        )

    def split_into_sections(ends: Column) -> Column:
        def build_section(end: Column, i: Column) -> Column:
            start = coalesce(get(ends, i - 1), lit(0))
            return _build_parent_node(
                "section", F.slice(paragraphs, start + 1, end - start)
            )

        return transform(ends, build_section)

    return let(
        F.filter(transform(paragraphs, get_section_end), lambda end: end.isNotNull()),
        split_into_sections,
    )


def _get_leaf_keys(tree: Column) -> Column:
    """Return a ``length:hash`` key for each leaf, with an occurrence number appended to duplicates.

    The keys are strings so that Spark can use hash-based array intersection.
    """

    def number_duplicates(keys: Column) -> Column:
        run_starts = transform(
            keys, lambda key, i: when(key != get(keys, i - 1), i).otherwise(0)
        )
        occurrences = transform(
            prefix_scan(run_starts, greatest),
            lambda start, i: when(i > start, i - start),
        )
        return zip_with(
            keys, occurrences, lambda key, occurrence: concat_ws(":", key, occurrence)
        )

    def make_unique(keys: Column) -> Column:
        has_duplicates = size(array_distinct(keys)) < size(keys)
        return when(has_duplicates, let(sort_array(keys), number_duplicates)).otherwise(
            keys
        )

    sentences = flatten(flatten(tree["children"]["children"])["children"])
    return let(
        transform(
            sentences, lambda leaf: concat_ws(":", leaf["n_chars"], leaf["hash"])
        ),
        make_unique,
    )
