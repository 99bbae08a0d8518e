import random
from itertools import combinations

import pytest

from claimgauge.llm import near_duplicates
from claimgauge.llm.chosen_path import ChosenPathConfig
from claimgauge.llm.id_filter import split_by_bloom_filter
from claimgauge.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from claimgauge.llm.queries import duplicate_components
from claimgauge.llm.tiles import in_tiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_words,
    table,
    with_conflicting_columns,
)


def brute_force_components(texts, shingle_size, threshold_pct):
    """Return (index, shingle count, component, is representative) per text, using all-pairs Jaccard similarity."""
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                b" ".join(words[n : n + shingle_size])
                for n in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    components = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        smaller, larger = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        overlap = (
            len(shingle_sets[i] & shingle_sets[j])
            if 100 * smaller >= threshold_pct * larger
            else 0
        )
        if (
            overlap
            and 100 * overlap >= threshold_pct * (smaller + larger - overlap)
            and components[i] != components[j]
        ):
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (n, len(shingle_sets[n]), components[n], components[n] == n)
        for n in range(len(texts))
    ]


def edited(words, seed, num_edits):
    rng, words = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return words


def test_corpus_components_match_brute_force(spark, corpus, corpus_dir):
    expected = brute_force_components(
        [doc.text for doc in collect_sorted(corpus)], 3, 85
    )
    assert (
        list(map(tuple, collect_sorted(duplicate_components(spark, corpus_dir))))
        == expected
    )


def test_threshold_boundary_pairs_and_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\twords",
        "two words more",
        "É",
        "é",
    ]
    for seed in range(150):
        words = generate_words(seed, 104)
        texts += [" ".join(words), " ".join(words[: 84 - seed % 2])]
    groups = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts), "root", "signature", "kept")
    )
    expected = brute_force_components(texts, 5, 80)
    assert sum(not is_representative for *_, is_representative in expected[-300:]) == 75
    assert list(map(tuple, collect_sorted(groups))) == expected


@pytest.mark.parametrize("blocks", [{"block_documents": 16}, {"block_shingles": 3000}])
def test_clique_star_and_chain_components_spanning_many_blocks(spark, blocks):
    clique = [edited(generate_words(1, 200), seed, 1) for seed in range(120)]
    star = [
        *(edited(generate_words(2, 200), seed, 4) for seed in range(60)),
        generate_words(2, 200),
    ]
    near_misses = [edited(generate_words(3, 200), seed, 3) for seed in range(60)]
    chain = [
        generate_words(4, 1200)[start : start + 200] for start in range(0, 1000, 20)
    ]
    texts = [
        " ".join(words)
        for words in clique + clique[:1] * 100 + star + near_misses + chain
    ]
    random.Random(0).shuffle(texts)
    groups = find_near_duplicate_groups(
        documents(spark, texts),
        SimilarityConfig(paths=ChosenPathConfig(leaf_size=12), **blocks),
    )
    assert list(map(tuple, collect_sorted(groups))) == brute_force_components(
        texts, 5, 80
    )


def test_templated_pages_are_pruned_before_pairwise_comparison(spark, monkeypatch):
    template = generate_words(0, 164)
    tiled_row_counts = []
    pages = [template + generate_words(seed, 21 + seed % 5) for seed in range(1, 121)]
    clusters = [
        template + generate_words(seed, 25) + [f"end{n}"]
        for seed in (200, 201)
        for n in range(100)
    ]
    threshold_pages = [template + generate_words(seed, 20) for seed in (300, 301, 302)]
    texts = [
        " ".join(words)
        for words in [*pages, *clusters, *threshold_pages, pages[0][:-1]]
    ]

    def spy_in_tiles(left, right, *args):
        tiled_row_counts.append(right.count())
        return in_tiles(left, right, *args)

    monkeypatch.setattr(near_duplicates, "in_tiles", spy_in_tiles)
    groups = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(block_documents=32)
    )
    assert list(map(tuple, collect_sorted(groups))) == brute_force_components(
        texts, 5, 80
    )
    assert tiled_row_counts[0] == len(texts) and sum(tiled_row_counts[1:]) < 10


def test_large_cluster_of_variants_is_compared_without_text_column(spark, monkeypatch):
    has_text_per_call = []

    def spy_in_tiles(left, right, *args):
        has_text_per_call.append("text" in right.columns)
        return in_tiles(left, right, *args)

    def generate_variant(seed):
        rng = random.Random(seed)
        words = generate_words(1, 200)
        for position in rng.sample(range(5, 200, 13), 5):
            words[position] = f"edit{rng.choice([0, seed, seed, seed])}"
        return " ".join(words)

    monkeypatch.setattr(near_duplicates, "in_tiles", spy_in_tiles)
    texts = list(map(generate_variant, range(300)))
    groups = find_near_duplicate_groups(
        documents(spark, texts),
        SimilarityConfig(3, 85, block_documents=32, block_variants=100),
    )
    expected = brute_force_components(texts, 3, 85)
    assert 20 < sum(is_representative for *_, is_representative in expected) < 280
    assert (list(map(tuple, collect_sorted(groups))), has_text_per_call) == (
        expected,
        [True, False],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates, unmatched_df = split_by_bloom_filter(
        spark.range(-5000, 5000), "id", spark.range(-5000, 5000, 10)
    )
    assert (
        candidates.filter("id % 10 = 0").count() == 1000
        and 8990 <= unmatched_df.count() == 10_000 - candidates.count()
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    text = " ".join(generate_words(1, 100))
    other_text = " ".join(generate_words(2, 100))
    rows = [
        (7, text),
        (-3, text + " more"),
        (9, text),
        (4, other_text),
        (4, other_text),
        (None, text),
        (5, None),
        (6, None),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "root", "count", "_place"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        -3,
        4,
        5,
        6,
        None,
    ]


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPathConfig().trees(1.0)
        == 1
        < ChosenPathConfig(recall=0.9).trees(0.8)
        < ChosenPathConfig().trees(0.8)
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
