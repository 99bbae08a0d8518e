import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, crc32, when

from claimgauge.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_confidence,
)
from claimgauge.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    table,
    with_conflicting_columns,
)

LABELLED_TEXTS = [
    ("the cat sat with the dog", "en"),
    ("what is that thing", "en"),
    ("le chat et le chien où ça", "fr"),
    ("no label on this one", None),
    (None, "de"),
]


def count_ngrams(text):
    normalized = re.sub("[^a-zÀ-\U0010ffff]+", " ", f" {text.lower()} ")
    return Counter(
        normalized[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(normalized) - n + 1)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        table(spark, LABELLED_TEXTS, "text string, lang string"), bucket_bits=22
    )


def test_posteriors_match_unhashed_naive_bayes(spark, model):
    counts = {
        lang: sum(
            (count_ngrams(text) for text, label in LABELLED_TEXTS if label == lang),
            Counter(),
        )
        for lang in ("en", "fr")
    }
    vocab = counts["en"].keys() | counts["fr"].keys()
    texts = ["ch", "A, t!", "le", "e", "THE CHIEN"]
    for text, row in zip(
        texts,
        collect_sorted(identify_languages(documents(spark, texts), model)),
        strict=True,
    ):
        joint = {}
        for lang, prior in (("en", 2 / 3), ("fr", 1 / 3)):
            total = counts[lang].total() + 0.1 * len(vocab)
            likelihoods = (
                ((counts[lang][ngram] + 0.1) / total) ** n
                for ngram, n in count_ngrams(text).items()
                if ngram in vocab
            )
            joint[lang] = prior * math.prod(likelihoods)
        assert row.lang_pred == max(joint, key=joint.get)
        assert row.score == pytest.approx(
            max(joint.values()) / sum(joint.values()), abs=1e-5
        )


def test_held_out_accuracy(spark, corpus, corpus_dir):
    rows = document_languages(spark, corpus_dir).join(corpus, "doc_id").collect()
    assert len(rows) == corpus.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    relabelled_df = corpus.withColumn(
        "lang", when(is_held_out & (col("lang") == "fr"), "leak").otherwise("plain")
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        document_languages(spark, str(tmp_path)).filter("lang_pred = 'leak'").isEmpty()
    )


def test_handles_edge_cases_and_scores_long_text_in_full(spark, model):
    texts = [*EDGE_CASE_TEXTS, "the cat " * 10_000 + "le chien où " * 60_000]
    rows = collect_sorted(
        identify_languages(
            with_conflicting_columns(documents(spark, texts), "score", "_fields"), model
        )
    )
    for text, row in zip(texts, rows, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (row.lang_pred in model.languages and 0.5 <= row.score <= 1)
            if has_letter
            else row.lang_pred == "und"
        )
        assert row["_fields"] == "extra"
    assert rows[-1].lang_pred == "fr"


def test_filter_leaves_retained_rows_unchanged(spark, model):
    docs = with_conflicting_columns(
        documents(spark, ["the dog", "123", None, "the dog"]), "_prediction"
    )
    assert collect_sorted(filter_by_language_confidence(docs, model)) == collect_sorted(
        docs.filter("text = 'the dog'")
    )


def test_ties_break_alphabetically(spark):
    model = fit_language_model(
        table(spark, [("same", "b"), ("same", "a")], "text string, lang string")
    )
    assert identify_languages(documents(spark, ["same"]), model).first()[2:] == (
        "a",
        0.5,
    )


def test_many_languages_do_not_reduce_bucket_count(spark):
    docs = table(
        spark,
        [(f"text {n}", f"lang{n}") for n in range(100)],
        "text string, lang string",
    )
    model = fit_language_model(docs)
    assert (model.bucket_bits, model.log_probabilities.shape) == (18, (100, 1 << 18))


def test_filter_drops_unseen_scripts_and_gibberish_and_labels_clean_documents(
    spark, corpus
):
    # Synthetic texts, half of them mislabelled as English.
    outlier_texts = [
        "Это обычный русский текст о погоде и природе, который написан для проверки.",
        "Η γρήγορη καφέ αλεπού πηδά πάνω από τον τεμπέλη σκύλο",
        "asdfghjkl qwertyuiop zxcvbnm sdkfjhsdkfjh woeiruwoeiru xcmvnxcmvn",
        "vtkgnku hmpxnht qgxzvxi sxrmclp xzmwguo askvram wgiweog zulciny",
    ]
    rows = [
        (-1 - n, text, "en" if n % 2 else None) for n, text in enumerate(outlier_texts)
    ]
    partly_labelled_df = corpus.select(
        "doc_id", "text", when(col("doc_id") % 2 == 0, col("lang")).alias("lang")
    )
    docs = partly_labelled_df.union(
        table(spark, rows, "doc_id long, text string, lang string")
    )
    actual = dict(
        filter_by_language_confidence(docs, fit_language_model(docs), label="lang")
        .drop("text")
        .collect()
    )
    expected = dict(corpus.select("doc_id", "lang").collect())
    assert actual.keys() <= expected.keys() and len(actual) >= 0.99 * len(expected)
    assert sum(
        lang == expected[doc_id] for doc_id, lang in actual.items()
    ) >= 0.99 * len(actual)


def test_unlabelled_corpus_passes_through_with_warning(spark, caplog):
    docs = table(
        spark, [("some words", None), (None, None)], "text string, lang string"
    )
    assert (
        filter_by_language_confidence(
            docs, fit_language_model(docs), label="lang"
        ).collect()
        == docs.collect()
    )
    assert "no document has a language label" in caplog.text


def test_empty_tables(spark, model):
    empty_df = table(spark, [], "text string, lang string")
    assert identify_languages(empty_df, model).collect() == []
    assert identify_languages(
        documents(spark, ["words"]), fit_language_model(empty_df)
    ).first()[2:] == ("und", 0.0)
