import corpus_pipeline
from claimgauge.sources.scratch import materialize
from tests.llm.support import generate_words, table, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect_and_preserves_clean_documents(spark):
    clean_texts = [" ".join(generate_words(seed, 60)) for seed in range(3)]
    # The email address is synthetic.
    texts = [
        *clean_texts,
        clean_texts[0],
        clean_texts[1] + " more",
        "write to nobody@example.org",
        "12345",
        "",
        None,
        "long " * 90_000,
    ]
    rows = [
        (n, text, "en" if n % 2 else None, "big" if n == 9 else None, None)
        for n, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        table(spark, rows + rows[:1], SCHEMA),
        "score",
        "spans",
        "copies",
        "token_ids",
        "component_id",
    )
    columns, results = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, "unused"))
        results[name] = sorted(docs.collect(), key=lambda row: row.doc_id)

    ids_by_stage = {
        name: [row.doc_id for row in stage_rows] for name, stage_rows in results.items()
    }
    assert ids_by_stage["language_id"] == [0, 0, 1, 2, 3, 4, 5, 9]
    assert ids_by_stage["near_dedup"] == ids_by_stage["pii"] == [0, 1, 2, 5, 9]
    assert [row.text for row in results["pii"][:4]] == [
        *clean_texts,
        "write to [EMAIL]",
    ]
    assert all(
        row.n_chars == len(row.text) and row.score == "extra"
        for row in results["source_mix"]
    )
    assert [n for n in ids_by_stage["source_mix"] if n != 9] == sorted([0, 1, 2, 5] * 3)
    assert ids_by_stage["bpe"] == ids_by_stage["source_mix"]
    assert results["bpe"][9].decoded == "write</w> to</w> [</w> email</w> ]</w>"


def test_empty_corpus_yields_no_rows(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
