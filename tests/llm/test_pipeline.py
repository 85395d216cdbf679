"""Stages of the corpus pipeline on tables whose columns have the names that operators use."""

import corpus_pipeline


def test_stages_keep_columns_with_clashing_names(spark):
    names = ["lines", "removed", "_kept", "_copies", "copies", "size", "own_0"]
    docs = spark.createDataFrame(
        [(i, f"A made-up line number {i} about gardens.\nThe same last line for all of them.", "en", "web", 1, *range(7)) for i in range(6)],
        "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"`{n}` int" for n in names))
    for _, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, docs, "").select("*")
        assert kept.columns == docs.columns
        assert {tuple(r[n] for n in names) for r in kept.collect()} == {tuple(range(7))}
