"""The corpus pipeline keeps clean documents, whatever is known of their language."""

from __future__ import annotations

import os

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Made up for the test: the last three are a word that no language prefers, one without a letter and a null.
TEXTS = [
    ("The river bank was quiet all morning", "en"), ("Der Fluss war den ganzen Morgen still", "de"),
    ("La orilla estuvo tranquila toda la tarde", "es"), ("Taxi", "en"), ("Taxi!", "de"), ("taxi?", "es"),
    ("taxi", None), ("12 + 34 = 46", None), (None, None),
]


def table(spark, labelled):
    rows = [(i, t, lang if labelled else None, "s", len(t or "")) for i, (t, lang) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def test_short_documents_keep_their_best_guess(spark):
    docs = table(spark, labelled=True)
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(7))


def test_a_corpus_without_labels_is_packed(spark, scratch_dir):
    table(spark, labelled=False).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert packed >= {0, 1, 2, 7}
