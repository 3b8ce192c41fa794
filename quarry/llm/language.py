"""Language identification by words first, character n-grams second.

A word seen in training scores by its log frequency in each language.  A word
never seen falls back to its known character n-grams of the greatest length
that has any, down to single characters.  A document's score is the sum over
its words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import distinct_values, free_name, list_owners, text_slices
from quarry.staging import stage

UNDETERMINED = "und"
GRAM_LENGTHS = (4, 3, 2, 1)
SMOOTHING = 0.1
NOT_LETTERS = r"[^\p{L}]+"


@dataclass
class LanguageModel:
    """Log frequencies of words and character n-grams, one column per language."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray

    def known_grams(self, word: str) -> list[int]:
        """Places of the n-grams that an unseen word falls back to."""
        marked = f"^{word}$"
        for n in GRAM_LENGTHS if word else ():
            known = [g for i in range(len(marked) - n + 1) if (g := self.grams.get(marked[i : i + n])) is not None]
            if known:
                return known
        return []

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log frequencies of lower-case words, a row each with a column per language."""
        at = np.fromiter((self.words.get(word, -1) for word in words), np.int64, len(words))
        seen, unseen = np.flatnonzero(at >= 0), np.flatnonzero(at < 0)
        table = np.zeros((len(words), len(self.languages)))
        table[seen] = self.word_scores[at[seen]]
        grams = [self.known_grams(words[i]) for i in unseen.tolist()]
        counts = np.array([len(g) for g in grams], dtype=np.int64)
        owner, flat = np.repeat(np.arange(len(unseen)), counts), np.fromiter(chain.from_iterable(grams), np.int64)
        for k in range(table.shape[1]):
            table[unseen, k] = np.bincount(owner, self.gram_scores[flat, k], len(unseen)) / np.maximum(counts, 1)
        return table

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and its posterior probability for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        split = pc.split_pattern_regex(pc.utf8_lower(texts), NOT_LETTERS)
        known, codes = distinct_values(split.flatten())
        table = self.score_words(known)
        owner = list_owners(split)
        total = np.stack([np.bincount(owner, table[codes, k], len(texts)) for k in range(table.shape[1])], axis=1)
        has_letter = np.bincount(owner, np.array([bool(w) for w in known], dtype=bool)[codes], len(texts)) > 0
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        best = total.argmax(axis=1)
        score = odds[np.arange(len(texts)), best] / odds.sum(axis=1)
        names = np.array([*self.languages, UNDETERMINED], dtype=object)
        return names[np.where(has_letter, best, len(self.languages))], np.where(has_letter, score, 0.0)


def _log_frequencies(counts: DataFrame, key: str, languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """Every key with its smoothed log frequency in each language."""
    by_lang = [F.sum(F.when(F.col("lang") == lang, F.col("n"))).alias(f"n{k}") for k, lang in enumerate(languages)]
    found = counts.groupBy(key).agg(F.count("*").alias("languages"), *by_lang).toArrow()
    table = np.zeros((found.num_rows, len(languages)))
    for k in range(len(languages)):
        table[:, k] = pc.fill_null(found.column(f"n{k}"), 0).to_numpy()
    size = table.sum(axis=0) + SMOOTHING * (len(table) + 1)
    return {name: i for i, name in enumerate(found.column(key).to_pylist())}, np.log((table + SMOOTHING) / size).astype(np.float32)


def train(labelled: DataFrame, max_rows: int = 20_000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of the labelled rows.

    ``max_rows`` bounds the rows learnt from: of a larger table, a random part
    of about that size is used, which also bounds the model that is sent to the
    executors: it has all words and n-grams of those rows.  Rows without text or
    language are ignored; without any other row the model knows no language.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    share = min(1.0, max_rows / max(1, labelled.count()))
    words = stage(
        (labelled.sample(share, seed=11) if share < 1 else labelled)
        .select("lang", F.explode(F.split(F.lower("text"), NOT_LETTERS)).alias("word"))
        .where("word != ''")
        .groupBy("lang", "word")
        .agg(F.count("*").alias("n")),
        "language-words",
    )
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    grams = F.flatten(
        F.array(
            *[
                F.transform(
                    F.sequence(F.lit(1), F.greatest(F.length(marked) - n + 1, F.lit(1))),
                    lambda i, n=n: F.substring(marked, i, F.lit(n)),
                )
                for n in GRAM_LENGTHS
            ]
        )
    )
    gram_counts = stage(
        words.select("lang", "n", F.explode(grams).alias("gram")).groupBy("lang", "gram").agg(F.sum("n").alias("n")),
        "language-grams",
    )
    return LanguageModel(
        languages,
        *_log_frequencies(words, "word", languages),
        *_log_frequencies(gram_counts, "gram", languages),
    )


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return every row of ``docs`` with ``lang_pred`` and ``lang_score``.

    Only ``text`` decides.  A null text or one without a letter gets ``und``
    and score 0.  Existing columns of those two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    text = free_name(kept)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            names, scores = shared.value.predict(batch.column(text))
            rows = batch.drop_columns([text])
            rows = rows.append_column("lang_pred", pa.array(names, pa.string()))
            yield rows.append_column("lang_score", pa.array(scores, pa.float64()))

    schema = docs.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema
    return docs.select(*kept, F.col("text").alias(text)).mapInArrow(predict, schema)
