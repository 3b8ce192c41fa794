"""Token counts of whole texts by a sentencepiece BPE model.

No piece of such a model has a space after another character, so the count of a
text is the sum over its words.  Two tiers of look-ups answer most words: a
table of the most frequent words of the corpus, sent to every worker, and a
cache of the words that the worker has met besides.  Words are never shuffled;
only each task's short list of frequent words leaves it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import distinct_values, free_name, list_owners, text_slices

#: Texts in which words can begin with a run of spaces; the mark stands for a space inside the library.
RUNS_OF_SPACES = "^ |  |\u2581"
SPACED_WORD = re.compile("[ ]+[^ ]*")
LONGEST_FREQUENT = 32


def cut_words(texts: pa.Array) -> pa.ListArray:
    """Words of each text, each without the one space that stands before it."""
    if pc.any(pc.match_substring_regex(texts, RUNS_OF_SPACES)).as_py():
        spaced = [" " + text.replace("\u2581", " ") if text else "" for text in texts.to_pylist()]
        return pa.array([[w[1:] for w in SPACED_WORD.findall(t)] for t in spaced], pa.large_list(pa.large_string()))
    return pc.split_pattern(texts, " ")


class PieceCounter:
    """Counts tokens word by word with the two tiers."""

    def __init__(self, model: bytes, frequent: dict[str, int] | None = None, cache_words: int = 300_000) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.frequent = frequent or {}
        self.cache_words = cache_words
        self.cached: dict[str, int] = {}

    def count_words(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each word with the space before it."""
        new = [word for word in words if word not in self.frequent and word not in self.cached]
        if len(self.cached) + len(new) > self.cache_words:
            self.cached = {word: self.cached[word] for word in words if word in self.cached}
        # The library puts a space before each text, but none before an empty one.
        ids = self.model.encode(new, num_threads=1)
        self.cached.update((word, len(i) if word else 1) for word, i in zip(new, ids, strict=True))
        return np.fromiter((self.frequent.get(w) or self.cached[w] for w in words), np.int64, len(words))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text, of an array without nulls."""
        split = cut_words(texts)
        words, codes = distinct_values(split.flatten())
        counts = np.bincount(list_owners(split), self.count_words(words)[codes], len(texts)).astype(np.int64)
        return np.where(pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0, counts, 0)


def frequent_words(docs: DataFrame, limit: int = 50_000, per_task: int = 5_000) -> list[str]:
    """Words that are frequent in the whole corpus, at most ``limit``.

    Every task counts the words of all its texts and reports its ``per_task``
    most frequent ones.  The list decides how fast a word is answered, never the
    answer, so words just below a task's list do no harm.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in text_slices(batches):
            words, codes = distinct_values(pc.split_pattern(batch.column("text"), " ").flatten())
            seen.update(dict(zip(words, np.bincount(codes, minlength=len(words)).tolist(), strict=True)))
            if len(seen) > 40 * per_task:
                seen = Counter(dict(seen.most_common(20 * per_task)))
        top = [(w, n) for w, n in seen.most_common(per_task) if len(w) <= LONGEST_FREQUENT]
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"]
        )

    tops = docs.select("text").mapInArrow(count, "word string, n long")
    rows = tops.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(limit).collect()
    return [r["word"] for r in rows]


def count_tokens(docs: DataFrame, model_path: str, name: str = "n_tokens") -> DataFrame:
    """Return every row of ``docs`` with the number of tokens of its whole text.

    Counts equal those of the library without begin, end or other added tokens.
    A null or empty text has 0 tokens.  An existing column ``name`` is replaced.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    words = frequent_words(docs)
    lengths = dict(zip(words, PieceCounter(model).count_words(words).tolist(), strict=True))
    shared = docs.sparkSession.sparkContext.broadcast((model, lengths))
    kept = [c for c in docs.columns if c != name]
    text = free_name(kept)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(*shared.value)
        for batch in text_slices(batches, text):
            counts = counter.count(batch.column(text))
            yield batch.drop_columns([text]).append_column(name, pa.array(counts, pa.int64()))

    schema = docs.select(*kept, F.lit(0).cast("long").alias(name)).schema
    return docs.select(*kept, F.col("text").alias(text)).mapInArrow(count, schema)
