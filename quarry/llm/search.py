"""Exact top-k full-text search by BM25 over an inverted index in shards.

Each shard is a set of sorted arrays on the shared folder: its terms, their
postings, and for every block of postings the bounds from which the greatest
score in the block follows.  Word statistics are those of the whole corpus, so
scores of different shards compare directly.

Queries go through a shard together.  What its most common terms add is one
matrix product for all of them, as nearly every query has such terms; it is in
single precision, and made exact for the few documents that may be among the best.
What a posting adds at weight 1 is worked out once for all queries.  Each query
then takes up its other terms, those first that can bring in a new document.  Once
the terms left over cannot, only documents seen so far remain candidates; those
whose block bounds are too low are dropped before their postings are read.  The
score to beat is carried from shard to shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.texts import text_slices
from quarry.llm.word_model import COUNTS, Files, Vocabulary, pack_counts, shared_files, token_hashes, write_vocabulary
from quarry.staging import stage

K1, B = 1.2, 0.75
SHARD_POSTINGS, BLOCK = 3_000_000, 64
#: Postings are keyed by their term's place in the shard and, in these bits, the document's.
DOCUMENT = 2**32 - 1
#: Shards that one task searches one after the other, and queries it takes along.
SHARDS_A_TASK, QUERIES_A_TASK = 64, 1024
#: Where that makes fewer tasks than cores, a task takes along fewer queries, down to this.
FEWEST_QUERIES = 64
#: A term is common in a shard if more than one in so many of its documents have it.
COMMON = 16
#: Scores of queries by documents that a worker holds at a time.
SCORES = 1_000_000
#: Share of a sum by which an addition in single precision may be off, doubled to be safe.
ADDITION_ERROR = 2.0**-23
#: Scores this close may be equal when rounded to six decimals, and then the smaller id goes first.
ROUNDING = 2e-6


def raised(least: float, scores: np.ndarray, k: int, error: float) -> float:
    """The score to beat after some more: that of the ``k``-th best, less what rounding may hide, if it is higher.

    ``error`` is the share by which each score may be too high.
    """
    high = scores[scores > least]
    return max(least, np.partition(high, -k)[-k] * (1 - error) - ROUNDING) if len(high) >= k else least


def ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """So many numbers counted up from each first one, in a row."""
    return np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)


@dataclass
class Gains:
    """What some terms add to the documents of a shard that have them, at weight 1."""

    #: Where each term's documents begin, and how many they are.
    starts: np.ndarray
    sizes: np.ndarray
    docs: np.ndarray
    values: np.ndarray
    #: Each term's column in ``matrix``, which has a row per document; -1 unless the term is common.
    column: np.ndarray
    matrix: np.ndarray

    def add_up(self, terms: np.ndarray, weights: np.ndarray, documents: int) -> np.ndarray:
        """Sum for every document of what these terms add."""
        sizes = self.sizes[terms]
        take = ranges(self.starts[terms], sizes)
        return np.bincount(self.docs[take], np.repeat(weights, sizes) * self.values[take], documents)


@dataclass
class Index:
    """Where the shards are, with the statistics of the whole corpus."""

    shards: list[int]
    words: Vocabulary
    documents: int
    average_length: float

    def gain(self, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Score of a term of weight 1 that occurs so often in a text of that length."""
        return self.damped(times, self.damping(lengths))

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """How much texts of these lengths hold back what a term adds."""
        return K1 * (1 - B) + K1 * B / self.average_length * lengths.astype(float)

    def damped(self, times: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Score of a term of weight 1 that occurs so often in a text with that damping."""
        return times * (K1 + 1) / (times + damping)

    def rarity(self, hashes: np.ndarray) -> np.ndarray:
        """Weight of each term by how many documents have it; 0 for unknown ones."""
        found = self.words.values("word-counts", self.words.find_words(hashes))
        return np.where(found > 0, np.log1p((self.documents - found + 0.5) / (found + 0.5)), 0.0)

    def gains(self, shard: int, at: np.ndarray, damping: np.ndarray) -> Gains:
        """What the shard's terms at these places add to its documents at weight 1."""
        starts = self.words.files.read("starts", shard)
        sizes = (starts[at + 1] - starts[at]).astype(np.int64)
        take = ranges(starts[at].astype(np.int64), sizes)
        docs = (self.words.files.read("keys", shard)[take] & DOCUMENT).astype(np.int64)
        values = self.damped(self.words.files.read("times", shard)[take], damping[docs])
        common = sizes * COMMON > len(damping)
        column = np.where(common, np.cumsum(common) - 1, -1)
        often = np.repeat(common, sizes)
        matrix = np.zeros((len(damping), int(common.sum())))
        matrix[docs[often], np.repeat(column, sizes)[often]] = values[often]
        return Gains(np.cumsum(sizes) - sizes, sizes, docs, values, column, matrix)

    def search_together(
        self, shards: list[int], hashes: np.ndarray, terms: list[np.ndarray], weights: list[np.ndarray], k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """The best ``k`` documents of some shards for each query, with their scores.

        A query is the positions of its terms in ``hashes`` and their weights.
        """
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(terms)
        for shard in shards:
            stored = self.words.files.read("terms", shard)
            place = np.minimum(np.searchsorted(stored, hashes), len(stored) - 1)
            known = stored[place] == hashes
            at, number = np.unique(place[known], return_inverse=True)
            place[known] = number
            damping = self.damping(self.words.files.read("lengths", shard))
            gains = self.gains(shard, at, damping)
            single = gains.matrix.astype(np.float32).T
            error = ADDITION_ERROR * (len(single) + 8)
            bounds = self.gain(self.words.files.read("term-times", shard)[at].astype(float), self.words.files.read("term-lengths", shard)[at])
            step = max(1, SCORES // len(damping))
            for start in range(0, len(terms), step):
                rows = range(start, min(start + step, len(terms)))
                shares, others = np.zeros((len(rows), len(single))), []
                for i, row in enumerate(rows):
                    here = known[terms[row]]
                    own, weight = place[terms[row][here]], weights[row][here]
                    column = gains.column[own]
                    shares[i, column[column >= 0]] = weight[column >= 0]
                    others.append((own[column < 0], weight[column < 0]))
                for row, share, scores, (own, weight) in zip(rows, shares, shares.astype(np.float32) @ single, others, strict=True):
                    ids, found = best[row]
                    least = found[-1] - ROUNDING if len(ids) == k else 0.0
                    order = np.argsort(-weight * bounds[own])
                    own, weight = own[order], weight[order]
                    docs, more = self.search_shard(shard, gains, at, own, weight, weight * bounds[own], scores, damping, k, least, error)
                    if not len(docs):
                        continue
                    more = np.round(more + gains.matrix[docs] @ share, 6)
                    ids, found = np.append(ids, self.words.files.read("ids", shard)[docs]), np.append(found, more)
                    order = np.lexsort((ids, -found))[:k]
                    best[row] = ids[order], found[order]
        return best

    def search_shard(
        self, shard: int, gains: Gains, at: np.ndarray, terms: np.ndarray, weights: np.ndarray, bounds: np.ndarray,
        scores: np.ndarray, damping: np.ndarray, k: int, least: float, error: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a shard among which are its best ``k`` that reach ``least``, with what ``terms`` add to them.

        ``scores`` has what each document starts with, too high or low by a share
        of ``error`` at most.  Terms are given by their numbers in ``gains``, in
        descending order of ``bounds``, the most that each can add.
        """
        rest = np.append(np.cumsum(bounds[::-1])[::-1], 0.0)
        left = np.append(np.cumsum(gains.sizes[terms][::-1])[::-1], 0)
        # First all terms that can still bring in a new document, then the rest or only its look-ups.
        used = int(np.searchsorted(-rest[:-1], -least, side="right")) if least > 0 else len(terms)
        added = gains.add_up(terms[:used], weights[:used], len(scores))
        total = scores + added
        least = raised(least, total, k, error)
        found = np.flatnonzero(total > max(0.0, (least - rest[used]) * (1 - error) - 1e-9))
        # Looking one posting up costs about as much as adding ten in a row.
        if used < len(terms) and 10 * len(found) * (len(terms) - used) >= left[used]:
            added = added + gains.add_up(terms[used:], weights[used:], len(scores))
            total, used = scores + added, len(terms)
            least = raised(least, total, k, error)
            found = np.flatnonzero(total > max(0.0, least * (1 - error) - 1e-9))
        added = added[found]
        if used < len(terms) and len(found):
            read = lambda name: self.words.files.read(name, shard)
            at, weights = at[terms[used:]], weights[used:]
            last = read("block-last")
            keys = (at[:, None].astype(np.int64) << 32) | found
            block = np.searchsorted(last, keys)
            inside = block < read("block-starts")[at + 1][:, None]
            block = np.minimum(block, len(last) - 1)
            block_gain = self.gain(read("block-times")[block].astype(float), read("block-lengths")[block])
            possible = total[found] + (weights[:, None] * np.where(inside, block_gain, 0.0)).sum(axis=0)
            keep = possible >= least * (1 - error)
            found, added, keys, inside = found[keep], added[keep], keys[:, keep], inside[:, keep]
            row, column = np.nonzero(inside)
            wanted = keys[row, column]
            postings = read("keys")
            place = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
            hit = postings[place] == wanted
            row, column, place = row[hit], column[hit], place[hit]
            added = added + np.bincount(column, weights[row] * self.damped(read("times")[place], damping[found[column]]), len(found))
        return found, added


def _write_shard(files: Files, shard: int, terms: np.ndarray, docs: np.ndarray, times: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
    """Write postings sorted by term and document, with bounds for each term and block."""
    times, lengths = times.astype(np.min_scalar_type(times.max())), lengths.astype(np.float32)
    stored, starts = np.unique(terms, return_index=True)
    starts = np.append(starts, len(terms))
    sizes = np.diff(starts)
    blocks = -(-sizes // BLOCK)
    block_starts = np.concatenate([[0], np.cumsum(blocks)])
    first = np.arange(blocks.sum()) * BLOCK + np.repeat(starts[:-1] - block_starts[:-1] * BLOCK, blocks)
    last = np.minimum(first + BLOCK, np.repeat(starts[1:], blocks)) - 1
    keys = (np.repeat(np.arange(len(stored)), sizes) << 32) | docs
    arrays = {
        "terms": stored, "starts": starts.astype(np.uint32), "times": times, "keys": keys, "lengths": lengths, "ids": ids,
        "block-starts": block_starts.astype(np.uint32), "block-last": keys[last],
        "block-times": np.maximum.reduceat(times, first), "block-lengths": np.minimum.reduceat(lengths[docs], first),
        "term-times": np.maximum.reduceat(times, starts[:-1]), "term-lengths": np.minimum.reduceat(lengths[docs], starts[:-1]),
    }
    for name, values in arrays.items():
        files.write(name, shard, values)


def build_index(docs: DataFrame) -> Index:
    """Index all texts of ``docs (doc_id, text)``; rows without an id cannot be found and are left out."""
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    documents, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    files = shared_files(docs.sparkSession, "search-index", size or 0)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, postings = TaskContext.get().partitionId(), 0, [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            before = np.cumsum([0, *(len(h[3]) for h in held)])
            terms, docs_, times = (np.concatenate([h[i] for h in held]) for i in range(3))
            docs_ = docs_ + np.repeat(before[:-1], [len(h[0]) for h in held])
            lengths, ids = (np.concatenate([h[i] for h in held]) for i in (3, 4))
            order = np.argsort(terms, kind="stable")
            terms, docs_, times = terms[order], docs_[order], times[order]
            shard = part * 1_000_000 + number
            _write_shard(files, shard, terms, docs_, times, lengths.astype(float), ids)
            distinct, found = np.unique(terms, return_counts=True)
            rows = pack_counts(files.part_of(distinct), distinct, found.astype(np.uint64))
            once = [[v] + [0] * (rows.num_rows - 1) for v in (shard + 1, int(lengths.sum()))]
            for name, values in zip(("shard", "length"), once, strict=True):
                rows = rows.append_column(name, pa.array(values, pa.int64()))
            yield rows

        for batch in text_slices(batches):
            hashes, tokens, owner = token_hashes(batch.column("text"))
            # The last distinct token is the end of a text, no term.
            word = tokens != len(hashes) - 1
            pairs, times = np.unique(owner[word] * len(hashes) + tokens[word], return_counts=True)
            lengths = np.bincount(owner[word], minlength=batch.num_rows)
            held.append((hashes[pairs % len(hashes)], pairs // len(hashes), times, lengths, batch.column("doc_id").to_numpy()))
            postings += len(pairs)
            if postings > SHARD_POSTINGS:
                yield from flush()
                number, held, postings = number + 1, [], 0
        if postings:
            yield from flush()

    counted = stage(docs.mapInArrow(index, f"{COUNTS}, shard long, length long"), "term-counts")
    shards = counted.where("shard > 0").select("shard", "length").orderBy("shard").collect()
    sizes, total = write_vocabulary(counted.select("part", "keys", "counts"), files)
    length = sum(r["length"] for r in shards) / max(documents, 1)
    return Index([r["shard"] - 1 for r in shards], Vocabulary(files, sizes, total), documents, length)


def search(index: Index, queries: DataFrame, k: int = 10) -> DataFrame:
    """The best ``k`` documents for each query: ``query_id, rank, doc_id, score``.

    ``queries`` has ``query_id`` and ``text``; a word that a query repeats counts
    as often.  Documents of equal score (to six decimals) rank by ``doc_id``.
    Queries without a known word have no result.
    """
    groups = [index.shards[i : i + SHARDS_A_TASK] for i in range(0, len(index.shards), SHARDS_A_TASK)]
    shared = queries.sparkSession.sparkContext.broadcast((index, groups))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, groups = shared.value
        for batch in text_slices(batches):
            hashes, tokens, owner = token_hashes(batch.column("text"))
            rarity = np.append(index.rarity(hashes[:-1]), 0.0)
            pairs, times = np.unique(owner * len(hashes) + tokens, return_counts=True)
            weights, term = times * rarity[pairs % len(hashes)], pairs % len(hashes)
            some = weights > 0
            cut = np.searchsorted(pairs[some], np.arange(1, batch.num_rows) * len(hashes))
            terms, weights = np.split(term[some], cut), np.split(weights[some], cut)
            group_of = batch.column("shards").to_numpy()
            for group in np.unique(group_of):
                rows = np.flatnonzero(group_of == group)
                own = [terms[r] for r in rows], [weights[r] for r in rows]
                best = index.search_together(groups[group], hashes, *own, k)
                query = batch.column("query_id").take(pa.array(np.repeat(rows, [len(ids) for ids, _ in best])))
                ids, scores = (pa.array(np.concatenate(x)) for x in zip(*best, strict=True))
                yield pa.RecordBatch.from_arrays([query, ids, scores], ["query_id", "doc_id", "score"])

    group = F.explode(F.sequence(F.lit(0), F.lit(len(groups) - 1))) if groups else F.explode(F.array().cast("array<int>"))
    tasks = queries.select("query_id", "text", group.alias("shards"))
    work = queries.count() * len(groups)
    cores = queries.sparkSession.sparkContext.defaultParallelism
    size = max(1, work // QUERIES_A_TASK, min(cores, work // FEWEST_QUERIES))
    tasks = tasks.repartitionByRange(size, "shards", F.xxhash64("query_id"))
    found = tasks.mapInArrow(find, queries.select("query_id").schema.add("doc_id", "long").add("score", "double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
