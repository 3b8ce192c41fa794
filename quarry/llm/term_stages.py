"""Ranked search by terms that are dealt to successive owners.

Documents are indexed in blocks, for the terms of the wanted items only.  Rare
terms belong to the first owner, common ones to the last.  A bundle of items
passes all owners in turn, with a score for each document that an item has
matched so far; at every owner these meet the postings of its terms, block by
block, and take up their contributions.

A document leaves a bundle once all that later owners could add would not lift
it among the best of its item.  Contributions are whole numbers, so the order of
adding never matters.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.texts import byte_table, split_words, text_slices
from quarry.staging import drop_staged, stage

BEST = 50
#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERM = byte_table("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
#: An owner takes the terms that up to this share of all documents have.
OWNER_SHARES = (0.002, 0.02, 0.15, 1.0)
#: Limits of one bundle, whose terms are sent to every task, and of one block.
BUNDLE_ITEMS, BUNDLE_BYTES = 1000, 16_000_000
BLOCK_POSTINGS, BLOCK_DOCUMENTS = 3_000_000, 20_000
#: In place of a term: the row with a block's document ids and lengths.
LENGTHS = -1
POSTINGS = "block long, term int, found long, most long, shortest long, docs binary, times binary"
SCORES = "block long, item int, docs binary, scores binary, best array<long>"


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and its distinct ``terms``; rows with the same id make one item."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"), TERM)
            owner = batch.column("item_id").take(pa.array(words.owners))
            yield pa.RecordBatch.from_arrays([owner, words.array().cast(pa.binary())], ["item_id", "term"])

    rows = items.select("item_id", "text").mapInArrow(cut, items.select("item_id").schema.add("term", "binary"))
    return rows.distinct().groupBy("item_id").agg(F.collect_list("term").alias("terms"))


def index_documents(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Postings of the vocabulary's terms in all ``docs``, one row per block and term.

    ``found`` is the number of documents, ``most`` the highest number of times in
    one and ``shortest`` the length of the shortest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(shared.value, pa.large_binary())
        block, held = TaskContext.get().partitionId() << 32, []

        def flush() -> pa.RecordBatch:
            before = np.cumsum([0, *(len(h[3]) for h in held)])
            terms, times = (np.concatenate([h[i] for h in held]) for i in (0, 2))
            places = np.concatenate([h[1] + b for h, b in zip(held, before, strict=False)])
            ids, lengths = (np.concatenate([h[i] for h in held]) for i in (4, 3))
            order = np.argsort(terms, kind="stable")
            terms, places, times = terms[order], places[order].astype("<u4"), times[order].astype("<u4")
            distinct, starts = np.unique(terms, return_index=True)
            ends = [*starts[1:].tolist(), len(terms)]
            cut = list(zip(starts.tolist(), ends, strict=True)) if len(terms) else []
            most = np.maximum.reduceat(times, starts).tolist() if cut else []
            shortest = np.minimum.reduceat(lengths[places], starts).tolist() if cut else []
            columns = [
                [block] * (len(cut) + 1), [LENGTHS, *distinct.tolist()], [int((lengths > 0).sum()), *(b - a for a, b in cut)],
                [int(lengths.sum()), *most], [0, *shortest], [ids.tobytes(), *(places[a:b].tobytes() for a, b in cut)],
                [lengths.tobytes(), *(times[a:b].tobytes() for a, b in cut)],
            ]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            names = ["block", "term", "found", "most", "shortest", "docs", "times"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in text_slices(batches):
            words = split_words(batch.column("text"), TERM)
            coded = words.array().dictionary_encode()
            number = pc.fill_null(pc.index_in(coded.dictionary, known), -1).to_numpy(zero_copy_only=False)
            terms = number[coded.indices.to_numpy(zero_copy_only=False)] if len(number) else np.zeros(0, np.int64)
            wanted = terms >= 0
            pairs, times = np.unique(words.owners[wanted] * len(known) + terms[wanted], return_counts=True)
            ids = batch.column("doc_id").to_numpy()
            held.append((pairs % len(known), pairs // len(known), times, np.diff(words.bounds), ids))
            if sum(len(h[0]) for h in held) > BLOCK_POSTINGS or sum(len(h[4]) for h in held) > BLOCK_DOCUMENTS:
                yield flush()
                block, held = block + 1, []
        if held:
            yield flush()

    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(index, POSTINGS)


@dataclass
class Owner:
    """What a bundle of items needs to know at one owner of terms."""

    documents: int
    all_terms: int
    weights: dict[int, int]
    #: For each item its terms here, what later owners can add at most, and the score to reach.
    terms: list[list[int]]
    later: list[int]
    least: list[int]
    best: int
    last: bool

    def contributions(self, term: int, times: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """What a term adds to documents that have it so many times."""
        times = times.astype(np.int64)
        return self.weights[term] * ((1_000_000_000 * times) // (1000 * times + damping))

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """How much documents of these lengths hold back what a term adds."""
        return 20 * (50 + (50 * lengths * self.documents) // max(self.all_terms, 1))

    def take_up(self, bundle: pa.Table, postings: pa.Table) -> pa.Table:
        """Add this owner's terms to the scores that a bundle brings along for one block."""
        rows = {r["term"]: r for r in postings.to_pylist()}
        block = rows.pop(LENGTHS)
        ids, lengths = (np.frombuffer(block[c], np.int64) for c in ("docs", "times"))
        damping = self.damping(lengths)
        gains = {}
        for term, row in rows.items():
            places = np.frombuffer(row["docs"], "<u4")
            gains[term] = places, self.contributions(term, np.frombuffer(row["times"], "<u4"), damping[places])
        brought = {r["item"]: r for r in bundle.to_pylist()}
        out = []
        for item, terms in enumerate(self.terms):
            own = [gains[t] for t in terms if t in gains]
            if not own and item not in brought:
                continue
            scores = np.zeros(len(ids), dtype=np.int64)
            if item in brought:
                scores[np.frombuffer(brought[item]["docs"], "<u4")] = np.frombuffer(brought[item]["scores"], np.int64)
            for places, gain in own:
                scores[places] += gain
            found = np.flatnonzero(scores)
            high = scores[found]
            best = np.partition(high, -self.best)[-self.best :] if len(high) > self.best else high
            least = max(self.least[item], int(best.min()) if len(best) == self.best else 0)
            found = found[high + self.later[item] >= least]
            if self.last:
                found = found[np.lexsort((ids[found], -scores[found]))[: self.best]]
            if len(found):
                kept = ids[found] if self.last else found.astype("<u4")
                out.append((block["block"], item, kept.tobytes(), scores[found].tobytes(), best.tolist()))
        columns = list(zip(*out, strict=True)) if out else [[]] * 5
        types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
        names = ["block", "item", "docs", "scores", "best"]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(names, columns, types, strict=True)})


def _at(owner: Broadcast[Owner]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda bundle, postings: owner.value.take_up(bundle, postings)


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per item and document from packed ids and scores."""
    for batch in batches:
        for row in batch.to_pylist():
            ids, scores = (np.frombuffer(row[c], np.int64) for c in ("docs", "scores"))
            items = pa.array(np.full(len(ids), row["item"], np.int32))
            yield pa.RecordBatch.from_arrays([items, pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])


def _rank_bundle(docs: DataFrame, items: list[list[bytes]], best: int) -> DataFrame:
    """``item, doc_id, score`` of the best documents of each block for items given by their terms."""
    spark = docs.sparkSession
    vocabulary = sorted({term for terms in items for term in terms})
    number = {term: i for i, term in enumerate(vocabulary)}
    postings = stage(index_documents(docs, vocabulary), "item-postings")
    totals = postings.groupBy("term").agg(F.sum("found"), F.max("most"), F.min("shortest"), F.sum("most")).collect()
    totals = {r[0]: r[1:] for r in totals}
    documents, _, _, all_terms = totals.pop(LENGTHS, (0, 0, 0, 0))
    weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * r[0] + 1))) for t, r in totals.items()}
    owner_of = {t: next(i for i, share in enumerate(OWNER_SHARES) if r[0] <= share * documents) for t, r in totals.items()}
    wanted = [[number[t] for t in terms if number[t] in totals] for terms in items]

    probe = Owner(documents, all_terms, weights, [], [], [], best, False)
    limit = {
        t: int(probe.contributions(t, np.array([most]), probe.damping(np.array([shortest])))[0])
        for t, (_, most, shortest, _) in totals.items()
    }
    owners = spark.createDataFrame([*owner_of.items(), (LENGTHS, LENGTHS)], "term int, owner int")
    owned = postings.join(F.broadcast(owners), "term")
    scores, least = spark.createDataFrame([], SCORES), [0] * len(items)
    stages = sorted(set(owner_of.values()))
    for step in stages:
        terms = [[t for t in own if owner_of[t] == step] for own in wanted]
        later = [sum(limit[t] for t in own if owner_of[t] > step) for own in wanted]
        owner = spark.sparkContext.broadcast(
            Owner(documents, all_terms, weights, terms, later, least, best, step == stages[-1])
        )
        here = owned.where(F.col("owner").isin(step, LENGTHS)).drop("owner")
        met = scores.groupBy("block").cogroup(here.groupBy("block"))
        before, scores = scores, stage(met.applyInArrow(_at(owner), SCORES), "item-scores")
        drop_staged(before)
        if step != stages[-1]:
            reached = scores.select("item", F.explode("best").alias("score"))
            place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score")))
            for row in reached.withColumn("place", place).where(F.col("place") <= best).where(F.col("place") == best).collect():
                least[row["item"]] = row["score"]
    return scores.select("item", "docs", "scores").mapInArrow(_unpack, "item int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    further columns play no part.  Only A-Z are lower-cased.  With N documents
    that have a term, and L terms in all of them, a term that df documents have
    weighs floor(1000 * ln((2 N + 2) / (2 df + 1))).  A document with n terms, tf
    of them this one, gets the weight times
    (10 ** 9 * tf) div (1000 * tf + 20 * (50 + (50 n N) div L)), summed over the
    item's distinct terms.  Equal scores rank by ascending ``doc_id``.

    Only scores above 0 count, so an item without a known term has no rows, nor
    has one with a null or empty text.  Documents without an id are left out;
    repeated ones are documents of their own.  Each bundle of about 1000 items
    reads the documents once.
    """
    terms = stage(item_terms(items), "item-terms")
    bytes_ = F.aggregate("terms", F.lit(0).cast("long"), lambda total, term: total + F.octet_length(term))
    count, size = terms.agg(F.count("*"), F.sum(bytes_)).first()
    bundles = max(-(-count // BUNDLE_ITEMS), -(-(size or 0) // BUNDLE_BYTES))
    id_schema = items.select("item_id").schema.add("item", "integer")
    ranked = docs.sparkSession.createDataFrame([], items.select("item_id").schema.add("doc_id", "long").add("score", "long"))
    for bundle in range(bundles):
        rows = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(bundles)) == bundle).collect()
        if rows:
            ids = docs.sparkSession.createDataFrame([(r["item_id"], i) for i, r in enumerate(rows)], id_schema)
            found = _rank_bundle(docs, [r["terms"] for r in rows], best)
            ranked = ranked.unionByName(found.join(F.broadcast(ids), "item").select("item_id", "doc_id", "score"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return ranked.withColumn("rank", rank).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
