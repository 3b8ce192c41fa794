"""Packing of tokenised documents into fixed-length training sequences.

Every source is a queue of tokens.  A mixing window takes from each queue its
share of the window; what a share leaves below a whole token is carried to the
next window as the queue's deficit, and the share of an exhausted queue goes to
the others.  How much each queue has given after any number of windows is
therefore a function of that number alone, so every task can place its
documents without waiting for the tasks before it.  Windows follow each other
without a gap and are cut into sequences, of which only the last is not full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.bytepair import WordEncoder
from quarry.llm.texts import text_slices
from quarry.staging import stage

PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class LibraryEncoder(WordEncoder):
    """Encodes new words with the tiktoken library."""

    def prepare(self) -> None:
        super().prepare()
        self.library = tiktoken.Encoding("words", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={})

    def learn(self, words: list[str]) -> Iterable[bytes]:
        return [np.array(self.library.encode_ordinary(word), np.int32).tobytes() for word in words]


@dataclass(frozen=True)
class Mixture:
    """How the queues share the windows.

    ``given[j]`` holds the tokens that each queue has given when ``clock[j]``
    tokens were given in all; between those points every queue gives at a
    constant rate.
    """

    window: int
    clock: np.ndarray
    given: np.ndarray

    @staticmethod
    def plan(totals: list[int], shares: list[float], window: int) -> Mixture:
        """Shares hold while all queues last; an empty queue's share is split in proportion."""
        left, rates = np.array(totals, dtype=float), np.array(shares, dtype=float)
        clock, given = [0.0], [np.zeros(len(totals))]
        while (active := left > 0).any():
            rate = np.where(active, np.maximum(rates, 1e-12), 0.0)
            rate /= rate.sum()
            times = np.where(active, left / np.where(active, rate, 1.0), np.inf)
            step = times.min()
            ended = active & (times <= step * (1 + 1e-12))
            left = np.where(ended, 0.0, left - rate * step * active)
            given.append(np.array(totals) - left)
            clock.append(float(given[-1].sum()))
        return Mixture(window, np.array(clock), np.array(given))

    def taken(self, queue: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Tokens that each queue has given after so many windows."""
        at = np.minimum(windows * float(self.window), self.clock[-1])
        out = np.zeros(len(at), dtype=np.int64)
        for q in np.unique(queue):
            mine = queue == q
            out[mine] = np.floor(np.interp(at[mine], self.clock, self.given[:, q]) + 1e-6)
        return out

    def all_taken(self, windows: np.ndarray) -> np.ndarray:
        """The same for every queue, one column each."""
        queues = range(self.given.shape[1])
        return np.stack([self.taken(np.full(len(windows), q), windows) for q in queues], axis=1)

    def place(self, queue: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of a queue's token in the whole stream, and how many tokens from it on stay together."""
        window = np.zeros(len(queue), dtype=np.int64)
        for q in np.unique(queue):
            mine = queue == q
            window[mine] = np.interp(position[mine], self.given[:, q], self.clock) // self.window
        while (late := self.taken(queue, window) > position).any():
            window -= late
        while (early := self.taken(queue, window + 1) <= position).any():
            window += early
        windows, back = np.unique(window, return_inverse=True)
        before, after = self.all_taken(windows), self.all_taken(windows + 1)
        first = before.sum(axis=1)[:, None] + np.cumsum(after - before, axis=1) - (after - before)
        inside = position - before[back, queue]
        return first[back, queue] + inside, after[back, queue] - position


def cut_pieces(
    mixture: Mixture, queue: np.ndarray, position: np.ndarray, tokens: np.ndarray, sequence: int
) -> tuple[np.ndarray, ...]:
    """Pieces of documents: (document, start, length, sequence, offset), in the order of documents."""
    found = []
    doc, start = np.flatnonzero(tokens > 0), np.zeros(len(tokens), dtype=np.int64)
    while doc.size:
        place, together = mixture.place(queue[doc], position[doc] + start[doc])
        length = np.minimum(np.minimum(tokens[doc] - start[doc], together), sequence - place % sequence)
        found.append((doc, start[doc].copy(), length, place // sequence, place % sequence))
        start[doc] += length
        doc = doc[start[doc] < tokens[doc]]
    if not found:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    pieces = [np.concatenate(column) for column in zip(*found, strict=True)]
    order = np.lexsort((pieces[1], pieces[0]))
    return tuple(column[order] for column in pieces)


def _tokenise(docs: DataFrame, encoder: WordEncoder, end_id: int) -> DataFrame:
    """Token ids of every document with its place in its task's part of its source's queue."""
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, given = TaskContext.get().partitionId(), {}
        for batch in text_slices(batches):
            ids = shared.value.encode(batch.column("text"))
            ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
            sources, before, counts, packed = batch.column("source").to_pylist(), [], [], []
            for source, a, b in zip(sources, ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                before.append(given.get(source, 0))
                counts.append(b - a + 1)
                given[source] = before[-1] + counts[-1]
                packed.append(np.append(flat[a:b], np.int32(end_id)).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("source"), pa.array([part] * len(counts), pa.int32()),
                    pa.array(before, pa.int64()), pa.array(counts, pa.int64()), pa.array(packed, pa.binary()),
                ],
                ["doc_id", "source", "part", "before", "doc_tokens", "ids"],
            )

    schema = docs.select("doc_id", "source", F.lit(0).alias("part"), F.lit(0).cast("long").alias("before")).schema
    schema = schema.add("doc_tokens", "long").add("ids", "binary")
    return docs.select("doc_id", "source", "text").mapInArrow(encode, schema)


def pack_documents(
    docs: DataFrame,
    encoder: WordEncoder,
    end_id: int = 0,
    sequence: int = 1024,
    window_sequences: int = 64,
    shares: dict[str | None, float] | None = None,
) -> DataFrame:
    """Pack all documents into sequences of ``sequence`` tokens.

    ``shares`` gives the part of each window that a source should fill; sources
    it does not name get none until the others are used up.  By default each
    source fills the part that it has in the corpus, so the mixture stays the
    same to the end.  The number of sources must be small enough for a list on
    the driver.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``doc_tokens`` (with the end token ``end_id``),
    ``sequence_id``, ``offset`` there, and ``ids``, the piece's tokens as
    little-endian unsigned 32-bit integers.  A null or empty text is its end
    token alone; rows without a source share a queue; repeated rows are packed
    as often as they occur.
    """
    tokens = stage(_tokenise(docs, encoder, end_id), "document-tokens")
    by_part = tokens.groupBy("part", "source").agg(F.sum("doc_tokens").alias("n"))
    bases = stage(
        by_part.select(
            "part", F.struct("source").alias("queue"),
            (F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n")).alias("base"),
        ),
        "queue-positions",
    )
    totals = by_part.groupBy("source").agg(F.sum("n").alias("n")).orderBy("source").collect()
    sources = {row["source"]: i for i, row in enumerate(totals)}
    wanted = [float(row["n"]) if shares is None else shares.get(row["source"], 0.0) for row in totals]
    mixture = Mixture.plan([row["n"] for row in totals], wanted, sequence * window_sequences)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "ids"):
            queue = np.array([sources[s] for s in batch.column("source").to_pylist()], dtype=np.int64)
            position, counts = (batch.column(c).to_numpy() for c in ("position", "doc_tokens"))
            doc, start, length, place, offset = cut_pieces(mixture, queue, position, counts, sequence)
            ids = batch.column("ids").to_pylist()
            cut = [ids[d][4 * a : 4 * b] for d, a, b in zip(doc.tolist(), start.tolist(), (start + length).tolist(), strict=True)]
            columns = [batch.column("doc_id").take(pa.array(doc))]
            columns += [pa.array(c, pa.int64()) for c in (start, length, counts[doc], place, offset)]
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(cut, pa.binary())], names)

    placed = tokens.withColumn("queue", F.struct("source")).join(bases, ["part", "queue"])
    schema = docs.select("doc_id").schema
    for field in PIECE_SCHEMA.split(", "):
        schema = schema.add(*field.split(" "))
    return placed.select(
        "doc_id", "source", (F.col("base") + F.col("before")).alias("position"), "doc_tokens", "ids"
    ).mapInArrow(pack, schema)
