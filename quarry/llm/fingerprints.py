"""Near-duplicate texts by SimHash fingerprints that differ in at most two bits.

A fingerprint is the majority of the hashes of a text's word shingles, bit by
bit.  Each is indexed under itself and under every number that differs from it in
one bit.  Two fingerprints that differ in one or two bits meet under such a number,
and all that meet there differ in at most two, so neighbours in that group are
linked and no crowd is ever compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.texts import byte_table, split_words, text_slices
from quarry.operators.components import connected_components
from quarry.operators.lookup import look_up
from quarry.staging import stage

WORDS = 3
BITS = 64
HASH_SEED = 42
TASK_KEYS = 4_000_000
NOT_SPACE = byte_table(" \t\n\x0b\x0c\r")

# The constants of 64-bit XXH64.
PRIME_1, PRIME_2, PRIME_3 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
PRIME_4, PRIME_5 = (np.uint64(p) for p in (0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
#: For each byte a number whose own bytes are the bits of that one.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XXH64 of many slices of a run of bytes; those under 32 bytes are hashed together."""
    out = np.zeros(len(starts), dtype=np.uint64)
    sizes = ends - starts
    raw = data.tobytes()
    for i in np.flatnonzero(sizes >= 32).tolist():
        out[i] = xxhash.xxh64_intdigest(raw[starts[i] : ends[i]], HASH_SEED)
    # Numbers of 8 and of 4 bytes that begin at any byte.
    padded = np.append(data, np.zeros(8, dtype=np.uint8))
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    fours = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))
    for size in range(32):
        rows = np.flatnonzero(sizes == size)
        if not rows.size:
            continue
        at = starts[rows]
        value = np.full(len(rows), np.uint64(HASH_SEED + size) + PRIME_5)
        for k in range(0, size - 7, 8):
            value ^= _turn(eights[at + k] * PRIME_2, 31) * PRIME_1
            value = _turn(value, 27) * PRIME_1 + PRIME_4
        k = size - size % 8
        if size % 8 >= 4:
            value ^= fours[at + k].astype(np.uint64) * PRIME_1
            value = _turn(value, 23) * PRIME_2 + PRIME_3
            k += 4
        for k in range(k, size):
            value ^= data[at + k].astype(np.uint64) * PRIME_5
            value = _turn(value, 11) * PRIME_1
        value = (value ^ (value >> np.uint64(33))) * PRIME_2
        value = (value ^ (value >> np.uint64(29))) * PRIME_3
        out[rows] = value ^ (value >> np.uint64(32))
    return out


def majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bits that are set in over half of each text's hashes; every text must have some.

    Bits are added up eight at a time in the bytes of one number, so at most 255
    hashes go into one sum.
    """
    pieces = -(-counts // 255)
    first = np.cumsum(pieces) - pieces
    within = np.arange(pieces.sum()) - np.repeat(first, pieces)
    starts = np.repeat(np.cumsum(counts) - counts, pieces) + 255 * within
    parts = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    sums = np.stack([np.add.reduceat(SPREAD[parts[:, i]], starts) for i in range(8)], axis=1)
    votes = np.add.reduceat(sums.view(np.uint8).reshape(-1, BITS), first, axis=0, dtype=np.int64)
    return np.packbits(2 * votes > counts[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(texts: pa.Array, words: int = WORDS) -> np.ndarray:
    """Fingerprint of each text; one of fewer words is a single shingle, one without words has 0."""
    found = split_words(texts, NOT_SPACE)
    have = np.diff(found.bounds)
    counts = np.where(have > 0, np.maximum(have - words + 1, 1), 0)
    first = np.arange(counts.sum()) + np.repeat(found.bounds[:-1] - (np.cumsum(counts) - counts), counts)
    last = np.minimum(first + words, np.repeat(found.bounds[1:], counts)) - 1
    out = np.zeros(len(texts), dtype=np.uint64)
    if len(first):
        out[counts > 0] = majority(hash_slices(found.data, found.starts[first], found.ends[last]), counts[counts > 0])
    return out


def fingerprint_documents(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id, fingerprint`` of every whole text, the fingerprint as a signed number; null counts as empty."""

    def take(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = pa.array(fingerprints(batch.column("text"), words).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(take, docs.select("doc_id").schema.add("fingerprint", "long"))


def index_keys(prints: DataFrame) -> DataFrame:
    """Each ``fingerprint`` as 65 rows ``near, bit``: with each ``bit`` turned over, and with none (64).

    As rows multiply here, they are first dealt to tasks of ``TASK_KEYS`` keys.
    """
    near = F.transform(F.sequence(F.lit(0), F.lit(BITS)), lambda bit: F.col("fingerprint").bitwiseXOR(_only(bit)))
    dealt = prints.select("fingerprint").repartition(prints.count() * (BITS + 1) // TASK_KEYS + 1)
    return dealt.select(F.posexplode(near).alias("bit", "near"))


def _only(bit: Column) -> Column:
    """The number in which only this bit is set, 0 for ``BITS``."""
    return F.when(bit < BITS, F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(0)


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints differing in at most two bits.

    Any two such fingerprints are joined by links, though not always by one of
    their own.
    """
    before = F.lag("bit").over(Window.partitionBy("near").orderBy("bit"))
    met = index_keys(prints).withColumn("before", before).where("before IS NOT NULL")
    a, b = (F.col("near").bitwiseXOR(_only(F.col(bit))) for bit in ("bit", "before"))
    return met.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def find_similar_prints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Documents are linked when their fingerprints differ in at most two bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the own one
    included, and null where no document of the component has an id.  Texts
    without words, null ones too, have fingerprint 0 and are linked like any
    other.  Other columns of ``docs`` play no part, and repeated rows each get
    their row.
    """
    printed = stage(fingerprint_documents(docs, words), "fingerprints")
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    distinct = stage(distinct, "distinct-fingerprints")
    found = connected_components(link_fingerprints(distinct.select("fingerprint")))
    named = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    named = stage(named, "named-fingerprints")
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    table = stage(named.join(lowest, "component").select("fingerprint", "component_id", "copies"), "print-components")
    return look_up(printed, table, "fingerprint").select("doc_id", "fingerprint", "component_id")
