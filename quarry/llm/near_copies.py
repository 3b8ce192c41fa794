"""Near-duplicate texts: Jaccard similarity of word n-grams through MinHash bands.

Texts with the same n-gram set count as one from the start.  Two sets become
candidates when all MinHash values of one band agree; numbers of bands and rows
follow from the wanted recall.  Candidates are compared on their full n-gram
sets, inside blocks of bounded size, and a block reports sums and one link per
text, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.texts import distinct_values, keep_decided, list_owners, mix, text_slices
from quarry.operators.components import connected_components
from quarry.staging import stage

WORDS = 5
SIMILARITY = 0.8
MOST_HASHES = 128
#: n-grams in one block of a bucket, with so many more counted for each text.
BLOCK_GRAMS, TEXT_GRAMS = 600_000, 500


def choose_bands(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows per band that find pairs of ``similarity`` with probability ``recall``.

    More rows make fewer false candidates, so the most that fit are taken.
    """
    for rows in range(most_hashes, 0, -1):
        agree = similarity**rows
        bands = 1 if agree >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-agree)) if agree > 1e-12 else most_hashes + 1
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError("no banding reaches this recall with so few hashes")


def gram_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, sorted, and where each text's begin (one more entry than texts).

    A text of fewer words has one n-gram of them all; one without words has none.
    """
    split = pc.split_pattern_regex(texts, r"[\s\x0B]+")
    flat, owner = split.flatten(), list_owners(split)
    full = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    known, codes = distinct_values(flat)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in known), np.uint64, len(known))[codes][full]
    owner = owner[full]
    counts = np.bincount(owner, minlength=len(texts))
    grams = np.zeros(len(hashes), dtype=np.uint64)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))
    for k in range(words):
        inside = np.flatnonzero(left > k)
        grams[inside] = mix(grams[inside] + hashes[inside + k] + np.uint64(k))
    whole = (left >= words) | (left == np.minimum(counts, words)[owner])
    grams, owner = grams[whole], owner[whole]
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    first = np.ones(len(grams), dtype=bool)
    first[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[first], np.concatenate([[0], np.cumsum(np.bincount(owner[first], minlength=len(texts)))])


def band_hashes(grams: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of every set; sets must not be empty."""
    out = np.zeros((len(bounds) - 1, bands), dtype=np.uint64)
    keys = mix(np.arange(1, bands * rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for i, key in enumerate(keys):
        # The high half of a product depends on all bits below it.
        low = np.minimum.reduceat(((grams ^ key) * (key | np.uint64(1))) >> np.uint64(16), bounds[:-1])
        out[:, i // rows] = mix(out[:, i // rows] + low + np.uint64(i // rows + 1))
    return out


def _signatures(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """``doc_id, text_hash, set_hash, grams, bands`` of every text with words."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            grams, bounds = gram_sets(batch.column("text"), words)
            some = np.flatnonzero(np.diff(bounds))
            if not some.size:
                continue
            starts = np.append(bounds[some], len(grams))
            signed = band_hashes(grams, starts, bands, rows)
            sizes = np.diff(starts)
            sets = mix(np.add.reduceat(mix(grams), starts[:-1]) + sizes.astype(np.uint64))
            picked = batch.take(pa.array(some))
            yield pa.RecordBatch.from_arrays(
                [
                    picked.column("doc_id"), picked.column("text_hash"), pa.array(sets.view(np.int64)),
                    pa.array(sizes.astype(np.int64)),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(some) + 1) * bands, pa.int32()), pa.array(signed.view(np.int64).ravel())
                    ),
                ],
                ["doc_id", "text_hash", "set_hash", "grams", "bands"],
            )

    schema = docs.select("doc_id").schema.add("text_hash", "long").add("set_hash", "long")
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        sign, schema.add("grams", "long").add("bands", T.ArrayType(T.LongType()))
    )


def _shared_grams(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of how many n-grams each two sets share."""
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(flat, return_inverse=True, return_counts=True)
    several = times > 1
    column, owner = (np.cumsum(several) - 1)[column][several[column]], owner[several[column]]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    step = max(1, 4_000_000 // len(sets))
    for start in range(0, int(several.sum()), step):
        a, b = np.searchsorted(column, [start, start + step])
        marks = np.zeros((len(sets), step), dtype=np.float32)
        marks[owner[a:b], column[a:b] - start] = 1
        shared += marks @ marks.T
    return shared


def verify_block(block: pa.Table, similarity: float) -> pa.Table:
    """Compare the sets of one block.

    Returns for each set the number of texts it is linked to here and the
    smallest set of its group.  A pair that agrees in an earlier band is left to
    that band's bucket, so no link counts twice.
    """
    nodes, copies, band, half = (block.column(c).to_numpy() for c in ("set_hash", "copies", "band", "half"))
    sets = [np.frombuffer(s, np.uint64) for s in block.column("gram_set").to_pylist()]
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    shared = _shared_grams(sets).astype(np.float64)
    linked = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
    np.fill_diagonal(linked, False)
    pair = block.column("pair")[0].as_py()
    if pair["low"] != pair["high"]:
        linked &= half[:, None] != half[None, :]
    signed = np.array(block.column("bands").to_pylist())
    for earlier in range(int(band[0])):
        linked &= signed[:, earlier][:, None] != signed[:, earlier][None, :]
    lowest = nodes.copy()
    while True:
        near = np.minimum(lowest, np.where(linked, lowest[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (near == lowest).all():
            break
        lowest = near
    found = linked.any(axis=1)
    return pa.table({"a": nodes[found], "b": lowest[found], "links": (linked @ copies)[found].astype(np.int64)})


def similar_sets(docs: DataFrame, nodes: DataFrame, words: int, similarity: float) -> DataFrame:
    """Verified links ``a, b, links`` between distinct n-gram sets."""
    members = nodes.select("set_hash", "grams", F.posexplode("bands").alias("band", "value"))
    buckets = members.groupBy("band", "value").agg(
        F.count("*").alias("members"),
        F.sum(F.col("grams") + TEXT_GRAMS).alias("weight"),
        F.sum(F.xxhash64("set_hash").cast("decimal(20,0)")).alias("who"),
    )
    # Of buckets with the same members, the one of the first band does for all.
    kept = buckets.where("members > 1").groupBy("members", "who").agg(F.min(F.struct("band", "value", "weight")).alias("b"))
    blocks = F.ceil(F.col("b.weight") / BLOCK_GRAMS).cast("int")
    kept = stage(kept.select("b.band", "b.value", blocks.alias("blocks")), "buckets")

    mine = F.pmod(F.xxhash64("set_hash", "band"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(other, F.col("half")).alias("low"), F.greatest(other, F.col("half")).alias("high")),
    )
    tasks = stage(
        members.join(kept, ["band", "value"])
        .withColumn("half", mine)
        .select("set_hash", "band", "value", "half", F.explode(pairs).alias("pair")),
        "blocks",
    )

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            grams, bounds = gram_sets(batch.column("text"), words)
            raw = [grams[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield batch.drop_columns(["text"]).append_column("gram_set", pa.array(raw, pa.binary()))

    wanted = stage(
        tasks.select("set_hash").distinct().join(nodes, "set_hash").select("set_hash", "text_hash", "copies", "bands"),
        "candidates",
    )
    one_text = docs.select("text", F.xxhash64("text").alias("text_hash")).join(wanted, "text_hash")
    sets = (
        one_text.dropDuplicates(["text_hash"])
        .select("set_hash", "copies", "bands", "text")
        .mapInArrow(collect, "set_hash long, copies long, bands array<long>, gram_set binary")
    )
    return (
        tasks.join(sets, "set_hash")
        .groupBy("band", "value", "pair")
        .applyInArrow(lambda block: verify_block(block, similarity), "a long, b long, links long")
    )


def find_near_copies(
    docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY, recall: float = 0.999
) -> DataFrame:
    """One row per document: ``doc_id, text_hash, class_id, class_size, n_links, kept``.

    Documents are linked when their sets of word n-grams have at least the given
    Jaccard similarity, and a class is everything connected by links.
    ``class_id`` is the smallest ``doc_id`` of the class and the row with it is
    ``kept``; ``n_links`` counts the other documents that a document is linked
    to.  Texts without words, null ones too, are classes of their own.
    """
    bands, rows = choose_bands(similarity, recall)
    signed = stage(_signatures(docs, words, bands, rows), "signatures")
    nodes = signed.groupBy("set_hash").agg(
        F.count("*").alias("copies"), F.first("text_hash").alias("text_hash"), F.first("grams").alias("grams"),
        F.first("bands").alias("bands"),
    )
    nodes = stage(nodes, "gram-sets")
    links = stage(similar_sets(docs, nodes, words, similarity), "links")
    component = connected_components(links.select("a", "b")).withColumnRenamed("node", "set_hash")
    counts = links.groupBy(F.col("a").alias("set_hash")).agg(F.sum("links").alias("links"))
    # The smallest id of the class, with rows without an id last.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash"))
    of_set = signed.groupBy("set_hash").agg(first.alias("first"), F.count("*").alias("copies"))
    of_set = stage(
        of_set.join(component, "set_hash", "left")
        .join(counts, "set_hash", "left")
        .select(
            "set_hash", "first", "copies", F.coalesce("component", "set_hash").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        ),
        "set-classes",
    )
    classes = of_set.groupBy("component").agg(F.min("first").alias("class"), F.sum("copies").alias("class_size"))
    of_set = of_set.join(classes, "component").select("set_hash", "class", "class_size", "n_links")
    found = signed.join(of_set, "set_hash").select(
        "doc_id", "text_hash", F.col("class.doc_id").alias("class_id"), "class_size", "n_links",
        (F.col("doc_id").eqNullSafe(F.col("class.doc_id")) & (F.col("text_hash") == F.col("class.text_hash"))).alias("kept"),
    )
    wordless = docs.where(~F.coalesce("text", F.lit("")).rlike(r"[^\s\x0B]")).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.col("doc_id").alias("class_id"),
        F.lit(1).cast("long").alias("class_size"), F.lit(0).cast("long").alias("n_links"), F.lit(True).alias("kept"),
    )
    return found.unionByName(wordless)


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one of each class, with all their columns."""
    return keep_decided(docs, stage(find_near_copies(docs), "near-copies"), F.xxhash64("text"), "text_hash")
