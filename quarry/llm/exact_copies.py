"""Exact duplicates of texts by an extendible-hash index on shared files.

Texts are equal when they are identical without their white space.  The index
has one entry per distinct text, found by a 64-bit hash.  A directory of hash
prefixes maps each hash to a bucket; while a bucket holds too many keys it is
split by one more bit, and the directory doubles when a bucket uses all its
bits.  Each owner task writes a range of whole buckets.

Texts whose hash occurs more than once are compared byte by byte, so two texts
that share a hash by chance become two entries, one chained behind the other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.texts import keep_decided
from quarry.staging import stage

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
LARGEST_LONG = 2**63 - 1
#: Keys at which a bucket splits, and the finest hash prefixes that the directory tells apart.
BUCKET_KEYS, PREFIX_BITS = 10_000, 16


def without_white_space(text: Column) -> Column:
    """The text as it is compared; a null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def split_buckets(counts: dict[int, int], bits: int, capacity: int) -> tuple[int, list[int]]:
    """Grow a directory until no bucket holds more than ``capacity`` keys.

    ``counts`` has the number of keys by hash prefix of ``bits`` bits, the
    finest split there is.  Returns the directory's depth and, for each prefix
    of that depth, the first prefix of its bucket.
    """
    depth, buckets, finished = 0, [(0, 0, sorted(counts.items()))], []
    while buckets:
        prefix, local, keys = buckets.pop()
        if local == bits or sum(n for _, n in keys) <= capacity:
            finished.append((prefix, local))
            continue
        local += 1
        depth = max(depth, local)
        for half in (2 * prefix, 2 * prefix + 1):
            buckets.append((half, local, [(k, n) for k, n in keys if k >> (bits - local) == half]))
    directory = [0] * (1 << depth)
    for prefix, local in finished:
        first = prefix << (depth - local)
        directory[first : first + (1 << (depth - local))] = [first] * (1 << (depth - local))
    return depth, directory


def _bucket(hashed: Column, depth: int, directory: list[int]) -> Column:
    """The bucket of a hash, looked up by its first bits."""
    if not depth:
        return F.lit(0)
    slots = F.split(F.lit(",".join(map(str, directory))), ",").cast("array<int>")
    return F.element_at(slots, (F.shiftrightunsigned(hashed, 64 - depth) + 1).cast("int"))


def _all_longs() -> Column:
    """How many 64-bit integers there are, as a decimal."""
    return F.lit(str(2**64)).cast("decimal(20,0)")


def _preference(characters: Column, doc_id: Column) -> Column:
    """One number that is greatest for the longest text and, among those, the smallest id."""
    rest = F.lit(LARGEST_LONG).cast("decimal(20,0)") - F.coalesce(doc_id, F.lit(LARGEST_LONG)).cast("decimal(19,0)")
    return characters.cast("decimal(10,0)") * _all_longs() + rest


def _preferred_id(preference: Column) -> Column:
    rest = preference % _all_longs()
    return (F.lit(LARGEST_LONG).cast("decimal(20,0)") - rest).cast("long")


def text_keys(docs: DataFrame) -> DataFrame:
    """``doc_id``, hash, digest and length of every text, staged."""
    text = without_white_space(F.col("text"))
    return stage(
        docs.select(
            "doc_id",
            F.xxhash64(text).alias("hash"),
            F.sha2(text, 256).alias("digest"),
            F.char_length(F.coalesce("text", F.lit(""))).alias("characters"),
        ),
        "text-keys",
    )


def lay_out_buckets(keys: DataFrame, capacity: int) -> Callable[[Column], Column]:
    """Grow the directory for the hashes of ``keys`` and return how to look a bucket up.

    Only numbers of keys by hash prefix reach the driver, at most 2 ** ``PREFIX_BITS``
    of them; where these prefixes are too coarse for ``capacity``, buckets are
    larger.
    """
    cells = keys.groupBy(F.shiftrightunsigned("hash", 64 - PREFIX_BITS).alias("cell")).agg(F.approx_count_distinct("hash").alias("n"))
    depth, directory = split_buckets({r["cell"]: r["n"] for r in cells.collect()}, PREFIX_BITS, capacity)
    return lambda hashed: _bucket(hashed, depth, directory)


def build_index(docs: DataFrame, keys: DataFrame, bucket_of: Callable[[Column], Column]) -> DataFrame:
    """Write the index: ``bucket, hash, chain, digest, keep_id, group_size``.

    Keys are grouped bucket by bucket.  Entries with one hash are chained in the
    order of their digests.
    """
    best = F.max(_preference(F.col("characters"), F.col("doc_id"))).alias("best")
    by_hash = stage(
        keys.groupBy("bucket", "hash").agg(F.count("*").alias("group_size"), F.min("digest").alias("digest"), best), "hash-groups"
    )
    alone = by_hash.where("group_size = 1").select("bucket", "hash", F.lit(1).alias("chain"), "digest", "best", "group_size")

    text = without_white_space(F.col("text"))
    repeated = by_hash.where("group_size > 1").select("bucket", "hash")
    compared = (
        docs.select("doc_id", F.xxhash64(text).alias("hash"), text.alias("bytes"), F.char_length("text").alias("length"))
        .withColumns({"characters": F.coalesce("length", F.lit(0)), "bucket": bucket_of(F.col("hash"))})
        .join(repeated, ["bucket", "hash"], "left_semi")
        .groupBy("bucket", "hash", "bytes")
        .agg(F.count("*").alias("group_size"), best)
        .select("bucket", "hash", F.sha2("bytes", 256).alias("digest"), "best", "group_size")
    )
    chain = F.row_number().over(Window.partitionBy("bucket", "hash").orderBy("digest"))
    chained = compared.select("bucket", "hash", chain.alias("chain"), "digest", "best", "group_size")
    return stage(
        alone.unionByName(chained)
        .repartitionByRange("bucket")
        .sortWithinPartitions("bucket", "hash", "chain")
        .select("bucket", "hash", "chain", "digest", _preferred_id(F.col("best")).alias("keep_id"), "group_size"),
        "text-index",
    )


def find_copies(docs: DataFrame, capacity: int = BUCKET_KEYS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts, the row with the most code points stays, then the one with
    the smallest ``doc_id``; a null id counts as the greatest.  ``text_sha256``
    is of the text without white space.  Null, empty and blank texts are equal.
    Rows that repeat an id and a text share their result.
    """
    keys = text_keys(docs)
    bucket_of = lay_out_buckets(keys, capacity)
    keys = keys.withColumn("bucket", bucket_of(F.col("hash")))
    index = build_index(docs, keys, bucket_of).select("bucket", "hash", "digest", "keep_id", "group_size")
    found = keys.join(index, ["bucket", "hash", "digest"])
    keep_id = F.when(F.col("keep_id") != LARGEST_LONG, F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Exactly one row of each group of equal texts stays, also where whole rows
    are repeated.
    """
    digest = F.sha2(without_white_space(F.col("text")), 256)
    return keep_decided(docs, stage(find_copies(docs), "copies"), digest, "text_sha256")
