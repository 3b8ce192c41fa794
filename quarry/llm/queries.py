"""Queries that apply the corpus operators to the ``documents`` table."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    bytepair, exact_copies, fingerprints, language, near_copies, packing, pseudonyms, search, sharding, term_stages,
    token_counts, word_model,
)
from quarry.llm.texts import read_documents, text_slices
from quarry.sources.tables import table_path

CONTEXT_TOKENS = 4096
SHARDS = 8
#: For published test data; a real corpus needs a secret of its own.
PSEUDONYM_KEY = "sample corpus"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(modulus: int) -> Column:
    """Fixed pseudo-random fold of a document."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(modulus))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every text, decode the ids, and return digests of both.

    Columns: ``doc_id, n_tokens, ids_sha256`` (decimal ids joined by commas)
    and ``decoded_sha256``.
    """
    encoder = bytepair.BytePairEncoder(bytepair.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    shared = spark.sparkContext.broadcast(encoder)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        decimals = {i: str(i) for i in encoder.tokens}
        for batch in text_slices(batches):
            ids = encoder.encode(batch.column("text"))
            bounds, flat = ids.offsets.to_pylist(), ids.values.to_pylist()
            counts, id_digests, text_digests = [], [], []
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                own = flat[start:end]
                counts.append(len(own))
                id_digests.append(hashlib.sha256(",".join(map(decimals.__getitem__, own)).encode()).hexdigest())
                text_digests.append(hashlib.sha256(encoder.decode(own)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(id_digests), pa.array(text_digests)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return read_documents(spark, root).select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def token_counts_by_document(spark: SparkSession, root: str) -> DataFrame:
    """Size of every text in bytes and tokens, and whether it exceeds the context length."""
    docs = read_documents(spark, root).select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    counted = token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones.

    ``held_out`` marks the quarter that training never sees.
    """
    docs = read_documents(spark, root).withColumn("held_out", id_remainder(4) == 2)
    model = language.train(docs.where("NOT held_out"))
    found = language.predict_languages(docs.select("doc_id", "text", "held_out"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shuffle all documents into eight shards whose row counts differ by one at most."""
    # Sort keys are sampled on the driver, so a hash stands for the text there.
    docs = read_documents(spark, root).withColumn("text_hash", F.xxhash64("text"))
    placed = sharding.assign_shards(docs, ["doc_id", "text_hash"], SHARDS)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents in training sequences of 1024 tokens, sources in constant proportion."""
    ranks, special = bytepair.read_json_vocabulary(tokenizer_file("byte_bpe_50k.json"))
    pieces = packing.pack_documents(read_documents(spark, root), packing.LibraryEncoder(ranks, special))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which one of all with its text stays."""
    return exact_copies.find_copies(read_documents(spark, root))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its class of near-duplicates and the number of documents it is linked to."""
    found = near_copies.find_near_copies(read_documents(spark, root))
    return found.select("doc_id", "class_id", "class_size", "n_links", "kept")


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise(read_documents(spark, root), PSEUDONYM_KEY).select("doc_id", "text")


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document by a model of nine tenths of them.

    ``held_out`` marks the tenth that the model has not seen; ``base_score`` is
    by word frequency alone.
    """
    docs = read_documents(spark, root).select("doc_id", "text", (id_remainder(10) == 0).alias("held_out"))
    model = word_model.train(docs.where("NOT held_out"))
    scored = word_model.score_documents(docs, model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity",
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches among all documents for every document whose id is divisible by 50."""
    docs = read_documents(spark, root)
    queries = docs.where("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return search.search(search.build_index(docs), queries)


def similar_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and the smallest id that links of at most two different bits lead to."""
    found = fingerprints.find_similar_prints(read_documents(spark, root))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def documents_by_item(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that match each ``benchmark`` item best."""
    items = spark.read.parquet(table_path(root, "benchmark"))
    return term_stages.rank_documents(read_documents(spark, root), items)
