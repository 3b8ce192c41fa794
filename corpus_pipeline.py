"""Clean a document corpus and pack it for training.

Each stage takes what the one before it kept, as a table with the columns of
``documents``; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bytepair, exact_copies, language, near_copies, packing, pseudonyms
from quarry.llm.queries import PSEUDONYM_KEY, tokenizer_file
from quarry.llm.texts import read_documents
from quarry.staging import stage


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that have a language, however uncertain: all but those without a letter.

    Where no document is labelled, no language can be learnt and all are kept.
    """
    model = language.train(docs)
    if not model.languages:
        return docs
    found = language.predict_languages(docs, model)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(*docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_copies.drop_near_copies(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put pseudonyms in place of personal data; ``n_chars`` follows the text."""
    replaced = pseudonyms.pseudonymise(docs, PSEUDONYM_KEY)
    return replaced.withColumn("n_chars", F.char_length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    ranks, special = bytepair.read_json_vocabulary(tokenizer_file("byte_bpe_50k.json"))
    return packing.pack_documents(docs, packing.LibraryEncoder(ranks, special))


STAGES = [
    ("language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_documents(spark, root)
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
