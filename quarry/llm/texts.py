"""Reading documents and walking their texts in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import table_path

#: Text bytes a worker holds as Python or numpy values at a time.
SLICE_BYTES = 4_000_000


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(table_path(root, "documents"))


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that no piece holds much more than ``max_bytes`` of text.

    Every row comes out once and in order; a text longer than the bound is a
    piece of its own.  Nulls in ``column``, of strings or bytes, become empty ones.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(column)
        text = batch.column(at)
        if pa.types.is_string(text.type):
            text = text.cast(pa.large_string())
        text = pc.fill_null(text, pa.scalar(b"").cast(text.type))
        batch = batch.set_column(at, column, text)
        ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def byte_table(separators: str) -> np.ndarray:
    """For each byte whether it belongs to a word, where ``separators`` are the ASCII characters between words."""
    table = np.ones(256, dtype=bool)
    table[list(separators.encode("ascii"))] = False
    return table


@dataclass
class Words:
    """Words of some texts, lower-cased in A-Z, as one run of bytes with a space after each."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: For each text the number of words before it, with the total at the end.
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def array(self) -> pa.LargeBinaryArray:
        """The words one by one."""
        inside = np.ones(len(self.data), dtype=bool)
        inside[self.ends] = False
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data[inside])]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.starts), buffers)


def split_words(texts: pa.LargeStringArray, belongs: np.ndarray) -> Words:
    """Cut texts without nulls into their longest runs of bytes that ``belongs`` marks.

    As all bytes of characters beyond ASCII are above 127, a table that marks
    those never cuts a character.
    """
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    edges = np.unique(bounds[(bounds > 0) & (bounds < len(raw))])
    inside = belongs[raw]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    stops[:-1] &= ~inside[1:]
    stops[edges - 1] = inside[edges - 1]
    first = np.flatnonzero(begins)
    lengths = np.flatnonzero(stops) + 1 - first
    starts = np.cumsum(lengths + 1) - lengths - 1
    data = np.full(int(lengths.sum()) + len(lengths), ord(" "), dtype=np.uint8)
    places = np.arange(int(lengths.sum())) + np.repeat(np.arange(len(lengths)), lengths)
    data[places] = raw[inside]
    capital = (data >= ord("A")) & (data <= ord("Z"))
    data[capital] += 32
    return Words(data, starts, starts + lengths, np.searchsorted(first, bounds))


def free_name(taken: list[str]) -> str:
    """A column name for the text that is not among those taken, whatever their case."""
    name, lowered = "text", {c.lower() for c in taken}
    while name in lowered:
        name += "_"
    return name


def distinct_values(column: pa.Array) -> tuple[list[str], np.ndarray]:
    """Distinct strings of an array without nulls, and the position of each row's string among them."""
    coded = column.dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(zero_copy_only=False)


def list_owners(lists: pa.Array) -> np.ndarray:
    """For each value of a flattened list array, the row it came from."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def keep_decided(docs: DataFrame, found: DataFrame, key: Column, name: str) -> DataFrame:
    """The rows of ``docs`` that ``found`` keeps, with all their columns.

    ``found`` has ``doc_id``, ``kept`` and, as ``name``, the value of ``key`` for
    each row.  Of rows that repeat both and are kept, one stays.
    """
    pair = F.struct("doc_id", name).alias("key")
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.struct(F.col("doc_id"), key.alias(name)).alias("key"))
    again = found.where("kept").groupBy("doc_id", name).count().where("count > 1").select(pair)
    dropped = found.where("NOT kept").select(pair)
    once = packed.join(dropped.union(again), "key", "left_anti")
    one_of_several = packed.join(again, "key", "left_semi").dropDuplicates(["key"])
    return once.select("row.*").unionByName(one_of_several.select("row.*"))
