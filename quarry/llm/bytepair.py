"""Byte-level BPE over batches of words.

Distinct words are merged together as padded matrices of token ids, one matrix
per length class.  In each round every unfinished row merges its leftmost pair
of lowest rank; all rows then are one column shorter, and finished rows leave.
Pairs are looked up in an open-addressing hash table.

A text is cut at single spaces first.  No pre-token spans such a cut, so the ids
of a word never depend on its neighbours, and workers keep those of recent words.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import distinct_values, free_name, text_slices

#: Published split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Only beside other white space can a space stand inside a pre-token; such texts are split by the pattern itself.
UNUSUAL_SPACE = r"^ | $|\x00| [\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
NONE = np.int32(2**31 - 1)
EMPTY = np.uint64(2**64 - 1)
CACHED_WORDS = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_json_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks and special tokens of a byte-level BPE saved by the tokenizers library.

    There each byte is written as a printable character: itself where it is
    printable, else the next free code point from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(shifted)}
    special = {t["content"]: t["id"] for t in saved["added_tokens"] if t["special"]}
    vocabulary = saved["model"]["vocab"].items()
    return {bytes(byte_of[c] for c in t): i for t, i in vocabulary if t not in special}, special


class PairTable:
    """Hash table from a pair of token ids to the id of their merge."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = {
            (ranks[token[:i]] << 32) | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.bits = max(4, (2 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, EMPTY)
        self.values = np.full(1 << self.bits, NONE)
        keys, values = np.fromiter(pairs, np.uint64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs))
        at = self._slots(keys)
        while len(keys):
            free = self.keys[at] == EMPTY
            _, first = np.unique(at[free], return_index=True)
            put = np.flatnonzero(free)[first]
            self.keys[at[put]], self.values[at[put]] = keys[put], values[put]
            keys, values, at = (np.delete(x, put) for x in (keys, values, at))
            at = np.where(self.keys[at] == EMPTY, at, (at + 1) & (len(self.keys) - 1))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of each merged pair, ``NONE`` where the pair does not merge."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        at = self._slots(keys)
        found = self.keys[at]
        out = np.where(found == keys, self.values[at], NONE)
        open_ = np.flatnonzero((found != keys) & (found != EMPTY))
        while open_.size:
            at[open_] = (at[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[at[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[at[open_[hit]]]
            open_ = open_[~hit & (found != EMPTY)]
        return out


class WordEncoder:
    """Encodes texts word by word, asking ``learn`` for the ids of new words."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int] | None = None, pattern: str = PATTERN) -> None:
        self.ranks = ranks
        self.special = special or {}
        self.pattern = pattern
        self.prepare()

    def prepare(self) -> None:
        """Build what is not sent to workers."""
        self.cut = re.compile("|".join(map(re.escape, self.special))) if self.special else None
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.tokens |= {i: text.encode() for text, i in self.special.items()}
        self.split = regex.compile(self.pattern)
        self.words: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return {name: getattr(self, name) for name in ("ranks", "special", "pattern")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.prepare()

    def learn(self, words: list[str]) -> Iterable[bytes]:
        """The ids of each word, as the bytes of 32-bit integers."""
        raise NotImplementedError

    def _pieces(self, text: str) -> list[str]:
        """Cut one text where no pre-token can span the cut."""
        if self.cut and self.cut.search(text):
            parts = [self._pieces(part) for part in self.cut.split(text)]
            marks = [[mark] for mark in self.cut.findall(text)] + [[]]
            return list(chain.from_iterable(chain.from_iterable(zip(parts, marks, strict=True))))
        return self.split.findall(text)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text, of an array without nulls."""
        unusual = "|".join([UNUSUAL_SPACE, *map(re.escape, self.special)])
        if pc.any(pc.match_substring_regex(texts, unusual)).as_py():
            pieces = pa.array(map(self._pieces, texts.to_pylist()), pa.large_list(pa.large_string()))
        else:
            pieces = pc.split_pattern(pc.replace_substring(texts, " ", "\0 "), "\0")
        distinct, codes = distinct_values(pieces.flatten())
        new = [word for word in distinct if word not in self.words]
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words = {word: self.words[word] for word in distinct if word in self.words}
        self.words.update(zip(new, self.learn(new), strict=True))
        self.words.update({mark: np.int32(i).tobytes() for mark, i in self.special.items()})
        ids = [self.words[word] for word in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])
        take = np.arange(ends[-1]) + np.repeat(starts[codes] - ends[:-1], sizes[codes])
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False))])
        flat = np.frombuffer(b"".join(ids), np.int32)[take]
        return pa.ListArray.from_arrays(pa.array(ends[bounds], pa.int32()), pa.array(flat))

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


class BytePairEncoder(WordEncoder):
    """Merges the bytes of new words in padded matrices."""

    def prepare(self) -> None:
        super().prepare()
        self.pairs = PairTable(self.ranks)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)

    def merge_rows(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge all rows of a padded (-1) id matrix; yields (row numbers, their ids)."""
        rows = np.arange(len(ids))
        ranks = np.full((len(ids), max(ids.shape[1] - 1, 1)), NONE)
        if ids.shape[1] > 1:
            both = ids[:, 1:] >= 0
            ranks[both] = self.pairs.merged(ids[:, :-1][both], ids[:, 1:][both])
        while len(ids):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(ids)), at]
            done = lowest == NONE
            if done.any():
                yield rows[done], ids[done]
                ids, ranks, rows, at, lowest = (x[~done] for x in (ids, ranks, rows, at, lowest))
                if not len(ids):
                    return
            every = np.arange(len(ids))
            ids[every, at] = lowest
            keep = np.ones(ids.shape, dtype=bool)
            keep[every, at + 1] = False
            ids = ids[keep].reshape(len(ids), -1)
            if ids.shape[1] == 1:
                yield rows, ids
                return
            keep = np.ones(ranks.shape, dtype=bool)
            keep[every, at] = False
            ranks = ranks[keep].reshape(len(ids), -1)
            for side in (at - 1, at):
                row = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                place = side[row]
                right = ids[row, place + 1]
                merged = self.pairs.merged(ids[row, place], np.maximum(right, 0))
                ranks[row, place] = np.where(right >= 0, merged, NONE)

    def encode_pretokens(self, pretokens: Sequence[str]) -> dict[str, bytes]:
        """Ids of each distinct pre-token, as the bytes of 32-bit integers."""
        raw = [p.encode() for p in pretokens]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        out: dict[str, bytes] = {}
        classes = np.where(lengths <= 24, (lengths + 3) // 4, 6 + np.ceil(np.log2(np.maximum(lengths, 1))).astype(int))
        for length_class in np.unique(classes):
            members = np.flatnonzero(classes == length_class)
            width = int(lengths[members].max())
            step = max(1, 4_000_000 // max(width, 1) // 8)
            for start in range(0, len(members), step):
                part = members[start : start + step]
                filled = np.arange(width) < lengths[part][:, None]
                ids = np.full((len(part), width), -1, dtype=np.int32)
                ids[filled] = self.byte_ids[np.frombuffer(b"".join(raw[i] for i in part), np.uint8)]
                for rows, merged in self.merge_rows(ids):
                    ends = 4 * (merged >= 0).sum(axis=1)
                    flat, width_bytes = merged.tobytes(), 4 * merged.shape[1]
                    starts = np.arange(len(merged)) * width_bytes
                    for row, start_, end in zip(part[rows].tolist(), starts.tolist(), (starts + ends).tolist(), strict=True):
                        out[pretokens[row]] = flat[start_:end]
        return out

    def learn(self, words: list[str]) -> Iterable[bytes]:
        split = [[word] if word[1:].isalpha() and word[0] == " " else self.split.findall(word) for word in words]
        ids = self.encode_pretokens(list(set(chain.from_iterable(split))))
        return [b"".join(map(ids.__getitem__, pretokens)) for pretokens in split]


def encode_documents(docs: DataFrame, encoder: WordEncoder) -> DataFrame:
    """Return every row with its token ids in ``ids`` (array of int).

    A null text counts as empty and has no ids.  A column ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)
    kept = [c for c in docs.columns if c != "ids"]
    text = free_name(kept)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            ids = shared.value.encode(batch.column(text))
            yield batch.drop_columns([text]).append_column("ids", ids)

    schema = docs.select(*kept, F.array().cast("array<int>").alias("ids")).schema
    return docs.select(*kept, F.col("text").alias(text)).mapInArrow(encode, schema)
