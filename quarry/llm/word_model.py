"""Trigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts words, then runs of three, then how many words each pair follows,
and from that how many each word follows.  Every count is reduced inside its task
first.  Results are sorted arrays on the shared folder, in parts by a hash of the
word or of the pair that a run begins with, so that what follows a common word is
spread over all parts.  Workers map the files into memory and look tokens up by
binary search, so the model may be larger than any worker.

Most pairs occur once.  Such a pair holds the number of the word after it; others
hold where their runs begin, in a list of words and counts.

The shared folder must be mounted under the same path on every node.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import distinct_values, free_name, list_owners, mix, text_slices
from quarry.staging import drop_staged, stage, staging_folder

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: The end of a text, which also stands twice ahead of its first word; no word has a space.
END = xxhash.xxh3_64_intdigest(" ")
#: Bytes of text whose counts make one part of the model.
PART_BYTES = 32_000_000
#: Keys that a task holds to add up their counts; few runs of three repeat, so holding more of them gains little.
TALLY_KEYS, TALLY_RUNS = 3_000_000, 1_000_000
BASE_COUNT = 0.1
#: Arrays that a worker keeps mapped; each takes an open file.
MOST_OPEN = 600
COUNTS = "part int, keys binary, counts binary"
#: A pair of word numbers is one key, with the second word in the lower half.
HALF, LOWER = np.uint64(32), np.uint64(2**32 - 1)
#: What the model holds of each word: how many runs go on from it, how many words follow it
#: after one, two or more different ones, how many words it follows, and how many it follows
#: where it ends a text.
WORD_TABLES = ("going-on", "followers-1", "followers-2", "followers-3", "follows", "before-end")


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct token hashes, each token's position among them, and its text.

    Tokens are the lower-case words of a text and its end.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(texts), WHITE_SPACE)
    flat = split.flatten()
    word = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    known, codes = distinct_values(flat)
    hashes = np.array([*map(xxhash.xxh3_64_intdigest, known), END], dtype=np.uint64)
    owner = list_owners(split)[word]
    counts = np.bincount(owner, minlength=len(texts)) + 1
    tokens = np.full(counts.sum(), len(known))
    tokens[np.arange(len(owner)) + owner] = codes[word]
    return hashes, tokens, np.repeat(np.arange(len(texts)), counts)


def runs_of_three(tokens: np.ndarray, owner: np.ndarray, end: int) -> tuple[np.ndarray, ...]:
    """Distinct runs of two tokens and the one after them, as three arrays, and the run that each token ends."""
    first = np.concatenate([[True], owner[1:] != owner[:-1]])
    second = np.concatenate([[False], first[:-1]])
    before = np.where(first, end, np.roll(tokens, 1))
    earlier = np.where(first | second, end, np.roll(tokens, 2))
    pairs, pair_of = np.unique(earlier * (end + 1) + before, return_inverse=True)
    runs, run_of = np.unique(pair_of * (end + 1) + tokens, return_inverse=True)
    pair = pairs[runs // (end + 1)]
    return pair // (end + 1), pair % (end + 1), runs % (end + 1), run_of


def _merge(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys, of one or more columns, with their counts (the last column) summed."""
    *keys, counts = columns
    if not len(counts):
        return columns
    order = np.lexsort(keys[::-1])
    keys = [key[order] for key in keys]
    changes = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    first = np.flatnonzero(np.concatenate([[True], changes]))
    return *(key[first] for key in keys), np.add.reduceat(counts[order], first)


def _pack(values: np.ndarray) -> bytes:
    """Compressed 64-bit integers, their bytes by significance as most of those are alike; their size comes first."""
    data = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    data = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _small(counts: np.ndarray) -> np.ndarray:
    """Counts in as few bytes as the largest needs."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _coded(values: np.ndarray, name: str = "") -> dict[str, np.ndarray]:
    """Distinct values, or rows of values, and which of them each one is."""
    each, code = np.unique(values, axis=0 if values.ndim > 1 else None, return_inverse=True)
    return {f"{name}each": _small(each), f"{name}code": _small(code.ravel())}


def _record(**arrays: np.ndarray) -> np.ndarray:
    """Several arrays as the fields of one record, to lie in one file."""
    record = np.zeros(1, np.dtype([(name, a.dtype, a.shape) for name, a in arrays.items()], align=True))
    for name, values in arrays.items():
        record[name][0] = values
    return record


def _grouped(parts: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part with those of the places that belong to it, in their order."""
    order = np.argsort(_small(parts), kind="stable")
    each, starts = np.unique(parts[order], return_index=True)
    return zip(each.tolist(), np.split(places[order], starts[1:]))


def _find_between(stored: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each number stands in its own sorted stretch of ``stored``, and whether it is there."""
    size = high.astype(np.int64) - low
    at = np.minimum(low.astype(np.int64), len(stored) - 1)
    while size.max(initial=0) > 1:
        half = size >> 1
        at += half * (stored[at + half] <= wanted)
        size -= half
    return at, (high > low) & (stored[at] == wanted)


def _find_pairs(table: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each pair in a part of the model, and whether it is there."""
    words, first = table["first"][0], (pairs >> HALF).astype(np.uint32)
    at = np.minimum(np.searchsorted(words, first), len(words) - 1)
    bounds = table["bounds"][0]
    low = bounds[at]
    return _find_between(table["second"][0], (pairs & LOWER).astype(np.uint32), low, np.where(words[at] == first, bounds[at + 1], low))


def pack_counts(part_of: np.ndarray, keys: np.ndarray, counts: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    """One row per part of sorted keys, with their counts and any more columns."""
    if len(part_of) and (part_of[1:] < part_of[:-1]).any():
        order = np.argsort(_small(part_of), kind="stable")
        part_of, keys, counts = part_of[order], keys[order], counts[order]
        more = {name: values[order] for name, values in more.items()}
    parts, starts = np.unique(part_of, return_index=True)
    ends = [*starts.tolist(), len(keys)][1:]
    cut = list(zip(starts.tolist(), ends, strict=True))
    packed = [_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in cut]
    columns = [pa.array([_pack(values[a:b]) for a, b in cut], pa.binary()) for values in (counts, *more.values())]
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(packed, pa.binary()), *columns], ["part", "keys", "counts", *more])


def unpack_counts(rows: pa.Table, *more: str) -> tuple[np.ndarray, ...]:
    """Merged keys of packed rows, with any more columns of the key, and their counts."""
    keys = [np.cumsum(_unpack(k), dtype=np.uint64) for k in rows.column("keys").to_pylist()]
    others = [np.concatenate([_small(_unpack(c)) for c in rows.column(name).to_pylist()]) for name in more]
    others.append(np.concatenate([_unpack(c) for c in rows.column("counts").to_pylist()]))
    return _merge(np.concatenate(keys), *others)


def _tally(pieces: Iterable[tuple[np.ndarray, ...]], most: int = TALLY_KEYS) -> Iterator[tuple[np.ndarray, ...]]:
    """Keys with their counts summed, in one piece unless they would fill the task's memory."""
    held, size = [], 0
    for piece in pieces:
        held.append(piece)
        size += len(piece[0])
        if size > most:
            held = [_merge(*(np.concatenate(x) for x in zip(*held, strict=True)))]
            size = len(held[0][0])
            if size > most // 2:
                yield held[0]
                held, size = [], 0
    if held:
        yield _merge(*(np.concatenate(x) for x in zip(*held, strict=True)))


@dataclass
class Files:
    """Sorted arrays of a model, by name and part."""

    folder: str
    bits: int
    opened: dict[tuple[str, int], np.ndarray] = field(default_factory=dict)
    #: Type, offset and shape of each array mapped so far, to map it again without reading its header.
    layouts: dict[tuple[str, int], tuple] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {"folder": self.folder, "bits": self.bits, "opened": {}, "layouts": {}}

    def part_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64) if self.bits else np.zeros(len(hashes), np.int64)

    def write(self, name: str, part: int, values: np.ndarray) -> None:
        """Write one array; a task that runs again replaces it whole by the same."""
        path = os.path.join(self.folder, f"{name}-{part}.npy")
        own = f"{path}.{uuid.uuid4().hex}"
        with open(own, "wb") as file:
            np.save(file, values)
        os.replace(own, path)

    def read(self, name: str, part: int) -> np.ndarray:
        """Map one array into memory; beyond ``MOST_OPEN`` the one not used for longest is let go."""
        array = self.opened.pop((name, part), None)
        if array is None:
            if len(self.opened) >= MOST_OPEN:
                del self.opened[next(iter(self.opened))]
            path, layout = os.path.join(self.folder, f"{name}-{part}.npy"), self.layouts.get((name, part))
            if layout:
                array = np.memmap(path, layout[0], "r", *layout[1:])
            else:
                array = np.load(path, mmap_mode="r")
                self.layouts[name, part] = array.dtype, array.offset, array.shape
            array = array.view(np.ndarray)
        self.opened[name, part] = array
        return array


@dataclass
class Vocabulary:
    """Numbers and counts of words in mapped files.

    A word's number is its place among the words of its part, common ones first,
    times the number of parts, plus its part.
    """

    files: Files
    sizes: np.ndarray
    tokens: int

    @cached_property
    def distinct(self) -> int:
        return int(self.sizes.sum())

    def part_of_word(self, words: np.ndarray) -> np.ndarray:
        return words.astype(np.int64) & (len(self.sizes) - 1)

    def find_words(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the model, -1 if it has none."""
        out = np.full(len(hashes), -1, dtype=np.int64)
        order = np.argsort(hashes)
        for part, mine in _grouped(self.files.part_of(hashes[order]), order):
            if not self.sizes[part]:
                continue
            table = self.files.read("words", part)
            keys = table["hash"][0]
            at = np.minimum(np.searchsorted(keys, hashes[mine]), len(keys) - 1)
            found = keys[at] == hashes[mine]
            out[mine[found]] = (table["place"][0][at[found]].astype(np.int64) << self.files.bits) | part
        return out

    def values(self, name: str, words: np.ndarray, columns: tuple[int, ...] = ()) -> np.ndarray:
        """One value, or row of so many columns, per word number, 0 for -1."""
        out = np.zeros((len(words), *columns))
        known = np.flatnonzero(words >= 0)
        for part, mine in _grouped(self.part_of_word(words[known]), known):
            table = self.files.read(name, part)
            out[mine] = table["each"][0][table["code"][0][words[mine] >> self.files.bits]]
        return out


@dataclass
class WordModel(Vocabulary):
    """The vocabulary with counts of runs and pairs, and what smoothing needs.

    ``filled`` has the parts that hold any pairs.
    """

    filled: np.ndarray
    run_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    followed: int
    word_backoff: float

    def part_of_pair(self, pairs: np.ndarray) -> np.ndarray:
        """Pairs have four times as many parts as words, as there are more of them and of what follows them."""
        return (mix(pairs) >> np.uint64(62 - self.files.bits)).astype(np.int64)

    def word_probability(self, follows: np.ndarray) -> np.ndarray:
        """By how many different words a word follows, with a share for unknown ones."""
        discount = self.word_discounts[np.minimum(follows, 3).astype(int)]
        return (follows - discount) / self.followed + self.word_backoff / (self.distinct + 1)

    def run_probability(self, numbers: np.ndarray, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
        """Probability of the word ``c`` after ``a`` and ``b``; all are positions in ``numbers``, whose last is the end."""
        known, wide, size = numbers >= 0, numbers.astype(np.uint64), len(numbers)
        pairs, place = np.unique(np.concatenate([a * size + b, b * size + c]), return_inverse=True)
        context, ending = np.split(place, 2)
        first, second = pairs // size, pairs % size
        keys = (wide[first] << HALF) | wide[second]
        parts = self.part_of_pair(keys)
        chosen = np.flatnonzero(known[first] & known[second] & np.isin(parts, self.filled))
        chosen = chosen[np.argsort(keys[chosen])]
        total, left, before = np.zeros((3, len(pairs)))
        after, runs = np.zeros((2, len(pairs)), dtype=np.int64)
        times_of_run, going_on = np.zeros(len(c)), dict(_grouped(parts[context], np.arange(len(c))))
        for part, mine in _grouped(parts[chosen], chosen):
            table, different = self.files.read("pairs", part), self.files.read("before", part)
            at, found = _find_pairs(table, keys[mine])
            mine, at = mine[found], at[found]
            having = table["each"][0][table["code"][0][at]].astype(np.int64)
            total[mine], left[mine], runs[mine] = having[:, 0], having[:, 1:] @ self.run_discounts[1:], having[:, 1:].sum(axis=1)
            after[mine] = table["after"][0][at]
            before[mine] = different["each"][0][different["code"][0][at]]
            own = going_on.get(part, mine[:0])
            own = own[(total[context[own]] > 1) & known[c[own]]]
            begin = after[context[own]]
            if len(own):
                at, found = _find_between(table["word"][0], numbers[c[own]], begin, begin + runs[context[own]])
                times_of_run[own[found]] = table["times-each"][0][table["times-code"][0][at[found]]]

        of_word = self.values("word-tables", numbers, (len(WORD_TABLES),))
        alone = self.word_probability(of_word[:, 4])[c]
        times = before[ending] + of_word[b, 5] * (c == size - 1)
        after_one = _interpolated(times, self.pair_discounts, of_word[b, 0], (of_word[:, 1:4] @ self.pair_discounts[1:])[b], alone)

        times_of_run[(total[context] == 1) & (after[context] == numbers[c])] = 1
        return _interpolated(times_of_run, self.run_discounts, total[context], left[context], after_one)

    def score(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, log10 probability by word frequency alone, and by the model."""
        hashes, tokens, owner = token_hashes(texts)
        numbers = self.find_words(hashes)
        counts = self.values("word-counts", numbers)
        base = np.log10((counts + BASE_COUNT) / (self.tokens + BASE_COUNT * (self.distinct + 1)))
        *run, run_of = runs_of_three(tokens, owner, len(hashes) - 1)
        probability = np.log10(self.run_probability(numbers, *run))[run_of]
        total = lambda values: np.bincount(owner, values, len(texts))
        return total(None), total(counts[tokens] > 0), total(base[tokens]), total(probability)


def _interpolated(times: np.ndarray, discounts: np.ndarray, total: np.ndarray, left: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Discounted share of a continuation, plus what discounts leave by the probability after fewer words."""
    own = times - discounts[np.minimum(times, 3).astype(int)]
    return np.where(total > 0, (own + left * shorter) / np.maximum(total, 1), shorter)


def shared_files(spark: SparkSession, name: str, text_bytes: int) -> Files:
    """A fresh folder for arrays in as many parts as so much text needs."""
    where = urlparse(staging_folder(spark, name))
    if where.scheme not in ("", "file"):
        raise ValueError("the shared folder must be mounted on every node to map arrays into memory")
    files = Files(where.path, max(0, -(-text_bytes // PART_BYTES) - 1).bit_length())
    os.makedirs(files.folder)
    return files


def write_vocabulary(counted: DataFrame, files: Files) -> tuple[np.ndarray, int]:
    """Sum up packed counts of words and write them; returns how many words each part has and the total count."""

    def write_words(rows: pa.Table) -> pa.Table:
        part = rows.column("part")[0].as_py()
        keys, counts = unpack_counts(rows)
        order = np.argsort(-counts.astype(np.int64), kind="stable")
        place = np.empty(len(keys), np.uint32)
        place[order] = np.arange(len(keys))
        files.write("words", part, _record(hash=keys, place=place))
        files.write("word-counts", part, _record(**_coded(counts[order])))
        return pa.table({"part": pa.array([part], pa.int32()), "words": [len(keys)], "total": [int(counts.sum())]})

    rows = counted.groupBy("part").applyInArrow(write_words, "part int, words long, total long").collect()
    sizes = np.zeros(1 << files.bits, dtype=np.int64)
    for row in rows:
        sizes[row["part"]] = row["words"]
    return sizes, sum(row["total"] for row in rows)


def discounts(once: int, twice: int, thrice: int, four_times: int) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and 3 or more from how many keys have counts 1 to 4.

    Where a number is zero, as in tiny corpora, the estimate is 1/2, 1 and 3/2.
    """
    if not (once and twice and thrice and four_times):
        return np.array([0.0, 0.5, 1.0, 1.5])
    y = once / (once + 2 * twice)
    estimates = [1 - 2 * y * twice / once, 2 - 3 * y * thrice / twice, 3 - 4 * y * four_times / thrice]
    return np.array([0.0, *np.clip(estimates, [0.05, 0.05, 0.05], [0.95, 1.9, 2.9])])


def _how_many(counts: np.ndarray) -> list[int]:
    return [int((counts == n).sum()) for n in (1, 2, 3, 4)]


def train(docs: DataFrame) -> WordModel:
    """Count all texts of ``docs``; null and empty ones are their end alone."""
    spark = docs.sparkSession
    docs = docs.select("text")
    size = docs.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    files = shared_files(spark, "word-model", size)

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in text_slices(batches):
                hashes, tokens, _ = token_hashes(batch.column("text"))
                used, counts = np.unique(tokens, return_counts=True)
                yield hashes[used], counts.astype(np.uint64)

        for keys, counts in _tally(pieces()):
            yield pack_counts(files.part_of(keys), keys, counts)

    sizes, tokens = write_vocabulary(docs.mapInArrow(count_words, COUNTS), files)
    if int(sizes.max()) << files.bits >= 2**32:
        raise ValueError("more words than numbers of 32 bits")
    model = WordModel(files, sizes, tokens, np.zeros(0, np.int64), *np.zeros((3, 4)), 1, 1.0)

    def count_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in text_slices(batches):
                hashes, tokens, owner = token_hashes(batch.column("text"))
                numbers = model.find_words(hashes).astype(np.uint64)
                a, b, c, run_of = runs_of_three(tokens, owner, len(hashes) - 1)
                yield (numbers[a] << HALF) | numbers[b], numbers[c].astype(np.uint32), np.bincount(run_of).astype(np.uint32)

        for pairs, words, counts in _tally(pieces(), TALLY_RUNS):
            yield pack_counts(model.part_of_pair(pairs), pairs, counts, words=words)

    def write_runs(rows: pa.Table) -> pa.Table:
        part = rows.column("part")[0].as_py()
        pairs, words, counts = unpack_counts(rows, "words")
        contexts, first = np.unique(pairs, return_index=True)
        having = [np.add.reduceat(x.astype(np.int64), first) for x in (counts, counts == 1, counts == 2, counts > 2)]
        runs = np.diff(first, append=len(pairs))
        once = having[0] == 1
        listed = ~np.repeat(once, runs)
        each, code = np.unique(np.stack(having, axis=1)[~once], axis=0, return_inverse=True)
        kind = np.zeros(len(contexts), np.int64)
        kind[~once] = code.ravel() + 1
        before, bounds = np.unique(contexts >> HALF, return_index=True)
        table = _record(
            first=before.astype(np.uint32), bounds=np.append(bounds, len(contexts)).astype(np.uint32), second=(contexts & LOWER).astype(np.uint32),
            after=np.where(once, words[first], np.cumsum(runs * ~once) - runs).astype(np.uint32),
            each=_small(np.concatenate([[[1, 1, 0, 0]], each])), code=_small(kind),
            word=words[listed].astype(np.uint32), **_coded(counts[listed], "times-"), having=np.array(_how_many(counts)),
        )
        files.write("pairs", part, table)
        ends, different = np.unique(((pairs & LOWER) << HALF) | words, return_counts=True)
        packed = pa.Table.from_batches([pack_counts(model.part_of_pair(ends), ends, different.astype(np.uint64))])
        # One more row, without keys, tells this part that it has pairs which runs begin with.
        own = pa.table({"part": pa.array([part], pa.int32()), "keys": [_pack(ends[:0])], "counts": [_pack(ends[:0])]})
        return pa.concat_tables([table.append_column("own", pa.array([flag] * table.num_rows)) for table, flag in ((packed, False), (own, True))])

    def write_pairs(rows: pa.Table) -> pa.Table:
        part = rows.column("part")[0].as_py()
        pairs, counts = unpack_counts(rows)
        ends_text, runs, filled = np.ones(len(pairs), dtype=bool), [0] * 4, pc.any(rows.column("own")).as_py()
        if filled:
            table = files.read("pairs", part)
            at, found = _find_pairs(table, pairs)
            different = np.zeros(len(table["second"][0]), np.uint64)
            different[at[found]] = counts[found]
            files.write("before", part, _record(**_coded(different)))
            ends_text, runs = ~found, table["having"][0].tolist()
        words, follows = np.unique(pairs & LOWER, return_counts=True)
        before, first = np.unique(pairs >> HALF, return_index=True)
        going_on = [np.add.reduceat(c.astype(np.uint64), first) for c in (counts, counts == 1, counts == 2, counts > 2)]
        # Only the end of a text is followed by nothing, so that no run begins with such a pair.
        found = [*((before, values) for values in going_on), (words, follows.astype(np.uint64)), (pairs[ends_text] >> HALF, counts[ends_text])]
        having = np.array([filled, *runs, *_how_many(counts)])
        tables = [pa.table({"part": pa.array([part], pa.int32()), "keys": [b""], "counts": [_pack(having)], "name": ["having"]})]
        for name, (keys, values) in zip(WORD_TABLES, found, strict=True):
            packed = pa.Table.from_batches([pack_counts(model.part_of_word(keys), keys, values)])
            tables.append(packed.append_column("name", pa.array([name] * packed.num_rows, pa.string())))
        return pa.concat_tables(tables)

    def write_words(rows: pa.Table) -> pa.Table:
        part = rows.column("part")[0].as_py()
        every = np.zeros((sizes[part], len(WORD_TABLES)), dtype=np.uint64)
        for i, name in enumerate(WORD_TABLES):
            own = rows.filter(pc.equal(rows.column("name"), name))
            if own.num_rows:
                words, values = unpack_counts(own)
                every[words.astype(np.int64) >> files.bits, i] = values
        files.write("word-tables", part, _record(**_coded(every)))
        follows = every[:, WORD_TABLES.index("follows")]
        values = [*_how_many(follows), int((follows > 2).sum()), int(follows.sum())]
        return pa.table({name: [v] for name, v in zip(("n1", "n2", "n3", "n4", "more", "total"), values, strict=True)})

    runs = docs.mapInArrow(count_runs, f"{COUNTS}, words binary").groupBy("part").applyInArrow(write_runs, f"{COUNTS}, own boolean")
    pairs = stage(runs.groupBy("part").applyInArrow(write_pairs, f"{COUNTS}, name string"), "followed-pairs")
    having = [(r["part"], *_unpack(r["counts"]).tolist()) for r in pairs.where("name = 'having'").select("part", "counts").collect()]
    having = np.array(having, dtype=np.int64).reshape(-1, 10)
    model.filled = having[having[:, 1] > 0, 0]
    model.run_discounts, model.pair_discounts = (discounts(*having[:, i : i + 4].sum(axis=0).tolist()) for i in (2, 6))
    follows = pairs.where("name != 'having'").groupBy("part")
    follows = follows.applyInArrow(write_words, "n1 long, n2 long, n3 long, n4 long, more long, total long")
    found = [n or 0 for n in follows.agg(*[F.sum(c) for c in follows.columns]).first()]
    drop_staged(pairs)
    model.word_discounts = discounts(*found[:4])
    model.followed = max(found[5], 1)
    model.word_backoff = float(model.word_discounts[1:] @ [found[0], found[1], found[4]]) / model.followed or 1.0
    return model


def score_documents(docs: DataFrame, model: WordModel) -> DataFrame:
    """Return every row with ``n_tokens, n_known, base_score, score`` of its whole text.

    Scores are sums of log10 probabilities; ``perplexity`` is 10 to the mean
    negative score of a token.  Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ("n_tokens", "n_known", "base_score", "score")
    kept = [c for c in docs.columns if c not in (*names, "perplexity")]
    text = free_name(kept)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            found = shared.value.score(batch.column(text))
            rows = batch.drop_columns([text])
            for name, values in zip(names, found, strict=True):
                rows = rows.append_column(name, pa.array(values.astype(np.int64) if name[0] == "n" else values))
            yield rows

    zero = F.lit(0).cast("long")
    schema = docs.select(
        *kept, zero.alias("n_tokens"), zero.alias("n_known"), F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score")
    ).schema
    scored = docs.select(*kept, F.col("text").alias(text)).mapInArrow(score, schema)
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
