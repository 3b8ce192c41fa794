"""Fingerprints of texts and their links against a plain implementation on made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from quarry.llm import fingerprints as fp

SPACE = "[\x20\x09-\x0d]+"
LONG = " ".join(f"Word{i % 977}" for i in range(30_000))


def plain_fingerprint(text):
    words = [w for w in re.split(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """For each document the smallest id that it is connected to."""
    lowest = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            low = min(lowest[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
            changed |= low < lowest[i]
            lowest[i] = min(lowest[i], low)
    return lowest


def test_hashes_of_all_sizes_equal_the_library():
    data = np.frombuffer(random.Random(1).randbytes(500), np.uint8)
    starts = np.arange(100) * 4
    ends = starts + np.arange(100)
    want = [xxhash.xxh64_intdigest(data[a:b].tobytes(), 42) for a, b in zip(starts, ends)]
    assert fp.hash_slices(data, starts, ends).tolist() == want


def test_fingerprints_of_odd_texts():
    texts = ["", "one", "One two", " a\tb\x0bc  d ", "ÀB É z", "", "x\xa0y z", LONG, "same same same same same", "\n", "é" * 50 + " b c d"]
    assert fp.fingerprints(pa.array(texts, pa.large_string())).tolist() == [plain_fingerprint(t) for t in texts]
    assert fp.fingerprints(pa.array(["", ""], pa.large_string())).tolist() == [0, 0]
    assert fp.fingerprints(pa.array(texts, pa.large_string()).slice(3, 4)).tolist() == [plain_fingerprint(t) for t in texts[3:7]]


def test_links_connect_what_differs_in_two_bits(spark):
    draw = random.Random(3)
    prints = {0, 1, 2**63, 2**64 - 1}
    for _ in range(30):
        # A pair, a chain and a crowd around one value, with near misses.
        base = draw.getrandbits(64)
        for size in (1, 2, 3, 4):
            prints.add(base ^ sum(1 << b for b in draw.sample(range(64), size)))
    crowd = draw.getrandbits(64)
    prints |= {crowd ^ 1 << a ^ 1 << b for a in range(12) for b in range(a, 64, 5)}
    prints = sorted(prints)
    rows = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fingerprint long")
    found = list(range(len(prints)))
    place = {p: i for i, p in enumerate(prints)}
    links = [(place[r["a"] % 2**64], place[r["b"] % 2**64]) for r in fp.link_fingerprints(rows).collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= 2 for a, b in links)
    for _ in prints:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    assert found == plain_components(prints)


def test_crowds_are_indexed_like_any_others(spark):
    crowd = [1 << a | 1 << b for a in range(20) for b in range(a)]
    rows = spark.createDataFrame([(p,) for p in crowd], "fingerprint long")
    links = fp.link_fingerprints(rows)
    assert fp.index_keys(rows).count() == 65 * len(crowd)
    assert all((r["a"] ^ r["b"]).bit_count() <= 2 for r in links.collect())
    assert len({p for r in links.collect() for p in r}) == len(crowd)


def test_components_of_documents(spark):
    base = " ".join(f"w{i}" for i in range(3000))
    texts = [base, base + " end", None, "", " \t", "other words here", "Other  words\nhere", LONG, "short"]
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(0, base, "x", 0), (None, "no id", "y", 1)]
    # Columns named like the results must not matter.
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int")
    found = fp.find_similar_prints(docs.repartition(3)).collect()
    assert len(found) == len(rows)
    prints = [plain_fingerprint(t) for t in texts]
    lowest = plain_components(prints)
    for r in found:
        if r["doc_id"] is not None:
            assert (r["fingerprint"] % 2**64, r["component_id"]) == (prints[r["doc_id"]], lowest[r["doc_id"]])
    assert lowest[2:7] == [2, 2, 2, 5, 5]
    assert fp.find_similar_prints(docs.limit(0)).count() == 0
