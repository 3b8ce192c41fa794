"""Ranked search through owners of terms against scoring every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from quarry.llm import term_stages

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, best):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = set()
    for item, text in items.items():
        scored = []
        for i, c in counts:
            m = 100 - 50 + (50 * c.total() * n) // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(terms(text)) if c[t]
            )
            if score > 0:
                scored.append((-score, i))
        rows |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:best], start=1)}
    return rows


@pytest.fixture(scope="module")
def made_up():
    draw = random.Random(8)
    word = lambda: f"W{int(draw.paretovariate(0.7)) % 400}"
    docs = [" ".join(word() for _ in range(draw.randrange(1, 60))) for _ in range(600)]
    docs += [None, "", "!? ...", "É-é w1_W2\x7fw3", docs[5], docs[5], " ".join(word() for _ in range(20_000)), "w1"]
    items = {i: " ".join(word() for _ in range(draw.randrange(1, 25))) for i in range(40)}
    items |= {100: None, 101: "", 102: "unheard of", 103: "é", 104: "w1", 105: "W1 w1 w1!"}
    return list(enumerate(docs)), items


@pytest.mark.parametrize("block, bundle", [(20_000, 1000), (70, 15)])
def test_equals_scoring_every_document(spark, made_up, monkeypatch, block, bundle):
    monkeypatch.setattr(term_stages, "BUNDLE_ITEMS", bundle)
    docs, items = made_up
    monkeypatch.setattr(term_stages, "OWNER_SHARES", (0.01, 0.1, 1.0) if block == 70 else term_stages.OWNER_SHARES)
    # Columns named like those of the result or of the index must not matter.
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, score string, block int")
    wanted = spark.createDataFrame([(i, t, 0) for i, t in items.items()], "item_id int, text string, rank int")
    found = term_stages.rank_documents(table.repartition(60 if block == 70 else 3), wanted, best=7).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_ranking(docs, items, 7)


def test_repeated_items_and_empty_tables(spark, made_up):
    docs, _ = made_up
    table = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([("a", "w3"), ("a", "w9"), ("a", "w3"), (None, "w9")], "item_id string, text string")
    found = {tuple(r) for r in term_stages.rank_documents(table, items).collect()}
    assert found == plain_ranking(docs, {"a": "w3 w9", None: "w9"}, 50)
    assert term_stages.rank_documents(table.limit(0), items).count() == 0
    assert term_stages.rank_documents(table, items.limit(0)).count() == 0
