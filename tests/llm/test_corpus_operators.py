"""Corpus operators against plain implementations on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import (
    bytepair, exact_copies, language, near_copies, packing, pseudonyms, queries, search, sharding,
    token_counts, word_model,
)
from quarry.operators.components import connected_components

TOKENIZERS = os.environ["TOKENIZER_DIR"]
LONG = " ".join(f"word{i % 977}" for i in range(30_000))
# Made up for the test: null, empty, blank and very long texts, ties, repeated rows, and a clashing column.
TEXTS = [
    "The quick brown fox jumps over the lazy dog near the river bank", "The quick brown fox jumps over the lazy dog near the river bank",
    "The quick  brown fox jumps over the lazy dog near the river bank", None, "", " \t\n", LONG, LONG + " end",
    "Der schnelle braune Fuchs springt über den faulen Hund", "中文 👍 ﬁ \x00 \x85 x", "a", "12 + 34 = 46 !!", "one   two\n\n three ",
]
SCHEMA = "doc_id long, text string, lang string, source string, ids string, size int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "de" if i == 8 else "en", None if i % 5 == 4 else f"s{i % 3}", "x", 1) for i, t in enumerate(TEXTS)]
    rows += [rows[0], (None, "a text whose row has no id", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def arrow(texts):
    return pa.array([t or "" for t in texts], pa.large_string())


def test_byte_pairs_equal_the_library(docs, empty):
    import tiktoken

    ranks = bytepair.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("library", pat_str=bytepair.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = bytepair.BytePairEncoder(ranks)
    rows = bytepair.encode_documents(docs, encoder).collect()
    assert len(rows) == docs.count()
    for row in rows:
        encoded = encoder.encode(arrow([row["text"]]))[0].as_py()
        assert row["ids"] == encoded == library.encode_ordinary(row["text"] or "")
        assert encoder.decode(row["ids"]) == (row["text"] or "").encode()
    assert bytepair.encode_documents(empty, encoder).count() == 0


def test_special_tokens_inside_texts_equal_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    texts = ["a<|endoftext|> b", "<|endoftext|>", "a  <|endoftext|><|endoftext|>\n", "plain"]
    encoder = packing.LibraryEncoder(*bytepair.read_json_vocabulary(path))
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(arrow(texts)).to_pylist() == want


def test_token_counts_equal_the_library(docs, empty):
    import sentencepiece

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = token_counts.count_tokens(docs, path, "size").collect()
    assert len(rows) == docs.count()
    assert all(r["size"] == len(library.encode(r["text"] or "")) for r in rows)
    assert token_counts.count_tokens(empty, path).count() == 0


def test_language_of_known_and_unseen_words(docs, empty):
    model = language.train(docs.where("length(text) < 1000"))
    found = {r["doc_id"]: r for r in language.predict_languages(docs, model).collect()}
    assert {i: found[i]["lang_pred"] for i in (0, 3, 4, 5, 8, 11)} == {0: "en", 3: "und", 4: "und", 5: "und", 8: "de", 11: "und"}
    names, scores = model.predict(arrow(["schneller", "quicker"]))
    assert list(names) == ["de", "en"] and ((0 <= scores) & (scores <= 1)).all()
    assert language.predict_languages(empty, language.train(empty)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permutation_is_a_bijection_with_an_inverse(size):
    permutation = sharding.Permutation(size, seed=3)
    places = permutation.apply(np.arange(size))
    assert sorted(places) == list(range(size))
    assert (permutation.invert(places) == np.arange(size)).all()


def test_shards_are_even_and_do_not_depend_on_partitions(docs, empty):
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    one, two = (
        sorted(map(repr, sharding.assign_shards(r, ["doc_id", "text"], 4).collect())) for r in (rows, rows.repartition(7))
    )
    assert one == two and len(one) == docs.count()
    placed = sharding.assign_shards(rows, ["doc_id", "text"], 4).collect()
    sizes = Counter(r["shard"] for r in placed)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for r in placed:
        assert r["slot"] < sizes[r["shard"]]
        assert sharding.row_at(r["shard"], r["slot"], 4, len(placed)) == r["row_number"]
    assert sharding.assign_shards(empty, ["doc_id"], 4).count() == 0


def test_whole_documents_reach_their_shards(docs, scratch_dir, monkeypatch):
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    given, assign = [], sharding.assign_shards
    monkeypatch.setattr(sharding, "assign_shards", lambda df, *rest: given.append(df.columns) or assign(df, *rest))
    rows = queries.sharded_documents(docs.sparkSession, scratch_dir).collect()
    assert len(given) == 1 and set(given[0]) >= set(docs.columns)
    want = Counter((r["doc_id"], len((r["text"] or "").encode()) + 1, zlib.crc32((r["text"] or "").encode())) for r in docs.collect())
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == want


def test_full_buckets_split_and_the_directory_doubles():
    counts = {0: 5, 1: 5, 2: 1, 7: 100}
    depth, directory = exact_copies.split_buckets(counts, 3, 6)
    assert depth == 3 and len(directory) == 8
    assert directory == [0, 1, 2, 2, 4, 4, 6, 7]
    assert exact_copies.split_buckets({}, 3, 6) == (0, [0])


def test_exact_copies(docs, empty):
    found = {r["doc_id"]: r for r in exact_copies.find_copies(docs, capacity=2).collect()}
    assert (found[0]["keep_id"], found[0]["group_size"]) == (2, 4)
    assert [found[i]["keep_id"] for i in (3, 4, 5)] == [5, 5, 5]
    assert found[10]["text_sha256"] == hashlib.sha256(b"a").hexdigest()
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    texts = Counter(re.sub("[ \t-\r]", "", r["text"] or "") for r in kept.collect())
    assert set(texts.values()) == {1} and len(texts) == len({re.sub("[ \t-\r]", "", t or "") for t in TEXTS}) + 1
    assert exact_copies.drop_copies(empty).count() == 0


def test_near_copies_equal_all_pairs(spark, empty):
    words = [f"w{i}" for i in range(400)]
    base = words[:120]
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 120, 6)] + [" ".join(base)] * 3
    texts += [" ".join(words[200:260]), " ".join(words[200:255]), " ".join(words[300:330]), "short one", "short one", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)

    def grams(text):
        split = (text or "").split()
        return {tuple(split[i : i + 5]) for i in range(max(1, len(split) - 4))} if split else set()

    sets = [grams(t) for t in texts]
    linked = [[i != j and bool(a | b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    classes = list(range(len(texts)))
    for _ in texts:
        classes = [min([classes[i], *(classes[j] for j, on in enumerate(row) if on)]) for i, row in enumerate(linked)]
    found = near_copies.find_near_copies(docs).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found} == {
        i: (classes[i], sum(linked[i])) for i in range(len(texts))
    }
    assert near_copies.drop_near_copies(docs).count() == len(set(classes))
    assert near_copies.drop_near_copies(empty).count() == 0


def test_small_blocks_give_the_same_links(spark, monkeypatch):
    # Twelve made-up texts that differ in one word each, all in the same buckets.
    texts = [" ".join(f"w{i}" for i in range(200)) + f" end{n}" for n in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(near_copies, "BLOCK_GRAMS", 1500)
    assert {(r["class_id"], r["n_links"]) for r in near_copies.find_near_copies(docs).collect()} == {(0, 11)}


def test_columns_may_have_any_name(spark):
    # Made-up rows whose columns have the names that operators work with.
    docs = spark.createDataFrame([(1, "one two", "x", 5, "y")], "doc_id long, text string, text_ string, place int, __text__ string")
    counted = token_counts.count_tokens(docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model")).collect()
    encoder = bytepair.BytePairEncoder(bytepair.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")))
    encoded = bytepair.encode_documents(docs, encoder).collect()
    scored = word_model.score_documents(docs, word_model.train(docs)).collect()
    found = language.predict_languages(docs, language.train(docs.withColumn("lang", F.lit("en")))).collect()
    sharded = sharding.assign_shards(docs, ["doc_id"], 2).collect()
    for rows in (counted, encoded, scored, found, sharded):
        assert [tuple(rows[0][c] for c in docs.columns)] == [tuple(r) for r in docs.collect()]


def test_few_model_files_stay_open(monkeypatch, scratch_dir):
    monkeypatch.setattr(word_model, "MOST_OPEN", 3)
    files = word_model.Files(scratch_dir, 0)
    for part in range(10):
        files.write("a", part, np.arange(part + 1))
    for part in [*range(10), 0, 9]:
        assert len(files.read("a", part)) == part + 1 and len(files.opened) <= 3


def test_word_model_takes_few_bytes_for_a_run(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{int(n)}" for n in rng.zipf(1.2, size=2000) % 10**6) for _ in range(100)]
    runs = len({run for t in map(str.split, texts) for run in zip(t, t[1:], t[2:])})
    model = word_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    with os.scandir(model.files.folder) as files:
        assert sum(f.stat().st_size for f in files) < 20 * runs


def test_security_numbers_stay_ones_that_can_be_issued(spark):
    # Numbers made up for the test, with the first and last of each part.
    parts = [(a, g, s) for a in (1, 2, 665, 667, 899) for g in (1, 50, 99) for s in range(1, 10_000, 1111)]
    rows = spark.createDataFrame([(f"{a:03d}-{g:02d}-{s:04d}",) for a, g, s in parts], "text string")
    found = [r["text"] for r in pseudonyms.pseudonymise(rows, "key").collect()]
    assert len(set(found)) == len(parts)
    for text in found:
        area, group, serial = map(int, re.fullmatch(r"(\d{3})-(\d\d)-(\d{4})", text).groups())
        assert 0 < area < 900 and area != 666 and group and serial


def test_near_ties_rank_by_id_however_documents_are_sharded(spark):
    # Made-up texts of nearly equal length, whose scores differ beyond the sixth decimal at most.
    texts = ["rare " + "w " * (200_000 + (i * 7) % 5) for i in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    query = spark.createDataFrame([(1, "rare")], "query_id int, text string")
    one, several = (
        [r["doc_id"] for r in search.search(search.build_index(docs.repartition(n)), query, k=3).orderBy("rank").collect()] for n in (1, 6)
    )
    assert one == several


def test_bands_reach_the_recall():
    bands, rows = near_copies.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= near_copies.MOST_HASHES


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r["node"], r["component"]) for r in found} == {(i, 0) for i in range(21)} | {(i, 100) for i in range(100, 140)}


def test_pseudonyms_keep_formats_and_link_equal_values(spark, empty):
    # Personal data made up for the test.
    texts = [
        "card 4111111111111111 or 4111 1111 1111 1111, not 4111111111111112", "call +1 (555) 010-9999 or 555-010-9999",
        "from 10.1.2.3, not 300.1.1.1 or 1.2.3.4.5", "born 1990-02-28, 28/02/1990, not 1990-02-30", "to some.one@mail.example.com.",
        None, "", LONG,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r["text"] for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    first, second = re.match(r"card (\d{16}) or ([\d ]{19}), not 4111111111111112$", new[0]).groups()
    assert first == second.replace(" ", "") != "4111111111111111" and first[0] == "4"
    assert sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(first[::-1])) % 10 == 0
    phone = re.match(r"call \+1 \((\d{3})\) (\d{3}-\d{4}) or (\S{12})$", new[1]).groups()
    assert f"{phone[0]}-{phone[1]}" == phone[2] != "555-010-9999"
    assert re.match(r"from (?!10\.1\.2\.3,)\d+\.\d+\.\d+\.\d+, not 300\.1\.1\.1 or 1\.2\.3\.4\.5$", new[2])
    year, month, day = re.match(r"born (\d{4})-(\d\d)-(\d\d), \3/\2/\1, not 1990-02-30$", new[3]).groups()
    assert (year, month, day) != ("1990", "02", "28")
    assert re.match(r"to user[0-9a-f]{16}@example\.org\.$", new[4])
    assert new[5:] == texts[5:]
    assert pseudonyms.pseudonymise(empty, "key").count() == 0


def test_pseudonyms_of_grouped_phone_numbers_and_of_dates_with_a_time(spark):
    # Personal data made up for the test.
    same = [
        ["+33 1 42 68 53 00", "+33142685300", "+33 (0)1 42 68 53 00", "01 42 68 53 00", "+33\u00a01\u202f42\u202f68\u202f53\u202f00"],
        ["+49 30 1234567", "+49301234567", "030 1234567", "+49 (0)30 1234567"],
        ["+1 415 555 2671", "415 555 2671", "(415) 555-2671", "+14155552671"],
        ["+44 20 7946 0958", "+442079460958"], ["+34 912 345 678", "+34 91 234 56 78"], ["+55 11 91234 5678"],
        ["1990-02-28T10:00", "1990-2-28", "28/2/1990", "28.2.1990", "2/28/1990"], ["3/4/1990", "03/04/1990", "1990-04-03T23:59:59Z"],
    ]
    plain = ["1 234 567", "12 + 34 = 46", "+5 10 20 men", "1990-2-30T10:00", "31/2/1990", "1990-02-28Today"]
    written = [value for values in same for value in values]
    docs = spark.createDataFrame([(i, f"a {v}, b {v} 24 c") for i, v in enumerate(written + plain)], "doc_id long, text string")
    new = [r["text"] for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    assert new[len(written) :] == [f"a {v}, b {v} 24 c" for v in plain]
    found = dict(zip(written, new, strict=False))

    def core(text):
        """The numbers of a date in any order, or a phone number without country code, leading zero and gaps."""
        value = re.match(r"a (.*), b \1 24 c$", text)[1]
        if re.search(r"\d[/.-]\d+[/.-]\d", value):
            return sorted(map(int, re.findall(r"\d+", value.split("T")[0])))
        return re.sub(r"\D", "", re.sub(r"^(\+(1|33|34|44|49|55)\W?(\(0\))?|0(?=\d \d\d |\d\d \d{7}))", "", value))

    for values in same:
        cores = [core(found[v]) for v in values]
        assert all(c == cores[0] for c in cores) and cores[0] != core(f"a {values[0]}, b {values[0]} 24 c")
    assert re.match(r"a \+33 \d \d\d \d\d \d\d \d\d, ", found["+33 1 42 68 53 00"])
    assert re.match(r"a \d{4}-\d\d-\d\dT10:00, ", found["1990-02-28T10:00"])


def test_digits_are_permuted_one_to_one(spark):
    every = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    assert every.select(pseudonyms.permute_digits(F.col("d"), "key", "test").alias("p")).distinct().count() == 1000


def test_packing_keeps_every_token_once_and_the_mixture(docs, empty):
    encoder = packing.LibraryEncoder(*bytepair.read_json_vocabulary(os.path.join(TOKENIZERS, "byte_bpe_50k.json")))
    pieces = packing.pack_documents(docs.where("doc_id IS NOT NULL AND doc_id > 0"), encoder, sequence=64, window_sequences=4).collect()
    for i, text in enumerate(TEXTS[1:], start=1):
        mine = sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in mine), "<u4")
        assert [r["start"] for r in mine] == np.cumsum([0, *(r["length"] for r in mine)])[:-1].tolist()
        assert encoder.decode(ids[:-1].tolist()) == (text or "").encode() and ids[-1] == 0
    fill = Counter()
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == fill[r["sequence_id"]]
        fill[r["sequence_id"]] += r["length"]
    assert sorted(fill) == list(range(len(fill))) and all(fill[i] == 64 for i in range(len(fill) - 1))
    assert packing.pack_documents(empty, encoder).count() == 0


def test_windows_follow_the_shares_until_a_queue_is_empty():
    mixture = packing.Mixture.plan([1000, 3000, 500], [0.5, 0.25, 0.25], 100)
    taken = mixture.all_taken(np.arange(46))
    given = np.diff(taken, axis=0)
    assert np.abs(given[:19] - [50, 25, 25]).max() <= 1
    assert taken[-1].tolist() == [1000, 3000, 500] and (given >= 0).all()


def test_search_tells_high_scores_apart_beyond_single_precision(spark):
    # Texts of equal length; their scores of about 4,700 differ by less than a thousandth.
    texts = ["word " * (9000 + i) + "other " * (100 - i) for i in range(40)] + ["none"] * 300
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    query = spark.createDataFrame([(0, "word " * 1000)], "query_id long, text string")
    found = search.search(search.build_index(docs), query, k=5).orderBy("rank").collect()
    assert [r["doc_id"] for r in found] == [39, 38, 37, 36, 35]


def test_search_equals_scoring_every_document(spark, empty):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"t{int(n)}" for n in rng.zipf(1.4, size=40) if n < 500) for _ in range(300)] + [None, "", "t1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    words = [Counter((t or "").split()) for t in texts]
    having, mean = Counter(w for c in words for w in c), sum(c.total() for c in words) / len(words)
    weight = {w: np.log1p((len(texts) - n + 0.5) / (n + 0.5)) for w, n in having.items()}

    def score(query, doc):
        length = search.K1 * (1 - search.B + search.B * doc.total() / mean)
        return round(sum(n * weight[w] * doc[w] * (search.K1 + 1) / (doc[w] + length) for w, n in query.items() if w in doc), 6)

    index = search.build_index(docs)
    found = search.search(index, docs.where("doc_id % 10 = 0").withColumnRenamed("doc_id", "query_id"), k=5).collect()
    for q in range(0, len(texts), 10):
        best = sorted((-score(words[q], d), i) for i, d in enumerate(words))[:5]
        got = sorted((r["rank"], r["doc_id"], r["score"]) for r in found if r["query_id"] == q)
        want = [(i, -s) for s, i in best if s < 0]
        assert [g[1] for g in got] == [w[0] for w in want]
        assert np.allclose([g[2] for g in got], [w[1] for w in want], atol=1e-5)
    queries = docs.withColumnRenamed("doc_id", "query_id")
    assert search.search(search.build_index(empty), queries).count() == 0


def test_word_model_equals_plain_smoothing(spark, empty):
    rng = np.random.default_rng(9)
    texts = [" ".join(f"T{int(n)}" for n in rng.zipf(1.3, size=30) if n < 200) for _ in range(200)] + [None, "", LONG]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    split = [(t or "").lower().split() + ["</end>"] for t in texts]
    known, unseen = split[:150] + split[200:], split[150:200]
    runs_of = lambda t: list(zip(["</end>", "</end>", *t], ["</end>", *t], t))
    words, runs = Counter(w for t in known for w in t), Counter(r for t in known for r in runs_of(t))
    pairs = Counter(run[1:] for run in runs)
    follows = Counter(b for _, b in pairs)

    def estimated(counts):
        having = Counter(counts.values())
        return word_model.discounts(*(having[n] for n in (1, 2, 3, 4)))

    def interpolated(counts, discount, run, shorter):
        after = [n for known_run, n in counts.items() if known_run[:-1] == run[:-1]]
        own = counts[run] - discount[min(counts[run], 3)]
        return (own + sum(discount[min(n, 3)] for n in after) * shorter) / sum(after) if after else shorter

    by_run, by_pair, by_word = map(estimated, (runs, pairs, follows))
    rest = sum(by_word[min(n, 3)] for n in follows.values()) / len(pairs)

    @cache
    def probability(earlier, before, word):
        alone = (follows[word] - by_word[min(follows[word], 3)]) / len(pairs) + rest / (len(words) + 1)
        after_one = interpolated(pairs, by_pair, (before, word), alone)
        return interpolated(runs, by_run, (earlier, before, word), after_one)

    for start in (("</end>", "</end>"), ("t1", "t1"), ("never seen", "t2"), ("t1", "never seen")):
        assert abs(sum(probability(*start, w) for w in [*words, "never seen"]) - 1) < 1e-9
    model = word_model.train(docs.where("doc_id < 150 OR doc_id >= 200"))
    found = {r["doc_id"]: r for r in word_model.score_documents(docs, model).collect()}
    for i, text in enumerate(split):
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(text), sum(w in words for w in text))
        want = sum(np.log10(probability(*run)) for run in runs_of(text))
        assert np.isclose(found[i]["score"], want)
    held_out = [found[i] for i in range(150, 150 + len(unseen))]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert word_model.score_documents(empty, word_model.train(empty)).count() == 0
