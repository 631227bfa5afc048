"""Corpus operators against brute force, on small tables made here that hold odd rows: nulls, empty and
long texts, ties, repeated rows, and columns whose names clash with those that the operators use.

All texts, labels and insults are made up for the tests.
"""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from geoloom.llm import decontaminate, hamming, mixing, quality, repeats, sharding, simhash, token_totals, toxicity, url_filter
from geoloom.llm.suffixes import suffix_order
from geoloom.session import new_table_path

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "vo") for b in ("", "n", "st", "ra", "é")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [prose(rng, rng.randint(1, 120)) for _ in range(40)]
    long = prose(rng, 30_000)
    near = base[0] + " " + prose(rng, 100)
    return [*base, None, "", " \n", "A", near, near + " one", near + " two", near, near, long,
            "kan " * 200, base[3] + "\n" + near[:300], "É\t" + base[5].upper()]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", i, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, shard int, fp string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    h = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in h) > len(h))


def test_near_duplicates(docs, texts, empty):
    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:  # until labels settle
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs, 4, 4).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    kept = simhash.first_of_each_group(docs, 4, 4)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group)
    assert simhash.near_duplicates(empty, 4, 4).count() == 0


def test_dense_group_of_near_fingerprints(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(63) for _ in range(300)} | {sum(1 << b for b in rng.sample(range(60), 3)) for _ in range(300)}
    prints = sorted(prints)
    rows = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fp long, id long")
    got = {r.fp: r.root for r in simhash.near_groups(rows, 4).collect()}
    group, near = {p: p for p in prints}, {p: [q for q in prints if (p ^ q).bit_count() <= 4] for p in prints}
    for _ in range(20):
        group = {p: min(group[q] for q in near[p]) for p in prints}
    assert {p: prints[got[p]] if p in got else p for p in prints} == group


def test_contamination(spark, docs, texts, empty):
    items = [(1, texts[3]), (2, None), (3, "..."), (4, "Kan"), (5, (texts[5] or "").upper()), (6, texts[3])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for i, t in items:
        w = words(t)
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k:k + n]), set()).add(str(i))
    want = {}
    for d, t in enumerate(texts):
        w, hit, found = words(t), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if names := windows.get(tuple(w[k:k + n])):
                    hit.update(range(k, k + n))
                    found |= names
        want[d] = (len(w), len(hit), sorted(found))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.contamination(docs, bench).collect()}
    assert got == want
    assert decontaminate.contamination(docs, bench.where("false")).where("n_hit > 0").count() == 0
    assert decontaminate.clean_documents(empty, bench).count() == 0


@pytest.mark.parametrize("crowded_bits", [repeats.CROWDED_BITS, 0])
def test_repeated_strings(docs, texts, empty, monkeypatch, crowded_bits):
    monkeypatch.setattr(repeats, "CROWDED_BITS", crowded_bits)  # 0: all repeated anchors count as crowded
    data = [(t or "").encode() for t in texts]
    count = Counter(b[i:i + 200] for b in data for i in range(len(b) - 199))
    want = {}
    for d, b in enumerate(data):
        gone = bytearray(len(b))
        for i in range(len(b) - 199):
            if count[b[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        want[d] = (len(b), sum(gone), bytes(x for x, g in zip(b, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert got == want and sum(w[1] for w in want.values()) > 0
    assert repeats.remove_repeats(empty).count() == 0


def test_suffix_order():
    rng = np.random.default_rng(1)
    for trial in range(200):
        x = np.append(rng.integers(1, 4, rng.integers(0, 50)), 0)
        want = sorted(range(len(x)), key=lambda i: x[i:].tolist())
        assert suffix_order(x, 4, most_symbols=4096 if trial % 2 else 3).tolist() == want


def test_mixing(docs, empty):
    got = mixing.mix_sources(docs)
    rows = got.collect()
    sizes = Counter()
    for r in rows:
        sizes[r.source] += r.size
    names = sorted(s for s in sizes if s is not None) + [None]
    weight = dict(zip(names, (5, 2, 1, 5)))
    target, total = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values())
    open_ = set(names)
    while open_:  # share out by weight, stop the full ones, share the excess
        level = (total - sum(target[s] for s in names if s not in open_)) / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        for s in full or open_:
            target[s] = 2.0 * sizes[s] if full else level * weight[s]
        open_ -= full or open_
    assert all(abs(r.target - target[r.source]) < 1e-6 * total and r.copies in (0, 1, 2) for r in rows)
    assert sorted(rows, key=str) == sorted(mixing.mix_sources(docs).collect(), key=str)
    assert mixing.repeat_documents(docs, got).count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(empty).count() == 0


def test_shards(docs, empty):
    twice = docs.unionByName(docs)
    rows = sharding.assign_shards(twice, 7).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == twice.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    apart = Counter(crc for crc, _ in {(r.text_crc32, r.shard) for r in rows})
    assert sum(n - 1 for n in apart.values()) <= 6  # a group is cut at a border only
    assert sharding.assign_shards(empty, 7).count() == 0


def test_shards_keep_groups_whole(spark):
    texts = ["hot"] * 1000 + [f"pair {i // 2}" for i in range(1000)] + [f"lone {i}" for i in range(1000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    where = {}
    for r in sharding.assign_shards(rows, 10).collect():
        where.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert len(where["hot"]) <= 8  # four at least, as it holds a third of all rows
    assert sum(len(s) > 1 for s in where.values()) <= 10


def test_url_rules_and_trees(spark, empty):
    urls = [("http://A.example.org/es/1", "block"), ("x://org/1?q=/", "allow"), ("http://a.com/fr/2", "allow"), ("http://org", None),
            ("http://example.org/en/12", "block"), ("http://borg/1", None), (None, None), ("", None), ("no scheme/fr/", None)]
    pages = spark.createDataFrame([(i, u, "z") for i, (u, _) in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge(pages).collect()}
    assert all((got[i].rule is None) == (v is None) and (v is None or got[i].verdict == v) for i, (_, v) in enumerate(urls))
    assert got[0].host == "a.example.org" and got[0].path == "/es/1" and got[6].host == got[8].path == ""
    labelled = spark.createDataFrame([(f"http://h{i}.net/{'9' * 12 if i % 2 else 'about'}", i % 2) for i in range(200)], "url string, label int")
    fresh = spark.createDataFrame([(0, "http://new.net/999999999999"), (1, "http://new.net/about")], "page_id long, url string")
    assert [r.verdict for r in url_filter.judge(fresh, (), labelled).orderBy("page_id").collect()] == ["block", "allow"]
    assert url_filter.judge(pages.where("false")).count() == 0


def test_nearest_codes(spark):
    rng = random.Random(3)
    codes = [rng.getrandbits(63) for _ in range(150)] + [7] * 20 + [7 ^ (1 << b) for b in range(30)]
    rows = spark.createDataFrame([*enumerate(codes), (999, None)], "id long, code long")
    got = {}
    for r in hamming.nearest_codes(rows, rows.where("id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.id))
    assert got == {q: sorted(((codes[q] ^ c).bit_count(), i) for i, c in enumerate(codes))[:5] for q in range(0, 200, 20)}


def test_token_totals_survive_repeated_batches(spark):
    table = new_table_path(spark, "token_totals")
    kind = "source string, lang string, version string, kind string, tokens long, old_tokens long"
    first = spark.createDataFrame([("a", "en", "v1", "insert", 10, None), ("a", "en", "v1", "insert", 5, None), (None, None, "v1", "insert", None, None)], kind)
    second = spark.createDataFrame([("a", "en", "v1", "delete", 10, None), ("a", "en", "v1", "revise", 7, 5)], kind)
    for changes, batch, attempt in ((first, 1, "x"), (second, 2, "x"), (second, 2, "y"), (first.where("false"), 3, "x")):
        token_totals.commit(changes, table, batch, attempt)
    assert sorted(map(tuple, token_totals.totals(spark, table).collect()), key=str) == [("a", "en", "v1", 1, 7), (None, None, "v1", 1, 0)]


def test_toxicity_learns_terms_stems_and_misspellings():
    rng = random.Random(5)
    rows = [(prose(rng, 60), 0) for _ in range(150)] + [
        (f"{prose(rng, 20)} {rng.choice(['blarghead', 'snorfel', 'zug' + rng.choice(WORDS)])} {prose(rng, 9)} blarghead", 1) for _ in range(150)]
    model = toxicity.fit([t for t, _ in rows], np.array([y for _, y in rows]))
    bad, typo, clean, nothing, null = model.scores(["kan blarghead ru", "kan blarghaed blargheat ru", "kan ru te", "", None])
    assert bad > 0.5 and typo > 0.5 > clean >= nothing == null
    assert model.evidence(["kan «blarghead» ru"])[0, 0] < model.evidence(["kan blarghead ru"])[0, 0]


def test_toxicity_finds_misspelt_stems():
    # the insults and their misspellings are made up for the test
    rng = random.Random(7)
    rows = [(prose(rng, 60), 0) for _ in range(150)] + [
        (f"{prose(rng, 30)} snorfel{rng.choice(WORDS)} {prose(rng, 9)} snorfel{rng.choice(WORDS)}", 1) for _ in range(150)]
    model = toxicity.fit([t for t, _ in rows], np.array([y for _, y in rows]))
    assert "snorfel" in model.stems
    for typo in ("snarfel", "snorfl", "snoorfel", "norfel", "snorfek"):
        assert model.scores([f"kan {typo}ic {typo}s ru"])[0] > 0.5, typo
    assert model.scores(["kan snarfal snarfalic ru"])[0] < 0.5


def test_quality_on_held_out_texts(docs):
    rng = random.Random(6)
    row = lambda good: (prose(rng, 50), 1) if good else (" | ".join(prose(rng, 50).split()), 0)
    seen, fresh = [row(i % 2) for i in range(200)], [row(i % 2) for i in range(100)]
    model = quality.fit(pa.array([t for t, _ in seen]), np.array([y for _, y in seen]))
    scores = model.scores(pa.array([t for t, _ in fresh]))
    assert np.mean((scores >= 0.7) == np.array([y for _, y in fresh])) >= 0.95
    all_scores = docs.select(quality.score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in all_scores)
