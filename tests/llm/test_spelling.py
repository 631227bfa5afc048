"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import tracemalloc
from collections import Counter

import pytest

from geoloom.llm import spelling

# made-up words for the test: close neighbours, chains of forms, accents, and letters in a row
WORDS = ["tables", "table", "tabls", "tabes", "cable", "cables", "çable", "Çable", "aaaaa", "aaaaaa", "bookkeeper", "bokkeeper",
         "bookeeper", "bookkeepers", "lone", "x" * 80, "x" * 79 + "y", "x" * 81]


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(texts):
    words = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in words.items() if len(w) >= 5 and c >= 3}
    close = {w: sorted((v for v in n if near(v, w)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= 2 * n[w] else None for w, v in close.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n[w], len(close[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("most_blocks", [spelling.MOST_BLOCKS, 1])
def test_all_pairs_of_words(spark, monkeypatch, most_blocks):
    monkeypatch.setattr(spelling, "MOST_BLOCKS", most_blocks)  # 1: nearly every edit passes, only the join decides
    rng = random.Random(1)
    texts = [" ".join(rng.choices(WORDS, [2.0 ** (k % 7) for k in range(len(WORDS))], k=rng.randint(0, 90))) for _ in range(30)]
    texts += [None, "", "12 ,;", "TABLES×Table", "table's " * 5000, texts[0], texts[0]]
    docs = spark.createDataFrame([(t, "n", i) for i, t in enumerate(texts)], "text string, word string, n int")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.corpus_spellings(docs).collect()}
    assert got == expected(texts) and sum(v[0] is not None for v in got.values()) > 5
    assert spelling.corpus_spellings(docs.where("false")).count() == 0


def test_long_chain_of_forms(spark):
    forms = spark.createDataFrame([(f"w{k}", f"w{k + 1}") for k in range(37)], "word string, form string")
    assert {r.root for r in spelling.roots(forms).collect()} == {"w37"}


def test_edits_are_looked_up_in_little_memory():
    words = ["".join(chr(97 + k // 26 ** i % 26) for i in range(8)) for k in range(30000)]
    tracemalloc.start()
    for group in spelling.by_length(words):
        for at in range(group.length):
            spelling.filter_place(group.replacements(at)[2], 1000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20e6
