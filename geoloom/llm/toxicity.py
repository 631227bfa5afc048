"""Toxic texts by a learnt lexicon, matched with one misspelling and weighed by context.

The lexicon holds whole terms and stems (beginnings that take any ending). Both are learnt from
labelled texts: the shortest beginnings that stand in toxic texts and hardly ever in others, made as
long as the words that share them allow. They form a trie. A word is looked up by running its
Levenshtein automaton through the trie, so a term or stem is found with one letter changed, added or
left out; words of clean training texts are never taken for misspellings, and terms and stems of under
five letters must match exactly.

Each hit counts more with other hits among the ``WINDOW`` words on either side, as abuse clusters, and
less inside quotation marks. The text's sum and its share of the words give the score through a
logistic curve, fitted to texts whose labels the lexicon has not seen.

At most ``SAMPLE`` labelled texts of each class are used, picked by a hash of their ids.

Defined results: a null or empty text has no hits and scores lowest; with labels of one class only
there is no lexicon, and every text scores by the intercept.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm.learning import labelled_sample
from geoloom.session import ship_package

SAMPLE = 2500
WINDOW = 10
SHORTEST, LONGEST = 3, 12
FUZZY_FROM = 5
_WORDS = re.compile(r"[^\W_]+").findall
_QUOTES = re.compile("[\"“”«»„]|[^\\W_]+")
_END, _STEM = "$", "*"


def trie(terms: dict[str, float], stems: dict[str, float]) -> dict:
    """Nested dicts by letter; ``$`` holds the weight of a term that ends here, ``*`` that of a stem."""
    root: dict = {}
    for mark, words in ((_END, terms), (_STEM, stems)):
        for w, weight in words.items():
            node = root
            for letter in w:
                node = node.setdefault(letter, {})
            node[mark] = weight
    return root


def nearest_term(word: str, root: dict, edits: int) -> float:
    """Largest weight of a term within ``edits`` edits of ``word``, or of a stem within as many of any
    beginning of it; 0 if there is none.

    The automaton's state is the row of edit distances between the trie path and each beginning of
    the word; a path is left when no entry is small enough."""
    best, todo = 0.0, [(root, tuple(range(len(word) + 1)))]
    while todo:
        node, state = todo.pop()
        if _END in node and state[-1] <= edits:
            best = max(best, node[_END])
        if _STEM in node and min(state) <= edits:
            best = max(best, node[_STEM])
        for letter, child in node.items():
            if letter in (_END, _STEM):
                continue
            row = [state[0] + 1]
            for i, c in enumerate(word):
                row.append(min(row[i] + 1, state[i + 1] + 1, state[i] + (c != letter)))
            if min(row) <= edits:
                todo.append((child, tuple(row)))
    return best


class Matcher(dict):
    """Weight of each word seen so far; unknown words are looked up in the trie."""

    def __init__(self, terms: dict[str, float], stems: dict[str, float], clean: frozenset[str]):
        super().__init__()
        self.clean, self.terms, self.stems = clean, terms, stems
        long, long_stems = ({t: w for t, w in words.items() if len(t) >= FUZZY_FROM} for words in (terms, stems))
        self.exact, self.fuzzy = trie(terms, stems), trie(long, long_stems)
        # one edit leaves the first or the second half whole, and moves the second by a letter at most
        halves = [(t[:len(t) // 2], t[len(t) // 2:]) for t in (*long, *long_stems)]
        self.heads, self.tails = {a for a, _ in halves}, {b for _, b in halves}
        self.head_sizes = {len(a) for a in self.heads}
        self.tail_places = {(len(a) + move, len(a) + move + len(b)) for a, b in halves for move in (-1, 0, 1)}

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        self[word] = weight = self.look_up(word)
        return weight

    def look_up(self, word: str) -> float:
        node, found = self.exact, 0.0
        for letter in word:
            node = node.get(letter)
            if node is None:
                break
            found = max(found, node.get(_STEM, 0.0))
        else:
            found = max(found, node.get(_END, 0.0))
        if not found and word not in self.clean and (any(word[:n] in self.heads for n in self.head_sizes)
                                                     or any(word[i:j] in self.tails for i, j in self.tail_places)):
            return nearest_term(word, self.fuzzy, 1)
        return found


def learn_lexicon(texts: list[str], y: np.ndarray, rare: float = 0.02) -> tuple[dict[str, float], dict[str, float], frozenset[str]]:
    """(terms, stems, words of clean texts that a misspelt term might look like).

    A beginning is judged by how many words of toxic and of clean texts start with it, three a text at
    most. It enters if its share of clean words is at most ``rare`` of its share of toxic ones, and if
    so uneven a split would not turn up by chance among all beginnings tried. Near copies of a text
    count once."""
    seen: tuple[set, set] = (set(), set())
    kept: tuple[list, list] = ([], [])
    for text, label in zip(texts, y):
        words = _WORDS(text.lower())
        # near copies share most word triples, and so most of those with the least checksums
        triples = {zlib.crc32(" ".join(t).encode()) for t in zip(words, words[1:], words[2:])}
        sketch = sorted(triples)[:3]
        if len(seen[label].intersection(sketch)) < 2:
            kept[label].append(set(words))
        seen[label].update(sketch)
    clean_texts, toxic_texts = kept

    def beginnings(words: set[str]) -> Iterator[str]:
        found = Counter(w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1))
        return (p for p, n in found.items() for _ in range(min(n, 3)))

    toxic = Counter(p for words in toxic_texts for p in beginnings(words))
    tried = np.log(len(toxic) + 1)
    toxic = {p: n for p, n in toxic.items() if n >= 4}
    clean = Counter(p for words in clean_texts for p in beginnings(words) if p in toxic)
    size = [sum(map(len, t)) + 1 for t in (clean_texts, toxic_texts)]
    base = size[1] / sum(size)

    def tells(p: str) -> bool:
        a, b = toxic[p], clean[p]
        surprise = a * np.log(a / (a + b) / base) + (b * np.log(b / (a + b) / (1 - base)) if b else 0)
        return b / size[0] <= rare * a / size[1] and surprise > tried

    telling = {p for p in toxic if tells(p)}
    shortest = {p for p in telling if p[:-1] not in telling}
    endings = defaultdict(Counter)
    for words in toxic_texts:
        for w in words:
            if p := next((w[:n] for n in range(SHORTEST, min(len(w), LONGEST) + 1) if w[:n] in shortest), None):
                endings[p][w] += 1
    terms, stems = {}, {}
    for p, words in endings.items():
        top, n = words.most_common(1)[0]
        weight = float(np.log((toxic[p] + 0.5) / size[1]) - np.log((clean[p] + 0.5) / size[0]))
        if n >= 0.8 * sum(words.values()):
            terms[top] = weight
        else:
            stems[common_beginning(p, words)] = weight
    matcher = Matcher(terms, stems, frozenset())
    return terms, stems, frozenset(w for words in clean_texts for w in words if w not in terms and matcher[w])


def common_beginning(stem: str, words: Counter) -> str:
    """``stem`` with the letters that nine in ten of its ``words`` go on with."""
    total = sum(words.values())
    while True:
        following = Counter()
        for w, k in words.items():
            following[w[:len(stem) + 1]] += k * w.startswith(stem)
        longer, n = following.most_common(1)[0]
        if n < 0.9 * total or longer == stem:
            return stem
        stem = longer


@dataclass
class ToxicityModel:
    terms: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    clean: frozenset[str] = frozenset()
    curve: tuple[float, ...] = (0.0, 0.0, 0.0)

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """For each text: the logarithm of its weighed hits, and of their share of its words."""
        matcher, out = Matcher(self.terms, self.stems, self.clean), np.zeros((len(texts), 2))
        for k, text in enumerate(texts):
            words = _WORDS((text or "").lower())
            weights = np.fromiter(map(matcher.__getitem__, words), float, len(words))
            at = np.flatnonzero(weights)
            if not len(at):
                continue
            near = np.searchsorted(at, at + WINDOW, "right") - np.searchsorted(at, at - WINDOW) - 1
            total = float((weights[at] * np.where(quoted(text)[at], 0.25, 1.0) * (1 + 0.5 * np.minimum(near, 2))).sum())
            out[k] = np.log1p(total), np.log1p(100 * total / (len(words) + 20))
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        a, b, c = self.curve
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ np.array([a, b]) + c, -30, 30)))


def quoted(text: str) -> np.ndarray:
    """For each word of a text, whether it stands between quotation marks."""
    inside, out = False, []
    for piece in _QUOTES.findall(text.lower()):
        if len(piece) == 1 and not piece.isalnum():
            inside = not inside
        else:
            out.append(inside)
    return np.array(out, dtype=bool)


def fit(texts: list[str | None], y: np.ndarray) -> ToxicityModel:
    """A model of ``y`` (1 toxic, 0 not); each half of the texts is weighed by the other's lexicon."""
    texts, y = [t or "" for t in texts], np.asarray(y, np.int64)
    if len(np.unique(y)) < 2:
        return ToxicityModel(curve=(0.0, 0.0, 4.0 if len(y) and y[0] == 1 else -4.0))
    half, x = np.random.default_rng(5).permutation(len(y)) % 2, np.zeros((len(y), 2))
    for h in (0, 1):
        mine, other = np.flatnonzero(half == h), np.flatnonzero(half != h)
        x[other] = ToxicityModel(*learn_lexicon([texts[i] for i in mine], y[mine])).evidence([texts[i] for i in other])
    rows, theta = np.column_stack([x, np.ones(len(y))]), np.zeros(3)
    for _ in range(30):  # Newton's method for the regularised logistic curve
        p = 1 / (1 + np.exp(-np.clip(rows @ theta, -30, 30)))
        ridge = np.diag([0.1, 0.1, 1e-3])
        theta += np.clip(np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge, rows.T @ (y - p) - ridge @ theta), -3, 3)
    return ToxicityModel(*learn_lexicon(texts, y), tuple(theta.tolist()))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = SAMPLE) -> ToxicityModel:
    """Fits a model on the labelled documents; at most ``2 * most`` texts reach the driver."""
    rows = labelled_sample(docs, labels, label, most).toArrow()
    return fit(rows["text"].to_pylist(), rows["label"].to_numpy())


def score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic."""
    @F.arrow_udf("double")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.to_pylist()))
    return compute(text)


def reject_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that are likelier clean than toxic."""
    return docs.where(score(F.col("text"), model) < 0.5)


def held_out_for_tests() -> Column:
    """One in five ids, by checksum; their labels are not learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from four of five labelled ones; the others are held out."""
    ship_package(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out_for_tests()))
    return docs.select("doc_id", held_out_for_tests().alias("held_out"), score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
