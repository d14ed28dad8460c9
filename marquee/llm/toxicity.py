"""Toxicity prediction by a chain of linear classifiers.

The categories are predicted one after another; each classifier sees the text's
words and the probabilities of the categories before it. In training those
probabilities come from classifiers that haven't seen the text (out of fold), as
they will when new texts are read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import by_text, split_words
from marquee.llm.shingles import mix
from marquee.sources.catalogue import Catalogue

#: Hashed features: a word as a whole, and its first letters for words with many endings.
FEATURES = 1 << 20
STEMS = (4, 5)
#: What parts words: white space other than the space itself, dashes, slashes and other punctuation.
#: Signs that can stand for a letter inside a word stay.
BREAKS = r"[\t-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2010}-\x{2015}\x{2026}-\x{2029}\x{202f}\x{205f}\x{3000}.,;:?\"()\[\]{}<>/\\|_+=~-]+"
#: Characters of words whose features a task remembers.
REMEMBERED = 32 << 20
#: Texts are taken to be toxic from this probability on; few clean texts come near it.
THRESHOLD = 0.3


def _hash(word: str) -> int:
    value = 0
    for c in word.encode():
        value = (value * 0x100000001B3 + c + 1) & 0xFFFFFFFFFFFFFFFF
    return value


def word_features(words: list[str]) -> np.ndarray:
    """The features of each word (a row each); -1 fills up."""
    out = np.full((len(words), 1 + len(STEMS)), -1, dtype=np.int64)
    for i, word in enumerate(words):
        word = word.strip(".,;:!?\"'()[]*#$%&|\n\t\r").lower()
        if word:
            out[i, 0] = _hash(word) % FEATURES
            for k, size in enumerate(STEMS):
                if len(word) > size:
                    out[i, k + 1] = _hash(word[:size] + "-") % FEATURES
    return out


class WordFeatures:
    """The features of the words seen last, by word."""

    def __init__(self, most: int = 400_000):
        self.most = most
        self.known: dict[str, np.ndarray] = {}
        self.size = 0

    def __call__(self, words: list[str]) -> np.ndarray:
        if len(self.known) > self.most or self.size > REMEMBERED:
            self.known, self.size = {}, 0
        new = [w for w in words if w not in self.known]
        self.size += sum(map(len, new))
        self.known.update(zip(new, word_features(new), strict=True))
        return np.array([self.known[w] for w in words]).reshape(len(words), 1 + len(STEMS))


def presence(texts: pa.Array, features: WordFeatures, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which features each text holds, as pairs (text number, feature), each pair once. White space and punctuation part words."""
    bounds, numbers, words = split_words(pc.replace_substring_regex(texts, BREAKS, " "))
    table = features(words)
    if wanted is not None:
        table = np.where((table >= 0) & wanted[table], table, -1)
    used = np.flatnonzero((table >= 0).any(axis=1)[numbers])
    owner = np.searchsorted(bounds, used, "right") - 1
    found = table[numbers[used]]
    keys = (owner[:, None] * FEATURES + found)[found >= 0]
    return np.divmod(np.unique(keys), FEATURES)


class Linear:
    """Logistic regression on chosen features and the probabilities of earlier categories."""

    def __init__(self, owner, feature, earlier, labels, keep: int = 1000, rounds: int = 200, penalty: float = 1e-3):
        self.weights = np.zeros(FEATURES)
        self.after = np.zeros(earlier.shape[1])
        yes = max(labels.sum(), 1)
        no = max(len(labels) - labels.sum(), 1)
        inside = np.bincount(feature, weights=labels[owner], minlength=FEATURES)
        all_ = np.bincount(feature, minlength=FEATURES)
        rate = all_ / len(labels)
        surprise = np.abs(inside / yes - (all_ - inside) / no) / np.sqrt((rate * (1 - rate) + 1e-6) * (1 / yes + 1 / no))
        surprise = np.where(all_ > 2, surprise, 0)
        chosen = np.argsort(-surprise, kind="stable")[:keep]
        chosen = chosen[surprise[chosen] > 4]  # standard errors
        number = np.full(FEATURES, -1)
        number[chosen] = np.arange(len(chosen))
        mine = number[feature] >= 0
        rows, columns = owner[mine], number[feature[mine]]
        w, after, self.bias = np.zeros(len(chosen)), self.after, float(np.log(yes / no))
        speed = [np.full(len(chosen), 1e-8), np.full(len(after), 1e-8), 1e-8]
        for _ in range(rounds):  # gradient steps, each weight at its own pace (Adagrad)
            score = np.bincount(rows, weights=w[columns], minlength=len(labels)) + earlier @ after + self.bias
            error = (1 / (1 + np.exp(-score)) - labels) / len(labels)
            steps = [np.bincount(columns, weights=error[rows], minlength=len(w)) + penalty * w / 100, earlier.T @ error + penalty * after, error.sum()]
            speed = [s + g**2 for s, g in zip(speed, steps, strict=True)]
            w = w - 0.5 * steps[0] / np.sqrt(speed[0])
            after = after - 0.5 * steps[1] / np.sqrt(speed[1])
            self.bias -= 0.5 * steps[2] / np.sqrt(speed[2])
        self.weights[chosen], self.after = w, after

    def predict(self, owner, feature, earlier) -> np.ndarray:
        score = np.bincount(owner, weights=self.weights[feature], minlength=len(earlier)) + earlier @ self.after + self.bias
        return 1 / (1 + np.exp(-score))


class Chain:
    """One linear classifier per category, in order."""

    def __init__(self, owner: np.ndarray, feature: np.ndarray, labels: np.ndarray, folds: int = 4):
        self.links: list[Linear] = []
        fold = mix(np.arange(len(labels), dtype=np.uint64)) % np.uint64(folds)
        earlier = np.zeros((len(labels), 0))
        for label in labels.T:
            self.links.append(Linear(owner, feature, earlier, label))
            if len(self.links) == labels.shape[1]:
                break
            unseen = np.zeros(len(labels))
            for f in range(folds):
                inside = fold != f
                place = np.cumsum(inside) - 1
                mine = inside[owner]
                part = Linear(place[owner[mine]], feature[mine], earlier[inside], label[inside])
                unseen[~inside] = part.predict(owner, feature, earlier)[~inside]
            earlier = np.column_stack([earlier, unseen])
        self.wanted = np.any([x.weights != 0 for x in self.links], axis=0)

    def predict(self, texts: pa.Array, features: WordFeatures) -> np.ndarray:
        """Each category's probability, a row per text."""
        owner, feature = presence(texts, features, self.wanted)
        earlier = np.zeros((len(texts), 0))
        for link in self.links:
            earlier = np.column_stack([earlier, link.predict(owner, feature, earlier)])
        return earlier


def fit(docs: DataFrame, labels: DataFrame, categories: Sequence[str], most: int = 10_000) -> Chain | None:
    """A chain for ``categories``, columns of ``labels`` that hold 0 or 1.

    It learns from about ``most`` labelled texts, chosen by a hash of their id.
    Rows without a label in every category are left out; without any rows there is no chain.
    """
    usable = labels.dropna(subset=["doc_id", *categories]).dropDuplicates(["doc_id"]).select("doc_id", *[F.col(c).cast("double") for c in categories])
    part = most / max(usable.count(), 1)
    usable = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part * 1_000_000)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = WordFeatures()
        for batch in by_text(batches):
            owner, feature = presence(batch["text"], features)
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, pa.array(feature.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["labels"], lists], names=["labels", "features"])

    sample = docs.select("doc_id", "text").join(usable, "doc_id").select("text", F.array(*categories).alias("labels"))
    rows = sample.mapInArrow(read, "labels array<double>, features array<int>").toArrow()
    if not len(rows):
        return None
    held = rows["features"].combine_chunks()
    owner = np.repeat(np.arange(len(rows)), np.diff(held.offsets.to_numpy()))
    return Chain(owner, held.flatten().to_numpy(), np.array(rows["labels"].to_pylist()))


def predict(docs: DataFrame, chain: Chain | None, categories: Sequence[str]) -> DataFrame:
    """(doc_id, a probability for each category) of each row of ``docs``; NULL counts as an
    empty text, and without a chain the probabilities are NULL."""
    if chain is None:
        return docs.select(F.col("doc_id").cast("bigint"), *[F.lit(None).cast("double").alias(c) for c in categories])
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = WordFeatures()
        for batch in by_text(batches):
            found = shared.value.predict(batch["text"], features)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array(x) for x in found.T]], names=["doc_id", *categories])

    schema = ", ".join(["doc_id long", *[f"{c} double" for c in categories]])
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(read, schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being toxic, and whether it is taken to be.

    The labels judge quality and toxicity; the chain takes them in that order.
    """
    data = Catalogue(spark, root)
    docs, categories = data.raw("documents"), ("quality", "toxic")
    found = predict(docs, fit(docs, data.raw("labels"), categories), categories)
    return found.select("doc_id", F.col("toxic").alias("score"), F.coalesce(F.col("toxic") >= THRESHOLD, F.lit(False)).alias("toxic"))
