"""Language identification with Bloom filters of character n-grams, one bit per language.

The filters of all languages lie side by side: a slot holds one bit for each
language, so the bits that an n-gram's slots share name every language that
contains it. A text's hits are counted per language and corrected for the
filter's false positives; the language with most hits wins.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import TEXT_BYTES, by_text, split_words
from marquee.llm.shingles import mix
from marquee.sources.catalogue import Catalogue

SIZES = (2, 3, 4)
HASHES = 3
SLOTS = 1 << 20
UNKNOWN = "und"
#: Characters that are looked up at a time.
PART = 1 << 20


@functools.cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)], dtype=bool)


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character n-grams of lower-case words, and the number of the text each comes from.

    A word's n-grams include those with the word's start or end in them.
    """
    lower = [t.lower() for t in texts]
    codes = np.frombuffer(("\0" + "\0".join(lower) + "\0").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = _letters()[codes]
    values = np.where(letter, codes, 0).astype(np.uint64)
    owner = np.repeat(np.arange(len(lower)), [len(t) + 1 for t in lower])
    hashes, owners = [], []
    for size in SIZES:
        count = len(codes) - size + 1
        if count < 1:
            continue
        inside = letter[1 : 1 + count] if size > 2 else letter[:count] | letter[1 : 1 + count]
        for k in range(2, size - 1):
            inside = inside & letter[k : k + count]
        at = np.flatnonzero(inside)
        value = np.full(len(at), size, dtype=np.uint64)
        for k in range(size):
            value = value * np.uint64(0x110003) + values[at + k]
        hashes.append(mix(value))
        owners.append(owner[np.minimum(at, len(owner) - 1)])
    return np.concatenate(hashes), np.concatenate(owners)


def slots(hashes: np.ndarray) -> Iterator[np.ndarray]:
    for k in range(HASHES):
        yield (hashes >> np.uint64(20 * k)) % np.uint64(SLOTS)


class LanguageFilters:
    """The languages and their filters: a bit per language in every slot, at most 64 languages to a plane."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = sorted(grams)
        # Few languages make small slots, which stay in the processor's cache.
        self.width = next(w for w in (8, 16, 32, 64) if w == 64 or len(grams) <= w)
        self.planes = np.zeros((-(-len(grams) // self.width), SLOTS), dtype=f"uint{self.width}")
        filled = []
        for i, language in enumerate(self.languages):
            plane, bit = self.planes[i // self.width], self.planes.dtype.type(1 << i % self.width)
            for slot in slots(grams[language]):
                plane[slot] |= bit
            filled.append(np.count_nonzero(plane & bit) / SLOTS)
        self.false_rate = np.array(filled) ** HASHES

    def hits(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per word, the n-grams found in each language, and all n-grams."""
        hashes, owners = ngrams(words)
        found = np.zeros((len(words), len(self.languages)), dtype=np.int64)
        for p, plane in enumerate(self.planes):
            masks = functools.reduce(np.bitwise_and, (plane[s] for s in slots(hashes)))
            for i in range(self.width * p, min(self.width * (p + 1), len(self.languages))):
                has = masks & plane.dtype.type(1 << i % self.width) != 0
                found[:, i] = np.bincount(owners[has], minlength=len(words))
        return found, np.bincount(owners, minlength=len(words))

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Each text's language and the share of its n-grams that the language contains.

        No n-gram crosses a space, so each distinct word is looked up once.
        """
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bounds, numbers, words = split_words(texts)
        found, total = np.zeros((len(words), len(self.languages)), dtype=np.int64), np.zeros(len(words), dtype=np.int64)
        for owners, parts in in_parts(words):
            h, n = self.hits(parts)
            np.add.at(found, owners, h)
            np.add.at(total, owners, n)
        total = sums(total[numbers], bounds)
        found = np.column_stack([sums(column[numbers], bounds) for column in found.T])
        hits = (found - total[:, None] * self.false_rate) / (1 - self.false_rate)  # without false positives
        best = hits.argmax(axis=1)
        score = np.clip(hits[np.arange(len(texts)), best] / np.maximum(total, 1), 0, 1)
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best, total, strict=True)], score


def in_parts(words: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """The words and their numbers, about PART characters at a time; longer words are cut."""
    owners, parts, size = [], [], 0
    for i, word in enumerate(words):
        for at in range(0, len(word), PART):
            owners.append(i)
            parts.append(word[at : at + PART])
            size += len(parts[-1])
            if size >= PART:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of values, given where the runs start and the last one ends."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def fit(docs: DataFrame, texts_per_language: int = 1500, grams_per_language: int = 40_000, rarity: float = 0.2, seen: int = 3) -> LanguageFilters:
    """Filters from labelled texts (doc_id, text, lang).

    About ``texts_per_language`` texts of each language are used, chosen by a
    hash of their id. A language's filter holds its ``grams_per_language`` most
    frequent n-grams, without those that are below ``rarity`` times as frequent
    as in another language. With that many texts an n-gram must occur ``seen``
    times; with fewer texts, as many times fewer.
    """
    docs = docs.where(F.col("lang").isNotNull())
    counts = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return LanguageFilters({})
    least = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, seen * min(n / texts_per_language, 1.0))])
    rates = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, texts_per_language / n)])
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < rates[F.col("lang")] * 1_000_000).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text(batches, size=PART):
            hashes, owners = ngrams([(t or "") for t in batch["text"].to_pylist()])
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            for lang in set(langs):
                grams, times = np.unique(hashes[(langs == lang)[owners]].view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(times)], ["lang", "gram", "times"])

    found = chosen.mapInArrow(count, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    totals = {}
    frequent = found.where(F.col("times") >= least[F.col("lang")]).toArrow()
    langs, grams, times = (frequent[c].to_numpy() for c in ("lang", "gram", "times"))
    for lang in counts:
        totals[lang] = max(times[langs == lang].sum(), 1)
    share = times / np.array([totals[x] for x in langs], dtype=float) if len(langs) else np.zeros(0)
    distinct, which = np.unique(grams, return_inverse=True)
    most = np.zeros(len(distinct))
    np.maximum.at(most, which, share)
    common = share >= rarity * most[which]
    filters = {}
    for lang in counts:
        own = np.flatnonzero((langs == lang) & common)
        filters[lang] = grams[own[np.argsort(-times[own], kind="stable")][:grams_per_language]].view(np.uint64)
    return LanguageFilters(filters)


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) added; NULL texts and texts without letters are ``und``."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = [], [np.zeros(0)]
        for batch in by_text(pa.table({"text": texts}).to_batches(), size=TEXT_BYTES):
            found, score = shared.value.predict(batch["text"])
            languages += found
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    return docs.withColumn("_language", predict("text")).select(*docs.columns, "_language.*")


def training_part(docs: DataFrame) -> DataFrame:
    """Labelled documents to learn from: four of five, by a checksum of the id."""
    return docs.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0).select("doc_id", "text", "lang")


def with_language(docs: DataFrame, least: float = 0.2) -> DataFrame:
    """``docs`` without texts that have no letters or whose n-grams hardly occur in any language.

    When the labels are too few to learn any language from, all texts with letters stay.
    """
    filters = fit(training_part(docs))
    if not filters.false_rate.any():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs.select(F.struct("*").alias("_row"), "text"), filters)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select("_row.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from the labels of the documents that aren't held out."""
    docs = Catalogue(spark, root).raw("documents")
    found = identify(docs.select("doc_id", "text"), fit(training_part(docs)))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
