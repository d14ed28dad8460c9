"""Phrases whose words stand together more often than chance, mined with FM-indexes.

The texts of each language are split into shards, and each shard becomes an FM-index
over word numbers: its Burrows-Wheeler transform, with the shard's suffixes sorted by
as many words as the longest phrase has. A phrase is an interval of these suffixes.
Extending it to the left follows the transform's symbols inside the interval, and the
interval in which the longer phrase then lies tells what its beginning is.

Phrases grow by one word at a time. After each step their counts are summed across
shards, and a shard goes on only with phrases that are frequent in the whole language,
since no phrase occurs more often than its parts. Which ones are is told to all shards
by a bitmap of a fixed size, in which a rare phrase can pass for a frequent one but not
the other way round, so the counts stay exact. Until the end, a phrase is a 64-bit
number made of its words' hashes; then one shard that holds it gives its words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.batches import by_text, rows_per_batch
from marquee.session import WorkTables
from marquee.sources.catalogue import Catalogue

#: Bytes of text whose shards a task holds before it writes the largest.
SHARD_BYTES = 8 << 20

#: Characters that end a piece of text, which no phrase crosses.
ENDS = b".,;:!?\n\x0b\x0c\r"
FOLD = bytes.maketrans(bytes(range(65, 91)) + ENDS + b"\t", bytes(range(97, 123)) + b"\n" * len(ENDS) + b" ")

#: Bits of the map that tells which phrases are frequent: 4 MB.
MAP_BITS = 1 << 25

#: A phrase's number is its first word's hash plus this times the number of the rest.
FACTOR = np.uint64(0x9E3779B97F4A7C15)

INDEX = "lang string, words array<string>, lo array<int>, hi array<int>, bwt binary"


def word_numbers(texts: pa.Array) -> tuple[np.ndarray, list[str]]:
    """The words of ``texts`` in order as numbers from 1, with 0 after each piece, and the words by number."""
    _, offsets, data = texts.buffers()
    folded = pa.py_buffer((data.to_pybytes() if data else b"").translate(FOLD))
    texts = pa.Array.from_buffers(pa.string(), len(texts), [None, offsets, folded], offset=texts.offset)
    parts = pc.split_pattern(pc.replace_substring(texts, "\n", " \n "), " ")
    coded = pc.list_flatten(parts).dictionary_encode()
    words = coded.dictionary.to_pylist()
    number = np.cumsum([w not in ("", "\n") for w in words], dtype=np.int32)
    number[[i for i, w in enumerate(words) if w == "\n"]] = 0
    number[[i for i, w in enumerate(words) if w == ""]] = -1
    found = number[coded.indices.to_numpy()] if words else np.empty(0, np.int32)
    found = np.insert(found, np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False)), 0)
    return found[found >= 0].astype(np.int32), [w for w in words if w not in ("", "\n")]


def stable_order(keys: np.ndarray, place_bits: int) -> np.ndarray:
    """The order of ``keys``, equal ones by place. A key and its place must fit into 64 bits
    together: sorting both as one number is several times faster than sorting places by key."""
    both = keys.astype(np.uint64) << np.uint64(place_bits)
    both |= np.arange(len(keys), dtype=np.uint64)
    both.sort()
    return (both & np.uint64((1 << place_bits) - 1)).astype(np.int32)


def transform(numbers: np.ndarray, depth: int) -> np.ndarray:
    """The Burrows-Wheeler transform of ``numbers``, with suffixes sorted by their first ``depth`` numbers."""
    size, words = len(numbers), np.concatenate([numbers, np.zeros(depth, np.int32)]).astype(np.uint64)
    place_bits, word_bits = size.bit_length(), max(1, int(numbers.max(initial=0)).bit_length())
    order, left = np.arange(size, dtype=np.int32), depth
    while left:  # the last words first, as many at a time as fit beside a place
        start = max(0, left - (64 - place_bits) // word_bits)
        keys = words[start : start + size]
        for k in range(start + 1, left):
            keys = keys << np.uint64(word_bits) | words[k : k + size]
        order, left = order[stable_order(keys[order], place_bits)], start
    return numbers[order - 1].astype("<i4")


def build_index(docs: DataFrame, depth: int, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """FM-indexes of shards of ``docs`` (lang, text): the words, the interval of each, and the transform."""

    def row(lang: str, texts: list[pa.Array]) -> pa.RecordBatch:
        numbers, words = word_numbers(pa.concat_arrays(texts))
        ends = np.cumsum(np.bincount(numbers, minlength=len(words) + 1))
        values = [[lang], [words], [ends[:-1]], [ends[1:]], [transform(numbers, depth).tobytes()]]
        types = (pa.string(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], names=["lang", "words", "lo", "hi", "bwt"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str, list[pa.Array]] = defaultdict(list)
        size: defaultdict[str, int] = defaultdict(int)
        for batch in by_text(batches):
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch.filter(pc.equal(batch["lang"], lang))["text"]
                held[lang].append(texts)
                size[lang] += pc.sum(pc.binary_length(texts)).as_py()
            while sum(size.values()) > shard_bytes:
                largest = max(size, key=size.__getitem__)
                size.pop(largest)
                yield row(largest, held.pop(largest))
        for lang, texts in held.items():
            yield row(lang, texts)

    shards = docs.select("lang", "text").mapInArrow(build, INDEX).withColumn("shard", F.monotonically_increasing_id())
    return shards.withColumn("keys", F.transform("words", lambda word: F.xxhash64("lang", word)))


def extended(bwt: np.ndarray, lo: np.ndarray, hi: np.ndarray, later: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The intervals, in order, of all phrases that begin and end with a phrase of the given intervals and are a
    word longer, and which phrase each ends with. ``later`` gives for each suffix the one that starts a word later."""
    phrase = np.full(len(bwt), -1, np.int32)
    sizes = hi - lo
    each = np.repeat(np.arange(len(lo), dtype=np.int32), sizes)
    phrase[np.repeat(lo - np.cumsum(sizes) + sizes, sizes) + np.arange(len(each))] = each
    # A suffix that begins with one given phrase, and with another one after its first word.
    ends_with, first = np.where(phrase >= 0, phrase[later], -1), bwt[later]
    change = np.flatnonzero((np.diff(ends_with, prepend=-2) != 0) | (np.diff(first, prepend=-1) != 0))
    until = np.append(change[1:], len(bwt))
    keep = ends_with[change] >= 0
    return change[keep], until[keep], ends_with[change[keep]]


class Shard:
    """A stored shard, which knows its phrases of one length at a time: their numbers and intervals."""

    def __init__(self, row: dict):
        self.words, self.bwt = row.get("words"), np.frombuffer(row["bwt"].as_py(), "<i4")
        self.later = stable_order(self.bwt, len(self.bwt).bit_length())
        self.hashes = row["keys"].values.to_numpy().view(np.uint64)
        self.keys, self.size = self.hashes, 1
        self.lo, self.hi = (row[c].values.to_numpy().astype(np.int64) for c in ("lo", "hi"))

    def keep(self, frequent: np.ndarray) -> None:
        """Forget phrases that the bitmap does not name."""
        bit = self.keys % np.uint64(MAP_BITS)
        kept = frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
        self.keys, self.lo, self.hi = self.keys[kept], self.lo[kept], self.hi[kept]

    def extend(self) -> None:
        lo, self.hi, rest = extended(self.bwt, self.lo, self.hi, self.later)
        self.keys = self.hashes[self.bwt[self.later[lo]] - 1] + FACTOR * self.keys[rest]
        self.lo, self.size = lo, self.size + 1

    def phrases(self, which: np.ndarray) -> pa.Array:
        at, parts = self.lo[which], []
        for _ in range(self.size):
            at, word = self.later[at], self.bwt[self.later[at]] - 1
            parts.append(self.words.values.take(pa.array(word)))
        return pc.binary_join_element_wise(*parts, " ")


def shards_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Shard]]:
    for batch in by_text(batches, "bwt"):
        for i in range(batch.num_rows):
            row = {name: batch[name][i] for name in batch.schema.names}
            yield row, Shard(row)


def count_phrases(index: DataFrame, maps) -> DataFrame:
    """(key, shard, n) of each shard's phrases that are a word longer than those of the last of the broadcast ``maps``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, shard in shards_of(batches):
            for frequent in maps:
                shard.keep(frequent.value)
                shard.extend()
            number = np.full(len(shard.keys), row["shard"].as_py())
            arrays = [pa.array(shard.keys.view(np.int64)), pa.array(number), pa.array(shard.hi - shard.lo)]
            whole = pa.RecordBatch.from_arrays(arrays, names=["key", "shard", "n"])
            yield from (whole.slice(k, 1 << 16) for k in range(0, whole.num_rows, 1 << 16))

    return index.select("shard", "keys", "lo", "hi", "bwt").mapInArrow(count, "key long, shard long, n long")


def name_phrases(index: DataFrame, maps) -> DataFrame:
    """(lang, key, phrase) of the phrases whose numbers stand in ``wanted`` beside each shard."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, shard in shards_of(batches):
            wanted = row["wanted"].values.to_numpy().view(np.uint64)
            for frequent in maps:
                shard.keep(frequent.value)
                which = np.flatnonzero(np.isin(shard.keys, wanted))
                lang = pa.array([row["lang"].as_py()] * len(which), pa.string())
                arrays = [lang, pa.array(shard.keys[which].view(np.int64)), shard.phrases(which)]
                yield pa.RecordBatch.from_arrays(arrays, names=["lang", "key", "phrase"])
                shard.extend()

    columns = index.select("lang", "words", "keys", "lo", "hi", "bwt", "wanted")
    return columns.mapInArrow(name, "lang string, key long, phrase string")


def frequent_map(keys: DataFrame) -> np.ndarray:
    """A bitmap of MAP_BITS bits with the bit of each key set; its size doesn't depend on how many there are."""
    # Numbers count as unsigned in the shards; the map's size is a power of two, so the lower bits agree.
    bit = keys.select((F.col("key").bitwiseAND(MAP_BITS - 1) + 1).alias("bit"))
    parts = bit.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    found = np.zeros(MAP_BITS // 8, np.uint8)
    for part, bits in parts.collect():
        found[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def frequent_phrases(docs: DataFrame, longest: int, at_least: int, shard_bytes: int, work: WorkTables) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``at_least`` times in their language, as (lang,
    phrase, size, a), and the number of words of each language (lang, n)."""
    with rows_per_batch(docs.sparkSession, 1000):
        index = work.save(build_index(docs, longest, shard_bytes), file_rows=1)
    words = index.select("lang", "shard", F.explode(F.arrays_zip("keys", "lo", "hi")).alias("x"))
    words = words.select("lang", "shard", F.col("x.keys").alias("key"), (F.col("x.hi") - F.col("x.lo")).cast("long").alias("n"))
    totals = work.save(words.groupBy("lang").agg(F.sum("n").alias("n")))
    # Of the shards that hold a phrase, one taken by the phrase's hash names it, so that none has to name most of them.
    mixed = F.col("shard").bitwiseXOR(F.xxhash64("key"))
    frequent, maps = [], []
    with rows_per_batch(docs.sparkSession, 1):  # a row holds a whole shard
        for size in range(1, longest + 1):
            found = count_phrases(index, list(maps)) if maps else words
            sums = found.groupBy("key").agg(F.sum("n").alias("a"), F.min(mixed).alias("shard")).where(F.col("a") >= at_least)
            frequent.append(work.save(sums.select("key", "a", mixed.alias("shard"), F.lit(size).alias("size"))))
            maps.append(docs.sparkSession.sparkContext.broadcast(frequent_map(frequent[-1])))
        phrases = reduce(DataFrame.unionByName, frequent)
        wanted = work.save(phrases.groupBy("shard").agg(F.collect_list("key").alias("wanted")))
        # Hashing the small side spares sorting rows that hold whole shards.
        named = work.save(name_phrases(index.join(wanted.hint("shuffle_hash"), "shard"), maps))
    return named.join(phrases, "key").select("lang", "phrase", "size", "a"), totals


def collocations(
    docs: DataFrame, longest: int = 5, at_least: int = 100, best: int = 2000, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """The ``best`` phrases of each language in ``docs`` (lang, text), strongest first.

    A phrase has 2 to ``longest`` words and occurs ``at_least`` times. Its score is how
    many thousandths of the expected count it has, with the expectation taken from the
    cut into two parts that explains it best. A phrase that occurs only inside one longer
    phrase is left out. Letters A to Z count as small ones, NULL texts as empty, and a
    missing language as "und". Returns (lang, rank, phrase, a, l, r, n, score): counts of
    the phrase, of its two parts and of all words. No rows give no rows.
    """
    work = WorkTables(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    frequent, totals = frequent_phrases(texts, longest, at_least, shard_bytes, work)
    frequent = work.save(frequent)
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = frequent.where("size > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    left = frequent.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    counted = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
    # Decimals of 38 digits hold these products, which may pass 64 bits.
    a, n, l, r = (F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r"))
    scored = counted.withColumn("top", F.lit(1000).cast("decimal(4,0)") * a * n).withColumn("bottom", l * r)
    scored = scored.withColumn("score", F.expr("top div bottom"))
    weakest = scored.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.first("n").alias("n"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # A phrase inside a longer one that is as frequent is also the beginning or end of one with one word more.
    longer = frequent.where("size > 2")
    inside = longer.select("lang", "a", F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    own = weakest.join(inside, ["lang", "phrase"], "left").where("most IS NULL OR most < a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return collocations(Catalogue(spark, root).raw("documents"))
