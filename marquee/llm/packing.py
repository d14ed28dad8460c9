"""Training sequences whose lengths are powers of two, cut from single documents.

A document of n tokens is split as n is in binary: whole sequences of the full
length first, then one piece for each smaller power of two in what is left.
Every piece is a sequence of its own, so no sequence crosses documents or needs
padding; a training job batches sequences of equal length.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import by_text, split_words
from marquee.sources.catalogue import Catalogue

#: Letters that the tokenizer's normalisation leaves a single letter. Others, such as the
#: Turkish dotted capital I, may end in a mark, which it joins to a full stop after it.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿΑ-ΡΣ-Ωα-ωА-я"


class WordTokens:
    """Token ids by a tokenizer that never joins text across white space or between
    a letter and a full stop or comma.

    Texts are cut there, and each distinct word goes through the tokenizer once,
    many words at a time with ``mark``, a special token, between them. The ids of
    about ``most`` words are remembered; the first ``common`` ones stay longest, as
    words that are met early tend to be frequent.
    """

    def __init__(self, path: str, mark: str = "<|endoftext|>", most: int = 500_000, common: int = 100_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.mark, self.mark_id, self.most = mark, self.tokenizer.token_to_id(mark), most
        self.common = common
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.bounds = np.zeros(1, np.int64)

    def forget(self) -> None:
        """Forget all but the common words."""
        self.known = dict(itertools.islice(self.known.items(), self.common))
        self.bounds = self.bounds[: len(self.known) + 1].copy()
        self.ids = self.ids[: self.bounds[-1]].copy()

    def learn(self, words: list[str]) -> None:
        plain = [w for w in words if self.mark not in w]
        # The tokenizer returns far more than ids for each token, so only one text's results are held at a time.
        texts = (f" {self.mark} ".join(plain[i : i + 1000]) + f" {self.mark}" for i in range(0, len(plain), 1000))
        found = (self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids for text in texts)
        ids = np.concatenate([np.empty(0, np.uint32), *(np.array(x, np.uint32) for x in found)])
        ends = np.flatnonzero(ids == self.mark_id)
        sizes, parts = np.diff(ends, prepend=-1) - 1, [ids[ids != self.mark_id]]
        for word in words if len(plain) < len(words) else []:
            if self.mark in word:
                plain.append(word)
                parts.append(np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32))
                sizes = np.append(sizes, len(parts[-1]))
        self.known.update(zip(plain, range(len(self.known), len(self.known) + len(plain)), strict=True))
        self.ids = np.concatenate([self.ids, *parts])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and where each text's ids start (and the last one ends)."""
        texts = pc.replace_substring(texts, "\n", " ")
        bounds, numbers, words = split_words(pc.replace_substring_regex(texts, f"([{LETTERS}])([.,]) ", r"\1 \2 "))
        if len(self.known) > self.most:
            self.forget()
        self.learn([w for w in words if w not in self.known])
        which = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))[numbers]
        starts = self.bounds[which]
        own = self.bounds[which + 1] - starts
        ends = np.concatenate([[0], np.cumsum(own)])
        return self.ids[np.repeat(starts - ends[:-1], own) + np.arange(ends[-1])], ends[bounds]


@functools.cache
def word_tokens(path: str) -> WordTokens:
    """The process's own encoder: the tasks that a worker runs in turn share the common words."""
    return WordTokens(path)


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """``tokens`` as full sequences and then the powers of two of the rest, largest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 4096) -> DataFrame:
    """Sequences of at most ``longest`` tokens, a power of two, from ``docs`` (doc_id, text).

    Returns (doc_id, start, length, doc_tokens, ids, sequence_id, offset): the
    ids are little-endian unsigned 32-bit numbers, ``start`` counts the
    document's ids before them, and ``offset`` is 0 as a sequence holds one piece. Each
    document ends with ``end_id``, so an empty or NULL text is one sequence of
    one token. Rows with equal or missing ids are documents of their own.
    """
    if longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(tokenizer)
        for batch in by_text(batches):
            ids, bounds = encoder.encode(batch["text"])
            columns: list[list] = [[], [], [], [], []]
            for doc, begin, end in zip(batch["doc_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = np.append(ids[begin:end], np.uint32(end_id)).astype("<u4").tobytes()
                start, total = 0, end - begin + 1
                for length in binary_lengths(total, longest):
                    for column, value in zip(columns, (doc, start, length, total, own[4 * start : 4 * (start + length)]), strict=True):
                        column.append(value)
                    start += length
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            arrays = [pa.array(x, t) for x, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "start", "length", "doc_tokens", "ids"])
        encoder.forget()

    pieces = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("bigint"))


def write_by_length(sequences: DataFrame, path: str) -> None:
    """Write sequences into one folder per length, for batches of equal length."""
    sequences.hint("rebalance", "length").write.partitionBy("length").parquet(path)


def packed(docs: DataFrame) -> DataFrame:
    """The sequences of ``docs`` with a checksum in place of their ids."""
    sequences = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return sequences.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 4096 tokens."""
    return packed(Catalogue(spark, root).raw("documents"))
