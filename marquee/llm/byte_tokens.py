"""Byte-level BPE encoding and decoding, with long texts encoded in parallel.

A split pattern parts a text into pieces, and each piece is encoded on its own.
Where a piece ends depends only on the text after its start and on at most two
characters behind its end. So once two readings of a text that began at different
places agree on one boundary, they agree on all later ones.

A long text is therefore cut into overlapping chunks that are split in parallel,
each from its own start. Neighbours are stitched at the first boundary on which both
agree, and the stretches between these boundaries are encoded in parallel. Decoding
concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.batches import by_text
from marquee.session import WorkTables
from marquee.sources.catalogue import Catalogue

# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNKS = pa.schema([("row", pa.int64()), ("part", pa.int64()), ("doc_id", pa.int64()), ("text", pa.string())])

#: Bytes of text, or of ids, that a task works on at a time.
BATCH_BYTES = 1 << 20

#: Characters behind a boundary that can have a say in it.
LOOKAHEAD = 2


class ByteTokens:
    """Encodes and decodes by a file of ranks (base64 bytes and rank in each line).

    The ids of up to ``most`` different pieces are remembered.
    """

    def __init__(self, ranks: str, pattern: str = PATTERN, most: int = 200_000):
        import regex
        import tiktoken

        with open(ranks, "rb") as lines:
            table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.split = regex.compile(pattern)
        # Pieces come ready cut, so this encoding takes whatever it is given as one.
        self.whole = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=table, special_tokens={})
        self.token = {rank: token for token, rank in table.items()}
        self.most = most
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, "<u4")
        self.ends = np.zeros(1, np.int64)

    def learn(self, pieces: list[str]) -> None:
        found = [self.whole.encode_ordinary(piece) for piece in pieces]
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces)), strict=True))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), "<u4")])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(x) for x in found], dtype=np.int64)])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        cut = [self.split.findall(text) for text in texts]
        if len(self.known) > self.most:
            self.forget()
        self.learn([p for p in dict.fromkeys(chain.from_iterable(cut)) if p not in self.known])
        result = []
        for pieces in cut:
            which = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
            starts, sizes = self.ends[which], self.ends[which + 1] - self.ends[which]
            before = np.cumsum(sizes) - sizes
            result.append(self.ids[np.repeat(starts - before, sizes) + np.arange(sizes.sum())].tobytes())
        return result

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def boundaries(self, text: str) -> list[int]:
        """The start of ``text`` and the ends of those of its pieces that don't end in white space.

        How white space is cut depends on what follows it, so a text that ends behind
        any other piece is split alike with and without the rest.
        """
        return [0, *(m.end() for m in self.split.finditer(text) if not text[m.end() - 1].isspace())]


@lru_cache(maxsize=1)
def byte_tokens(ranks: str, pattern: str) -> ByteTokens:
    """One tokenizer for each Python worker, which keeps what it has learnt from task to task."""
    return ByteTokens(ranks, pattern)


def encode_texts(rows: DataFrame, ranks: str, pattern: str) -> DataFrame:
    """``rows`` (row, part, doc_id, text) with the ids of each text in place of the text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_tokens(ranks, pattern)
        for batch in by_text(batches, size=BATCH_BYTES):
            ids = pa.array(tokens.encode(batch["text"].to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["row"], batch["part"], batch["doc_id"], ids], names=["row", "part", "doc_id", "ids"])

    return rows.select("row", "part", "doc_id", "text").mapInArrow(encode, "row long, part long, doc_id long, ids binary")


def cut_chunks(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Chunks (row, part, doc_id, text) of ``texts``, each reaching ``overlap`` characters into the next."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text(batches):
            for row, doc_id, text in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "text")), strict=True):
                starts = range(0, len(text), chunk)
                for i in range(0, len(starts), 64):
                    parts = [text[s : s + chunk + overlap] for s in starts[i : i + 64]]
                    columns = {"row": [row] * len(parts), "part": range(i, i + len(parts)), "doc_id": [doc_id] * len(parts), "text": parts}
                    yield pa.RecordBatch.from_pydict(columns, schema=CHUNKS)

    return texts.select("row", "doc_id", "text").mapInArrow(cut, "row long, part long, doc_id long, text string")


def stitches(chunks: DataFrame, ranks: str, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """Where the text of each chunk's own stretch begins and ends: (row, part, begin, end, agreed).

    Positions count from the chunk's start. ``agreed`` is false for all chunks of a
    text in which two neighbours share no boundary.
    """

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_tokens(ranks, pattern)
        for batch in by_text(batches, size=BATCH_BYTES):
            heads, tails = [], []
            for text in batch["text"].to_pylist():
                found = np.array(tokens.boundaries(text), np.int64)
                heads.append(found[found < overlap])
                tails.append(found[(found >= chunk) & (found + LOOKAHEAD <= len(text))] - chunk)
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (heads, tails)]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["part"], *lists], names=["row", "part", "heads", "tails"])

    found = chunks.select("row", "part", "text").mapInArrow(ends, "row long, part long, heads array<long>, tails array<long>")
    in_order = Window.partitionBy("row").orderBy("part")
    shared = F.array_min(F.array_intersect("heads", F.lag("tails").over(in_order)))
    begins = found.select("row", "part", F.when(F.col("part") == 0, F.lit(0)).otherwise(shared).alias("begin"))
    return begins.select(
        "row", "part", "begin", (F.lead("begin").over(in_order) + chunk).alias("end"),
        F.every(F.col("begin").isNotNull()).over(Window.partitionBy("row")).alias("agreed"),
    )


def encode_long(texts: DataFrame, ranks: str, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """The ids of texts that are longer than a chunk, encoded chunk by chunk in parallel."""
    work = WorkTables(texts.sparkSession)
    keyed = texts.withColumn("row", F.monotonically_increasing_id())
    chunks = work.save(cut_chunks(keyed, chunk, overlap).repartition("row", "part"))
    found = work.save(stitches(chunks, ranks, pattern, chunk, overlap))
    placed = chunks.join(found, ["row", "part"])
    length = F.coalesce(F.col("end"), F.length("text")) - F.col("begin")
    stretches = placed.where("agreed").withColumn("text", F.col("text").substr(F.col("begin") + 1, length))
    # A text whose neighbours share no boundary holds a piece longer than the overlap: it is put together again.
    own = F.collect_list(F.struct("part", F.col("text").substr(F.lit(1), F.lit(chunk)).alias("text")))
    again = placed.where("not agreed").groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(own).alias("parts"))
    whole = again.select("row", F.lit(0).cast("long").alias("part"), "doc_id", F.array_join("parts.text", "").alias("text"))
    ids = encode_texts(stretches.select("row", "part", "doc_id", "text").unionByName(whole), ranks, pattern)
    parts = F.array_sort(F.collect_list(F.struct("part", F.hex("ids").alias("ids"))))
    joined = ids.groupBy("row").agg(F.first("doc_id").alias("doc_id"), parts.alias("parts"))
    return joined.select("doc_id", F.unhex(F.array_join("parts.ids", "")).alias("ids"))


def encode(docs: DataFrame, ranks: str, pattern: str = PATTERN, chunk: int = 32_768, overlap: int = 2_048) -> DataFrame:
    """(doc_id, ids) of each row of ``docs`` (doc_id, text), ids as little-endian unsigned 32-bit numbers.

    Strings that look like special tokens are ordinary text. A NULL or empty text has
    no ids. Rows with equal or missing ids are encoded one by one, other columns are
    left out, and no rows give no rows. Texts longer than ``chunk`` characters are
    encoded in parallel chunks.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    nothing = F.lit(None).cast("long")
    short = texts.where(F.length("text") <= chunk).select(nothing.alias("row"), nothing.alias("part"), "doc_id", "text")
    long = encode_long(texts.where(F.length("text") > chunk), ranks, pattern, chunk, overlap)
    return encode_texts(short, ranks, pattern).select("doc_id", "ids").unionByName(long)


def decode(encoded: DataFrame, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """``encoded`` (doc_id, ids) with the bytes that the ids stand for in a column ``data``."""

    def bytes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_tokens(ranks, pattern)
        for batch in by_text(batches, "ids", BATCH_BYTES):
            data = pa.array([tokens.decode(ids) for ids in batch["ids"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], data], names=["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(bytes_of, "doc_id long, ids binary, data binary")


def document_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    both = decode(encode(Catalogue(spark, root).raw("documents"), ranks), ranks)
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )
