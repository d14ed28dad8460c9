"""Token counts by a finite-state transducer compiled from a tokenizer's merges.

The transducer reads a text character by character. Its state holds the pieces
that could still be growing, each with the token before it; each transition
says by how much the text's token count changes. That works because a sequence
of byte-pair tokens is the encoding of its text exactly when each neighbouring
pair is the encoding of its own text, so each prefix has one possible last token.
Transitions are compiled the first time a text needs them.

No piece crosses from a word into the next space, so a word's counts don't
depend on what came before: the words of a text are chunks whose state maps are
constant, and a prefix scan over their counts gives all texts' totals at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import by_text, split_words
from marquee.sources.catalogue import Catalogue

SPACE = "▁"


class TokenCounter:
    """A transducer for a sentencepiece byte-pair model with byte fallback.

    ``most`` bounds the compiled transitions; beyond it they are compiled anew.
    """

    def __init__(self, path: str, most: int = 2_000_000):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
        pieces = [i for i in range(model.get_piece_size()) if not any(f(i) for f in special)]
        self.rank = {model.id_to_piece(i): -model.get_score(i) for i in pieces}
        if any(SPACE in p.lstrip(SPACE) for p in self.rank) or any(c not in self.rank for p in self.rank for c in p):
            raise ValueError("the model's pieces cross words, or hold characters that are no pieces")
        self.most = most
        self.next: list[dict[str, int]] = [{}]
        self.ends: list[str | None] = [None]
        for piece in self.rank:
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    self.ends.append(None)
                node = self.next[node][c]
            self.ends[node] = piece
        self.reset()

    def reset(self) -> None:
        self.fits: dict[tuple[str, str], bool] = {}
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.steps: list[dict[str, tuple[int, int]]] = []
        self.compiled = 0
        self.start = self.state(((0, "", 0),))

    def state(self, key: tuple) -> int:
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
        return self.numbers[key]

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text, by its merges in order of rank."""
        parts = list(text)
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda i: self.rank.get(parts[i] + parts[i + 1], np.inf))
            if parts[best] + parts[best + 1] not in self.rank:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def follows(self, last: str, piece: str) -> bool:
        if (last, piece) not in self.fits:
            self.fits[last, piece] = self.merged(last + piece) == ([last, piece] if last else [piece])
        return self.fits[last, piece]

    def compile(self, state: int, c: str) -> tuple[int, int]:
        """The next state after ``c``, and the change of the token count."""
        growing, token = [], None
        for node, last, count in self.states[state]:
            node = self.next[node].get(c)
            if node is None:
                continue
            piece = self.ends[node]
            if token is None and piece is not None and self.follows(last, piece):
                token = (piece, count + 1)
            if self.next[node]:
                growing.append((node, last, count))
        if token is None:  # not in the vocabulary: a token for each byte, and a fresh start
            step = (self.start, len(c.encode()))
        else:
            change = token[1]
            step = (self.state((*((n, last, k - change) for n, last, k in growing), (0, token[0], 0))), change)
        self.steps[state][c] = step
        self.compiled += 1
        return step

    def count(self, text: str) -> int:
        """Tokens of a stretch of text in which spaces are written as SPACE."""
        state, total, steps = self.start, 0, self.steps
        for c in text:
            state, change = steps[state].get(c) or self.compile(state, c)
            total += change
        return total

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text as the tokenizer gives them, without special ones."""
        if self.compiled > self.most:
            self.reset()
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        bounds, numbers, words = split_words(texts)
        at = np.arange(len(numbers))
        blank = np.array([not w for w in words], dtype=bool)[numbers]
        # Each word takes the spaces before it along; spaces at the end stand alone.
        first = np.repeat(bounds[:-1], np.diff(bounds))
        last_word = np.maximum.accumulate(np.where(blank, -1, at))
        before = np.concatenate([[-1], last_word[:-1]])
        spaces = at - np.maximum(before, first - 1)
        unit = ~blank
        unit[bounds[1:] - 1] = True
        usual = np.array([self.count(SPACE + w) if w else 0 for w in words], dtype=np.int64)
        counts = np.where(unit, usual[numbers], 0)
        odd = np.flatnonzero(unit & (blank | (spaces > 1)))
        pairs, which = np.unique(spaces[odd] * len(words) + numbers[odd], return_inverse=True)
        counts[odd] = np.array([self.count(SPACE * (p // len(words)) + words[p % len(words)]) for p in pairs.tolist()], dtype=np.int64)[which]
        scan = np.concatenate([[0], np.cumsum(counts)])
        totals = scan[bounds[1:]] - scan[bounds[:-1]]
        return np.where(pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0, totals, 0)


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of each row of ``docs`` (doc_id, text).

    Strings that look like special tokens are ordinary text. NULL counts as
    empty, with no tokens. Rows with equal or missing ids are counted one by one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model)
        for batch in by_text(batches):
            lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            tokens = pa.array(counter.count_all(batch["text"]), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lengths, tokens], names=["doc_id", "n_bytes", "n_tokens"])

    columns = docs.select(F.col("doc_id").cast("bigint"), "text")
    return columns.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's length in tokens, and whether it exceeds 4096 of them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(Catalogue(spark, root).raw("documents"), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)
