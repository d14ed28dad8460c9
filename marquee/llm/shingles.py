"""Word and shingle hashes of texts, computed with numpy inside Spark tasks.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; ``A`` to ``Z`` count as ``a`` to ``z``. A text's
shingles are its runs of ``size`` words, each as a 64-bit hash; a text of fewer
words has one shingle, its whole sequence, and a text without words has none.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

#: Bytes of text hashed at a time: it bounds the memory beyond the words' own hashes.
BLOCK = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit value for each byte in lower case; powers of the base and of its inverse."""
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    powers = np.full(BLOCK, _BASE, dtype=np.uint64)
    inverse = np.full(BLOCK + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    powers[0] = inverse[0] = 1
    return mix(lower + np.uint64(0x1234567)), np.cumprod(powers), np.cumprod(inverse)


def _block_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words of at most BLOCK bytes: a polynomial over each word's bytes."""
    values, powers, inverse = _tables()
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * powers[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def _long_word(data: np.ndarray) -> np.ndarray:
    """One hash for a word longer than a block, from the hashes of its parts."""
    total = np.array([len(data)], dtype=np.uint64)
    for at in range(0, len(data), BLOCK):
        total = mix(total * np.uint64(3) + _block_words(data[at : at + BLOCK])[1])
    return total


def word_hashes(text: bytes) -> np.ndarray:
    """The hash of each word of one UTF-8 text of any length, in order."""
    data = np.frombuffer(text, dtype=np.uint8)
    parts, at = [np.empty(0, dtype=np.uint64)], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        if end < len(data) and not _SPACE[data[end]]:
            spaces = np.flatnonzero(_SPACE[data[at:end]])
            if not len(spaces):
                while end < len(data) and not _SPACE[data[end]]:
                    after = np.flatnonzero(_SPACE[data[end : end + BLOCK]])
                    end += int(after[0]) if len(after) else min(BLOCK, len(data) - end)
                parts.append(_long_word(data[at:end]))
                at = end
                continue
            end = at + int(spaces[-1]) + 1
        parts.append(_block_words(data[at:end])[1])
        at = end
    return np.concatenate(parts)


def _sets_of(words: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text, given as words[bounds[i]:bounds[i + 1]], its sorted distinct shingles."""
    runs = np.full(max(len(words) - size + 1, 0), size, dtype=np.uint64)
    for k in range(size):
        runs = mix(runs * np.uint64(3) + words[k : k + len(runs)])
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start < size:
            own = np.full(min(end - start, 1), end - start, dtype=np.uint64)
            for k in range(start, end):
                own = mix(own * np.uint64(3) + words[k : k + 1])
            yield own
            continue
        own = np.sort(runs[start : end - size + 1])
        keep = np.empty(len(own), dtype=bool)
        keep[0] = True
        np.not_equal(own[1:], own[:-1], out=keep[1:])
        yield own[keep]


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    Short texts are hashed together, up to a block of them at a time.
    """
    held: list[bytes] = []
    room = BLOCK

    def flush() -> Iterator[np.ndarray]:
        starts, words = _block_words(np.frombuffer(b" ".join(held), dtype=np.uint8))
        firsts = np.cumsum([0, *(len(x) + 1 for x in held)])
        return _sets_of(words, np.searchsorted(starts, firsts), size)

    for text in texts:
        data = (text or "").encode()
        if len(data) >= room and held:
            yield from flush()
            held, room = [], BLOCK
        if len(data) >= BLOCK:
            words = word_hashes(data)
            yield from _sets_of(words, np.array([0, len(words)]), size)
        else:
            held.append(data)
            room -= len(data) + 1
    if held:
        yield from flush()
