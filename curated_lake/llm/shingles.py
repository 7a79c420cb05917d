"""Hashed sets of word shingles, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from curated_lake.llm.common import ASCII_LOWER

WORDS = 5
#: Bytes of text hashed together; the arrays take some fifty times as much memory.
SLICE_BYTES = 1 << 18

_random = np.random.default_rng(20_240_229)
_BYTE = _random.integers(1, 2**63, size=256, dtype=np.uint64)
_STEP = np.uint64(int(_random.integers(1, 2**62)) * 2 + 1)
_UNSTEP = np.uint64(pow(int(_STEP), -1, 2**64))
_PLACE = _random.integers(1, 2**63, size=WORDS, dtype=np.uint64) | np.uint64(1)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base)]), dtype=np.uint64)


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text of bytes starts, and its hash."""
    word = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    running = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * powers(_STEP, len(data))[:-1], dtype=np.uint64)])
    hashes = (running[ends] - running[starts]) * powers(_UNSTEP, len(data))[starts]
    return starts, mix(hashes + (ends - starts).astype(np.uint64))


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """The sorted set of hashed shingles of each text.

    Words are runs of characters other than ASCII white space, A-Z lower-cased. A text of
    fewer than five words has one shingle, all its words; one without words has none.
    """
    begin = 0
    while begin < len(texts):
        batch, size = [], 0
        while begin < len(texts) and size < SLICE_BYTES:
            batch.append(texts[begin].encode().translate(ASCII_LOWER))
            size, begin = size + len(batch[-1]) + 1, begin + 1
        starts, words = hash_words(np.frombuffer(b"\n".join(batch), dtype=np.uint8))
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(b) + 1 for b in batch)]))
        whole = np.zeros(max(0, len(words) - WORDS + 1), dtype=np.uint64)
        for k in range(WORDS):
            whole += words[k : k + len(whole)] * _PLACE[k]
        whole = mix(whole)
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            n = last - first
            if n >= WORDS:
                yield np.unique(whole[first : last - WORDS + 1])
            elif n:
                yield mix((words[first:last] * _PLACE[:n]).sum(dtype=np.uint64, keepdims=True) + np.uint64(n))
            else:
                yield np.zeros(0, dtype=np.uint64)
