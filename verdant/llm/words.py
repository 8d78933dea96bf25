"""Words of whole texts as numpy arrays.

Splitting hundreds of millions of words one Python string at a time is too
slow, so the operators here look at the UTF-8 bytes of many texts at once.
Every separator these operators use is an ASCII character, and the bytes of
non-ASCII characters are all above 127, so a word of bytes is exactly a word
of characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are handled in runs of whole rows of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of a run of texts, in order: ``data[start[i]:end[i]]`` is word i, lower-cased
    in A-Z only; text r has the words ``first[r] .. first[r + 1] - 1``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    text_at: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_runs(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut an array of texts into runs of whole texts; NULL becomes the empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_BYTES, "right")) - 1)
        yield texts.slice(at, stop - at)
        at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a run from ``text_runs`` and the offsets at which its texts start and end."""
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array, separators: bytes) -> Words:
    data, at = text_bytes(texts)
    data = _LOWER[data]
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    inside = is_word[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = at[:-1] < at[1:]
    firsts, lasts = at[:-1][filled], at[1:][filled] - 1
    starts[firsts], ends[lasts] = inside[firsts], inside[lasts]
    start = np.flatnonzero(starts)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, at), at)


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and their inverses."""
    steps = np.full((2, size), 1, np.uint64)
    steps[0, 1:], steps[1, 1:] = base, pow(base, -1, 1 << 64)
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


def _sums(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, the same wherever the values stand."""
    power, inverse = _powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    return _sums(words.data.astype(np.uint64) + np.uint64(1), words.start, words.end, 0x9E3779B97F4A7C15)


def sequence_hashes(hashes: np.ndarray, start: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Hash of the ``length`` words from each start on."""
    return _sums(hashes, start, start + length, 0xD1342543DE82EF95)


def window_starts(words: Words, length: int) -> np.ndarray:
    """First words of all windows of ``length`` words that lie within one text."""
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.start))
    return np.flatnonzero(left >= length)


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the first occurrences of all different words, and for each word its place there."""
    _, one, which = np.unique(word_hashes(words), return_index=True, return_inverse=True)
    return one, which


def endings(words: Words, chosen: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Character n-grams of the chosen words, as bytes packed into integers.

    For each byte of a word, the last ``order`` bytes up to it, where a space
    stands before the word's first byte and nothing before that space.  The
    newest byte is the lowest, so ``gram >> 8`` is its history.  Returns the
    grams and for each the place of its word in ``chosen``.
    """
    length = words.end[chosen] - words.start[chosen]
    owner = np.repeat(np.arange(len(chosen)), length)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(length) - length, length)
    at = words.start[chosen][owner] + inside
    grams = words.data[at].astype(np.uint64)
    for back in range(1, order):
        byte = np.where(inside >= back, words.data[np.maximum(at - back, 0)], 32 * (inside == back - 1))
        grams |= byte.astype(np.uint64) << np.uint64(8 * back)
    return grams, owner
