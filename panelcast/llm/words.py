"""Words of many texts at once: spans and 64-bit hashes computed on Arrow string buffers.

All word definitions used here separate words by ASCII characters only, so UTF-8 texts can be cut
byte by byte. A word's hash is a polynomial over its bytes, taken from running sums, which costs a
few array operations per batch whatever the words are. Equal words have equal hashes; different
words share one with a probability near 2**-64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_MIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

#: Bytes as they are, and with A-Z lower-cased.
SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME.copy()
LOWER[65:91] += 32

#: True for bytes inside a word: everything but white space, or letters, digits and non-ASCII.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True

_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed bijective scrambling of 64-bit integers."""
    x = x ^ (x >> np.uint64(30))
    x = x * _MIX[0]
    x = x ^ (x >> np.uint64(27))
    x = x * _MIX[1]
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64, kept for the next batch."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(16, (n - 1).bit_length())
        step = np.full(size, base, dtype=np.uint64)
        step[0] = 1
        have = _powers[base] = np.multiply.accumulate(step)
    return have[:n]


def running_sums(symbols: np.ndarray) -> np.ndarray:
    """What :func:`span_hashes` takes its hashes from."""
    total = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(symbols * _power(_BASE, len(symbols)), out=total[1:])
    return total


def span_hashes(symbols: np.ndarray, start: np.ndarray, end: np.ndarray, total: np.ndarray | None = None) -> np.ndarray:
    """Hash of symbols[start:end] for each pair, over 64-bit symbols; ``total`` saves computing the sums again."""
    if total is None:
        total = running_sums(symbols)
    inverse = _power(_INVERSE, len(symbols) + 1)
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of a batch of texts: hashes and byte spans in text order, and each text's first word."""

    data: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


#: A 64-bit symbol for each byte.
BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after the other and the n + 1 offsets; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, inside: np.ndarray = NOT_SPACE, fold: np.ndarray = SAME) -> Words:
    """Cut every text into its maximal runs of ``inside`` bytes; hashes are of the ``fold``-ed bytes."""
    data, offsets = text_buffer(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    word = np.zeros(n + 1, dtype=bool)
    word[:n] = inside[data]
    begins = word[:n].copy()
    begins[1:] &= ~word[:n - 1]
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < n)]
    begins[cut] = word[cut]                 # a word never runs on into the next text
    ends = word[:n] & ~word[1:]
    ends[cut - 1] = word[cut - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = span_hashes(BYTE[fold][data], start, end)
    return Words(data, hashes, start, end, np.searchsorted(start, offsets))


def window_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within one text, and each text's first run."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    runs = np.concatenate([[0], np.cumsum(counts)])
    start = np.arange(runs[-1]) + np.repeat(first[:-1] - runs[:-1], counts)
    return span_hashes(hashes, start, start + width), runs


def word_counts_per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many of each text's words are flagged."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]
