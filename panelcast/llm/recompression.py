"""Consistent names for stretches of words, by recompression.

A sequence of word hashes is rewritten in rounds. Each round first replaces every run of one symbol
by a single symbol, then splits the symbols by a hash bit into left and right ones and replaces every
left symbol followed by a right one by a new symbol. A new symbol's name is a hash of what it
replaces, so names agree across all documents without exchanging any table of names.

Whether two neighbours are merged depends on nothing but these two. Equal stretches of words are
therefore rewritten alike but for the symbols at their ends, and what remains certain after trimming
the ends in every round is their core. The core of a long enough stretch keeps symbols that stand
for many words: an anchor that each copy of the stretch is sure to hold.
"""

from __future__ import annotations

import numpy as np

from panelcast.llm.words import mix

_RUN = np.uint64(0xA24BAED4963EE407)
_PAIR = np.uint64(0x9FB21C651E98DF25)
ROUNDS = 40
#: Rewriting a stretch ends when its core would keep fewer symbols. More symbols to choose from make
#: neighbouring stretches agree on an anchor more often; fewer make an anchor stand for more words.
CHOICE = 8


def window_anchors(words: np.ndarray, width: int, choice: int = CHOICE) -> np.ndarray:
    """Two names for each run of ``width`` words, as rows, by its first word's position.

    Equal runs have equal names, and runs that start close together mostly share them: the symbols
    with the smallest and the largest hash in the core of the last round that leaves the core
    ``choice`` symbols.
    """
    n = max(0, len(words) - width + 1)
    symbols = words
    low, high = np.arange(n), np.arange(n) + width
    anchors = np.zeros((2, n), np.uint64)
    rows = np.arange(n)
    for turn in range(ROUNDS):
        fresh = np.append(True, symbols[1:] != symbols[:-1])
        run = np.cumsum(fresh) - 1
        start = np.flatnonzero(fresh)
        length = np.diff(np.append(start, len(symbols))).astype(np.uint64)
        named = symbols[start]
        named = np.where(length > 1, mix(named + length * _RUN), named)
        next_low, next_high = run[low] + 1, run[high - 1]

        right = (mix(named ^ np.uint64(turn + 1)) >> np.uint64(63)).astype(bool)
        joined = np.zeros(len(named), dtype=bool)
        joined[1:] = right[1:] & ~right[:-1]                  # merged into the symbol before it
        place = np.cumsum(~joined) - 1
        kept = np.flatnonzero(~joined)
        heads = joined[np.minimum(kept + 1, len(named) - 1)] & (kept + 1 < len(named))
        merged = named[kept]
        merged[heads] = mix(merged[heads] * _PAIR + named[kept[heads] + 1])
        some = next_low < next_high
        next_low = next_low + (some & right[np.minimum(next_low, len(named) - 1)])
        next_high = next_high - (some & ~right[next_high - 1])
        new_low, new_high = place[np.minimum(next_low, len(place) - 1)], place[next_high - 1] + 1
        some &= new_high - new_low >= choice

        done = ~some
        anchors[:, rows[done]] = extremes(symbols, low[done], high[done])
        rows = rows[some]
        if not len(rows):
            break
        low, high = new_low[some], new_high[some]
        symbols = merged
    else:
        anchors[:, rows] = extremes(symbols, low, high)
    return anchors


def extremes(symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The smallest and the largest scrambled symbol in each non-empty range, as two rows."""
    out = np.zeros((2, len(low)), np.uint64)
    if not len(low):
        return out
    least = most = mix(symbols)
    size, step = high - low, 1
    while True:
        # least and most hold the extremes of the ``step`` symbols from each position on
        at = np.flatnonzero((size >= step) & (size < 2 * step))
        out[0, at] = np.minimum(least[low[at]], least[high[at] - step])
        out[1, at] = np.maximum(most[low[at]], most[high[at] - step])
        if not (size >= 2 * step).any():
            return out
        least = np.append(np.minimum(least[:-step], least[step:]), least[-step:])
        most = np.append(np.maximum(most[:-step], most[step:]), most[-step:])
        step *= 2
