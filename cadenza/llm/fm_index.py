"""A compressed full-text index over sequences of words, searched in batches.

The Burrows-Wheeler transform of a shard is kept in a wavelet tree: one bit
vector for each bit of the word numbers, with counts for every 64 bits.
Backward search then extends many patterns by one word at a time.
"""

from __future__ import annotations

import numpy as np

from cadenza.llm import arrays


AT_ONCE = 1 << 14  # ranks found together, so that they stay in the processor's cache
BELOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """Ranks in a sequence of small integers, level by level."""

    def __init__(self, sequence: np.ndarray, symbols: int) -> None:
        self.levels = []
        self.depth = max(1, int(symbols - 1).bit_length())
        order = sequence
        for level in reversed(range(self.depth)):
            bit = (order >> level) & 1 == 1
            packed = np.packbits(bit, bitorder="little")
            packed = np.pad(packed, (0, 8 + -len(packed) % 8)).view(np.uint64)
            before = np.zeros(len(packed), np.int32)
            np.cumsum(np.bitwise_count(packed[:-1]), out=before[1:])
            self.levels.append((level, packed, before, len(bit) - int(np.count_nonzero(bit))))
            order = np.concatenate([order[~bit], order[bit]])
        # Where each symbol's run begins once all levels have sorted by their bit.
        self.base = np.zeros(1 << self.depth, np.int64)
        begins = np.flatnonzero(np.append(True, order[1:] != order[:-1]))
        self.base[order[begins]] = begins

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        found = np.empty(len(position), np.int64)
        for first in range(0, len(position), AT_ONCE):
            part = slice(first, first + AT_ONCE)
            found[part] = self._rank(symbol[part], position[part])
        return found

    def _rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        for level, packed, before, zeros in self.levels:
            block = position >> 6
            ones = before.take(block) + np.bitwise_count(packed.take(block) & BELOW.take(position & 63))
            position = np.where(symbol & (1 << level), zeros + ones, position - ones)
        return position - self.base.take(symbol)


class FmIndex:
    """Backward search for patterns of up to ``depth`` words in one shard."""

    def __init__(self, text: np.ndarray, symbols: int, depth: int) -> None:
        rank, span = text.astype(np.int64), 1
        while True:
            self.suffixes = np.argsort(rank, kind="stable")
            if span >= depth:
                break
            # Sorted by twice as many words in each round.
            ahead = np.zeros(len(text), np.int64)
            ahead[: len(text) - span] = rank[span:] + 1
            pair = rank * (len(text) + symbols + 2) + ahead
            order = np.argsort(pair, kind="stable")
            rank = np.empty(len(text), np.int64)
            rank[order] = np.cumsum(np.append(False, np.diff(pair[order]) != 0))
            span *= 2
        self.tree = WaveletTree(text[self.suffixes - 1], symbols)
        self.counts = np.bincount(text, minlength=symbols)
        self.smaller = np.cumsum(self.counts) - self.counts

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with each symbol and go on as before."""
        both = self.tree.rank(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        return self.smaller[symbol] + both[: len(low)], self.smaller[symbol] + both[len(low) :]


def matching_windows(bodies: list[bytes], counts: np.ndarray, size: int) -> np.ndarray:
    """For each window of ``size`` words of each text, in order, whether it
    also starts earlier in the shard.

    All windows are matched backwards together.  Their matching statistics end
    early: a window leaves as soon as only its own place is left.
    """
    joined = b"".join(bodies)
    offsets = np.cumsum([0, *map(len, bodies)])
    starts, ends, bounds = arrays.words(np.frombuffer(joined, np.uint8), offsets)
    numbers = arrays.word_numbers(np.frombuffer(joined, np.uint8), starts, ends)
    # One separator, numbered 0, after each text.
    text = np.insert(numbers + 1, bounds[1:], 0)
    begin = bounds[:-1] + np.arange(len(bodies))
    index = FmIndex(text, int(text.max()) + 1, size)
    place = arrays.ranges(begin, counts)
    found = np.zeros(len(place), bool)
    alive = np.arange(len(place))
    last = text[place + size - 1]
    low, high = index.smaller[last], index.smaller[last] + index.counts[last]
    for back in range(size - 1, -1, -1):
        if back < size - 1:
            low, high = index.extend(text[place[alive] + back], low, high)
        more = high - low > 1
        alive, low, high = alive[more], low[more], high[more]
        if not len(alive):
            return found
    # The earliest start in each interval of suffixes.
    lows, which = np.unique(low, return_inverse=True)
    highs = np.zeros(len(lows), np.int64)
    highs[which] = high
    cuts = np.column_stack([lows, highs]).ravel()
    earliest = np.minimum.reduceat(np.append(index.suffixes, len(text)), cuts)[::2]
    found[alive] = earliest[which] < place[alive]
    return found
