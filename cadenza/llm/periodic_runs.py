"""Periodic runs: stretches of a text that repeat the same few words.

Words are appended to a growing sequence.  Every completed block of a power of
two words becomes a catcher: it waits for its own words to come again within
the next periods that a block of its size can catch.  When they do, a square
has begun.  It is compared word by word to both sides, and from then on each
append carries on the comparison at its end, so squares grow into whole runs.

A batch of words is appended at a time, and numpy advances all catchers of one
size together; each word meets each size a fixed number of times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm import arrays

PIECE_WORDS = 1 << 20


def catcher_sizes(longest: int, times: int) -> Iterator[tuple[int, int, int]]:
    """``(block, shortest, longest period)`` until ``times`` periods no longer
    fit in ``longest`` words.

    A run of ``times`` periods holds a whole block within its first
    ``times - 1`` periods, wherever it starts.  No period of one entry is a
    multiple of another one there.
    """
    period = 1
    while period * times <= longest:
        block = 1 << (((times - 1) * period + 1) // 2).bit_length() - 1
        last = min(2 * period - 1, (4 * block - 2) // (times - 1))
        yield block, period, last
        period = last + 1


class RunCatcher:
    """The runs of a growing sequence of word numbers, each with its smallest
    period: at least ``times`` periods and ``least`` words long."""

    def __init__(self, times: int = 4, least: int = 6) -> None:
        self.times, self.least = times, least
        self.words = np.zeros(0, np.int64)
        self.start, self.end, self.period = (np.zeros(0, np.int64) for _ in range(3))

    def _advance(self, at: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
        """Move each place on while its word equals the one a period later."""
        at, active, width = at.copy(), np.arange(len(at)), 8
        while len(active):
            here = at[active][:, None] + step * np.arange(width)
            there = here + period[active][:, None]
            inside = (here >= 0) & (there < len(self.words))
            same = inside & (self.words[np.where(inside, here, 0)] == self.words[np.where(inside, there, 0)])
            went = np.where(same.all(axis=1), width, same.argmin(axis=1))
            at[active] += step * went
            active = active[went == width]
            width = min(2 * width, max(8, (1 << 20) // max(1, len(active))))
        return at

    def append(self, words: np.ndarray, longest: int) -> None:
        """Add words; ``longest`` bounds the length of a run so far."""
        known = len(self.words)
        self.words = np.concatenate([self.words, words])
        growing = self.end == known
        if growing.any():
            at = self._advance(self.end[growing] - self.period[growing], self.period[growing], 1)
            self.end[growing] = at + self.period[growing]
        spread = arrays.mix(self.words.astype(np.uint64) + np.uint64(1))
        for block, low, high in catcher_sizes(longest, self.times):
            # The first block that still waited for words, and the one before it.
            begin = max(0, (known - high - block) // block - 1) * block
            hashes = arrays.RangeHash(spread[begin:]).rolling(block)
            if len(hashes) <= low:
                continue
            waiting = hashes[::block]
            later = np.pad(hashes[low:], (0, high - low + block))
            caught = sliding_window_view(later, high - low + 1)[::block][: len(waiting)] == waiting[: -(-len(later) // block), None]
            fresh = caught.copy()
            fresh[1:] &= ~caught[:-1]
            row, column = np.nonzero(fresh)
            at, period = begin + row * block, column + low
            new = at + period + block > known
            at, period = at[new], period[new]
            # Within a run of a smaller period there is no other one of this size.
            reach = self._reach(low)
            outside = reach[at] < at + period + block
            at, period = at[outside], period[outside]
            if not len(at):
                continue
            start = self._advance(at - 1, period, -1) + 1
            end = self._advance(at, period, 1) + period
            real = (end > at + period) & ((end - start >= self.times * period) | (end == len(self.words))) & (reach[start] < end)
            found = np.unique(np.column_stack([start, end, period])[real], axis=0)
            old = np.column_stack([self.start, self.end, self.period])
            self.start, self.end, self.period = np.unique(np.concatenate([old, found]), axis=0).T

    def _reach(self, below: int) -> np.ndarray:
        """How far the known runs of a period ``below`` this go that start at
        or before each word."""
        reach = np.zeros(len(self.words) + 1, np.int64)
        whole = (self.end - self.start >= self.times * self.period) & (self.period < below)
        np.maximum.at(reach, self.start[whole], self.end[whole])
        return np.maximum.accumulate(reach)

    def runs(self) -> np.ndarray:
        """Start, length and period of each run, in this order."""
        length = self.end - self.start
        long_enough = length >= np.maximum(self.least, self.times * self.period)
        found = np.column_stack([self.start, length, self.period])[long_enough]
        # A stretch that was caught with a multiple of its period counts once.
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        again = (found[1:, :2] == found[:-1, :2]).all(axis=1)
        found = found[np.append(True, ~again)[: len(found)]]
        return found[np.lexsort((found[:, 2], found[:, 0]))]


def text_runs(data: np.ndarray, offsets: np.ndarray, times: int = 4, least: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """The runs of several texts, with the number of each one's text; starts
    are word numbers within the text."""
    starts, ends, bounds = arrays.words(data, offsets)
    numbers = arrays.word_numbers(data, starts, ends)
    # A number of its own after each text keeps runs within it.
    texts = len(bounds) - 1
    joined = np.insert(numbers + texts, bounds[1:], np.arange(texts))
    longest = int(np.diff(bounds).max(initial=0))
    catcher = RunCatcher(times, least)
    for i in range(0, len(joined), PIECE_WORDS):
        catcher.append(joined[i : i + PIECE_WORDS], longest)
    runs = catcher.runs()
    first = bounds[:-1] + np.arange(texts)
    text = np.searchsorted(first, runs[:, 0], "right") - 1
    runs[:, 0] -= first[text]
    return text, runs


def _collapsed(text: bytes, runs: np.ndarray) -> bytes:
    """The words that no run holds after its first period, joined by one space."""
    words = text.split()
    if len(runs):
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
    return b" ".join(words)


RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def collapse_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", times: int = 4, least: int = 6
) -> DataFrame:
    """One row per document: its id, its ``runs`` and its text with only the
    first period of each run, words joined by one space.

    A run has at least ``times`` periods and ``least`` words, is as long as it
    can be and counts with its smallest period.  Words are anything but ASCII
    white space, numbered from 0.  Null and empty texts have no runs and an
    empty text; repeated rows and rows without an id are kept.  Other columns
    are not read.
    """

    def run(batches):
        for batch in batches:
            texts = batch.column("text")
            for a, b, data, offsets in arrays.chunks(texts):
                text, runs = text_runs(data, offsets, times, least)
                bounds = np.searchsorted(text, np.arange(b - a + 1))
                raw = data.tobytes()
                kept = [
                    _collapsed(raw[i:j], runs[k:m])
                    for i, j, k, m in zip(offsets[:-1].tolist(), offsets[1:].tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
                ]
                fields = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(a, b - a), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), fields), pa.array(kept, pa.string())],
                    ["id", "runs", "kept"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    made = rows.mapInArrow(run, f"id {kind}, runs {RUNS}, kept string")
    return made.select(F.col("id").alias(id_col), "runs", F.col("kept").alias(text_col))
