"""Column-wise construction of the Burrows-Wheeler transform of many texts.

All texts grow together from their ends: each round puts one more symbol before
every text and updates the sorted suffixes of the collection and the common
prefix of each suffix with the one before it.  A symbol is a block of ``stride``
bytes, and each text takes part once for every phase of the blocks, so every
byte still starts a suffix while a window of 400 bytes takes ten rounds.

Suffixes and common prefixes lie in files that each round reads and rewrites
from start to end.
"""

from __future__ import annotations

import tempfile
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cadenza.llm import arrays


class _Column:
    """An array in a file, read and rewritten from start to end."""

    def __init__(self, path: Path, values: np.ndarray) -> None:
        self.file, self.type = path.open("w+b", buffering=0), values.dtype
        self.write(values)

    def read(self) -> np.ndarray:
        values = np.empty(self.length, self.type)
        self.file.seek(0)
        self.file.readinto(values)
        return values

    def write(self, *parts: np.ndarray) -> None:
        self.length = sum(map(len, parts))
        self.file.seek(0)
        for values in parts:
            self.file.write(values.astype(self.type, copy=False))


def _block_numbers(data: np.ndarray, stride: int) -> np.ndarray:
    """A number from 1 on for the block of ``stride`` bytes at each place; two
    blocks have the same if their bytes are equal."""
    blocks = np.ascontiguousarray(sliding_window_view(data, stride)) if len(data) >= stride else np.zeros((0, stride), np.uint8)
    named = pa.Array.from_buffers(pa.binary(stride), len(blocks), [None, pa.py_buffer(blocks)]).dictionary_encode()
    kind = np.uint16 if len(named.dictionary) < (1 << 16) - 1 else np.uint32
    return np.asarray(named.indices).astype(kind) + kind(1)


def _range_min(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least value from each ``first`` to each ``last``, both included."""
    least = np.zeros(len(first), values.dtype)
    # Most ranges hold a 0 and need no search.
    zeros = np.cumsum(values == 0, dtype=np.int32)
    above_zero = np.flatnonzero((zeros[last] == zeros[first]) & (values[first] > 0))
    if not len(above_zero):
        return least
    first, last = first[above_zero], last[above_zero]
    level = np.log2(last - first + 1).astype(np.int64)
    table = [values]
    for k in range(int(level.max())):
        above = table[-1]
        table.append(above.copy())
        table[-1][: len(above) - (1 << k)] = np.minimum(above[: len(above) - (1 << k)], above[1 << k :])
    stacked = np.stack(table)
    least[above_zero] = np.minimum(stacked[level, first], stacked[level, last - (1 << level) + 1])
    return least


def repeated_windows(bodies: list[bytes], counts: np.ndarray, size: int) -> np.ndarray:
    """For each window of ``size`` bytes of each text, in order, whether it
    also starts anywhere else in the shard, the same text included."""
    stride = max(d for d in range(1, min(40, size) + 1) if size % d == 0)
    rounds = size // stride
    data = np.frombuffer(b"".join(bodies), np.uint8)
    lengths = np.array([len(b) for b in bodies])
    begins = np.cumsum(lengths) - lengths
    # 0 stands before a text.  Any order of the numbers brings equal suffixes together.
    numbers = _block_numbers(data, stride)
    # One place more in each text, for the suffix after its last byte.
    first = begins + np.arange(len(bodies))
    text = np.repeat(np.arange(len(bodies)), lengths + 1)
    before = np.zeros(len(text), numbers.dtype)
    tail = np.minimum(lengths, stride)
    has_block = arrays.ranges(first + stride, np.maximum(lengths - stride + 1, 0))
    before[has_block] = numbers[has_block - text[has_block] - stride]
    empty = arrays.ranges(first + lengths + 1 - tail, tail)
    with tempfile.TemporaryDirectory(prefix="columns-") as folder:
        suffixes = _Column(Path(folder, "suffixes"), empty.astype(np.int32))
        prefixes = _Column(Path(folder, "prefixes"), np.zeros(len(empty), np.uint16))
        for _ in range(int(lengths.max()) // stride):
            old, common = suffixes.read(), prefixes.read()
            transform = before[old]
            order = np.argsort(transform, kind="stable")
            order = order[np.searchsorted(transform[order], 1) :]
            symbol = transform[order]
            alike = np.flatnonzero(symbol[1:] == symbol[:-1]) + 1
            longer = np.zeros(len(order), np.uint16)
            longer[alike] = np.minimum(_range_min(common, order[alike - 1] + 1, order[alike]), 65534) + 1
            suffixes.write(empty, old[order] - stride)
            prefixes.write(np.zeros(len(empty), np.uint16), longer)
        old, common = suffixes.read(), prefixes.read()
    shared = common >= min(rounds, 65535)
    found = np.zeros(len(text), bool)
    found[old] = shared | np.append(shared[1:], False)
    return found[arrays.ranges(first, counts)]
