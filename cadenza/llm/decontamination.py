"""Benchmark decontamination: find test items inside training documents.

Windows of an item's size that share at least two runs of three words with it
are embedded by random walks (the CGK embedding), which turn few edits into few
differing places.  Samples of those places, drawn again and again, pick the
candidates, and an exact edit distance over words decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm import arrays

SEED_WORDS = 3
ITEMS_AT_ONCE = 20_000
RECALL = 0.999
SAMPLED_PLACES = 2
ALIKE_PLACES = 0.4  # least share of equal places expected within the edit limit

# Words are runs of ASCII letters and digits and of bytes beyond ASCII.
_GAPS = np.ones(256, bool)
_GAPS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass(frozen=True)
class Items:
    """Words of all items as hashes, their bounds and edit limits, and the
    places of every run of three words, sorted by its hash."""

    words: np.ndarray
    bounds: np.ndarray
    edits: np.ndarray
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_place: np.ndarray


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lower = _LOWER[data]
    starts, ends, bounds = arrays.words(lower, offsets, _GAPS)
    return arrays.word_hashes(lower, starts, ends), bounds


def prepare(texts: pa.Array, similarity: float) -> Items:
    if not 2 / 3 < similarity <= 1:
        raise ValueError("similarity must be above 2/3 and at most 1: with more edits no run of words stays whole")
    parts = [_words(data, offsets) for _, _, data, offsets in arrays.chunks(texts, 1 << 40)]
    words, bounds = parts[0] if parts else (np.zeros(0, np.uint64), np.zeros(1, np.int64))
    size = np.diff(bounds)
    # So few edits that two runs of three words stay whole.
    edits = np.clip(np.minimum(((1 - similarity) * size + 1e-9).astype(np.int64), (size - SEED_WORDS - 1) // SEED_WORDS), 0, None)
    seeds = arrays.RangeHash(words).rolling(SEED_WORDS)
    item = np.repeat(np.arange(len(size)), size)[: len(seeds)]
    whole = np.arange(len(seeds)) + SEED_WORDS <= bounds[item + 1]
    order = np.flatnonzero(whole)[np.argsort(seeds[whole], kind="stable")]
    return Items(words, bounds, edits, seeds[order], item[order], order - bounds[item[order]])


def _embed(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, places: np.ndarray, seed: int) -> np.ndarray:
    """What a random walk over each window shows at the given places.  A walk
    has three steps a word; the word it stands on decides if it moves on."""
    at, out = np.zeros(len(starts), np.int64), np.zeros(places.shape, np.uint64)
    for step in range(int(places.max()) + 1):
        inside = at < sizes
        here = np.where(inside, words[np.minimum(starts + at, len(words) - 1)], 0)
        row, column = np.nonzero(places == step)
        out[row, column] = here[row]
        at += (arrays.mix(here + np.uint64(seed * 1_000_003 + step)) >> np.uint64(63)).astype(np.int64)
    return out


def _alike(items: Items, words: np.ndarray, item: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows fall into one bucket with their item in some repetition."""
    found = np.zeros(len(item), bool)
    repetitions = int(np.ceil(np.log(1 - RECALL) / np.log(1 - ALIKE_PLACES**SAMPLED_PLACES)))
    sizes = np.diff(items.bounds)
    for seed in range(repetitions):
        left = np.flatnonzero(~found)
        if not len(left):
            break
        own = item[left]
        draw = np.random.default_rng(seed).random((len(sizes), SAMPLED_PLACES))[own]
        places = (draw * 2 * sizes[own][:, None]).astype(np.int64)
        window = _embed(words, starts[left], np.minimum(sizes[own], len(words) - starts[left]), places, seed)
        found[left] = (window == _embed(items.words, items.bounds[own], sizes[own], places, seed)).all(axis=1)
    return found


def _edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Least edits that turn ``item`` into a part of ``text``, with that part's
    first word and end."""
    steps = np.arange(len(text) + 1)
    cost, origin = np.zeros(len(text) + 1, np.int64), steps.copy()
    wide = len(text) + 1
    for i, word in enumerate(item, 1):
        # Cost and origin in one number, so that the least cost wins.
        old = cost * wide + origin
        new = old + wide
        new[1:] = np.minimum(new[1:], old[:-1] + np.where(text == word, 0, wide))
        new = np.minimum.accumulate(new - steps * wide) + steps * wide
        cost, origin = new // wide, new % wide
    end = int(cost.argmin())
    return int(cost[end]), int(origin[end]), end


def leaks(items: Items, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Text, item, first word, words and edits of every item found in a text."""
    words, bounds = _words(data, offsets)
    if len(words) < SEED_WORDS or not len(items.seeds):
        return []
    grams = arrays.RangeHash(words).rolling(SEED_WORDS)
    marked = np.zeros(1 << 20, bool)
    marked[items.seeds >> np.uint64(44)] = True
    at = np.flatnonzero(marked[grams >> np.uint64(44)])
    first, last = np.searchsorted(items.seeds, grams[at]), np.searchsorted(items.seeds, grams[at], "right")
    seed = arrays.ranges(first, last - first)
    at = np.repeat(at, last - first)
    text = np.searchsorted(bounds, at, "right") - 1
    whole = at + SEED_WORDS <= bounds[text + 1]
    at, text, seed = at[whole], text[whole], seed[whole]
    item, start = items.seed_item[seed], at - items.seed_place[seed]
    order = np.lexsort((start, item, text))
    text, item, start = text[order], item[order], start[order]
    near = (text[1:] == text[:-1]) & (item[1:] == item[:-1]) & (np.diff(start) <= items.edits[item[1:]])
    size = np.diff(items.bounds)
    # A second shared run close by, or an item too short to have two.
    keep = np.append(near, False) | np.append(False, near) if len(start) else np.zeros(0, bool)
    keep |= size[item] <= SEED_WORDS
    repeated = np.append(False, near & (np.diff(start) == 0)) if len(start) else keep
    text, item, start = text[keep & ~repeated], item[keep & ~repeated], start[keep & ~repeated]
    start = np.maximum(start, bounds[text])
    alike = _alike(items, words, item, start) if len(item) else np.zeros(0, bool)
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for t, i, s in zip(text[alike].tolist(), item[alike].tolist(), start[alike].tolist(), strict=True):
        limit = int(items.edits[i])
        if best.get((t, i), (limit + 1,))[0] == 0:
            continue
        a, b = max(bounds[t], s - limit), min(bounds[t + 1], s + size[i] + limit)
        edits, begin, end = _edit_distance(items.words[items.bounds[i] : items.bounds[i + 1]], words[a:b])
        if edits <= limit and edits < best.get((t, i), (limit + 1,))[0]:
            best[t, i] = (edits, int(a - bounds[t]) + begin, end - begin)
    return [(t, i, begin, n, edits) for (t, i), (edits, begin, n) in sorted(best.items())]


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, similarity: float):
    """The items' ids and their prepared words, a bounded number at a time."""
    table = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("text is not null")
    blocks = max(1, -(-table.count() // ITEMS_AT_ONCE))
    for block in range(blocks):
        part = table.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        yield part.column("item").combine_chunks(), prepare(part.column("text").combine_chunks(), similarity)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", similarity: float = 0.8,
) -> DataFrame:
    """One row for each document and item found in it: both ids, the first word
    and number of words of the closest passage, and its ``edits``.

    Words are runs of letters and digits, compared without case.  Up to
    ``1 - similarity`` of an item's words may be changed, added or left out;
    items of under seven words must match exactly, and those of under three
    words are not looked for.  Null texts hold nothing; repeated rows are
    reported each.
    """
    docs = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    kinds = docs.schema["_id"].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    found = None
    for ids, items in _blocks(benchmark, item_col, item_text_col, similarity):

        def run(batches, ids=ids, items=items):
            for batch in batches:
                for a, _, data, offsets in arrays.chunks(batch.column("_text")):
                    if rows := leaks(items, data, offsets):
                        text, item, *rest = (pa.array(c, pa.int64()) for c in zip(*rows, strict=True))
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("_id").slice(a).take(text), ids.take(item), *(c.cast(pa.int32()) for c in rest)],
                            ["_id", "_item", "first_word", "n_words", "edits"],
                        )

        part = docs.mapInArrow(run, f"_id {kinds[0]}, _item {kinds[1]}, first_word int, n_words int, edits int")
        found = part if found is None else found.union(part)
    return found.withColumnsRenamed({"_id": id_col, "_item": item_col})


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """``docs`` without the rows that :func:`find_leaks` would report."""
    names = docs.columns
    docs = docs.toDF(*[f"c{i}" for i in range(len(names))])
    source = f"c{[n.lower() for n in names].index(text_col.lower())}"
    for _, items in _blocks(benchmark, "item_id", "text", similarity):

        def run(batches, items=items):
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for a, _, data, offsets in arrays.chunks(batch.column(source)):
                    clean[[a + row[0] for row in leaks(items, data, offsets)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs.toDF(*names)
