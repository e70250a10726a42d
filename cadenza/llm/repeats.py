"""Where whole windows of text repeat across a corpus, found without comparing
all documents.

A window is ``size`` consecutive symbols (words or bytes).  Every window takes
as its anchor the smallest hash among its runs of ``anchor`` symbols, so equal
windows have equal anchors wherever they occur.  Consecutive windows with the
same anchor form a fragment.  Three passes follow:

1. :func:`repeated_fragments` brings the fragments of each anchor together by
   hash.  The first two copies of a fragment stay open, as do fragments that
   differ or repeat within themselves; further copies follow the first two.
2. :func:`open_fragments` cuts the text of those fragments and deals it out by
   anchor, for an index that compares the windows exactly.
3. :func:`with_ranges` returns the repeated windows to their documents.

Within a task, third and later copies of a fragment are settled before the
shuffle, so a group of copies sends two rows per task to its anchor.

A short passage that many documents share, each with its own text around it,
would gather a different fragment of every such document under one anchor.
:func:`crowded_anchors` marks these anchors in a table of fixed size.  Their
fragments are cut into single windows, dealt out by a hash of the whole window
instead; so are those of a few others that share their place in the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm import arrays
from cadenza.session import save_shared


@dataclass(frozen=True)
class Windows:
    """``size`` symbols a window, ``anchor`` symbols an anchor, at most
    ``longest`` windows in a fragment."""

    size: int
    anchor: int
    longest: int
    by_word: bool


# An anchor is crowded if one in SAMPLE documents hold CROWD different fragments
# of it.  One that slips through has rarely more than 20 * SAMPLE fragments.
SAMPLE = 50
CROWD = 8
PLACES = 1 << 22

# A document is known by its id and a hash of its text, so rows that repeat an
# id, or have none, stay apart unless they are equal throughout.
KEY = ["_doc", "_tag"]


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.withColumns(
        {"_doc": F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))), "_tag": F.hash(F.col(text_col))}
    )


def _marked(crowded: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Whether the bit of each anchor's place is set."""
    place = (anchors & np.uint64(PLACES - 1)).astype(np.int64)
    return (crowded[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _fragments(symbols: np.ndarray, bounds: np.ndarray, w: Windows, crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, first window, windows, anchor and body hash of each
    fragment, and whether its anchor occurs twice within it.  Windows whose
    anchor is marked in ``crowded`` stand alone, with a hash of their own for anchor."""
    counts = np.diff(bounds) - w.size + 1
    has = counts > 0
    if not has.any():
        none = np.zeros(0, np.int64)
        return none, none, none, none, none, none.astype(bool)
    hashes = arrays.RangeHash(symbols)
    grams, width = hashes.rolling(w.anchor), w.size - w.anchor + 1
    anchors = arrays.sliding_min(grams, width)
    first, stop = bounds[:-1][has], bounds[:-1][has] + counts[has]
    edge = np.zeros(len(anchors) + 1, np.int8)
    edge[first] += 1
    edge[stop] -= 1
    begins = np.empty(len(anchors), bool)
    begins[0] = True
    np.not_equal(anchors[1:], anchors[:-1], out=begins[1:])
    begins[first] = True
    begins &= np.cumsum(edge[:-1], dtype=np.int8) > 0
    starts = np.flatnonzero(begins)
    text = np.searchsorted(first, starts, "right") - 1
    lengths = np.minimum(np.append(starts[1:], len(anchors)), stop[text]) - starts
    alone = _marked(crowded, anchors[starts])
    longest = np.where(alone, 1, w.longest)
    pieces = -(-lengths // longest)
    if (pieces > 1).any():
        nth = arrays.ranges(np.zeros(len(pieces), np.int64), pieces)
        starts, text, lengths, longest, alone = (np.repeat(x, pieces) for x in (starts, text, lengths, longest, alone))
        starts, lengths = starts + nth * longest, np.minimum(longest, lengths - nth * longest)
    body = hashes.of(starts, starts + lengths + w.size - 1)
    dealt = np.where(alone, arrays.mix(anchors[starts] + body), anchors[starts])
    # Grams that are the anchor of some window; equal neighbours among them
    # mean text that repeats within one fragment.
    low = np.pad(~anchors, width - 1, constant_values=~np.uint64(0))
    at = np.flatnonzero(grams == ~arrays.sliding_min(low, width))
    pairs = np.flatnonzero(grams[at[1:]] == grams[at[:-1]])
    nearest = np.append(pairs, -1)[np.searchsorted(pairs, np.searchsorted(at, starts))]
    inner = (lengths > 1) & (nearest >= 0) & (np.append(at, 0)[nearest + 1] < starts + lengths + width - 1)
    return (np.flatnonzero(has)[text], starts - first[text], lengths,
            dealt.view(np.int64), body.view(np.int64), inner)


FRAGMENT = "anchor long, body long, _doc long, _tag int, start int, n int, inner boolean"


def _same_as_before(*columns: np.ndarray) -> np.ndarray:
    same = np.ones(len(columns[0]), bool)
    same[:1] = False
    for c in columns:
        same[1:] &= c[1:] == c[:-1]
    return same


def _third_or_later(*columns: np.ndarray) -> np.ndarray:
    same = _same_as_before(*columns)
    same[1:] &= same[:-1].copy()
    return same


def _cut(w: Windows, crowded: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fragments of each batch.  Of equal fragments the earliest two keep their
    anchor and go on; the later ones are repeats already."""

    def run(batches):
        for batch in batches:
            docs, tags = (np.asarray(batch.column(c)) for c in KEY)
            for a, b, data, offsets in arrays.chunks(batch.column("_text")):
                if w.by_word:
                    starts, ends, bounds = arrays.words(data, offsets)
                    symbols = arrays.word_hashes(data, starts, ends)
                else:
                    symbols, bounds = arrays.byte_symbols(data), offsets
                text, start, n, anchor, body, inner = _fragments(symbols, bounds, w, crowded)
                doc, tag = docs[a:b][text], tags[a:b][text]
                order = np.lexsort((start, tag, doc, body, anchor))
                anchor, body, doc, tag, start, n, inner = (x[order] for x in (anchor, body, doc, tag, start, n, inner))
                fresh = ~_same_as_before(anchor, body, doc, tag, start)
                anchor, body, doc, tag, start, n, inner = (x[fresh] for x in (anchor, body, doc, tag, start, n, inner))
                later = _third_or_later(anchor, body)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor, mask=later), pa.array(body), pa.array(doc), pa.array(tag, pa.int32()),
                     pa.array(start, pa.int32()), pa.array(n, pa.int32()), pa.array(inner)],
                    ["anchor", "body", *KEY, "start", "n", "inner"],
                )

    return run


FOUND = "anchor long, _doc long, _tag int, start int, n int"


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated fragments without an anchor, and with it those to compare by text."""
    table = arrays.gather(batches)
    if table is None:
        return
    alone = np.asarray(table.column("anchor").is_null())
    anchor = np.asarray(table.column("anchor").fill_null(0))
    body, doc, tag, start, n, inner = (np.asarray(table.column(c)) for c in ("body", *KEY, "start", "n", "inner"))
    del table
    order = np.lexsort((start, tag, doc, body, anchor, alone))
    order = order[~_same_as_before(*(x[order] for x in (anchor, body, doc, tag, start, alone)))]
    anchor, body, doc, tag, start, n, inner, alone = (x[order] for x in (anchor, body, doc, tag, start, n, inner, alone))
    later = _third_or_later(anchor, body, alone) | alone
    group = np.cumsum(~_same_as_before(anchor, alone)) - 1
    keep = (np.bincount(group, ~later) > 1)[group] | inner | later
    yield pa.RecordBatch.from_arrays(
        [pa.array(anchor[keep], mask=later[keep]), *(pa.array(x[keep]) for x in (doc, tag, start, n))],
        ["anchor", *KEY, "start", "n"],
    )


def crowded_anchors(keyed_docs: DataFrame, text_col: str, w: Windows) -> np.ndarray:
    """Anchors with too many different fragments for one task, as one bit for
    each of ``PLACES`` places, half a megabyte at any size of the corpus."""
    found = (
        keyed_docs.where(F.pmod(F.xxhash64(*KEY), F.lit(SAMPLE)) == 0)
        .select(*KEY, F.col(text_col).alias("_text"))
        .mapInArrow(_cut(w, np.zeros(PLACES // 8, np.uint8)), FRAGMENT)
        .where("anchor is not null")
        .groupBy("anchor").agg(F.countDistinct("body").alias("bodies"))
        .where(F.col("bodies") >= CROWD)
    )
    places = found.select(F.col("anchor").bitwiseAND(PLACES - 1).cast("int").alias("place")).distinct().toArrow().column("place")
    marks = np.zeros(PLACES, np.uint8)
    marks[np.asarray(places, np.int64)] = 1
    return np.packbits(marks, bitorder="little")


def repeated_fragments(keyed_docs: DataFrame, text_col: str, w: Windows) -> DataFrame:
    """Fragments that repeat earlier ones, and open ones (with an anchor) whose
    windows may also lie in other fragments of that anchor."""
    found = (
        keyed_docs.select(*KEY, F.col(text_col).alias("_text"))
        .mapInArrow(_cut(w, crowded_anchors(keyed_docs, text_col, w)), FRAGMENT)
        .repartition(F.coalesce("anchor", F.xxhash64(*KEY, "start")))
        .mapInArrow(_settle, FOUND)
    )
    return save_shared(found, "repeats")


BODY = "anchor long, _doc long, _tag int, start int, n int, body binary"


def _bodies(w: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        seen: set[tuple] = set()  # documents that occur twice are cut once
        for batch in batches:
            out: list[tuple] = []
            for doc, tag, text, spans in zip(*(batch.column(c) for c in (*KEY, "_text", "spans")), strict=True):
                if (key := (doc.as_py(), tag.as_py())) in seen:
                    continue
                seen.add(key)
                data = text.as_buffer().to_pybytes()
                symbols = data.split() if w.by_word else data
                for s in spans.as_py():
                    body = symbols[s["start"] : s["start"] + s["n"] + w.size - 1]
                    out.append((s["anchor"], *key, s["start"], s["n"],
                                b" ".join(body) if w.by_word else body))
            if out:
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), types, strict=True)],
                    ["anchor", *KEY, "start", "n", "body"],
                )

    return run


def open_fragments(keyed_docs: DataFrame, text_col: str, found: DataFrame, w: Windows) -> DataFrame:
    """The open fragments with their text, those of one anchor in one task."""
    spans = (
        found.where("anchor is not null")
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("anchor", "start", "n")).alias("spans"))
    )
    texts = keyed_docs.select(*KEY, F.col(text_col).alias("_text")).where(F.octet_length("_text") >= w.size)
    return texts.join(spans, KEY).mapInArrow(_bodies(w), BODY).repartition("anchor")


RANGE = "_doc long, _tag int, start int, n int"


def compare(opened: DataFrame, match: Callable[..., np.ndarray], shard_bytes: int) -> DataFrame:
    """The repeated windows among open fragments, as ranges of windows.

    ``match(bodies, counts)`` gets the fragments of whole anchors, in
    corpus order and up to about ``shard_bytes`` at a time, and returns for
    each window of each fragment whether it is repeated.
    """

    def run(batches):
        table = arrays.gather(batches)
        if table is None:
            return
        places = [np.asarray(table.column(c)) for c in ("start", "_tag", "_doc", "anchor")]
        order = np.lexsort(places)
        table = table.take(pa.array(order[~_same_as_before(*(x[order] for x in places))]))
        anchor = np.asarray(table.column("anchor"))
        size = np.cumsum([len(b) for b in table.column("body").to_pylist()])
        ends = np.append(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, len(anchor))
        first = 0
        while first < len(anchor):
            before = size[first - 1] if first else 0
            fits = ends[(ends > first) & (size[ends - 1] <= before + shard_bytes)]
            last = int(fits[-1]) if len(fits) else int(ends[ends > first][0])
            # Order by place in the corpus, so that a smaller position is earlier.
            part = table.slice(first, last - first)
            part = part.take(pa.array(np.lexsort([np.asarray(part.column(c)) for c in ("start", "_tag", "_doc")])))
            doc, tag, start, n = (np.asarray(part.column(c)) for c in (*KEY, "start", "n"))
            hit = match(part.column("body").to_pylist(), n.astype(np.int64))
            first = last
            # Runs of repeated windows within one fragment become one range.
            owner = np.repeat(np.arange(len(n)), n)
            nth = arrays.ranges(np.zeros(len(n), np.int64), n.astype(np.int64))
            opens = hit & ~(np.append(False, hit[:-1]) & (nth > 0))
            at = np.flatnonzero(opens)
            length = np.bincount(np.cumsum(opens)[hit] - 1, minlength=len(at)) if len(at) else at
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[owner[at]]), pa.array(tag[owner[at]]), pa.array(start[owner[at]] + nth[at], pa.int32()),
                 pa.array(length, pa.int32())],
                [*KEY, "start", "n"],
            )

    return opened.mapInArrow(run, RANGE)


def with_ranges(keyed_docs: DataFrame, found: DataFrame, compared: DataFrame) -> DataFrame:
    """Every document with ``_ranges``, its repeated windows (null: none)."""
    ranges = (
        found.where("anchor is null").select(*KEY, "start", "n").union(compared)
        .groupBy(*KEY).agg(F.collect_list(F.struct("start", "n")).alias("_ranges"))
    )
    return keyed_docs.join(ranges, KEY, "left")


def covered(spans: pa.Scalar, length: int, size: int) -> np.ndarray | None:
    """Which of ``length`` symbols lie in a repeated window; None for none."""
    if not spans.is_valid:
        return None
    fields = spans.values
    start, n = np.asarray(fields.field("start")), np.asarray(fields.field("n"))
    edge = np.zeros(length + 1, np.int32)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + n + size - 1, -1)
    return np.cumsum(edge[:-1]) > 0
