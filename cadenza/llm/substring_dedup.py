"""Substring deduplication: remove passages that appeared earlier.

A passage counts once ``window`` consecutive words of it also start earlier in
the corpus: in a document with a smaller id, or earlier in the same one.  The
corpus is dealt into shards by content (:mod:`cadenza.llm.repeats`), each shard
gets a compressed FM-index, and its documents' fragments are streamed through
backward search.
"""

from __future__ import annotations

from functools import partial
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm import repeats
from cadenza.llm.fm_index import matching_windows

SHARD_BYTES = 4 << 20


def _kept_words(window: int, reflow: bool):
    def run(batches):
        for batch in batches:
            kept, total, removed = [], [], []
            for text, spans in zip(batch.column("_text"), batch.column("_ranges"), strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                words = data.split()
                gone = repeats.covered(spans, len(words), window)
                total.append(len(words))
                removed.append(0 if gone is None else int(gone.sum()))
                if gone is None and not reflow:
                    kept.append(data if text.is_valid else None)
                else:
                    kept.append(b" ".join(words if gone is None else compress(words, ~gone)))
            others = [(n, c) for n, c in zip(batch.schema.names, batch.columns, strict=True) if n not in ("_text", "_ranges")]
            yield pa.RecordBatch.from_arrays(
                [*(c for _, c in others), pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                [*(n for n, _ in others), "kept", "n_words", "n_removed"],
            )

    return run


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20, reflow: bool = True
) -> DataFrame:
    """``docs`` with the words left in place of its text, joined by one space,
    and the counts ``n_words`` and ``n_removed``.

    Words are runs of anything but ASCII white space.  A null text has no
    words.  Without ``reflow``, texts that lose nothing stay as they are, null
    included.  Rows that repeat both id and text count as one document and get
    the same result; rows without an id come first in the corpus order.  Other
    columns pass through; older ones named like the counts are replaced.
    """
    w = repeats.Windows(size=window, anchor=max(1, 2 * window // 5), longest=64, by_word=True)
    names = [c for c in docs.columns if c.lower() not in (text_col.lower(), "n_words", "n_removed")]
    numbered = docs.select(
        *[docs[c].alias(f"c{i}") for i, c in enumerate(names)], docs[id_col].alias("_id"), docs[text_col].alias("_text")
    )
    keyed = repeats.keyed(numbered, "_id", "_text").drop("_id")
    found = repeats.repeated_fragments(keyed, "_text", w)
    opened = repeats.open_fragments(keyed, "_text", found, w)
    compared = repeats.compare(opened, partial(matching_windows, size=window), SHARD_BYTES)
    marked = repeats.with_ranges(keyed, found, compared).drop(*repeats.KEY)
    others = [f for f in marked.schema if f.name not in ("_text", "_ranges")]
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in others), "kept string, n_words long, n_removed long"])
    made = marked.mapInArrow(_kept_words(window, reflow), schema)
    column = {c: F.col(f"c{i}").alias(c) for i, c in enumerate(names)}
    column[text_col] = F.col("kept").alias(text_col)
    order = [next(k for k in column if k.lower() == c.lower()) for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    return made.select(*[column[c] for c in order], "n_words", "n_removed")
