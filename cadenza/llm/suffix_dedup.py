"""Suffix-array deduplication: remove every byte of passages that occur twice.

A passage counts once ``length`` consecutive bytes of it also start anywhere
else in the corpus; all its occurrences go.  The corpus is dealt into shards by
content (:mod:`cadenza.llm.repeats`), and each shard's suffixes are sorted by
the column-wise construction of :mod:`cadenza.llm.column_bwt`.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm import repeats
from cadenza.llm.column_bwt import repeated_windows

SHARD_BYTES = 60_000


def _kept_bytes(length: int):
    def run(batches):
        for batch in batches:
            kept, total, removed, spans = [], [], [], []
            for text, found in zip(batch.column("_text"), batch.column("_ranges"), strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                gone = repeats.covered(found, len(data), length)
                total.append(len(data))
                removed.append(0 if gone is None else int(gone.sum()))
                spans.append(0 if gone is None else int(np.count_nonzero(np.diff(gone, prepend=False) & gone)))
                kept.append(data if gone is None else np.frombuffer(data, np.uint8)[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), *(pa.array(x, pa.int64()) for x in (total, removed, spans)), pa.array(kept, pa.binary())],
                ["_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return run


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400
) -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans``
    (runs of removed bytes) and ``kept``, the bytes left.

    Texts are read as UTF-8; a cut may fall inside a character, so ``kept`` is
    binary.  A null text has no bytes.  Rows that repeat both id and text count
    as one document and get the same result.  Other columns of ``docs``,
    whatever their names, are not read.
    """
    w = repeats.Windows(size=length, anchor=max(1, length // 2), longest=length, by_word=False)
    docs = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    docs = repeats.keyed(docs, "_id", "_text")
    found = repeats.repeated_fragments(docs, "_text", w)
    opened = repeats.open_fragments(docs, "_text", found, w)
    compared = repeats.compare(opened, partial(repeated_windows, size=length), SHARD_BYTES)
    kept = repeats.with_ranges(docs, found, compared).select("_id", "_text", "_ranges")
    id_type = docs.schema["_id"].dataType.simpleString()
    return kept.mapInArrow(
        _kept_bytes(length), f"_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"
    ).withColumnRenamed("_id", id_col)
