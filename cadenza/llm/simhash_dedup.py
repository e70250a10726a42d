"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Distinct fingerprints are dealt out by a vantage-point tree: each inner node
splits them by their Hamming distance to one point.  A fingerprint also visits
the shards that lie within the allowed distance across a boundary, by the
triangle inequality, so no pair is missed.  Shards go on splitting in the same
way before they compare blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm import arrays
from cadenza.llm.components import components, unite
from cadenza.session import save_shared

SHARD_ROWS = 8_192  # fingerprints at home in one shard of the tree
SAMPLE_ROWS = 16_384  # at most so many fingerprints shape the tree
BLOCK_ROWS = 512
ROWS_AT_ONCE = 1 << 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _fingerprints(data: np.ndarray, offsets: np.ndarray, shingle: int) -> np.ndarray:
    """The fingerprint of each text; see :func:`fingerprints`."""
    lower = _LOWER[data].tobytes()
    digest = xxhash.xxh64_intdigest
    hashes: list[int] = []
    counts = np.zeros(len(offsets) - 1, np.int64)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        words = lower[a:b].split()
        if not words:
            continue
        text = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.append(0, ends[:-1] + 1)
        span = min(shingle, len(words)) - 1
        made = [digest(text[x:y], 42) for x, y in zip(starts[: len(starts) - span].tolist(), ends[span:].tolist(), strict=True)]
        hashes += made
        counts[i] = len(made)
    out = np.zeros(len(counts), np.uint64)
    has = np.flatnonzero(counts)
    if len(has):
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, np.cumsum(counts[has]) - counts[has], axis=0, dtype=np.int32)
        out[has] = np.packbits(2 * ones > counts[has][:, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id_col`` and ``fingerprint`` (64 bits as a long) of every document.

    A bit is set when it is set in over half the XXH64 hashes (seed 42) of the
    text's shingles: ``shingle`` words joined by one space, A-Z in lower case,
    repeats included.  A shorter text is one shingle; one without words, or
    null, has the fingerprint zero.
    """

    def run(batches):
        for batch in batches:
            for a, b, data, offsets in arrays.chunks(batch.column("_text")):
                made = _fingerprints(data, offsets, shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("_id").slice(a, b - a), pa.array(made)], ["_id", "fingerprint"])

    docs = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    kind = docs.schema["_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"_id {kind}, fingerprint long").withColumnRenamed("_id", id_col)


def _vantage(sample: np.ndarray) -> tuple[np.uint64, int] | None:
    """The point and radius that split ``sample`` best: of a few points, the
    one with the widest distances, cut at the median."""
    points = sample[:: max(1, len(sample) // 8)][:8]
    distance = np.bitwise_count(sample[None, :] ^ points[:, None]).astype(np.int16)
    best = int(np.argmax(distance.std(axis=1)))
    radius = int(np.median(distance[best]))
    if radius >= distance[best].max():
        radius -= 1
    return (points[best], radius) if radius >= distance[best].min() else None


def _grow(sample: np.ndarray, leaves: int) -> list:
    """A nested tree ``[point, radius, inside, outside]`` for ``leaves`` shards;
    ``[]`` where the sample can't shape it further."""
    cut = _vantage(sample) if leaves > 1 and len(sample) > 16 else None
    if cut is None:
        return []
    inside = np.bitwise_count(sample ^ cut[0]) <= cut[1]
    return [*cut, _grow(sample[inside], leaves // 2), _grow(sample[~inside], leaves - leaves // 2)]


def _route(tree: list, leaves: int, prints: np.ndarray, reach: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each of ``leaves`` shards that gets any, its number, the fingerprints
    that live there or visit it, and which of them live there.

    Below the nodes that the sample shaped, shards go on splitting by points
    made from their place in the tree, so a shard keeps its size however many
    fingerprints there are, and the tree that tasks receive doesn't grow.
    """
    out: list[tuple[int, np.ndarray, np.ndarray]] = []

    def walk(node: list, leaves: int, first: int, place: int, at: np.ndarray, home: np.ndarray) -> None:
        if not len(at):
            return
        if leaves == 1:
            out.append((first, at, home))
            return
        point, radius, inside, outside = node or (arrays.mix(np.array([place], np.uint64))[0], 32, [], [])
        distance = np.bitwise_count(prints[at] ^ point).astype(np.int16)
        near, far, half = distance <= radius + reach, distance > radius - reach, leaves // 2
        walk(inside, half, first, 2 * place, at[near], home[near] & (distance[near] <= radius))
        walk(outside, leaves - half, first + half, 2 * place + 1, at[far], home[far] & (distance[far] > radius))

    walk(tree, leaves, 0, 1, np.arange(len(prints)), np.ones(len(prints), bool))
    return out


def _join(prints: np.ndarray, home: np.ndarray, every: np.ndarray, reach: int, label: np.ndarray) -> None:
    """Unite all pairs of ``home`` and ``every`` within ``reach`` bits."""
    if len(home) > BLOCK_ROWS and (cut := _vantage(prints[home])):
        point, radius = cut
        own = np.bitwise_count(prints[home] ^ point) <= radius
        distance = np.bitwise_count(prints[every] ^ point).astype(np.int16)
        near, far = every[distance <= radius + reach], every[distance > radius - reach]
        # A dense ball doesn't split: most of it would lie on both sides.
        if own.any() and not own.all() and len(near) + len(far) < 1.8 * len(every):
            _join(prints, home[own], near, reach, label)
            _join(prints, home[~own], far, reach, label)
            return
    for i in range(0, len(home), BLOCK_ROWS):
        rows = home[i : i + BLOCK_ROWS]
        for j in range(0, len(every), 4 * BLOCK_ROWS):
            columns = every[j : j + 4 * BLOCK_ROWS]
            a, b = np.nonzero(np.bitwise_count(prints[rows][:, None] ^ prints[columns][None, :]) <= reach)
            unite(label, rows[a], columns[b])


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column
    ``fingerprint``) which chains of ``max_bits`` differing bits connect."""
    sample = distinct.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_ROWS).toPandas()["fingerprint"]
    leaves = max(1, -(-distinct.count() // SHARD_ROWS))
    tree = _grow(sample.to_numpy(np.int64).view(np.uint64), leaves)

    def deal(batches):
        for batch in batches:
            prints = np.asarray(batch.column(0)).view(np.uint64)
            routed = _route(tree, leaves, prints, max_bits)
            if not routed:
                continue
            leaf = np.repeat(np.array([n for n, _, _ in routed], np.int32), [len(at) for _, at, _ in routed])
            at, home = (np.concatenate(x) for x in list(zip(*routed, strict=True))[1:])
            homes = np.zeros(len(prints), np.int32)
            homes[at[home]] = leaf[home]
            # Of two shards that share a boundary, only the later is visited.
            leaf, at, home = (x[homes[at] <= leaf] for x in (leaf, at, home))
            for i in range(0, len(at), ROWS_AT_ONCE):
                part = slice(i, i + ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf[part]), pa.array(prints[at[part]].view(np.int64)), pa.array(home[part])], ["leaf", "fingerprint", "home"]
                )

    def match(batches):
        table = arrays.gather(batches)
        if table is None:
            return
        leaves = np.asarray(table.column("leaf"))
        prints = np.asarray(table.column("fingerprint")).view(np.uint64)
        home = np.asarray(table.column("home"))
        label = np.arange(len(prints))
        for leaf in np.unique(leaves):
            every = np.flatnonzero(leaves == leaf)
            _join(prints, every[home[every]], every, max_bits, label)
        moved = np.flatnonzero(label != np.arange(len(label)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(prints[moved].view(np.int64)), pa.array(prints[label[moved]].view(np.int64))], ["a", "b"]
        )

    return (
        distinct.select("fingerprint")
        .mapInArrow(deal, "leaf int, fingerprint long, home boolean")
        .repartition("leaf")
        .mapInArrow(match, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and
    ``component_id``, the smallest id among the documents that chains of at
    most ``max_bits`` differing bits connect to it.

    Documents without words share the fingerprint zero and are linked like any
    others.  Rows without an id get the component of their text, which is null
    only if none of its documents has an id; repeated rows are kept.
    """
    prints = save_shared(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = save_shared(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "fingerprints")
    roots = components(linked_fingerprints(distinct, max_bits))
    groups = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    found = groups.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_of_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one
    with the smallest id, and of rows that repeat an id and text only one.
    Rows without an id come first."""
    names = docs.columns
    rows = docs.toDF(*[f"c{i}" for i in range(len(names))])
    # A hash of the text tells apart rows that share an id or have none.
    source = rows.withColumn("key", F.struct(
        F.col(f"c{names.index(id_col)}").alias("id"), F.hash(f"c{names.index(text_col)}").alias("tag")
    ))
    found = near_duplicates(source.select("key", F.col(f"c{names.index(text_col)}").alias("text")), "key", "text", shingle, max_bits)
    first = found.where("key = component_id").select(F.to_json("key").alias("k")).distinct()
    kept = source.withColumn("k", F.to_json("key")).join(first, "k").dropDuplicates(["k"])
    return kept.drop("k", "key").toDF(*names)
