"""Near-duplicate vectors by int8 tile products with exact error bounds.

Vectors of one label are cut into tiles.  A tile pair is multiplied in int8,
and each vector's quantisation error bounds how far a product can be off, so
only pairs that may reach the threshold are computed again in double precision.

Large labels are cut into cells first, one around each of some of their own
vectors.  How much closer a vector lies to its cell's centre than to another
bounds its distance to everything in that other cell, so only cells that may
hold a partner are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm import arrays
from cadenza.llm.components import components, unite
from cadenza.session import save_shared

TILE_ROWS = 4_096
PAIRS_AT_ONCE = 1 << 16
CENTRES = 2_048  # at most, over all labels


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors of equal length as rows, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float):
    """Row numbers of all pairs of unit vectors with a cosine of ``threshold``
    or more, some at a time."""

    def quantised(rows):
        scale = np.abs(rows).max(axis=1) / 127
        small = np.round(rows / scale[:, None]).astype(np.int8)
        error = np.sqrt(((rows - small * scale[:, None]) ** 2).sum(axis=1)) + 1e-12
        # Sums of up to 1,000 such products are exact in single precision.
        kind = np.float32 if rows.shape[1] <= 1_000 else np.float64
        return small.astype(kind), scale, error

    a, a_scale, a_error = quantised(left)
    b, b_scale, b_error = quantised(right)
    for i in range(0, len(left), 512):
        rows = slice(i, i + 512)
        about = (a[rows] @ b.T) * a_scale[rows, None] * b_scale
        bound = a_error[rows, None] + (1 + a_error[rows, None]) * b_error
        x, y = np.nonzero(about + bound >= threshold)
        sure = about[x, y] - bound[x, y] >= threshold + 1e-9
        for j in range(0, len(x), PAIRS_AT_ONCE):
            part = slice(j, j + PAIRS_AT_ONCE)
            p, q, good = x[part] + i, y[part], sure[part].copy()
            open_ = np.flatnonzero(~good)
            good[open_] = np.einsum("ij,ij->i", left[p[open_]], right[q[open_]]) >= threshold
            yield p[good], q[good]


def cells_to_visit(rows: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each unit vector, and a table of the cells that may
    hold vectors with a cosine of ``threshold`` or more to it.

    Vectors that close are at most ``apart`` from each other.  If y lies nearer
    to centre j than to i, a vector x that close to y leads at i by no more
    than ``apart`` times the distance between i and j.
    """
    apart = np.sqrt(max(0.0, 2 - 2 * threshold))
    closeness = rows @ centres.T
    own = closeness.argmax(axis=1)
    between = np.sqrt(np.maximum(0, 2 - 2 * (centres @ centres.T)))
    lead = closeness[np.arange(len(rows)), own][:, None] - closeness
    return own, lead <= apart * between[own] + 1e-6


def near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = 0.98
) -> DataFrame:
    """One row per vector: its id, ``n_links`` (other vectors of its label with
    a cosine of ``threshold`` or more), ``component_id`` (the smallest id that
    links reach) and ``kept``, true for that vector itself.

    Vectors that are null, empty, zero or hold null or non-finite components,
    or have no label, link with nothing, nor do vectors of different lengths.
    Rows that repeat an id count each.  Equal vectors are compared once.
    """
    whole = F.forall(F.col("v"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"), F.col(label_col).alias("label"))
    rows = rows.withColumn("fit", F.coalesce(F.col("label").isNotNull() & whole & F.exists("v", lambda x: x != 0), F.lit(False)))
    distinct = save_shared(
        rows.where("fit").groupBy("label", "v").agg(F.count("*").alias("copies"), F.min("id").alias("first"))
        .withColumns({"node": F.monotonically_increasing_id(), "size": F.size("v")}),
        "vectors",
    )

    # One centre for each tile's worth of vectors, so that cells fill a tile.
    wanted = min(CENTRES, distinct.count() // TILE_ROWS)
    sample = distinct.orderBy(F.xxhash64("node")).limit(wanted).select("label", "size", "v").toArrow()
    places: dict[tuple, list[int]] = {}
    for i, key in enumerate(zip(sample.column("label").to_pylist(), sample.column("size").to_pylist(), strict=True)):
        places.setdefault(key, []).append(i)
    centres = {key: _matrix(sample.column("v").take(pa.array(at))) for key, at in places.items() if len(at) > 1}

    def find_cells(batches):
        for batch in batches:
            own, row, cell = np.zeros(batch.num_rows, np.int32), [], []
            keys: dict[tuple, list[int]] = {}
            for i, key in enumerate(zip(batch.column("label").to_pylist(), batch.column("size").to_pylist(), strict=True)):
                keys.setdefault(key if key in centres else (), []).append(i)
            for key, at in keys.items():
                at = np.array(at)
                near = np.ones((len(at), 1), bool)
                if key:
                    own[at], near = cells_to_visit(_matrix(batch.column("v").take(pa.array(at))), centres[key], threshold)
                x, y = np.nonzero(near)
                row.append(at[x])
                cell.append(y)
            row, cell = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (row, cell))
            order = np.argsort(row, kind="stable")
            bounds = np.searchsorted(row[order], np.arange(batch.num_rows + 1))
            near = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(cell[order], pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own), near], [*batch.schema.names, "cell", "near"])

    kind = distinct.schema["label"].dataType.simpleString()
    element = distinct.schema["v"].dataType.simpleString()
    placed = distinct.select("node", "label", "size", "copies", "v").mapInArrow(
        find_cells, f"node long, label {kind}, size int, copies long, v {element}, cell int, near array<int>"
    )
    group = ["label", "size"]
    tiles = placed.groupBy(*group, "cell").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("n"))
    tiles = tiles.groupBy(*group).agg(F.map_from_entries(F.collect_list(F.struct("cell", "n"))).alias("tiles"))
    # Each vector meets every tile of the cells that may hold a partner.
    others = F.flatten(F.transform(F.filter("near", lambda c: F.map_contains_key("tiles", c)), lambda c: F.transform(
        F.sequence(F.lit(0), F.col("tiles")[c] - 1), lambda k: F.struct(c.alias("cell"), k.cast("int").alias("tile")))))
    dealt = (
        placed.join(tiles, group)
        .withColumn("own_tile", F.struct("cell", F.pmod(F.xxhash64("node"), F.col("tiles")[F.col("cell")]).cast("int").alias("tile")))
        .withColumn("other", F.explode(others))
        .select("node", "copies", "v", (F.col("own_tile") <= F.col("other")).alias("left"),
                F.xxhash64("label", "size", F.least("own_tile", "other"), F.greatest("own_tile", "other")).alias("pair"),
                (F.col("own_tile") == F.col("other")).alias("same"))
        .repartition("pair")
    )

    def match(batches):
        table = arrays.gather(batches)
        if table is None:
            return
        pairs = np.asarray(table.column("pair"))
        # By node, so that tiles name a group after the same smallest member.
        order = np.lexsort((np.asarray(table.column("node")), pairs))
        for at in np.split(order, np.flatnonzero(np.diff(pairs[order])) + 1):
            part = table.take(pa.array(at))
            node, copies, left, same = (np.asarray(part.column(c)) for c in ("node", "copies", "left", "same"))
            vectors, links, label = _matrix(part.column("v")), np.zeros(len(node), np.int64), np.arange(len(node))
            a, b = np.flatnonzero(left), np.flatnonzero(left if same[0] else ~left)
            for x, y in linked_pairs(vectors[a], vectors[b], threshold) if len(a) and len(b) else ():
                x, y = a[x], b[y]
                x, y = x[x != y], y[x != y]
                np.add.at(links, x, copies[y])
                if not same[0]:
                    np.add.at(links, y, copies[x])
                unite(label, x, y)
            has = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(node[has]), pa.array(node[label[has]]), pa.array(links[has])], ["a", "b", "links"])

    found = save_shared(dealt.mapInArrow(match, "a long, b long, links long"), "vector-links")
    roots = components(found.select("a", "b"))
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    nodes = (
        distinct.join(links, distinct.node == links.a, "left").join(roots, "node", "left")
        .select("label", "v", "first", F.coalesce("root", "node").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    smallest = nodes.groupBy("root").agg(F.min("first").alias("component"))
    result = nodes.join(smallest, "root").select("label", "v", "links", "component", F.lit(True).alias("fit"))
    return (
        rows.join(result, ["label", "v", "fit"], "left")
        .select(
            F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )
