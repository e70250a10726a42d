"""A trie of the openings that conversations share.

Every distinct sequence of first turns is a node, with what a cache of model
state for that opening would save.  Conversations are sorted by their turns, so
that those with a common opening lie side by side.  In each partition the
common openings of neighbours are united in order of depth, the longest first:
every union of two components makes a branching node.  Nodes on the edge of a
partition may go on in the next one; these are merged by their turns.
"""

from __future__ import annotations

from hashlib import md5
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm import arrays
from cadenza.session import save_shared, shared_dir

TURN = 16  # bytes of a turn's hash


class Trie(NamedTuple):
    """``nodes``: one row per node, known by ``conv_id``, its smallest member,
    and ``depth``, with ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes of its subtree) and ``saved_bytes``, the text
    that its subtree needn't read again.

    ``ends``: the conversations that end at a node, in lists (``members``) that
    follow one another by ``piece`` and ascend throughout.
    """

    nodes: DataFrame
    ends: DataFrame


def gather_turns(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: its id and ``turns``, ordered by turn number
    (null first), then by role and text.  A null role or text becomes empty;
    rows without a conversation's id are left out."""
    row = F.struct(F.col(turn_col).alias("turn"), *[F.coalesce(c, F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))])
    gathered = turns.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return gathered.select(id_col, F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def _common(a: bytes, b: bytes) -> int:
    """How many first turns two conversations share."""
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * TURN] == b[: middle * TURN]:
            low = middle
        else:
            high = middle - 1
    return low


def _opening_keys(path: bytes, depth: int) -> list[bytes]:
    """A hash of each opening of up to ``depth`` turns."""
    grown = md5()
    keys = [grown.digest()]
    for i in range(depth):
        grown.update(path[i * TURN : (i + 1) * TURN])
        keys.append(grown.copy().digest())
    return keys


NODE = (
    "key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long,"
    " n_leaves long, shared_bytes long, bytes_before long, piece int, members array<long>"
)


def _forest(ids: list[int], paths: list[bytes], sizes: np.ndarray, offsets: np.ndarray, before: bytes | None, after: bytes | None) -> list[list]:
    """Columns of the nodes among sorted conversations, without ``piece``.
    ``before`` and ``after`` are the neighbours beyond both edges."""
    n = len(ids)
    total = np.append(0, np.cumsum(sizes))
    read = lambda i, d: int(total[offsets[i] + d] - total[offsets[i]])  # bytes of the first d turns
    common = [-1 if before is None else _common(before, paths[0])]
    common += [_common(a, b) for a, b in zip(paths[:-1], paths[1:], strict=True)]
    common.append(-1 if after is None else _common(paths[-1], after))
    length = [len(p) // TURN for p in paths]
    leaves = [0, *accumulate(int(common[i + 1] < length[i]) for i in range(n))]

    depth, low, high, least = list(length), list(range(n)), list(range(n)), list(ids)
    ended, children, shared = [1] * n, [0] * n, [0] * n
    parent: list[int | None] = [None] * n
    same = [False] * n  # conversations that end at another one's node

    def above(child: int, at: int) -> int:
        for column, value in ((depth, at), (low, low[child]), (high, high[child]), (least, least[child]), (ended, 0),
                              (children, 1), (shared, shared[child]), (parent, None), (same, False)):
            column.append(value)
        parent[child] = len(depth) - 1
        return parent[child]

    # The component that starts or ends at a conversation: components are ranges.
    starts, stops = list(range(n)), list(range(n))
    for i in sorted(range(1, n), key=lambda i: -common[i]):
        left, right, at = stops[i - 1], starts[i], common[i]
        if depth[left] > at:
            left = above(left, at)
        if depth[right] > at:
            parent[right] = left
            children[left] += 1
        else:
            same[right] = True
            ended[left] += 1
        high[left], least[left] = high[right], min(least[left], least[right])
        shared[left] += shared[right] + read(i, at)
        starts[low[left]] = stops[high[left]] = left
    if depth[starts[0]]:
        above(starts[0], 0)

    keys = _opening_keys(paths[0], max(0, common[0])), _opening_keys(paths[-1], max(0, common[n]))

    def key(v: int, d: int) -> bytes | None:
        """The hash of an opening that may go on beyond an edge."""
        if low[v] == 0 and common[0] >= d:
            return keys[0][d]
        return keys[1][d] if high[v] == n - 1 and common[n] >= d else None

    rows = []
    for v in range(len(depth)):
        if same[v]:
            continue
        up = parent[v]
        for d in range(0 if up is None else depth[up] + 1, depth[v] + 1):
            last, going = d == depth[v], low[v] == 0 and common[0] >= d
            owner = up if up is not None and d - 1 == depth[up] else v
            outer = key(owner, d - 1) if d else None
            rows.append((
                key(v, d), outer, d, least[v], None if outer or not d else least[owner], high[v] - low[v] + 1,
                (children[v] if last else 1) - (low[v] == 0 and common[0] > d), leaves[high[v] + 1] - leaves[low[v]],
                shared[v] + (read(0, common[0]) if going else 0), read(low[v], max(0, d - 1)),
                ids[low[v] : low[v] + ended[v]] if last else [],
            ))
    return [list(column) for column in zip(*rows, strict=True)]


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> Trie:
    """The trie of conversations, one row each with an integer id and an array
    of turns (structs of ``role`` and ``text``, neither null).

    Conversations without turns (null or empty) are members of the root alone.
    Those with equal turns share all nodes.  Turns are told apart by a 128-bit
    hash.  No conversations give no nodes; other columns are not read.
    """
    spark = conversations.sparkSession
    shared_dir(spark)  # sets the folder of checkpoints where none is configured
    turns = F.coalesce(turns_col, F.expr("array()").cast(conversations.schema[turns_col].dataType))
    turn_hash = lambda t: F.md5(F.concat(F.octet_length(t.role).cast("string"), F.lit(":"), t.role, t.text))
    sorted_ = (
        conversations.where(F.col(id_col).isNotNull())
        .select(
            F.col(id_col).cast("long").alias("id"),
            F.unhex(F.array_join(F.transform(turns, turn_hash), "")).alias("path"),
            F.transform(turns, lambda t: F.octet_length(t.text)).alias("sizes"),
        )
        .repartitionByRange("path", "id").sortWithinPartitions("path", "id")
        .checkpoint()  # keeps the partitions as they are for both passes
        .withColumn("piece", F.spark_partition_id())
    )

    def outermost(batches):
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first = first or batch.slice(0, 1)
                last = batch.slice(batch.num_rows - 1)
        if first:
            yield pa.RecordBatch.from_arrays([first.column("piece"), first.column("path"), last.column("path")], ["piece", "first", "last"])

    edges = sorted(sorted_.select("piece", "path").mapInArrow(outermost, "piece int, first binary, last binary").collect())
    around = {
        here.piece: (before and bytes(before.last), after and bytes(after.first))
        for before, here, after in zip([None, *edges], edges, [*edges[1:], None], strict=False)
    }

    def run(batches):
        table = arrays.gather(batches)
        if table is None:
            return
        sizes = table.column("sizes").combine_chunks()
        piece = table.column("piece")[0].as_py()
        columns = _forest(
            table.column("id").to_pylist(), table.column("path").to_pylist(),
            np.asarray(sizes.flatten(), np.int64), np.append(0, np.cumsum(np.asarray(sizes.value_lengths(), np.int64))), *around[piece],
        )
        types = [pa.binary(), pa.binary(), *[pa.int64()] * 8]
        made = [pa.array(c, t) for c, t in zip(columns, types, strict=False)]
        yield pa.RecordBatch.from_arrays(
            [*made, pa.array([piece] * len(made[0]), pa.int32()), pa.array(columns[-1], pa.list_(pa.int64()))],
            [field.split()[0] for field in NODE.split(",")],
        )

    forest = save_shared(sorted_.mapInArrow(run, NODE), "trie")
    sums = ["n_convs", "n_children", "n_leaves", "shared_bytes"]
    merged = save_shared(
        forest.where("key is not null").groupBy("key").agg(
            F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
            F.lit(None).cast("long").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in sums], F.max("bytes_before").alias("bytes_before"),
        ),
        "trie-edges",
    )
    whole = forest.where("key is null").select(merged.columns).union(merged)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("merged_parent"))
    nodes = whole.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "merged_parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        (F.col("shared_bytes") - (F.col("n_convs") - 1) * F.col("bytes_before")).alias("saved_bytes"),
    )
    owners = merged.select("key", F.col("conv_id").alias("merged_id"))
    ends = forest.where("size(members) > 0").join(owners, "key", "left").select(
        F.coalesce("merged_id", "conv_id").alias("conv_id"), "depth", "piece", "members"
    )
    return Trie(nodes, ends)
