"""Consistent sharding with a lookup table that the shards fill in turns.

Every shard ranks the slots of a prime-sized table in an order of its own and,
turn by turn, takes the first one that is free.  All shards get equally many
slots, and when a shard is added or removed few slots change hands.  A key's
shard is then one look into the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The shard number of every slot.  ``slots`` must be prime, so that any
    step from 1 on reaches all slots, and well above the number of shards."""
    if len(set(shards)) != len(shards) or not shards:
        raise ValueError("shard names must be distinct, one at least")
    if slots < len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime and no less than that of shards")
    place, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        place.append(int.from_bytes(digest[:8]) % slots)
        step.append(int.from_bytes(digest[8:16]) % (slots - 1) + 1)
    table, free = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            table[place[shard]] = shard
            free -= 1
            if not free:
                return table


def assign_shards(
    df: DataFrame, shards: Sequence[str], key_col: str, spread_col: str | None = None, slots: int = SLOTS
) -> DataFrame:
    """``df`` with ``slot`` and ``shard``, the name of the shard of its key.

    Equal keys share a shard.  Rows without a key would all meet in one, so
    they go by ``spread_col`` if it is given.  The table has ``slots`` rows at
    any size of ``df``, which bounds its broadcast; older columns of these
    names are replaced.
    """
    table = ",".join(map(str, lookup_table(shards, slots)))
    names = F.array(*[F.lit(name) for name in shards])
    places = (
        df.sparkSession.range(1)
        .select(F.posexplode(F.split(F.lit(table), ",")).alias("slot", "number"))
        .select("slot", F.element_at(names, F.col("number").cast("int") + 1).alias("shard"))
    )
    key = F.xxhash64(key_col)
    if spread_col:
        key = F.when(F.col(key_col).isNull(), F.xxhash64(spread_col)).otherwise(key)
    kept = df.select(*[c for c in df.columns if c.lower() not in ("slot", "shard")], F.pmod(key, F.lit(slots)).cast("int").alias("slot"))
    return kept.join(F.broadcast(places), "slot").select(*[c for c in kept.columns if c != "slot"], "slot", "shard")
