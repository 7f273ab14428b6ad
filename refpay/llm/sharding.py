"""Place rows on shards through a lookup table that the shards fill in turns.

Every shard has its own order of preference over the slots of a prime-sized
table. The shards take turns, each claiming the first slot of its order that is
still free, until the table is full. All shards so own the same number of slots,
give or take one, and when a shard is added or removed most slots keep their
owner. Placing a row is one hash and one lookup.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime, about a thousand slots for each of the default shards.
TABLE_SIZE = 65_537


def slot_owners(shards: list[str], table_size: int = TABLE_SIZE) -> list[int]:
    """The index of the owning shard for each slot. ``table_size`` must be a prime, larger than the number of shards."""
    if not 0 < len(set(shards)) == len(shards) <= table_size:
        raise ValueError("shards must be distinct, and at least one and at most one per slot")
    if table_size < 2 or any(table_size % k == 0 for k in range(2, int(table_size**0.5) + 1)):
        raise ValueError(f"{table_size} is not a prime, so a shard's steps would not reach every slot")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    wanted = [int.from_bytes(d[:8], "big") % table_size for d in digests]
    steps = [int.from_bytes(d[8:16], "big") % (table_size - 1) + 1 for d in digests]
    owners = [-1] * table_size
    for turn in range(table_size):
        shard = turn % len(shards)
        while owners[wanted[shard]] >= 0:
            wanted[shard] = (wanted[shard] + steps[shard]) % table_size
        owners[wanted[shard]] = shard
    return owners


def place(rows: DataFrame, key: Column, shards: list[str], table_size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` (int) and ``shard`` (string) to every row; earlier columns of these names are replaced.

    Rows with equal keys go to the same shard; a null key is a key like any
    other. The lookup table has ``table_size`` rows whatever the input, so it
    is broadcast.
    """
    spark: SparkSession = rows.sparkSession
    owners = [(slot, shards[owner]) for slot, owner in enumerate(slot_owners(shards, table_size))]
    table = spark.createDataFrame(owners, "slot int, shard string")
    slotted = rows.drop("shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(table_size)).cast("int"))
    return slotted.join(F.broadcast(table), "slot").select(*slotted.columns, "shard")
