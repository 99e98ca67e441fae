"""Balanced, stable sharding with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim
their next free slot in round-robin order. Slot counts differ by at most one between shards, and
adding or removing a shard reassigns few other slots.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

TABLE_SIZE = 65_537


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


def _slot_permutation(shard: int, table_size: int) -> Iterator[int]:
    """Yield slots in the shard's preference order. With a prime size, any stride visits all slots."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:16])
    stride = int.from_bytes(digest[16:]) % (table_size - 1) + 1
    return (slot % table_size for slot in count(offset % table_size, stride))


def build_lookup_table(
    shards: int | Sequence[int], table_size: int = TABLE_SIZE
) -> np.ndarray:
    """Build the slot-to-shard table. ``shards`` is a shard count or shard ids in any order.

    With at least 100 slots per shard, slot counts differ by at most 1% between shards.
    """
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not shard_ids or len(shard_ids) > table_size or not _is_prime(table_size):
        raise ValueError(
            f"{len(shard_ids)} shards cannot fill a table of {table_size}, which must be prime"
        )
    round_robin = cycle(
        [(shard, _slot_permutation(shard, table_size)) for shard in shard_ids]
    )
    table = [None] * table_size
    for shard, permutation in islice(round_robin, table_size):
        table[next(slot for slot in permutation if table[slot] is None)] = shard
    return np.array(table, np.int32)


def assign_shards(
    df: DataFrame,
    shards: int | Sequence[int],
    keys: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add the ``slot`` that each row's keys hash to and the ``shard`` that owns it.

    The lookup table has ``table_size`` rows and is broadcast to avoid a shuffle. Equal keys map to
    the same shard, including duplicate rows and null keys. Existing ``slot`` and ``shard`` columns
    are overwritten. Empty input returns an empty DataFrame.
    """
    table = build_lookup_table(shards, table_size)
    lookup = pa.table({"slot": np.arange(table_size, dtype=np.int32), "shard": table})
    hashed_df = df.withColumn(
        "slot", pmod(xxhash64(*keys), lit(table_size)).cast("int")
    )
    hashed_df = hashed_df.drop("shard")
    lookup = df.sparkSession.createDataFrame(lookup)
    return hashed_df.join(broadcast(lookup), hashed_df["slot"] == lookup["slot"]).drop(
        lookup["slot"]
    )


def write_shards(assigned_df: DataFrame, output_dir: str) -> DataFrame:
    """Write rows to a new directory as Parquet partitioned by ``shard``, then read them back.

    Large shards, such as those skewed by a hot key, are written by multiple tasks.
    """
    assigned_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_dir
    )
    return assigned_df.sparkSession.read.schema(assigned_df.schema).parquet(output_dir)
