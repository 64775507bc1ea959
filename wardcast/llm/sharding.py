"""Assign rows to shards using Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table, and the shards claim
their next free slot in round-robin order. Slot counts therefore differ by at most one, and adding
or removing a shard reassigns few of the other slots. Assigning a row takes one lookup in the
broadcast table, using only Spark SQL functions. See Eisenbud et al., NSDI 2016.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.frames import column, unused_column_name

N_SLOTS = 65_537
MAX_SLOTS = 1 << 22


def shard_names(n_shards: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(n_shards)]


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )


def _slot_permutation(shard: str, n_slots: int) -> Iterator[int]:
    """Yield every slot exactly once; any stride covers them all because ``n_slots`` is prime."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8]) % n_slots
    stride = int.from_bytes(digest[8:16]) % (n_slots - 1) + 1
    return ((offset + i * stride) % n_slots for i in range(n_slots))


def build_lookup_table(shards: Sequence[str], n_slots: int = N_SLOTS) -> list[int]:
    """Map each slot to an index into ``shards``. Name order does not affect slot ownership."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct names, and at least one")
    if not (len(shards) <= n_slots <= MAX_SLOTS and _is_prime(n_slots)):
        raise ValueError(f"n_slots must be a prime from {len(shards)} to {MAX_SLOTS}")
    permutations = [_slot_permutation(shard, n_slots) for shard in shards]
    round_robin = itertools.cycle(sorted(range(len(shards)), key=shards.__getitem__))
    owners = [None] * n_slots
    for shard_idx in itertools.islice(round_robin, n_slots):
        owners[
            next(slot for slot in permutations[shard_idx] if owners[slot] is None)
        ] = shard_idx
    return owners


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key_col: str = "doc_id",
    n_slots: int = N_SLOTS,
) -> DataFrame:
    """Add or overwrite a ``shard`` column with each row's shard name, without a shuffle.

    Assignment depends only on ``key_col``: equal keys share a shard, and null is a regular key.
    Keep ``n_slots`` constant across runs and at least 100 times the number of shards.
    """
    slot_col = unused_column_name(df, "slot")
    owner_col = unused_column_name(df, "owner")
    owners = F.split(
        F.lit(",".join(map(str, build_lookup_table(shards, n_slots)))), ","
    )
    lookup_table = df.sparkSession.range(1).select(
        F.posexplode(owners.cast("array<int>")).alias(slot_col, owner_col)
    )
    return (
        df.join(
            F.broadcast(lookup_table),
            F.pmod(F.xxhash64(column(key_col)), n_slots) == F.col(slot_col),
        )
        .withColumn("shard", F.lit(list(shards))[F.col(owner_col)])
        .drop(slot_col, owner_col)
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to the new directory ``path`` and read it back.

    Adaptive query execution splits a large shard across multiple tasks and files.
    """
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)
