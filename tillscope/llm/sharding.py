"""Balanced, stable shard assignment using Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table. The table is filled
round-robin, each shard taking its most preferred free slot. Slot counts differ by at most one, and adding
or removing a shard reassigns few slots among the others. No Python runs on the executors.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.documents import hash_group, drop_null_ids

TABLE_SIZE = 65_537
# The lookup table is broadcast, so its size is capped. The size is a parameter and is independent of the data.
MAX_TABLE_SIZE = 1 << 22


def build_slot_table(shards: Sequence[int], table_size: int = TABLE_SIZE) -> list[int]:
    """Return the shard assigned to each slot. The result does not depend on the order of ``shards``.

    With at least 100 slots per shard, slot counts differ by at most 1%.
    """
    if not 2 <= table_size <= MAX_TABLE_SIZE or any(
        table_size % factor == 0 for factor in range(2, math.isqrt(table_size) + 1)
    ):
        raise ValueError(
            f"the table size must be a prime of at most {MAX_TABLE_SIZE}, got {table_size}"
        )
    if not 0 < len(set(shards)) == len(shards) <= table_size:
        raise ValueError(f"expected 1 to {table_size} different shards")
    table: list[int | None] = [None] * table_size
    round_robin = cycle(
        [(shard, _iter_preferred_slots(shard, table_size)) for shard in sorted(shards)]
    )
    for shard, preferences in islice(round_robin, table_size):
        table[next(slot for slot in preferences if table[slot] is None)] = shard
    return table


def _iter_preferred_slots(shard: int, table_size: int) -> Iterator[int]:
    """Iterate over slots using a per-shard offset and stride. A prime table size ensures every slot is visited."""
    digest = int.from_bytes(hashlib.sha256(str(shard).encode()).digest(), "big")
    quotient, offset = divmod(digest, table_size)
    return (
        slot % table_size for slot in count(offset, quotient % (table_size - 1) + 1)
    )


def build_lookup_df(
    spark: SparkSession, shards: Sequence[int], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Return the lookup table as a DataFrame with ``slot`` and ``shard`` columns."""
    shard_by_slot = F.split(
        F.lit(",".join(map(str, build_slot_table(shards, table_size)))), ","
    )
    slots = spark.range(1, numPartitions=1).select(
        F.posexplode(shard_by_slot).alias("slot", "shard")
    )
    return slots.select(F.col("slot").cast("long"), F.col("shard").cast("int"))


def assign_shards(
    docs: DataFrame, shards: Sequence[int], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add the ``slot`` that each ``doc_id`` hashes to and the ``shard`` assigned to that slot.

    No shuffle is needed. Texts, including nulls, pass through unchanged and do not affect the assignment,
    so duplicates and large sources are distributed evenly. Rows with the same ``doc_id`` share a shard.
    Existing ``slot`` or ``shard`` columns, such as those from a previous assignment, are replaced.
    """
    valid_docs = drop_null_ids(docs).drop("slot", "shard")
    lookup_df = F.broadcast(build_lookup_df(docs.sparkSession, shards, table_size))
    return valid_docs.join(
        lookup_df,
        hash_group(table_size, valid_docs["doc_id"].cast("long")) == lookup_df["slot"],
    )


def write_shards(
    docs: DataFrame,
    output_path: str,
    shards: Sequence[int],
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write the result of :func:`assign_shards` to a new directory, partitioned by ``shard``, and read it back.

    Adaptive query execution splits a large shard across several tasks and files.
    """
    assigned = assign_shards(docs, shards, table_size)
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_path)
    return docs.sparkSession.read.schema(assigned.schema).parquet(output_path)


def plan_rebalance(
    assigned: DataFrame, shards: Sequence[int], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``from_shard`` and ``to_shard`` for documents that move under a new set of shards."""
    reassigned = assign_shards(
        assigned.select("doc_id", F.col("shard").alias("from_shard")),
        shards,
        table_size,
    )
    moved = reassigned.filter(F.col("shard") != F.col("from_shard"))
    return moved.select("doc_id", "from_shard", F.col("shard").alias("to_shard"))
