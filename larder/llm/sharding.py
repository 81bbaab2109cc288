"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using built-in Spark functions.

A row's shard depends only on its key and the number of shards, so no lookup table is needed.
Adding a shard moves rows only into the new shard, and only as many as needed to rebalance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from larder.llm.corpus import row_struct
from larder.operators.ranking import with_global_ranks

# The multiplier of the algorithm's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757

# A key takes about ln(num_shards) jumps. The probability of reaching this limit is below 1e-50.
MAX_JUMPS = 128


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key, interpreted as unsigned, to a shard from 0 to `num_shards - 1`."""
    if not 0 < num_shards < 2**31:
        raise ValueError(
            f"The number of shards must be from 1 to 2**31 - 1, not {num_shards}."
        )

    def make_accumulator(state: Column, shard: Column, target: Column) -> Column:
        return struct(
            state.alias("state"), shard.alias("shard"), target.alias("target")
        )

    def jump(acc: Column, _: Column) -> Column:
        state = _to_uint64(
            acc["state"] * lit(LCG_MULTIPLIER).cast("decimal(19, 0)") + 1
        )
        random_value = call_function("div", state, lit(2**33)) + 1
        target = ((acc["target"] + 1) * (lit(float(2**31)) / random_value)).cast("long")
        return when(
            acc["target"] < num_shards, make_accumulator(state, acc["target"], target)
        ).otherwise(acc)

    initial = make_accumulator(
        _to_uint64(key), lit(0).cast("long"), lit(0).cast("long")
    )
    jumps = sequence(lit(1), lit(min(num_shards, MAX_JUMPS)))
    return aggregate(jumps, initial, jump, lambda acc: acc["shard"].cast("int"))


def _to_uint64(value: Column) -> Column:
    """Return `value` modulo 2**64. Decimals keep products exact, with ANSI mode on or off."""
    return pmod(value, lit(str(2**64)).cast("decimal(20, 0)")).cast("decimal(20, 0)")


def shard_for_key(key: str, num_shards: int) -> Column:
    """Hash a `key` column of any type to a shard. Equal keys, including nulls, share a shard."""
    return jump_hash(xxhash64(key), num_shards)


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", order_by: str = "doc_id"
) -> DataFrame:
    """Add each row's `shard`, hashed from `key`, and its zero-based `slot`, sorted by `order_by`.

    Slots are assigned over many ranges in parallel, so a hot key does not cause an oversized task.
    Text does not affect the assignment. Null keys are hashed like any other, nulls in `order_by`
    sort first, and duplicate rows get adjacent slots. Empty input returns an empty DataFrame.
    """
    ranking_cols = col(order_by).alias("order"), shard_for_key(key, num_shards).alias(
        "shard"
    )
    ranked = with_global_ranks(
        df.select(row_struct(), *ranking_cols), ["order"], {"rank": ["shard"]}
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("rank") - 1)
    return ranked.select(row.alias("row")).select("row.*")


def find_rows_to_reshard(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """The rows that change their `shard` for a `new_shard` when the number of shards changes."""
    shard_cols = {
        "shard": shard_for_key(key, num_shards),
        "new_shard": shard_for_key(key, new_num_shards),
    }
    return df.withColumns(shard_cols).filter(col("shard") != col("new_shard"))


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    key: str = "doc_id",
    order_by: str = "doc_id",
) -> None:
    """Write Parquet partitions `shard=N` under `path`, which must not already exist.

    A large shard is written by multiple tasks. Reading its files in filename order yields its rows
    in slot order.
    """
    sharded = df.withColumn("shard", shard_for_key(key, num_shards))
    ordered = sharded.repartitionByRange("shard", order_by).sortWithinPartitions(
        "shard", order_by
    )
    ordered.write.partitionBy("shard").parquet(path)
