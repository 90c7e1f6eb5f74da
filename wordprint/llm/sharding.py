"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only Spark built-ins.

The key seeds a pseudorandom generator that yields the shard counts at which the key jumps to the
newest shard. A row's shard therefore depends only on its key and the number of shards, with no hash
ring or lookup table. Growing from ``n`` to ``n + 1`` shards moves about ``1 / (n + 1)`` of the
rows, all of them to the new shard.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from wordprint.llm.tables import store

# The paper's linear congruential generator (LCG) is state * LCG_MULTIPLIER + 1, modulo 2^64.
LCG_MULTIPLIER = 2862933555777941757
# A key jumps about ln(n) times; even with 2^31 shards, this many jumps has probability below 1e-50.
MAX_JUMPS = 128
_LOW_32_BITS_MASK = 2**32 - 1


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard for a 64-bit integer key."""
    if not 0 < n_shards < 2**31:
        raise ValueError("n_shards must be at least 1 and below 2^31")

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "target": target}
        return struct(
            *(field.cast("long").alias(name) for name, field in fields.items())
        )

    def jump(acc: Column, _: Column) -> Column:
        high, low = _lcg_step(acc["high"], acc["low"])
        target = floor((acc["target"] + 1) * (2.0**31 / (shiftright(high, 1) + 1)))
        return when(
            acc["target"] < n_shards, make_state(high, low, acc["target"], target)
        ).otherwise(acc)

    def extract_shard(acc: Column) -> Column:
        limit_error = raise_error(f"A key made more than {MAX_JUMPS} jumps")
        return when(acc["target"] < n_shards, limit_error).otherwise(
            acc["shard"].cast("int")
        )

    initial = make_state(
        shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_BITS_MASK), lit(-1), lit(0)
    )
    return aggregate(
        array_repeat(lit(0), min(n_shards, MAX_JUMPS)), initial, jump, extract_shard
    )


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the shard for a key of any type, including null.

    Keys are hashed as strings, so widening the key column's type does not change a row's shard.
    """
    key = col(key) if isinstance(key, str) else key
    return jump_hash(xxhash64(key.cast("string")), n_shards)


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the zero-based row number within the shard in key order.

    Rows with equal keys, including null keys, share a shard and get consecutive slots. Empty input
    gives empty output. Slots are computed over sorted range partitions, so no task has to hold an
    entire shard or all rows of one key. Only the key is inspected, so texts of any length pass
    through unchanged. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    # The source partition id breaks ties, so rows with the same key can span range partitions.
    sort_keys = ["shard", col("row")[key], "origin"]
    partitioned = store(
        df.select(
            struct("*").alias("row"),
            shard_for_key(key, n_shards).alias("shard"),
            spark_partition_id().alias("origin"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"range": spark_partition_id(), "number": monotonically_increasing_id()}
        )
    )
    running_count = F.sum("n_rows").over(Window.partitionBy("shard").orderBy("range"))
    slot_offsets = (
        partitioned.groupBy("shard", "range")
        .agg(count("*").alias("n_rows"), F.max("number").alias("last_number"))
        .select(
            "shard", "range", (running_count - 1 - col("last_number")).alias("shift")
        )
    )
    output_row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("number") + col("shift"))
    )
    return (
        partitioned.join(slot_offsets, ["shard", "range"])
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write ``df`` to a new directory as evenly sized Parquet files, partitioned by shard."""
    sharded = df.withColumn("shard", shard_for_key(key, n_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _lcg_step(high: Column, low: Column) -> tuple[Column, Column]:
    """Advance the LCG using 32-bit halves of its state, as Spark longs do not wrap on overflow."""
    # Treating the multiplier's low half as negative keeps every product within the range of a long.
    multiplier_high = (LCG_MULTIPLIER >> 32) + 1
    multiplier_low = LCG_MULTIPLIER - (multiplier_high << 32)
    low_product = low * multiplier_low + 1
    high_product = (
        high * multiplier_low + low * multiplier_high + shiftright(low_product, 32)
    )
    return high_product.bitwiseAND(_LOW_32_BITS_MASK), low_product.bitwiseAND(
        _LOW_32_BITS_MASK
    )
