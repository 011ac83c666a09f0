"""General helpers for joining, grouping and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from waveplan.functions.conversions import literal
from waveplan.functions.text import key

# Number of hash buckets for join keys. Bounds the broadcast of occupied buckets regardless of key cardinality.
KEY_SLOTS = 2**22


def skew_join(
    df: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `DataFrame.join`, handling skewed join keys in `df`.

    Adaptive query execution (AQE) splits a skewed partition only if the join has its own shuffle on both
    sides and no downstream step relies on its partitioning. A join against a table just grouped by the
    same key meets neither condition, so the hot key goes to a single task. Adding a hash of the key to
    the join condition leaves the result unchanged and always produces a splittable plan. Spark still
    broadcasts a side that is small at runtime. The join keys must have the same types on both sides.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*join_keys).alias("_key_hash")
    return (
        df.select("*", key_hash)
        .join(other.select("*", key_hash), [*join_keys, "_key_hash"], how)
        .drop("_key_hash")
    )


def with_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Semi join to `keys`, shuffling only rows that share a hash bucket with a key."""
    return skew_join(
        _join_on_hash_buckets(df, keys, on, "left_semi"), keys, on, "left_semi"
    )


def without_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Anti join to `keys`, shuffling only rows that share a hash bucket with a key. Scans `df` twice."""
    false_positives = skew_join(
        _join_on_hash_buckets(df, keys, on, "left_semi"), keys, on, "left_anti"
    )
    return false_positives.unionByName(_join_on_hash_buckets(df, keys, on, "left_anti"))


def block_join(
    left: DataFrame, right: DataFrame, on: str, rows_per_block: int = 256
) -> DataFrame:
    """Run a salted inner join for many-to-many keys whose output may be far larger than their input.

    AQE detects skew from a join's input size, so it leaves such a key in a single task. This splits each key's rows
    into blocks on both sides and makes each pair of blocks a separate join key. Both sides are scanned twice.
    """

    def count_blocks(df: DataFrame, block_col: str) -> DataFrame:
        return df.groupBy(on).agg(ceil(count("*") / rows_per_block).alias(block_col))

    def salt_and_replicate(df: DataFrame, salt_col: str, other: str) -> DataFrame:
        salted = skew_join(df, block_counts, on).withColumn(
            salt_col, pmod(xxhash64(*df.columns), salt_col)
        )
        return salted.withColumn(
            other, expr(f"explode(sequence(0L, {other} - 1))")
        ).repartition(num_partitions, *join_keys)

    join_keys = [on, "_left", "_right"]
    # An explicit partition count stops AQE from coalescing the small partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_counts = count_blocks(left, "_left").join(count_blocks(right, "_right"), on)
    return (
        salt_and_replicate(left, "_left", "_right")
        .join(salt_and_replicate(right, "_right", "_left"), join_keys)
        .drop(*join_keys[1:])
    )


def with_group_size(df: DataFrame, group: str, name: str) -> DataFrame:
    """Add the row count of each row's group. Unlike a window, this does not force a group into a single task."""
    return skew_join(df, df.groupBy(group).agg(count("*").alias(name)), group)


def count_by_normalized_text(
    df: DataFrame, text_cols: Sequence[str], value_col: Column, name: str
) -> DataFrame:
    """Count non-null `value_col` values grouped by `text_cols`, ignoring case and trailing spaces.

    Each text column returns its group's minimum original value. Pre-aggregating by exact value uses a hash
    aggregate and leaves few rows for the string minimum, which requires a sort.
    """
    exact_counts = df.groupBy(*text_cols).agg(count(value_col).alias(name))
    return (
        exact_counts.groupBy(*(key(column).alias(f"_{column}") for column in text_cols))
        .agg(
            *(F.min(column).alias(column) for column in text_cols),
            F.sum(name).alias(name),
        )
        .select(*text_cols, name)
    )


def count_rows(
    label_col: str, tables: Mapping[str, Mapping[str, DataFrame]]
) -> DataFrame:
    """Count the rows of all tables in one job, with a row per outer key (in `label_col`) and a column per inner key."""
    tagged_dfs = [
        df.selectExpr(f"{literal(label)} AS {label_col}", f"{literal(name)} AS counted")
        for label, dfs_by_name in tables.items()
        for name, df in dfs_by_name.items()
    ]
    # Ensure every label gets a row, even if all its tables are empty.
    labels = (
        tagged_dfs[0]
        .sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(tables))).alias(label_col))
    )
    names = dict.fromkeys(
        name for dfs_by_name in tables.values() for name in dfs_by_name
    )
    counts = (count_if(col("counted") == name).alias(name) for name in names)
    return union_all([*tagged_dfs, labels]).groupBy(label_col).agg(*counts)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _join_on_hash_buckets(
    df: DataFrame, keys: DataFrame, on: str, how: str
) -> DataFrame:
    bucket = xxhash64(on).bitwiseAND(KEY_SLOTS - 1).alias("_slot")
    return (
        df.select("*", bucket)
        .join(broadcast(keys.select(bucket).distinct()), "_slot", how)
        .drop("_slot")
    )
