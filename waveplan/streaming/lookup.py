"""Hash-based data skipping for looking up a micro-batch's keys in a large table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

BUCKET_COLUMN = "bucket"

# A bucket ID is the leading bits of a key's hash prefix. These widths cap the prefixes broadcast and IDs collected.
_HASH_PREFIX_BITS = 22
_BUCKET_BITS = 12


def cluster_by_bucket(df: DataFrame, key_column: str) -> DataFrame:
    """Add `BUCKET_COLUMN` and sort each partition by it so `prefilter_by_batch_keys` can skip Parquet pages."""
    return df.withColumn(BUCKET_COLUMN, _bucket_id(key_column)).sortWithinPartitions(
        BUCKET_COLUMN
    )


def prefilter_by_batch_keys(
    table_df: DataFrame, batch_df: DataFrame, key_column: str
) -> DataFrame:
    """Return the rows whose key is in the batch, plus any false positives from hash prefix collisions.

    The table must be laid out by `cluster_by_bucket`. Pages of other buckets are skipped and the table is not shuffled.
    """
    bucket_ids = [
        bucket_id
        for (bucket_id,) in batch_df.select(_bucket_id(key_column)).distinct().collect()
    ]
    pruned_df = table_df.filter(
        f"{BUCKET_COLUMN} IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
    ).drop(BUCKET_COLUMN)
    hash_prefixes = batch_df.select(_hash_prefix(key_column).alias("_slot")).distinct()
    return pruned_df.join(
        broadcast(hash_prefixes), _hash_prefix(key_column) == col("_slot"), "left_semi"
    )


def _hash_prefix(key_column: str) -> Column:
    return shiftrightunsigned(xxhash64(key_column), 64 - _HASH_PREFIX_BITS)


def _bucket_id(key_column: str) -> Column:
    return shiftright(_hash_prefix(key_column), _HASH_PREFIX_BITS - _BUCKET_BITS).cast(
        "int"
    )
