"""Exact deduplication using an extendible-hash index on shared files (Fagin et al., TODS 1979).

A text's key is a hash of its normalised bytes. The directory maps the key's leading bits to a bucket, which is thus
a range of keys. The task that processes a bucket chains the texts of each key and compares their bytes, so a hash
collision never merges two texts. Splitting a bucket cannot separate duplicates, so a hot key gets overflow pages,
each processed independently, and only one text per page and chain link is compared again.

Everything here is built from DataFrame functions.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    expr,
    length,
    lower,
    octet_length,
    pmod,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from waveplan.llm.corpus import (
    filter_by_row_keys,
    row_key,
    write_checkpoint,
    text_or_empty,
)
from waveplan.operators.frames import skew_join

# The directory and the list of overflowing keys are broadcast. Neither can have more than 2**MAX_DEPTH rows.
MAX_DEPTH = 20


@dataclass(frozen=True)
class HashIndex:
    """A materialized extendible-hash index.

    `directory` has a row for each of the 2**`global_depth` values of `slot`, with its `bucket` and `local_depth`.
    `entries` has a row for each document, with its `bucket`, `page`, `key` and `link` in that key's collision chain.
    """

    global_depth: int
    directory: DataFrame
    entries: DataFrame


def find_exact_duplicates(
    docs: DataFrame, bucket_keys: int = 64, page_rows: int = 256, key_bits: int = 62
) -> DataFrame:
    """Group texts that are identical after lower-casing A-Z, and mark the row with the largest ID as kept.

    Returns the `row` key, `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` of every input row. Null and
    empty texts form one group. Null IDs rank lowest. Duplicate rows are all counted, and exactly one row per
    group is `kept`. The tuning parameters are passed to `build_index` and never change the result.
    """
    entries = build_index(docs, bucket_keys, page_rows, key_bits).entries
    join_keys = ["key", "page", "link"]
    representatives = entries.filter("overflows AND leads")
    totals = representatives.groupBy("key", "bytes").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    merged = skew_join(
        representatives.select(*join_keys, "bytes"), totals, ["key", "bytes"]
    ).drop("bytes")
    overflow_entries = skew_join(
        entries.filter("overflows").drop("keep_id", "group_size"), merged, join_keys
    )
    is_kept = col("leads") & col("row.doc_id").eqNullSafe(col("keep_id"))
    return (
        entries.filter("NOT overflows")
        .unionByName(overflow_entries)
        .select(
            "row",
            "row.doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that `find_exact_duplicates` keeps, with all their columns."""
    return filter_by_row_keys(docs, find_exact_duplicates(docs).filter("kept"))


def build_index(
    docs: DataFrame, bucket_keys: int, page_rows: int, key_bits: int
) -> HashIndex:
    """Index every document under a key of `key_bits` bits (1 to 63).

    A bucket with over `bucket_keys` distinct keys is split. A key with over `page_rows` documents overflows; the page
    size grows for very large corpora, so that at most 2**`MAX_DEPTH` keys can overflow.
    """
    records = docs.select(
        row_key(), _lower_ascii(text_or_empty()).cast("binary").alias("bytes")
    )
    records = records.withColumn(
        "key", shiftrightunsigned(xxhash64("bytes"), 64 - key_bits)
    )
    key_counts = write_checkpoint(
        records.groupBy("key").count(), documents=zeroifnull(F.sum("count"))
    )
    global_depth, directory = _grow_directory(key_counts.rows, bucket_keys, key_bits)

    page_rows = max(page_rows, key_counts.metrics["documents"] >> MAX_DEPTH)
    overflow_keys = key_counts.rows.filter(col("count") > page_rows)
    overflow_keys = overflow_keys.select(
        "key", ceil(col("count") / page_rows).alias("pages")
    )
    bucketed = (
        records.withColumn("slot", shiftright("key", key_bits - global_depth))
        .join(broadcast(directory), "slot", "left")
        .join(broadcast(overflow_keys), "key", "left")
        .selectExpr(
            "bucket", "key", "bytes", "row", "pages IS NOT NULL AS overflows", "pages"
        )
        .withColumn("page", zeroifnull(pmod(xxhash64("row.doc_id"), "pages")))
    )
    entries = write_checkpoint(_chain_collisions(bucketed))
    key_counts.discard()
    return HashIndex(global_depth, directory, entries.rows)


def _lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. `lower` is much faster than `translate`, but is safe only for all-ASCII text."""
    all_ascii = octet_length(text) == length(text)
    return when(all_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def _grow_directory(
    keys: DataFrame, bucket_keys: int, key_bits: int
) -> tuple[int, DataFrame]:
    """Start from one bucket and split every overfull one by its next bit, doubling the directory for each new bit.

    The result does not depend on insertion order, so bucket sizes at all depths are counted in one aggregation.
    """
    max_depth = min(MAX_DEPTH, key_bits)
    leaf_counts = keys.groupBy(
        shiftright("key", key_bits - max_depth).alias("finest")
    ).agg(count("*").alias("keys"))
    overfull = (
        leaf_counts.selectExpr(
            "*", f"explode(sequence(0, {max_depth - 1})) AS local_depth"
        )
        .groupBy(
            "local_depth",
            expr(f"shiftright(finest, {max_depth} - local_depth)").alias("prefix"),
        )
        .agg(F.sum("keys").alias("keys"))
        .filter(col("keys") > bucket_keys)
    )
    root = keys.sparkSession.range(1, numPartitions=1).selectExpr(
        "0 AS local_depth", "id AS prefix"
    )
    children = overfull.selectExpr(
        "local_depth + 1", "explode(array(2 * prefix, 2 * prefix + 1))"
    )
    unsplit = root.union(children).join(
        overfull, ["local_depth", "prefix"], "left_anti"
    )
    buckets = write_checkpoint(unsplit, global_depth=F.max("local_depth"))

    global_depth = buckets.metrics["global_depth"]
    num_slots = f"shiftleft(1L, {global_depth} - local_depth)"
    directory = buckets.rows.selectExpr(
        f"explode(sequence(prefix * {num_slots}, (prefix + 1) * {num_slots} - 1)) AS slot",
        f"prefix * {num_slots} AS bucket",
        "local_depth",
    )
    return global_depth, directory


def _chain_collisions(bucketed: DataFrame) -> DataFrame:
    """Within each page, assign every distinct text of a key its chain position `link`, and count its duplicates."""
    chain_window = Window.partitionBy("bucket", "page", "key").orderBy("bytes")
    group_window = Window.partitionBy("bucket", "page", "key", "link").orderBy(
        desc("row")
    )
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chained = bucketed.repartition("bucket", "page").withColumn(
        "link", dense_rank().over(chain_window)
    )
    with_counts = chained.select(
        *("bucket", "page", "key", "link", "row", "overflows", "bytes"),
        (row_number().over(group_window) == 1).alias("leads"),
        F.max("row.doc_id").over(full_group_window).alias("keep_id"),
        count("*").over(full_group_window).alias("group_size"),
    )
    return with_counts.withColumns(
        {
            "text_sha256": sha2("bytes", 256),
            "bytes": expr("CASE WHEN overflows AND leads THEN bytes END"),
        }
    )
