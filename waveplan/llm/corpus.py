"""Shared helpers for corpus operators: row keys, word counts and checkpoints.

A corpus is a DataFrame with an integer `doc_id` and a `text`. Every operator first selects the columns it needs, so
other columns may have any name. Null text is treated as empty. IDs may be null or duplicated, so a row is keyed by
its ID and a hash of its text, and rows with the same key are interchangeable.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

from waveplan.session import default_settings
from waveplan.sources.scratch import Stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def row_key(*extra_columns: Column) -> Column:
    """Build the null-safe join key `row`: a struct of `doc_id` and a hash of the text and `extra_columns`."""
    content_hash = xxhash64(text_or_empty(), *extra_columns).alias("content")
    return struct(col("doc_id").cast("long").alias("doc_id"), content_hash).alias("row")


def row_sort_key() -> Column:
    """Build a struct that sorts `row` keys by ID, nulls last. Its `row` field holds the original key."""
    return struct(isnull("row.doc_id").alias("unnumbered"), "row")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `row` key and non-null `text` of every document."""
    return docs.select(row_key(), text_or_empty().alias("text"))


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return one `document` struct of all columns per `row` key. Duplicates are dropped before the shuffle."""
    keyed = docs.select(key, struct("*").alias("document"))
    tiebreaker = col("document").dropFields("text").cast("string")
    row_number = F.row_number().over(Window.partitionBy("row").orderBy(tiebreaker))
    return keyed.withColumn("repeat", row_number).filter("repeat = 1").drop("repeat")


def filter_by_row_keys(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return one document, with all its columns, for each `row` key in `row_keys`."""
    return (
        deduplicate_by_key(docs, row_key())
        .join(row_keys.select("row"), "row", "left_semi")
        .select("document.*")
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data, which Spark would otherwise process in a single task."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def write_checkpoint(df: DataFrame, **metrics: Column) -> Stored:
    """Write `df` to the shared checkpoint directory and clean up its shuffle files, which retries no longer need."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return Stored(df, **metrics)
