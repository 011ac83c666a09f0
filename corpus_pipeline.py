"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the source table directory. Every stage except
the last preserves the input schema, including extra columns. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from waveplan.llm.corpus import write_checkpoint
from waveplan.llm.exact_dedup import drop_exact_duplicates
from waveplan.llm.language import drop_unidentified, learn_profiles
from waveplan.llm.mixing import mix_sources
from waveplan.llm.packing import pack_documents
from waveplan.llm.queries import SOURCE_WEIGHT_CYCLE, read_documents
from waveplan.llm.simhash import drop_near_duplicates


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language profiles on labelled documents, then drop null, letter-free and unidentified texts."""
    return drop_unidentified(docs, learn_profiles(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Ignores ASCII case and treats null as empty."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample sources to their target weights, emitting one row per full or partial sample of a document.

    Rows keep their original id and `n_chars` is recomputed. Null is its own source; texts with no words are skipped.
    """
    mixed_df = mix_sources(docs, SOURCE_WEIGHT_CYCLE).documents()
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a sequence and offset to each chunk of each row, including duplicates. Texts with no words get neither."""
    return pack_documents(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("mix_to_target_weights", mix_to_target_weights),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to the shared checkpoint directory and reading it back."""
    docs = read_documents(spark, sf_dir)
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = write_checkpoint(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs
