"""Corpus queries with production settings. Each takes a SparkSession and a folder of Parquet tables."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, crc32, lower, lpad, sha2, size

from waveplan.llm.exact_dedup import find_exact_duplicates
from waveplan.llm.language import identify_language, learn_profiles
from waveplan.llm.mixing import mix_sources
from waveplan.llm.neighbours import find_nearest_neighbours
from waveplan.llm.packing import pack_documents
from waveplan.llm.personal_data import DETECTORS, TERM_KIND, sanitise
from waveplan.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from waveplan.llm.simhash import find_near_copies
from waveplan.llm.spans import format_spans
from waveplan.llm.substring_dedup import remove_repeats
from waveplan.llm.token_files import read_token_files, write_token_files
from waveplan.sources.scratch import new_scratch_path

SOURCE_WEIGHT_CYCLE = (5, 2, 1)

# DuckDB SQL equivalent of `exact_copies`.
EXACT_COPIES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY text) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM normalised
"""


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII and sensitive term spans, ordered by kind and then position."""
    kinds = [detector.kind for detector in DETECTORS]
    spans_by_kind = concat(
        *(_filter_spans_by_kind([kind]) for kind in [*kinds, TERM_KIND])
    )
    return _summarize_spans(
        sanitise(read_documents(spark, folder)).withColumn("spans", spans_by_kind),
        kinds,
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count in a corpus-sized data mixture, with at most three epochs per source."""
    return mix_sources(read_documents(spark, folder), SOURCE_WEIGHT_CYCLE).taken()


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document to keep from that group."""
    return find_exact_duplicates(read_documents(spark, folder)).drop("row")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th id in `embeddings`, excluding self-matches."""
    embeddings_df = spark.read.parquet(f"{folder}/embeddings.parquet")
    return find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), k=20
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training to measure accuracy."""
    docs = read_documents(spark, folder)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = identify_language(learn_profiles(docs.filter(~is_held_out))).alias(
        "prediction"
    )
    return docs.select("doc_id", is_held_out.alias("held_out"), prediction).select(
        "doc_id", "held_out", "prediction.*"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings of 100 bytes or more and return per-document stats and a hash of the remaining text."""
    return remove_repeats(read_documents(spark, folder), min_length=100).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_offsets(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, folder),
        output_path,
        tokenizer_path,
        end_id=1,
        by_word=True,
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of 512, 1024, 2048 or 4096 words and return their positions."""
    return pack_documents(read_documents(spark, folder))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, ordered by position and then kind."""
    return _summarize_spans(
        scan_secrets(read_documents(spark, folder)), list(SECRET_PATTERNS)
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return find_near_copies(read_documents(spark, folder)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def _filter_spans_by_kind(kinds: Sequence[str]) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def _summarize_spans(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return per-document span counts for each of `base_kinds`, a hash of those spans, and all spans as a string."""
    return spans_df.select(
        "doc_id",
        *(
            size(_filter_spans_by_kind([kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(_filter_spans_by_kind(base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
