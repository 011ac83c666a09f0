"""Near-duplicate detection using 64-bit SimHash fingerprints of word shingles (Charikar, STOC 2002).

Fingerprints are deduplicated first, so identical documents contribute one row to the Hamming self-join in `pigeonhole`.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count

from waveplan.graph.components import connected_components
from waveplan.llm.corpus import (
    filter_by_row_keys,
    row_key,
    row_sort_key,
    write_checkpoint,
    text_or_empty,
)
from waveplan.llm.pigeonhole import unpack_bits, find_spanning_links
from waveplan.operators.frames import skew_join
from waveplan.sources.scratch import tidy

_SEED = 42
_SHINGLES_PER_BATCH = 65535


@tidy
def find_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row with its `row` key, `doc_id`, `fingerprint` (a signed long), `component_id` (the
    smallest id in the cluster) and `first_row` (that document's row key). Texts with no words have fingerprint 0 and
    are clustered normally. `component_id` is null only if all ids in the cluster are null. Duplicate rows get
    identical results.
    """

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints_df = write_checkpoint(
        docs.select(
            row_key(),
            fingerprint_udf(text_or_empty().cast("binary")).alias("fingerprint"),
        )
    ).rows
    distinct_fingerprints = write_checkpoint(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(row_sort_key()).alias("first")
        ),
        count=count("*"),
    )
    edges_df = find_spanning_links(
        distinct_fingerprints.rows.select("fingerprint"),
        distinct_fingerprints.metrics["count"],
        max_distance,
    )
    clusters_df = connected_components(edges_df.toDF("guid", "peer")).selectExpr(
        "guid AS fingerprint", "cluster_id"
    )

    members_df = distinct_fingerprints.rows.join(clusters_df, "fingerprint")
    representatives_df = members_df.groupBy("cluster_id").agg(
        F.min("first").alias("first_linked")
    )
    assignments_df = distinct_fingerprints.rows.join(
        skew_join(clusters_df, representatives_df, "cluster_id"), "fingerprint", "left"
    )
    assignments_df = assignments_df.select(
        "fingerprint", coalesce("first_linked.row", "first.row").alias("first_row")
    )
    return skew_join(fingerprints_df, assignments_df, "fingerprint").select(
        "row",
        "row.doc_id",
        "fingerprint",
        col("first_row.doc_id").alias("component_id"),
        "first_row",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per `find_near_copies` cluster, choosing the smallest id and preserving all columns."""
    return filter_by_row_keys(
        docs,
        find_near_copies(docs, shingle_words, max_distance).filter("row = first_row"),
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text after lowercasing ASCII letters.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A text with fewer than `shingle_words`
    words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    votes = np.zeros(64, np.int64)
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
    ):
        votes += 2 * unpack_bits(hash_batch).sum(axis=0, dtype=np.uint16).astype(
            np.int64
        ) - len(hash_batch)
    return int.from_bytes(
        np.packbits(votes > 0, bitorder="little").tobytes(), "little", signed=True
    )
