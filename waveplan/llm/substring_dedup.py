"""Corpus-wide exact substring deduplication using run-length indexes.

An index of the whole corpus would not fit in one task, so the work is sharded by content without losing matches:

1. Split texts into phrases so that identical windows share an anchor (`phrases`). An anchor that occurs only once
   cannot be part of a duplicate, which filters out most text before it is shuffled.
2. Deduplicate phrases, keeping the earliest occurrence, like the dictionary of a prefix-free parse. A passage found in
   a third of all documents becomes one entry. Anchors with too many distinct phrases are split using longer anchors.
3. Hash-partition the dictionary by anchor and index each shard. Its matching statistics identify the first occurrence
   of each window (`run_length_index`). All other windows in the shared phrases are duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    flatten,
    inline_outer,
    length,
    lit,
    pmod,
    transform,
    xxhash64,
    zeroifnull,
)

from waveplan.llm.corpus import select_keyed_texts, row_sort_key, write_checkpoint
from waveplan.llm.phrases import MIN_ANCHOR_BYTES, extract_phrases
from waveplan.llm.run_length_index import RunLengthIndex
from waveplan.operators.frames import skew_join, union_all
from waveplan.sources.scratch import Stored, tidy

_PHRASES_PER_BATCH = 1 << 15
_ROW_KEY_DDL = "row struct<doc_id: long, content: long>"


@tidy
def remove_repeats(
    docs: DataFrame,
    min_length: int = 100,
    shard_bytes: int = 1 << 20,
    anchor_phrases: int = 2048,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_length` bytes that also starts at an earlier position.

    Positions are ordered by document id, then by offset. Matches may overlap, never cross documents, and are computed
    against the original input. Returns one row per input row with `doc_id`, `n_bytes`, the maximal removed `spans`
    (`start`, `end`) and the `kept` bytes, which may end mid-character. Null text is treated as empty. Null ids sort
    last, distinct texts with the same id are ordered by hash, and duplicate rows count as one document and get
    identical results. `shard_bytes` and `anchor_phrases` bound the index size and do not affect the result.
    """
    if min_length < MIN_ANCHOR_BYTES:
        raise ValueError(f"min_length must be at least {MIN_ANCHOR_BYTES}")
    texts = select_keyed_texts(docs).selectExpr("row", "binary(text) AS bytes")
    anchor_widths = sorted(
        {
            max(int(min_length * fraction), MIN_ANCHOR_BYTES)
            for fraction in (0.32, 0.88, 1)
        }
    )
    shared_phrases = _find_shared_phrases(texts, min_length, anchor_widths[0])
    occurrences = write_checkpoint(
        _explode_phrase_bytes(skew_join(texts, shared_phrases.rows, "row"), min_length)
    )
    dictionary = _build_phrase_dictionary(occurrences.rows)
    occurrences.discard()
    balanced_df, total_bytes = _split_skewed_anchors(
        dictionary, min_length, anchor_widths[1:], anchor_phrases
    )
    first_occurrences_df = _find_first_occurrences(
        balanced_df, min_length, shards=total_bytes // shard_bytes + 1
    )
    repeated_spans = write_checkpoint(
        _find_repeated_spans(shared_phrases.rows, first_occurrences_df, min_length)
    )

    annotated_df = skew_join(
        texts, repeated_spans.rows.filter("size(spans) > 0"), "row", "left"
    )
    annotated_df = annotated_df.withColumn("spans", coalesce("spans", array()))
    deduped_bytes = arrow_udf(_remove_spans, "binary")("bytes", "spans")
    return annotated_df.select(
        "row.doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        "spans",
        deduped_bytes.alias("kept"),
    )


def _find_shared_phrases(
    texts: DataFrame, window_size: int, anchor_width: int
) -> Stored:
    """Collect each document's `phrases` whose anchor occurs more than once in the corpus."""
    phrases = write_checkpoint(
        texts.select(
            "row",
            inline_outer(extract_phrases(col("bytes"), window_size, anchor_width)),
        )
    )
    anchor_counts_df = phrases.rows.groupBy("anchor").agg(
        F.sum("sightings").alias("sightings")
    )
    repeated_anchors = write_checkpoint(
        anchor_counts_df.filter("sightings > 1").select("anchor")
    )
    # Both sides are checkpointed, so AQE can split a skewed anchor in a plain join.
    candidates_by_doc = phrases.rows.join(
        repeated_anchors.rows, "anchor", "left_semi"
    ).groupBy("row")
    shared_phrases = write_checkpoint(
        candidates_by_doc.agg(
            expr("collect_set(struct(start, windows, anchor, sightings)) AS phrases")
        )
    )
    phrases.discard()
    repeated_anchors.discard()
    return shared_phrases


def _explode_phrase_bytes(docs: DataFrame, window_size: int) -> DataFrame:
    """Explode `phrases` into one row per phrase, with its slice of the document in `bytes`."""

    def slice_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["bytes"].to_pylist()
            phrases = pa.Table.from_struct_array(batch["phrases"].flatten())
            phrases = phrases.append_column(
                "owner", pc.list_parent_indices(batch["phrases"])
            )
            for chunk in phrases.to_batches(_PHRASES_PER_BATCH):
                locations = zip(
                    *(
                        chunk[name].to_numpy().tolist()
                        for name in ("owner", "start", "windows")
                    ),
                    strict=True,
                )
                slices = [
                    texts[doc_idx][start : start + n_windows + window_size - 1]
                    for doc_idx, start, n_windows in locations
                ]
                keyed_chunk = chunk.drop_columns(["owner", "windows"]).add_column(
                    0, "row", batch["row"].take(chunk["owner"])
                )
                yield keyed_chunk.append_column("bytes", pa.array(slices, pa.binary()))

    return docs.mapInArrow(
        slice_phrases,
        f"{_ROW_KEY_DDL}, start long, anchor long, sightings long, bytes binary",
    )


def _build_phrase_dictionary(phrases_df: DataFrame) -> Stored:
    """Deduplicate phrases, keeping the `row` and `start` of the earliest occurrence."""
    earliest_position = F.min(row_sort_key().withField("start", col("start"))).alias(
        "at"
    )
    entries_df = phrases_df.groupBy("anchor", "bytes").agg(
        earliest_position, F.max("sightings").alias("sightings")
    )
    entries_df = entries_df.select("at.row", "at.start", "anchor", "sightings", "bytes")
    return write_checkpoint(entries_df, size=zeroifnull(F.sum(length("bytes"))))


def _split_skewed_anchors(
    dictionary: Stored, window_size: int, anchor_widths: list[int], max_phrases: int
) -> tuple[DataFrame, int]:
    """Re-split the phrases of anchors exceeding `max_phrases`. Return all phrases and an upper bound on their bytes.

    The final anchor width is a whole window, so each anchor at that width has a single phrase.
    """
    balanced_dfs = []
    total_bytes = dictionary.metrics["size"]
    for width in anchor_widths:
        counts_df = dictionary.rows.groupBy("anchor").count()
        skewed_anchors = write_checkpoint(
            counts_df.filter(col("count") > max_phrases).select("anchor"),
            anchors=count("*"),
        )
        if not skewed_anchors.metrics["anchors"]:
            break
        balanced_dfs.append(
            skew_join(dictionary.rows, skewed_anchors.rows, "anchor", "left_anti")
        )
        skewed_df = skew_join(
            dictionary.rows, skewed_anchors.rows, "anchor", "left_semi"
        ).hint("rebalance")
        split_df = skewed_df.withColumn(
            "part", explode_outer(extract_phrases(col("bytes"), window_size, width))
        ).selectExpr(
            "row",
            "start + part.start AS start",
            "part.anchor",
            "part.sightings",
            f"substring(bytes, int(part.start) + 1, int(part.windows) + {window_size - 1}) AS bytes",
        )
        dictionary = _build_phrase_dictionary(split_df)
        total_bytes += dictionary.metrics["size"]
    return union_all([*balanced_dfs, dictionary.rows]), total_bytes


def _find_first_occurrences(
    dictionary_df: DataFrame, window_size: int, shards: int
) -> DataFrame:
    """Find the window ranges [`start`, `end`) in each document `row` that have no earlier occurrence.

    Phrases whose anchor occurs only once in the dictionary are not indexed, since none of their windows can match.
    """

    def search_shard(phrases: pa.Table) -> pa.Table:
        anchor_indices = np.unique(phrases["anchor"].to_numpy(), return_inverse=True)[1]
        can_match = (
            np.bincount(anchor_indices, phrases["sightings"].to_numpy())[anchor_indices]
            > 1
        )
        singletons = phrases.filter(~can_match)
        ends = (
            singletons["start"].to_numpy()
            + pc.binary_length(singletons["bytes"]).to_numpy()
            - window_size
            + 1
        )
        index_results = (
            [_search_index(phrases.filter(can_match), window_size)]
            if can_match.any()
            else []
        )
        return pa.concat_tables(
            [
                pa.table(
                    {
                        "row": singletons["row"],
                        "start": singletons["start"],
                        "end": ends,
                    }
                ),
                *index_results,
            ]
        )

    sharded_df = dictionary_df.withColumn(
        "shard", pmod(xxhash64("anchor"), lit(shards))
    )
    return sharded_df.groupBy("shard").applyInArrow(
        search_shard, f"{_ROW_KEY_DDL}, start long, end long"
    )


def _search_index(phrases: pa.Table, window_size: int) -> pa.Table:
    """Index phrases in corpus order and map the first occurrences back to document offsets."""
    corpus_order = [
        (name, "ascending") for name in ("row.doc_id", "row.content", "start")
    ]
    phrases = phrases.take(pc.sort_indices(phrases.flatten(), corpus_order))
    index = RunLengthIndex(phrases["bytes"].to_pylist())
    starts, ends = (
        np.flatnonzero(np.diff(index.first_occurrences(window_size), prepend=False))
        .reshape(-1, 2)
        .T
    )
    phrase_indices = np.searchsorted(index.starts, starts, "right") - 1
    shift = (phrases["start"].to_numpy() - index.starts)[phrase_indices]
    return pa.table(
        {
            "row": phrases["row"].take(phrase_indices),
            "start": starts + shift,
            "end": ends + shift,
        }
    )


def _find_repeated_spans(
    shared_phrases_df: DataFrame, first_occurrences_df: DataFrame, window_size: int
) -> DataFrame:
    """Find each document's byte `spans` covered by shared-phrase windows that are not first occurrences."""

    @arrow_udf("array<struct<start: long, end: long>>")
    def compute_spans(
        starts: pa.Array, ends: pa.Array, first_bounds: pa.Array
    ) -> pa.Array:
        documents = zip(starts, ends, first_bounds, strict=True)
        span_lists = [
            _compute_covered_ranges(
                *(offsets.values.to_numpy() for offsets in doc), window_size
            )
            for doc in documents
        ]
        return pa.array(
            span_lists, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        )

    first_bounds_df = first_occurrences_df.groupBy("row").agg(
        flatten(collect_list(array("start", "end"))).alias("first_edges")
    )
    ends = transform("phrases", lambda phrase: phrase.start + phrase.windows)
    repeated_spans = compute_spans(
        "phrases.start", ends, coalesce("first_edges", array())
    )
    return shared_phrases_df.join(first_bounds_df, "row", "left").select(
        "row", repeated_spans.alias("spans")
    )


def _compute_covered_ranges(
    starts: np.ndarray, ends: np.ndarray, first_bounds: np.ndarray, window_size: int
) -> list[tuple[int, int]]:
    """Return the byte ranges covered by shared windows that are not first occurrences.

    Duplicate rows may be split at different offsets, so shared ranges can overlap. First-occurrence ranges are disjoint
    and lie within their union, so the set difference is bounded by the endpoints that occur an odd number of times.
    """
    bounds, counts = np.unique(
        np.concatenate([*_merge_intervals(starts, ends), first_bounds]),
        return_counts=True,
    )
    bounds = bounds[counts % 2 == 1]
    starts, ends = _merge_intervals(bounds[0::2], bounds[1::2] + window_size - 1)
    return list(zip(starts.tolist(), ends.tolist(), strict=True))


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the intervals and merge those that overlap or are adjacent."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return starts[gaps[:-1]], ends[gaps[1:]]


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    def strip_spans(text: bytes, spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(text),
        ]
        return b"".join(
            text[start:end]
            for start, end in zip(bounds[0::2], bounds[1::2], strict=True)
        )

    return pa.array(
        map(strip_spans, (text.as_py() for text in texts), span_lists.to_pylist()),
        pa.binary(),
    )
