import os
import random
import re

import numpy as np
import pytest

from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, generate_text
from waveplan.llm.phrases import split_into_phrases
from waveplan.llm.run_length_index import RunLengthIndex
from waveplan.llm.substring_dedup import remove_repeats


def brute_force_substring_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        deduped = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id, text] = doc_id, len(data), spans, deduped
    return [results[row] for row in rows]


def collect_results(df) -> list[tuple]:
    return [
        (*row[:2], tuple(tuple(span.values()) for span in row[2]), row[3])
        for row in to_tuples(df)
    ]


def test_matches_brute_force_on_duplicates_shared_passages_and_periodic_text(spark):
    passage = generate_text(1, 80, "fr")
    line = generate_text(2, 9)
    rows = [
        *(
            (
                doc_id,
                f"{generate_text(doc_id, 20)} {passage} {generate_text(-doc_id, 20, 'de')}",
            )
            for doc_id in range(10, 30)
        ),
        *(
            (
                doc_id,
                f"{generate_text(doc_id, 15)} {line} {generate_text(doc_id % 5, 15)}",
            )
            for doc_id in range(30, 90)
        ),
        *[
            (1, "a" * 100),
            (2, "b" * 101),
            (3, "c" * 99),
            (4, "c" * 99),
            (5, "xyz" * 50_000),
            (6, "a" * 100),
        ],
        *[
            (7, generate_text(7, 30)[:60]),
            (8, generate_text(7, 30)[60:]),
            (9, generate_text(7, 30)[:110]),
            (None, passage),
        ],
        (9100, generate_text(9004, 30_000)[3:]),
        *make_edge_case_rows(),
    ]
    result_df = remove_repeats(
        create_corpus_df(spark, rows), shard_bytes=100_000, anchor_phrases=4
    )
    assert_same_rows(collect_results(result_df), brute_force_substring_dedup(rows, 100))


@pytest.mark.parametrize("anchor_phrases", [2048, 1])
def test_matches_brute_force_on_duplicate_rows_at_any_batch_position(
    spark, anchor_phrases
):
    rng = random.Random(5)
    long_text, medium_text, short_text = (
        rng.randbytes(size).hex() for size in (17_000, 8_000, 1_250)
    )
    mixed_text = (
        medium_text + "xyz" * 6_000 + long_text[14_000:16_000] + medium_text[:500]
    )
    rows = [(1, long_text)] * 2 + [(2, mixed_text)] * 3 + [(3, short_text)] * 8
    result_df = remove_repeats(
        create_corpus_df(spark, rows).coalesce(1), anchor_phrases=anchor_phrases
    )
    assert_same_rows(collect_results(result_df), brute_force_substring_dedup(rows, 100))


def test_matches_brute_force_on_small_alphabet_with_skewed_anchors(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, "".join(rng.choices("ab\0", [9, 4, 1], k=rng.randint(0, 300))))
        for doc_id in range(60)
    ]
    result_df = remove_repeats(
        create_corpus_df(spark, rows), min_length=14, shard_bytes=5000, anchor_phrases=2
    )
    assert_same_rows(collect_results(result_df), brute_force_substring_dedup(rows, 14))


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_point_to_lexicographic_predecessor(seed):
    rng = random.Random(seed)
    phrases = [
        bytes(rng.choices(b"\0a\xff", [4, 8, 1], k=rng.randint(1, 40)))
        for _ in range(seed + 1)
    ]
    symbols = [symbol for phrase in phrases for symbol in (*phrase, -1)]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    pointers, lengths = RunLengthIndex(phrases).matching_statistics()
    for prev_start, start in zip(suffix_array, suffix_array[1:], strict=False):
        if symbols[start] >= 0:
            phrase_suffix = symbols[start : symbols.index(-1, start)]
            assert pointers[start] == prev_start
            assert lengths[start] == len(
                os.path.commonprefix([phrase_suffix, symbols[prev_start:]])
            )


def test_repetitive_phrases_add_few_runs():
    text = generate_text(1, 30).encode()
    index = RunLengthIndex([text + str(i).encode() for i in range(100)])
    assert index.runs < index.size / 30


def test_phrases_cover_each_window_once_and_equal_windows_share_an_anchor():
    data = (generate_text(1, 300) + "ab" * 400 + generate_text(1, 200)).encode()
    anchor_by_window = {}
    offsets, (starts, window_counts, phrase_anchors, _) = split_into_phrases(
        [b"", data[:99], data, b"short"], 100, 32
    )
    assert offsets.tolist() == [0, 0, 0, len(starts), len(starts)]
    assert (
        np.append(starts, len(data) - 99).tolist()
        == np.cumsum([0, *window_counts]).tolist()
    )
    assert window_counts.max() < 200
    for start, anchor in enumerate(np.repeat(phrase_anchors, window_counts)):
        assert anchor_by_window.setdefault(data[start : start + 100], anchor) == anchor
