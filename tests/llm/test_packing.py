from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, generate_text
from waveplan.llm.packing import pack_best_fit, pack_documents

COSTS = {64: 80, 128: 140, 256: 300}
ROWS = [
    *((i, generate_text(i, i * 37 % 150)) for i in range(300)),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def pieces(spark):
    return pack_documents(
        create_corpus_df(spark, ROWS), COSTS, group_pieces=150
    ).collect()


def test_packing_uses_best_fit_rather_than_first_fit():
    assert pack_best_fit([7, 4, 4, 2], {10: 1}) == [
        (0, 0, 10),
        (1, 0, 10),
        (1, 4, 10),
        (1, 8, 10),
    ]


def test_opens_bin_with_lowest_cost_per_token_then_shrinks_to_fit():
    placements = pack_best_fit([200, 70, 58, 57, 0, 56], COSTS)
    assert placements == [
        (0, 0, 256),
        (1, 0, 128),
        (1, 70, 128),
        (2, 0, 64),
        (None, None, None),
        (0, 200, 256),
    ]
    assert pack_best_fit([6, 6, 6], {6: 7, 10: 10}) == [(0, 0, 6), (1, 0, 6), (2, 0, 6)]


def test_every_word_is_packed_exactly_once(pieces):
    item_chunks = defaultdict(list)
    for chunk in sorted(pieces, key=lambda chunk: chunk.start):
        item_chunks[chunk.item].append(chunk)
    sizes = [
        (chunks[0].doc_id, sum(chunk.length for chunk in chunks))
        for chunks in item_chunks.values()
    ]
    assert_same_rows(
        sizes, [(doc_id, len((text or "").encode().split())) for doc_id, text in ROWS]
    )
    assert all(
        [chunk.start for chunk in chunks] == list(range(0, 256 * len(chunks), 256))
        for chunks in item_chunks.values()
    )
    assert all((chunk.bin_id is None) == (chunk.length == 0) for chunk in pieces)


def test_bins_have_contiguous_offsets_minimal_capacity_and_high_utilisation(pieces):
    bins = defaultdict(list)
    for chunk in sorted(
        (chunk for chunk in pieces if chunk.length), key=lambda chunk: chunk.offset
    ):
        bins[chunk.bin_id].append(chunk)
    for chunks in bins.values():
        *offsets, load = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets
        assert {chunk.capacity for chunk in chunks} == {
            min(capacity for capacity in COSTS if capacity >= load)
        }
    assert sum(chunk.length for chunk in pieces) > 0.97 * sum(
        chunks[0].capacity for chunks in bins.values()
    )


def test_packing_is_independent_of_row_order_and_partitioning(spark, pieces):
    rerun_df = pack_documents(
        create_corpus_df(spark, ROWS[::-1], partitions=1), COSTS, group_pieces=150
    )
    assert_same_rows(rerun_df, list(map(tuple, pieces)))


def test_packing_accepts_custom_size_column(spark):
    packed_df = pack_documents(
        create_corpus_df(spark, [(1, "x" * 600), (2, None)]), size=col("n_chars")
    )
    assert_same_rows(
        packed_df.select("doc_id", "length", "capacity"), [(1, 600, 1024), (2, 0, None)]
    )
