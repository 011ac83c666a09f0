from collections import Counter, defaultdict
from itertools import cycle
from statistics import mean, variance

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, generate_text
from waveplan.llm.mixing import mix_sources, permute

SOURCES = ["Big"] * 6 + ["a", "b", "b", "é"]
ROWS = [
    *((i, generate_text(i, 30 + i * 7), "en", SOURCES[i % 10]) for i in range(80)),
    (100, generate_text(100, 9), "en", "Tiny"),
    (101, "", "en", "Silent"),
    *((*row, None, None) for row in make_edge_case_rows()),
]


def size(text: str | None) -> int:
    return len((text or "").encode().split())


def compute_expected_targets(weights: dict, rows: list[tuple] = ROWS) -> dict:
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += size(text)
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= over_cap


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        create_corpus_df(spark, ROWS), (5, 2, 1), block_words=16, shard_blocks=50
    )


@pytest.fixture(scope="module")
def taken(mix):
    return mix.taken().collect()


@pytest.fixture(scope="module")
def blocks(mix):
    return mix.blocks().collect()


def test_sampled_word_counts_match_capped_source_targets(taken):
    expected = compute_expected_targets(
        {"Big": 5, "Silent": 2, "Tiny": 1, "a": 5, "b": 2, "é": 1, None: 5}
    )
    assert_same_rows(
        [(row.doc_id, row.size) for row in taken],
        [(row[0], size(row[1])) for row in ROWS],
    )
    assert {row.source: row.target for row in taken} == pytest.approx(expected)
    assert expected["Tiny"] == 27
    for source, target in expected.items():
        assert sum(row.taken for row in taken if row.source == source) == pytest.approx(
            target, abs=0.5
        )
    assert all(row.taken <= 3 * row.size for row in taken)


def test_blocks_are_fixed_length_slices_of_source_token_stream(blocks, taken):
    stream = [
        word for _, text, _, source in ROWS if source == "Big" for word in text.split()
    ]
    source_blocks = [block for block in blocks if block.source == "Big"]
    assert all(
        block.tokens == stream[block.block * 16 :][: len(block.tokens)]
        for block in source_blocks
    )
    assert sum(len(block.tokens) != 16 for block in source_blocks) <= 2
    assert len({(block.epoch, block.block) for block in source_blocks}) == len(
        source_blocks
    )
    assert sum(len(block.tokens) for block in blocks) == sum(row.taken for row in taken)
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)


def test_source_counts_per_shard_follow_multinomial_distribution(blocks):
    counts = [
        sum(block.shard == shard and block.source == "Big" for block in blocks)
        for shard in range(50)
    ]
    fraction = mean(block.source == "Big" for block in blocks)
    assert mean(counts) == pytest.approx(50 * fraction, rel=0.1)
    assert variance(counts) == pytest.approx(50 * fraction * (1 - fraction), rel=0.5)


def test_mixed_documents_match_sampled_word_counts(mix, taken):
    mixed_df = mix.documents()
    actual_counts = Counter()
    expected_counts = Counter()
    assert mixed_df.dtypes == mix.docs.dtypes
    for doc_id, text in to_tuples(mixed_df.select("doc_id", "text")):
        actual_counts[doc_id] += size(text)
    for row in taken:
        expected_counts[row.doc_id] += row.taken
    assert actual_counts == expected_counts


def test_mixing_is_independent_of_row_order_and_partitioning(spark, taken):
    rerun = mix_sources(
        create_corpus_df(spark, ROWS[::-1], partitions=1),
        (5, 2, 1),
        block_words=16,
        shard_blocks=50,
    )
    assert_same_rows(rerun.taken(), list(map(tuple, taken)))


def test_sources_missing_from_weights_are_not_sampled(spark):
    rows = [
        (i, generate_text(i, 100), "en", source)
        for i, source in enumerate(["a", None, "c", "c"])
    ]
    result_df = mix_sources(
        create_corpus_df(spark, rows), {"a": 3, None: 1}, share=0.5
    ).taken()
    assert_same_rows(
        result_df.select("doc_id", "taken"), [(0, 150), (1, 50), (2, 0), (3, 0)]
    )


def test_thousands_of_skewed_sources_meet_targets(spark):
    rows = [(i, "word " * (1 + 9000 // (i + 1)), "en", f"host{i}") for i in range(2000)]
    weights = dict(
        zip(sorted(row[3] for row in rows), cycle((5, 2, 0.1)), strict=False)
    )
    actual = mix_sources(create_corpus_df(spark, rows), (5, 2, 0.1)).taken().collect()
    assert {row.source: row.target for row in actual} == pytest.approx(
        compute_expected_targets(weights, rows)
    )
    assert all(abs(row.taken - row.target) <= 0.5 for row in actual)


def test_permute_returns_valid_key_dependent_permutations(spark):
    sizes_df = spark.sql("SELECT * FROM VALUES (1, 1), (1, 97), (2, 97) t(key, size)")
    indices_df = sizes_df.selectExpr("*", "explode(sequence(0, size - 1)) AS at")
    permutations = defaultdict(list)
    for key, length, value in to_tuples(
        indices_df.select("key", "size", permute(col("at"), col("size"), col("key")))
    ):
        permutations[key, length].append(value)
    assert all(
        sorted(permutation) == list(range(length))
        for (_, length), permutation in permutations.items()
    )
    assert permutations[1, 97] != permutations[2, 97] != list(range(97))
