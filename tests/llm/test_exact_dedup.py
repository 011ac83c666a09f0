import hashlib
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import count_distinct

from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, generate_text
from waveplan.llm.exact_dedup import (
    build_index,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from waveplan.llm.queries import EXACT_COPIES_SQL, exact_copies

ROWS = [
    *((i, generate_text(i % 70, 5)) for i in range(100)),
    *(
        (i, "A Third Of All Rows" if i % 2 else "a third of all rows")
        for i in range(100, 160)
    ),
    *[(200, "École"), (201, "école"), (202, "ÉCOLE"), (203, "école "), (None, "école")],
    *make_edge_case_rows(),
]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return expected


@pytest.mark.parametrize("key_bits", [62, 4])
def test_duplicate_groups_match_brute_force_with_overflow_pages_and_hash_collisions(
    spark, key_bits
):
    result_df = find_exact_duplicates(
        create_corpus_df(spark, ROWS), bucket_keys=3, page_rows=8, key_bits=key_bits
    )
    assert_same_rows(result_df.drop("row"), brute_force_dedup(ROWS))


def test_hash_directory_doubles_until_buckets_fit_and_hot_key_uses_overflow_pages(
    spark,
):
    index = build_index(
        create_corpus_df(spark, ROWS), bucket_keys=3, page_rows=8, key_bits=62
    )
    directory = to_tuples(index.directory)
    slots_by_bucket = defaultdict(list)
    for slot, bucket, local_depth in directory:
        slots_by_bucket[bucket, local_depth].append(slot)
    assert sorted(slot for slot, _, _ in directory) == list(
        range(2**index.global_depth)
    )
    assert all(
        len(slots) == 2 ** (index.global_depth - depth)
        for (_, depth), slots in slots_by_bucket.items()
    )
    assert len({depth for _, depth in slots_by_bucket}) > 1
    assert (
        max(
            num_keys
            for _, num_keys in to_tuples(
                index.entries.groupBy("bucket").agg(count_distinct("key"))
            )
        )
        <= 3
    )
    assert (
        max(
            num_rows
            for _, _, num_rows in to_tuples(
                index.entries.groupBy("bucket", "page").count()
            )
        )
        < 20
    )


def test_dedup_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = create_corpus_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(row[0],) for row in brute_force_dedup(ROWS) if row[3]],
    )


def test_exact_copies_matches_reference_sql(spark, sample):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
        assert_same_rows(
            exact_copies(spark, sample), conn.sql(EXACT_COPIES_SQL).fetchall()
        )
