import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, generate_text
from waveplan.llm import queries
from waveplan.llm.corpus import write_checkpoint

EXPECTED_COLUMNS = {
    queries.personal_data_spans: "doc_id n_email n_ip n_card n_phone base_sha256:string spans:string",
    queries.source_mix: "doc_id size source_size target:double taken source:string",
    queries.exact_copies: "doc_id keep_id group_size kept:boolean text_sha256:string",
    queries.embedding_neighbours: "query_id rank:int vec_id score:double",
    queries.document_languages: "doc_id held_out:boolean lang_pred:string score:double",
    queries.repeated_passages: "doc_id n_bytes n_removed n_spans kept_sha256:string",
    queries.token_offsets: "doc_id start n_tokens ids_crc32",
    queries.packed_sequences: "doc_id item start length bin_id offset capacity",
    queries.secret_spans: "doc_id n_assign n_access n_hex base_sha256:string spans:string",
    queries.near_copies: "doc_id fingerprint:string component_id",
    corpus_pipeline.run: "doc_id item start length bin_id offset capacity",
}
JVM_ONLY_QUERIES = (
    queries.personal_data_spans,
    queries.source_mix,
    queries.exact_copies,
)


def test_stage_outputs_propagate_downstream(spark):
    clean_rows = [
        (i, generate_text(i, 400, lang), lang, lang)
        for i, lang in enumerate(["en", "fr", "de"] * 4)
    ]
    dirty_rows = [
        (20, "123 !!", "en", "en"),
        (21, clean_rows[0][1].upper(), "en", "en"),
        (22, f"{clean_rows[1][1]} ", "fr", "fr"),
    ]
    docs = create_corpus_df(
        spark, [*clean_rows, *dirty_rows, *make_edge_case_rows()[:10]]
    )
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        num_words = sum(
            len((text or "").split()) for (text,) in to_tuples(docs.select("text"))
        )
        docs = write_checkpoint(stage(spark, docs, "")).rows
        ids_by_stage[name] = to_tuples(docs.select("doc_id"))
        assert docs.dtypes == input_dtypes

    retained_ids = [*range(1, 12), 21, 9004, 9005, 9006, 9006, None]
    assert_same_rows(
        ids_by_stage["language_id"],
        [(doc_id,) for doc_id in [*retained_ids, 0, 22, 9005]],
    )
    assert_same_rows(
        ids_by_stage["exact_dedup"], [(doc_id,) for doc_id in [*retained_ids, 22]]
    )
    assert_same_rows(
        ids_by_stage["simhash_near_dedup"], [(doc_id,) for doc_id in retained_ids]
    )
    assert ids_by_stage["mix_to_target_weights"].count((2,)) == 3
    assert docs.filter("n_chars <> length(text)").isEmpty()
    assert (
        sum(
            chunk.length
            for chunk in corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
        )
        == num_words
    )


@pytest.mark.parametrize("query", EXPECTED_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, sample, tmp_path, query
):
    for name in ("documents.parquet", "embeddings.parquet"):
        pq.write_table(
            pa.Table.from_batches([], pq.read_schema(f"{sample}/{name}")),
            tmp_path / name,
        )
    result_df = query(spark, str(tmp_path))
    assert (
        " ".join(
            f"{name}:{dtype}".removesuffix(":bigint")
            for name, dtype in result_df.dtypes
        )
        == EXPECTED_COLUMNS[query]
    )
    assert query not in JVM_ONLY_QUERIES or not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().toString()
    )
    assert result_df.collect() == []
