import io
import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import create_corpus_df, make_edge_case_rows, generate_text
from waveplan.llm import tokenizing
from waveplan.llm.elias_fano import EliasFano
from waveplan.llm.token_files import TokenFile, read_token_files, write_token_files
from waveplan.llm.tokenizing import TextEncoder, CachedWordEncoder

ROWS = [
    *((i * 7919 % 1000, generate_text(i, i, "fr").title()) for i in range(60)),
    (1001, "It's <|endoftext|>they'll 's ' s 12,5 x ́y ΟΔΟΣ ΟΔΟΣ. \x1c\x85z"),
    *make_edge_case_rows(),
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.mark.parametrize(
    ("name", "by_word", "end_id"),
    [("word_bpe_49k", True, 1), ("byte_bpe_50k", False, 70_000)],
)
def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, name, by_word, end_id):
    output_dir = str(tmp_path / "token files")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    write_token_files(
        create_corpus_df(spark, ROWS),
        output_dir,
        get_tokenizer_path(name),
        end_id,
        by_word,
        text_bytes=2000,
    )
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )

    expected = [
        (
            row[0],
            (*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, end_id),
        )
        for row in ROWS
    ]
    assert Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in actual
    ) == Counter(expected)
    assert [row.doc_id for row in actual] == [
        *sorted(row[0] for row in ROWS if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual[:-1])]
    ).tolist()


def test_reads_single_document_and_ignores_files_from_failed_attempts(spark, tmp_path):
    output_dir = tmp_path / "tokens"
    tokenizer_path = get_tokenizer_path("word_bpe_49k")
    docs_df = create_corpus_df(
        spark,
        [(-(2**63), "first"), (0, "the second one"), (2**63 - 1, None)],
        partitions=1,
    )
    write_token_files(docs_df, str(output_dir), tokenizer_path, end_id=1)
    (token_file_path,) = output_dir.glob("*.tokens")
    with token_file_path.open("rb") as stream:
        token_file = TokenFile(stream)
        expected_encoding = Tokenizer.from_file(tokenizer_path).encode(
            "the second one", add_special_tokens=False
        )
        assert token_file[1].tolist() == [*expected_encoding.ids, 1]
        assert token_file.doc_ids().to_pylist() == [-(2**63), 0, 2**63 - 1]
    (output_dir / "00000000-00000000-abandoned.tokens").write_bytes(
        token_file_path.read_bytes()[:20]
    )
    assert read_token_files(spark, str(output_dir)).count() == 3
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), tokenizer_path, end_id=1)


def test_cached_word_encoder_matches_text_encoder_across_cache_evictions(
    sample, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 5000)
    tokenizer_json = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k")).to_str()
    word_encoder = CachedWordEncoder(tokenizer_json)
    text_encoder = TextEncoder(tokenizer_json)
    for batch in pq.read_table(f"{sample}/documents.parquet").to_batches(100)[:3]:
        assert word_encoder.encode(batch["text"]) == text_encoder.encode(batch["text"])


def test_cached_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        CachedWordEncoder(
            Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k")).to_str()
        )


@pytest.mark.parametrize(
    "values",
    [[], [0], [2**64 - 1], [5] * 700, [*range(600), *range(2**50, 2**50 + 600)]],
)
def test_elias_fano_select_returns_every_value(values):
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    )
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == values[::-1]
    with pytest.raises(IndexError):
        encoded.select(np.array([len(values)]))


def test_elias_fano_size_is_near_information_theoretic_bound():
    end_offsets = np.random.default_rng(1).integers(1, 2000, 10_000).cumsum()
    encoded = EliasFano.encode(end_offsets)
    assert encoded.select(np.arange(len(end_offsets))).tolist() == end_offsets.tolist()
    assert (
        len(encoded.to_bytes()) * 8 / len(end_offsets)
        < np.log2(end_offsets[-1] / len(end_offsets)) + 2.2
    )
