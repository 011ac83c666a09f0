"""Read and write binary token id files with Elias-Fano encoded document boundaries.

A corpus is a directory of `.tokens` files and a Parquet `manifest`. A file stores consecutive documents, little-endian:

    header       `_HEADER_FORMAT`
    boundaries   Elias-Fano: 0, then the cumulative token count at the end of each document
    doc ids      Elias-Fano: offsets from the first id; documents with a null id come last and have no entry
    token ids    one flat array for all documents, 2 bytes per id if they all fit and 4 otherwise

Tasks write uniquely named files, and Spark commits the manifest. Orphan files from failed or duplicate task attempts
are not in the manifest and are never read. The directory must be on a file system supported by `pyarrow.fs`.
"""

import struct
import uuid
from collections.abc import Iterator
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, make_valid_utf8

from waveplan.llm.corpus import (
    select_keyed_texts,
    repartition_for_compute,
    write_checkpoint,
)
from waveplan.llm.elias_fano import EliasFano
from waveplan.llm.tokenizing import TextEncoder, CachedWordEncoder
from waveplan.operators.ordering import with_row_number
from waveplan.sources.files import exists, resolve_path

# Magic number, bytes per token id, and first document id.
_HEADER_FORMAT = "<8sBq"
_MAGIC = b"EFTOKEN1"


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    text_bytes: int = 8 << 20,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the ids to a new shared `output_dir` in `doc_id` order.

    Null or empty text yields only `end_id`. All rows are written, including duplicates; null ids sort last, and ties
    are broken by text hash. Empty input produces an empty manifest. `by_word` is several times faster, but requires a
    tokenizer that discards whitespace. Each file covers about `text_bytes` of text, or one longer document.
    """
    spark = docs_df.sparkSession
    if exists(spark, output_dir):
        raise FileExistsError(output_dir)
    uri = _resolve_arrow_uri(spark, output_dir)
    # Python workers cache broadcast values across tasks, so the encoder added by the first task is reused.
    tokenizer_bc = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = (
                CachedWordEncoder if by_word else TextEncoder
            )(tokenizer_bc.value["definition"])
        file_system, root = FileSystem.from_uri(uri)
        file_system.create_dir(root)
        for chunk_idx, chunk in enumerate(
            chunk for batch in batches for chunk in _split_batch(batch, text_bytes)
        ):
            file_name = f"{TaskContext.get().partitionId():08d}-{chunk_idx:08d}-{uuid.uuid4().hex}.tokens"
            token_ids = tokenizer_bc.value["encoder"].encode(chunk["text"])
            with file_system.open_output_stream(f"{root}/{file_name}") as stream:
                token_count = _write_token_file(
                    stream, chunk["doc_id"], token_ids, end_id
                )
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "documents": [len(chunk)],
                    "tokens": [token_count],
                }
            )

    sort_keys = [asc_nulls_last("doc_id"), "content"]
    texts_df = select_keyed_texts(docs_df).select(
        "row.*", make_valid_utf8("text").alias("text")
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    written_files = write_checkpoint(
        sorted_df.mapInArrow(
            write_partition, "file string, documents long, tokens long"
        )
    )
    manifest_df = with_row_number(
        written_files.rows, "number", ["file"], sums={"first_token": col("tokens")}
    )
    manifest_df.write.parquet(f"{output_dir}/manifest")
    written_files.discard()


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's `doc_id`, corpus-wide `start` offset, `n_tokens`, and `ids` as little-endian uint32."""
    uri = _resolve_arrow_uri(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_file(f"{root}/{entry['file']}") as stream:
                token_file = TokenFile(stream)
                bounds = token_file.boundaries.select(
                    np.arange(len(token_file) + 1)
                ).astype(np.int64)
                token_ids = token_file.read_ids(0, bounds[-1]).astype("<u4")
            buffers = [
                None,
                pa.py_buffer((bounds * token_ids.itemsize).astype(np.int32)),
                pa.py_buffer(token_ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": token_file.doc_ids(),
                    "start": entry["first_token"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.Array.from_buffers(pa.binary(), len(token_file), buffers),
                }
            )

    manifest_df = repartition_for_compute(
        spark.read.parquet(f"{input_dir}/manifest"), "number"
    )
    return manifest_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for an open `.tokens` file. Only the header and both Elias-Fano sequences stay in memory."""

    def __init__(self, stream: BinaryIO):
        magic, self._id_bytes, self._first_doc_id = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )
        if magic != _MAGIC:
            raise ValueError("this is not a token file")
        self.boundaries = EliasFano.read(stream)
        self._doc_offsets = EliasFano.read(stream)
        self._stream, self._ids_at = stream, stream.tell()

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of the document at index `number`, using two select queries and one read."""
        return self.read_ids(*self.boundaries.select(np.array([number, number + 1])))

    def read_ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions [`start`, `end`)."""
        self._stream.seek(self._ids_at + int(start) * self._id_bytes)
        count = int(end - start)
        return np.frombuffer(
            self._stream.read(count * self._id_bytes), f"<u{self._id_bytes}", count
        )

    def doc_ids(self) -> pa.Array:
        """Return the document ids in file order."""
        non_null_ids = (
            self._doc_offsets.select(np.arange(self._doc_offsets.count)).view(np.int64)
            + self._first_doc_id
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
            ]
        )


def _write_token_file(
    stream: BinaryIO, doc_ids: pa.Array, token_id_lists: pa.ListArray, end_id: int
) -> int:
    """Write one token file and return its token count."""
    offsets = token_id_lists.offsets.to_numpy()
    token_ids = np.insert(token_id_lists.values.to_numpy(), offsets[1:], end_id)
    token_ids = token_ids.astype("<u2" if token_ids.max() < 1 << 16 else "<u4")
    non_null_doc_ids = doc_ids.drop_null().to_numpy()
    first_doc_id = int(non_null_doc_ids[0]) if len(non_null_doc_ids) else 0
    stream.write(struct.pack(_HEADER_FORMAT, _MAGIC, token_ids.itemsize, first_doc_id))
    stream.write(EliasFano.encode(offsets + np.arange(len(offsets))).to_bytes())
    stream.write(EliasFano.encode(non_null_doc_ids - first_doc_id).to_bytes())
    stream.write(token_ids.tobytes())
    return len(token_ids)


def _split_batch(batch: pa.RecordBatch, text_bytes: int) -> list[pa.RecordBatch]:
    chunk_indices = (
        np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        // text_bytes
    )
    _, starts, sizes = np.unique(chunk_indices, return_index=True, return_counts=True)
    return [batch.slice(start, size) for start, size in zip(starts, sizes, strict=True)]


def _resolve_arrow_uri(spark: SparkSession, directory: str) -> str:
    """Return the directory's fully qualified URI as Spark resolves it, with an Arrow-compatible scheme."""
    file_system, path = resolve_path(spark, directory)
    return (
        file_system.makeQualified(path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )
