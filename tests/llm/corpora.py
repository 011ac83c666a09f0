"""Small test corpora. All text is synthetic, generated from random syllables."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

SYLLABLES = {
    "en": "the and ing er on at sh wh ly st".split(),
    "fr": "eau le ré oi que ç ment è aux ier".split(),
    "de": "sch ung ein ü keit pf tz ach ö ich".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row size key bytes spans count document fingerprint words start stream repeat term item".split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate deterministic text with `num_words` words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return edge cases: null, empty, blank and very long texts, duplicate rows, and null, duplicate and extreme ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, generate_text(9004, 30_000)),
        (9005, generate_text(9005, 40)),
        (9005, generate_text(9005, 40)),
        (9006, generate_text(9006, 30)),
        (9006, generate_text(9007, 35, "fr")),
        (None, generate_text(9008, 45, "de")),
        (None, None),
        (-(2**63), "İstanbul ΟΔΟΣ 𝒳😀 a b\u0000c é"),
        (2**63 - 1, "One"),
    ]


def create_corpus_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a corpus from `(doc_id, text[, lang[, source]])` tuples, with extra columns to test name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row, strict=False)) for row in rows], _SCHEMA
    )
    docs = spark.createDataFrame(table).withColumn(
        "n_chars", length("text").cast("long")
    )
    return docs.withColumns(
        {name: lit(f"extra {name}") for name in CONFLICTING_COLUMNS}
    ).coalesce(partitions)
