"""Comparing a job's result with a DuckDB statement over the same Parquet tables."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from waveplan.schemas import SOURCE_TABLES


def run_sql(statement: str, folder: str | Path) -> pa.Table:
    """The statement's result, with each source table in `folder` as a view."""
    with duckdb.connect() as database:
        for name in SOURCE_TABLES:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            database.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(database.sql(statement))


def fetch_sql_rows(statement: str, folder: str | Path) -> list[tuple]:
    """The statement's rows as tuples."""
    return to_tuples(run_sql(statement, folder))


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """The rows of a table, in its order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(
    actual: list[tuple] | DataFrame, expected: list[tuple] | DataFrame
) -> None:
    """The same rows as often, in any order. Floats may differ in their last digits."""
    actual, expected = (
        to_tuples(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    found, wanted = (Counter(map(_mask_floats, rows)) for rows in (actual, expected))
    assert (
        found == wanted
    ), f"unexpected: {list(found - wanted)[:3]}, missing: {list(wanted - found)[:3]}"
    for row, other in zip(
        *(sorted(rows, key=_sort_key) for rows in (actual, expected)), strict=True
    ):
        assert all(
            math.isclose(a, b, rel_tol=1e-9)
            for a, b in zip(_extract_floats(row), _extract_floats(other), strict=True)
        )


def assert_matches_sql(result: DataFrame, statement: str, folder: str | Path) -> None:
    """The same column names, types and rows as the statement gives."""
    actual = result.toArrow()
    expected = run_sql(statement, folder)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def _mask_floats(row: tuple) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)


def _extract_floats(row: tuple) -> list[float]:
    return [value for value in row if isinstance(value, float)]


def _sort_key(row: tuple) -> tuple:
    return repr(_mask_floats(row)), _extract_floats(row)
