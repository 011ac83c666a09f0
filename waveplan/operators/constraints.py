"""Validate rows against the constraints declared in `waveplan.schemas`."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    nullif,
    when,
)
from pyspark.sql.types import StringType, StructType

from waveplan.functions.conversions import (
    fails_to_convert,
    literal,
    quoted,
    exceeds_width,
)
from waveplan.operators.columns import conform_types

# Column holding the rejection reason. Null for valid rows.
REASON_COLUMN = "reason"


def screen(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast rows to the declared types and record violations in `REASON_COLUMN` as `column: rule`.

    An existing rejection reason, such as a parse error, takes precedence.
    """
    violation_exprs = [
        f"IF({predicate}, {literal(f'{name}: {rule}')}, NULL)"
        for name, rule, predicate in _iter_row_constraints(rows, schema)
    ]
    reason = nullif(
        expr(f"concat_ws('; ', {', '.join(violation_exprs) or 'NULL'})"), lit("")
    )
    if REASON_COLUMN in rows.columns:
        reason = coalesce(REASON_COLUMN, reason)
    return conform_types(rows.withColumn(REASON_COLUMN, reason), schema)


def filter_valid_rows(rows: DataFrame, schema: StructType) -> DataFrame:
    """Return the rows that pass `screen`, cast to the declared types.

    Invalid rows are dropped with `explode`. A filter would be pushed below the projections that produce the
    columns, and the optimizer would infer a constraint for every subset of the columns in the predicate.
    """
    explode_if_valid = explode(when(col(REASON_COLUMN).isNull(), array(lit(True))))
    return (
        screen(rows, schema)
        .withColumn("_valid", explode_if_valid)
        .drop(REASON_COLUMN, "_valid")
    )


def count_violations(rows: DataFrame, schema: StructType) -> DataFrame:
    """Count violations in a single scan, returning `column_name`, `rule` and `violations` for each rule.

    The `unique` rule counts non-null duplicates after the first occurrence, ignoring case and trailing spaces.
    """
    count_exprs = [
        (name, rule, f"count_if({predicate})")
        for name, rule, predicate in _iter_row_constraints(rows, schema)
    ]
    for field in schema:
        if field.metadata.get("unique") and field.name in rows.columns:
            column = quoted(field.name)
            normalized = (
                f"lower(rtrim({column}))"
                if isinstance(field.dataType, StringType)
                else column
            )
            count_exprs.append(
                (
                    field.name,
                    "unique",
                    f"count({column}) - count(DISTINCT {normalized})",
                )
            )
    results = ", ".join(
        f"struct({literal(name)}, '{rule}', {count})"
        for name, rule, count in count_exprs
    )
    result_type = "array<struct<column_name: string, rule: string, violations: bigint>>"
    return rows.agg(
        expr(f"array({results})").cast(result_type).alias("results")
    ).select(inline("results"))


def _iter_row_constraints(
    rows: DataFrame, schema: StructType
) -> Iterator[tuple[str, str, str]]:
    """Yield (column, rule, SQL violation predicate) for the declared columns present in `rows`."""
    source_types = {field.name: field.dataType for field in rows.schema}
    for field in schema:
        if field.name not in source_types:
            continue
        column = quoted(field.name)
        source_type = source_types[field.name]
        is_string = isinstance(source_type, StringType)
        if not field.nullable:
            yield field.name, "not_null", f"{column} IS NULL"
        if is_string and "width" in field.metadata:
            yield field.name, "width", exceeds_width(column, field.metadata["width"])
        if field.dataType not in (source_type, StringType()):
            yield field.name, "type" if is_string else "range", fails_to_convert(
                column, source_type, field.dataType
            )
