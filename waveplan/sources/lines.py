"""Readers and parsers for text files with one CSV or JSON record per line.

Malformed lines are never dropped: they keep their raw text and origin, so they can be quarantined and sent back.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    inline,
    json_array_length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from waveplan.functions.conversions import literal, quoted
from waveplan.operators.constraints import REASON_COLUMN
from waveplan.operators.frames import skew_join
from waveplan.operators.ordering import with_row_number
from waveplan.schemas import LIST, TEXT, columns, table
from waveplan.sources.scratch import materialize

# Metadata columns that accompany the fields of a parsed CSV line.
LINE_QUARANTINE_COLUMNS = ("file_name", "line_no", "line_text", REASON_COLUMN)

# For lines read from files, the column that holds the source file's column names.
HEADER_COLUMN = "header"

# Matches a comma followed by a quoted, unquoted or empty field. It does not backtrack, so long lines are safe.
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,"][^,]*+|)'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark parses JSON numbers as doubles, which changes their formatting. To preserve it, each numeric literal is first
# wrapped in a string between two sentinels, made of code points that Unicode reserves for internal use.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)'
_NUMBER_START = "\ufdd0\ufdd1"
_NUMBER_END = "\ufdd2\ufdd3"


def read_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read text files as an `extract_lines` table, with each file's first line parsed as CSV into `HEADER_COLUMN`.

    Large files are split. A line's number is its position in its split plus the line count of the preceding splits,
    so only one row per split needs to be sorted.
    """
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            regexp_replace("value", r"\r\z", "").alias("line_text"),
        )
    )
    splits_df = (
        lines.withColumn("line_text", expr("IF(block = 0, line_text, NULL)"))
        .groupBy("file_name", "block")
        .agg(
            *map(
                expr,
                (
                    "count(*) AS lines",
                    "min(place) AS first_place",
                    "min_by(line_text, place) AS line_text",
                ),
            )
        )
    )
    file_window = Window.partitionBy("file_name")
    offsets_df = (
        with_row_number(
            splits_df,
            "split",
            ["file_name", "block"],
            sums={"lines_before": col("lines")},
        )
        .withColumn("earlier_files", F.min("lines_before").over(file_window))
        .withColumn("fields", F.max(_extract_csv_fields()).over(file_window))
        .withColumn(
            HEADER_COLUMN,
            expr(
                f"transform(fields, field -> coalesce({_unquote_field('field')}, ''))"
            ),
        )
        .drop("line_text", "fields")
    )
    return skew_join(lines, materialize(offsets_df), ["file_name", "block"]).select(
        expr("lines_before + place - first_place + 1 AS line_id"),
        lit(feed).alias("feed"),
        "file_name",
        expr("int(lines_before - earlier_files + place - first_place + 1) AS line_no"),
        "line_text",
        HEADER_COLUMN,
    )


def is_data_line() -> Column:
    """Return a predicate that excludes CSV headers and empty lines."""
    return expr("line_no <> 1 AND line_text <> ''")


def parse_csv_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse data lines into the columns of `schema`, as strings, followed by `LINE_QUARANTINE_COLUMNS`.

    Fields are resolved by name if `HEADER_COLUMN` is present, and otherwise by position. Empty fields become null.
    Parsing uses a regex because `from_csv` silently closes an unterminated quote and would accept a truncated line.
    """
    is_well_formed = concat(lit(","), "line_text").rlike(
        rf"\A(?:{_CSV_FIELD_PATTERN})*+\z"
    )
    fields_df = lines.filter(is_data_line()).withColumns(
        {"fields": _extract_csv_fields(), "is_well_formed": is_well_formed}
    )

    def build_field_expr(position: int, name: str) -> str:
        index = (
            f"int(array_position({HEADER_COLUMN}, {literal(name)})) - 1"
            if HEADER_COLUMN in lines.columns
            else position
        )
        return f"{_unquote_field(f'get(fields, {index})')} AS {quoted(name)}"

    return fields_df.selectExpr(
        *(
            build_field_expr(position, name)
            for position, name in enumerate(schema.names)
        ),
        "file_name",
        "line_no",
        "line_text",
        f"""CASE WHEN NOT is_well_formed THEN 'line: quoting'
                 WHEN size(fields) <> {len(schema)} THEN 'line: field_count' END AS {REASON_COLUMN}""",
    )


def parse_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse the fields named in `schema` from each non-empty line, as strings or arrays of strings.

    Numbers, booleans and nested values keep their JSON text. A scalar in an array field becomes a one-element array.
    A line that is not exactly one JSON object is flagged `is_corrupt` and its fields are null.
    """
    array_columns = [field.name for field in schema if field.dataType == LIST]
    line = col("line_text")
    # Spark stops parsing after the first value. To detect trailing content, require the line to be valid both
    # as a field value in an object and as the only element of an array.
    parse_exprs = [
        _parse_object(line, columns(TEXT, " ".join(schema.names))).alias("texts"),
        json_array_length(concat(lit("["), line, lit("]"))).alias("elements"),
    ]
    if array_columns:
        parse_exprs.append(
            _parse_object(line, columns(LIST, " ".join(array_columns))).alias("lists")
        )
    # Use a generator so each line is parsed once. A projection would be inlined into every downstream filter.
    parsed_df = (
        lines.filter(line != "")
        .select("*", inline(array(struct(*parse_exprs))))
        .withColumn(
            "is_corrupt",
            expr(
                "texts.record IS NULL OR texts.unread IS NOT NULL OR NOT elements <=> 1"
            ),
        )
    )

    def extract_field(name: str) -> Column:
        value = _unwrap_numbers(col("texts.record")[name])
        if name in array_columns:
            elements = transform(col("lists.record")[name], _unwrap_numbers)
            value = coalesce(elements, when(value.isNotNull(), array(value)))
        return when(~col("is_corrupt"), value).alias(name)

    return parsed_df.select(
        "line_id",
        "is_corrupt",
        *map(extract_field, schema.names),
        "file_name",
        "line_no",
        "line_text",
    )


def _parse_object(line: Column, fields: list) -> Column:
    wrapper_schema = table(columns(table(fields), "record"), columns(TEXT, "unread"))
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "unread"}
    escaped_line = regexp_replace(
        line, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_START}$2{_NUMBER_END}"'
    )
    return from_json(
        concat(lit('{"record":'), escaped_line, lit("}")), wrapper_schema, options
    )


def _unwrap_numbers(text: Column) -> Column:
    return regexp_replace(text, f'"?{_NUMBER_START}|{_NUMBER_END}"?', "")


def _extract_csv_fields() -> Column:
    return regexp_extract_all(concat(lit(","), "line_text"), lit(_CSV_FIELD_PATTERN), 1)


def _unquote_field(field: str) -> str:
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN {field} LIKE '"%' THEN {unquoted} ELSE {field} END"""
