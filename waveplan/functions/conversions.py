"""Type-based conversions that are applied to every column of a table.

These functions take and return SQL expression strings, so a 167-column projection reaches the JVM in one `selectExpr`
call. Building it from `Column` objects takes thousands of Py4J calls, which is slower than running the query.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
)

_INTEGER = r"\A[+-]?\d+\z"
_UNSIGNED_DECIMAL = r"\A\d+(\.\d+)?\z"
_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"
_US_TIME = (
    r"(?i)\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (0?[1-9]|1[0-2]):(\d\d):([0-5]\d) [AP]M\z"
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def falsy_to_null(expr: str, data_type: DataType) -> str:
    """Replace empty strings, zero, false and empty arrays with null. The strings `0` and `False` are preserved."""
    match data_type:
        case StringType():
            return f"CASE WHEN {expr} <> '' THEN {expr} END"
        case NumericType():
            return f"CASE WHEN {expr} <> 0 THEN {expr} END"
        case BooleanType():
            return f"CASE WHEN {expr} THEN true END"
        case ArrayType():
            return f"CASE WHEN size({expr}) > 0 THEN {expr} END"
    return expr


def format_as_text(expr: str, data_type: DataType) -> str:
    """Format a value as a string for storage: `True` or `False`, decimal digits, or an ISO timestamp to the second."""
    match data_type:
        case StringType():
            return expr
        case BooleanType():
            return f"CASE {expr} WHEN true THEN 'True' WHEN false THEN 'False' END"
        case TimestampNTZType():
            # Avoid date_format: it applies the session time zone and shifts times in a daylight saving gap.
            return f"replace(substring_index(CAST({expr} AS STRING), '.', 1), ' ', 'T')"
    return f"CAST({expr} AS STRING)"


def parse_flag(text: str) -> str:
    """Parse `true`, `false`, `1` or `0` as a boolean, ignoring case. Return null for any other string."""
    normalized = f"lower(trim({text}))"
    return f"CASE WHEN {normalized} IN ('true', '1') THEN true WHEN {normalized} IN ('false', '0') THEN false END"


def parse_timestamp(text: str) -> str:
    """`2025-03-07T00:05:09` or `3/7/2025 12:05:09 AM`, whatever the locale; null for other text."""
    text = f"trim({text})"
    month, day, year, hour, minute, second = (
        f"try_cast(regexp_extract({text}, r'{_US_TIME}', {group}) AS INT)"
        for group in range(1, 7)
    )
    hour = f"{hour} % 12 + IF(endswith(lower({text}), 'pm'), 12, 0)"
    return (
        f"CASE WHEN {text} RLIKE r'{_ISO_TIME}' THEN try_cast({text} AS TIMESTAMP_NTZ) "
        f"ELSE try_make_timestamp_ntz({year}, {month}, {day}, {hour}, {minute}, {second}) END"
    )


def convert(expr: str, source_type: DataType, target_type: DataType) -> str:
    """Convert a value from `source_type` to `target_type`. Return null if it is malformed or out of range."""
    if source_type == target_type:
        return expr
    cast_expr = f"try_cast({expr} AS {target_type.simpleString()})"
    match source_type, target_type:
        case _, StringType():
            return format_as_text(expr, source_type)
        case StringType(), BooleanType():
            return parse_flag(expr)
        case StringType(), TimestampNTZType():
            return parse_timestamp(expr)
        case StringType(), IntegralType():
            return f"CASE WHEN {expr} RLIKE r'{_INTEGER}' THEN {cast_expr} END"
        case StringType(), DecimalType():
            return f"CASE WHEN {expr} RLIKE r'{_UNSIGNED_DECIMAL}' THEN {cast_expr} END"
    return cast_expr


def fails_to_convert(expr: str, source_type: DataType, target_type: DataType) -> str:
    """Check whether `convert` turns a value into null. Blank booleans and timestamps count as missing, not invalid."""
    if source_type == StringType() and target_type in (
        BooleanType(),
        TimestampNTZType(),
    ):
        is_present = f"coalesce(trim({expr}), '') <> ''"
    else:
        is_present = f"{expr} IS NOT NULL"
    return f"({is_present} AND ({convert(expr, source_type, target_type)}) IS NULL)"


def utf16_length(text: str) -> str:
    """Return the length in UTF-16 code units, as relational databases count it. Characters above U+FFFF take two."""
    is_ascii = f"length({text}) <=> octet_length({text})"
    return f"IF({is_ascii}, octet_length({text}), octet_length(encode({text}, 'UTF-16LE')) DIV 2)"


def exceeds_width(text: str, width: int) -> str:
    """Check whether a string exceeds `width` UTF-16 code units. A byte length check avoids scanning short strings."""
    return f"(octet_length({text}) > {width} AND {utf16_length(text)} > {width})"


def value_length(expr: str, data_type: DataType) -> str:
    """Return the length: UTF-16 code units for strings, bytes for binary, the sum for arrays, 0 for null, else 1."""
    match data_type:
        case StringType():
            return f"coalesce({utf16_length(expr)}, 0L)"
        case BinaryType():
            return f"coalesce(octet_length({expr}), 0L)"
        case ArrayType(elementType=StringType()):
            return value_length(f"concat_ws('', {expr})", StringType())
        case ArrayType(elementType=element_type):
            merge_lambda = (
                f"(total, element) -> total + {value_length('element', element_type)}"
            )
            return f"coalesce(aggregate({expr}, 0L, {merge_lambda}), 0L)"
    return f"IF({expr} IS NULL, 0L, 1L)"
