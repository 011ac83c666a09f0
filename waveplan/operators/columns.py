"""DataFrame projections that convert exported attributes to their storage format. None of them requires a shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, lit, transform, when
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from waveplan.functions.conversions import convert, falsy_to_null, literal, quoted
from waveplan.functions.guids import canonical_guid, cloud_anchor, guid_from_bytes
from waveplan.functions.licenses import plan_label, flatten_service_plans
from waveplan.functions.sizes import byte_count, bytes_to_gigabytes
from waveplan.functions.text import DELIMITER, key, list_as_xml

SIZE_COLUMNS = ("total_item_size", "total_deleted_item_size")


def select_attributes(
    rows: DataFrame, names: Sequence[str], exclude: Sequence[str] = ()
) -> DataFrame:
    """Select a configured list of attributes.

    Names match case-insensitively, and the output keeps the DataFrame's casing. Duplicate names keep their first
    position, and missing attributes become null string columns.
    """
    columns_by_lower_name = {name.lower(): name for name in rows.columns}
    excluded = {name.lower() for name in exclude}
    select_exprs: dict[str, str] = {}
    for name in names:
        source_col = columns_by_lower_name.get(name.lower())
        select_exprs.setdefault(
            name.lower(),
            (
                quoted(source_col)
                if source_col
                else f"CAST(NULL AS STRING) AS {quoted(name)}"
            ),
        )
    return rows.selectExpr(
        *(expr for name, expr in select_exprs.items() if name not in excluded)
    )


def tag_source(rows: DataFrame, organization: str | Column) -> DataFrame:
    """Record which organization the rows were exported from."""
    return rows.withColumn("source_organization", lit(organization))


def get_string_array_columns(rows: DataFrame) -> list[str]:
    """Return the names of all `array<string>` columns."""
    return [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, ArrayType)
        and isinstance(field.dataType.elementType, StringType)
    ]


def flatten_multivalued(
    rows: DataFrame, names: Sequence[str] | None = None, delimiter: str = DELIMITER
) -> DataFrame:
    """Join arrays (by default all string arrays) into delimited strings, preserving order and skipping nulls."""
    names = get_string_array_columns(rows) if names is None else names
    return _transform_columns(
        rows,
        lambda expr, field: (
            f"array_join({expr}, {literal(delimiter)})" if field.name in names else expr
        ),
    )


def serialize_arrays_xml(
    rows: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Serialize arrays as XML, which keeps element boundaries unambiguous, unlike a delimited string."""
    names = get_string_array_columns(rows) if names is None else names
    return rows.withColumns({name: list_as_xml(col(quoted(name))) for name in names})


def nullify_falsy(rows: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Replace empty strings, zero, false and empty arrays with null, by default in all columns.

    The reports rely on this: they identify disabled accounts by a null `enabled`.
    """
    names = rows.columns if names is None else names
    return _transform_columns(
        rows,
        lambda expr, field: (
            falsy_to_null(expr, field.dataType) if field.name in names else expr
        ),
    )


def conform_types(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to the types declared in `schema`. Values that cannot be converted become null.

    `waveplan.operators.constraints.screen` does the same and also reports which rows failed conversion.
    """
    target_types = {field.name: field.dataType for field in schema}
    return _transform_columns(
        rows,
        lambda expr, field: convert(
            expr, field.dataType, target_types.get(field.name, field.dataType)
        ),
    )


def canonicalize_guids(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Normalize binary and string GUIDs to lowercase strings for use as join keys. Malformed values become null."""

    def normalize_guid(name: str) -> Column:
        is_binary = isinstance(rows.schema[name].dataType, BinaryType)
        return guid_from_bytes(col(name)) if is_binary else canonical_guid(col(name))

    return rows.withColumns({name: normalize_guid(name) for name in names})


def derive_immutable_ids(accounts: DataFrame) -> DataFrame:
    """Add the immutable id (source anchor) expected on each account's cloud counterpart."""
    return accounts.withColumn(
        "expected_immutable_id", cloud_anchor(col("object_guid"))
    )


def derive_service_status(cloud_users: DataFrame) -> DataFrame:
    """Add `service_status`, listing `name=status` for every service plan of every license, including duplicates."""
    labels = transform(flatten_service_plans(col("licenses")), plan_label)
    return cloud_users.withColumn("service_status", array_join(labels, DELIMITER))


def derive_license_skus(cloud_users: DataFrame) -> DataFrame:
    """Replace the nested `licenses` column with a delimited string of SKUs."""
    return cloud_users.withColumn(
        "licenses", array_join("licenses.account_sku_id", DELIMITER)
    )


def derive_exchange_guid(recipients: DataFrame, cloud_org: str) -> DataFrame:
    """Set `exchange_guid` to null for recipients outside `cloud_org`."""
    in_cloud = key("organization") == key(lit(cloud_org))
    return recipients.withColumn("exchange_guid", when(in_cloud, col("exchange_guid")))


def derive_size_bytes(stats: DataFrame) -> DataFrame:
    """Add byte count columns parsed from the size strings."""
    return stats.withColumns(
        {f"{name}_in_bytes": byte_count(name) for name in SIZE_COLUMNS}
    )


def derive_size_gb(stats: DataFrame) -> DataFrame:
    """Add gigabyte columns for the byte counts from `derive_size_bytes`."""
    return stats.withColumns(
        {
            f"{name}_in_gb": bytes_to_gigabytes(col(f"{name}_in_bytes"))
            for name in SIZE_COLUMNS
        }
    )


def _transform_columns(
    rows: DataFrame, build_expr: Callable[[str, StructField], str]
) -> DataFrame:
    return rows.selectExpr(
        *(f"{build_expr(quoted(f.name), f)} AS {quoted(f.name)}" for f in rows.schema)
    )
