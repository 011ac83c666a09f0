"""Conversions between GUID strings, 16-byte directory GUIDs and Base64 cloud anchors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    concat,
    concat_ws,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    substr,
    unhex,
    when,
)

_GUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
_CANONICAL_GUID_PATTERN = _GUID_PATTERN.replace(r"\p{XDigit}", "[0-9a-f]")

# The first eight bytes in hex. They form three fields of 4, 2 and 2 bytes, each stored little-endian.
_LEADING_BYTES = "^" + "(..)" * 8


def canonical_guid(text: Column) -> Column:
    """Lowercase a GUID in 8-4-4-4-12 format. Return null for any other string."""
    return when(text.rlike(_GUID_PATTERN), lower(text))


def guid_from_bytes(raw: Column) -> Column:
    """Convert a binary GUID to its canonical string. Return null unless it is exactly 16 bytes."""
    text = regexp_replace(
        lower(F.hex(raw)), _LEADING_BYTES + "(....)", "$4$3$2$1-$6$5-$8$7-$9-"
    )
    return when(octet_length(raw) == 16, text)


def pack_guid(text: Column) -> Column:
    """Pack a canonical GUID into 16 bytes to reduce shuffle size. Prefix any other string with 17 zero bytes."""
    guid_bytes = unhex(replace(text, lit("-"), lit("")))
    return when(text.rlike(_CANONICAL_GUID_PATTERN), guid_bytes).otherwise(
        concat(lit(bytes(17)), text.cast("binary"))
    )


def unpack_guid(packed: Column) -> Column:
    """Restore the exact string that was passed to `pack_guid`."""
    hex_digits = lower(F.hex(packed))
    text = concat_ws(
        "-",
        *(
            hex_digits.substr(*field)
            for field in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
        )
    )
    return when(octet_length(packed) == 16, text).otherwise(
        substr(packed, lit(18)).cast("string")
    )


def cloud_anchor(guid: Column) -> Column:
    """Return the immutable ID that links a cloud account to a directory GUID, or null if the GUID is malformed."""
    hex_digits = replace(canonical_guid(guid), lit("-"), lit(""))
    return base64(unhex(regexp_replace(hex_digits, _LEADING_BYTES, "$4$3$2$1$6$5$8$7")))
