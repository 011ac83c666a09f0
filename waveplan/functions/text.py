"""Column functions for normalizing, parsing and escaping strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    rtrim,
    substr,
    substring_index,
    transform,
    when,
)

DELIMITER = "|"

_INVALID_XML_CHARS = (
    r"[^\x09\x0A\x0D\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
)


def key(text: Column | str) -> Column:
    """Normalize a string into a join or grouping key. Directories ignore case and trailing spaces."""
    return lower(rtrim(text))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def key_or_null(text: Column | str) -> Column:
    """Normalize like `key`, but return null for blank strings so that they do not match each other."""
    return empty_to_null(key(text))


def extract_smtp_address(proxy_address: Column | str) -> Column:
    """Extract the normalized address from an `smtp:` entry, ignoring case. Return null for other address types."""
    normalized = key(proxy_address)
    return when(
        normalized.startswith("smtp:"), substr(normalized, lit(len("smtp:") + 1))
    )


def extract_address_domain(address: Column) -> Column:
    """Return the domain after the last `@`, or null if the address has no `@`."""
    return when(address.contains("@"), substring_index(address, "@", -1))


def escape_xml(text: Column) -> Column:
    """Escape `&`, `<` and `>` for use in XML content."""
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = replace(text, lit(character), lit(entity))
    return text


def list_as_xml(elements: Column) -> Column:
    """Serialize an array as an `Objects` XML document with one `Object` per non-null element.

    Carriage returns are written as character references, because XML parsers normalize literal ones to
    line feeds. Characters that are invalid in XML are dropped.
    """

    def serialize_element(element: Column) -> Column:
        content = escape_xml(
            regexp_replace(element.cast("string"), _INVALID_XML_CHARS, "")
        )
        return concat(
            lit("<Object>"), replace(content, lit("\r"), lit("&#13;")), lit("</Object>")
        )

    return concat(
        lit("<Objects>"),
        array_join(transform(elements, serialize_element), ""),
        lit("</Objects>"),
    )
