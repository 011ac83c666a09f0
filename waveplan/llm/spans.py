"""Find, format and replace text spans using DataFrame functions.

Offsets are zero-based and measured in code points. End offsets are exclusive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    concat,
    concat_ws,
    expr,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

_PAGE_SIZE = 256


def explode_matches(texts_df: DataFrame, pattern: str) -> DataFrame:
    """Return one row per leftmost, non-overlapping match in `text`, with its `row` key and matched `value`.

    Spark has no function that returns all match offsets, so they are computed by summing the lengths of the matches
    and the gaps between them. Each row references one small page of matches and gaps, which keeps the sum cheap for
    long texts. Filter out unwanted rows before selecting `match_start`.
    """
    gaps_and_matches = struct(
        split("text", pattern).alias("gaps"),
        regexp_extract_all("text", lit(pattern), 0).alias("found"),
    )
    page_expr = f"struct(slice(gaps, at + 1, {_PAGE_SIZE + 1}) AS gaps, slice(found, at + 1, {_PAGE_SIZE}) AS found)"
    page_length_expr = (
        f"length(concat_ws('', slice(page.gaps, 1, {_PAGE_SIZE}), page.found))"
    )
    page_start_expr = "aggregate(slice(lengths, 1, number), 0, (total, length) -> total + length) AS page_start"
    return (
        texts_df.select("row", inline(array(gaps_and_matches)))
        .selectExpr(
            "row",
            f"transform(sequence(0, size(found), {_PAGE_SIZE}), at -> {page_expr}) AS pages",
        )
        .selectExpr("*", f"transform(pages, page -> {page_length_expr}) AS lengths")
        .selectExpr(
            "row",
            f"inline(transform(pages, (page, number) -> struct(page.gaps, page.found, {page_start_expr})))",
        )
        .selectExpr("*", "posexplode(found) AS (place, value)")
    )


def match_start() -> Column:
    """Return the start offset of a match produced by `explode_matches`."""
    return expr(
        "page_start + length(concat_ws('', slice(gaps, 1, place + 1), slice(found, 1, place)))"
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its `replacement`.

    Spans must be sorted by `start` and may overlap. Each span's `covered` field is the maximum end of all earlier spans.
    """

    def apply_replacements(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(characters, start + 1, greatest(end - start, lit(0))), ""
            )

        uncovered_spans = F.filter(spans, lambda span: span.end > span.covered)
        segments = transform(
            uncovered_spans,
            lambda span: concat(slice_text(span.covered, span.start), span.replacement),
        )
        return concat(
            array_join(segments, ""), slice_text(array_max(spans.end), size(characters))
        )

    # Wrap the split in a single-element array so it is evaluated once rather than once per span.
    return when(
        size(spans) > 0, transform(array(split(text, "")), apply_replacements)[0]
    ).otherwise(text)
