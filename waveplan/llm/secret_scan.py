"""Secret detection using regex patterns and strength estimates for values in credential contexts.

Spark first ranks the corpus's words by frequency to build an attack dictionary. Common words in any language then have
a low guess cost, which helps distinguish real credentials from placeholders and prose like "the password is required".
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from math import log2

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
)
from pyspark.sql.pandas.types import from_arrow_type

from waveplan.llm.corpus import write_checkpoint, text_or_empty
from waveplan.llm.guess_cost import (
    MAX_WORD,
    MIN_WORD,
    Segment,
    find_min_cost_segmentation,
)
from waveplan.llm.spans import replace_spans

_IGNORE_CASE_FLAGS = re.ASCII | re.IGNORECASE
_ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Secret kind -> (pattern, capture group to check, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT, _IGNORE_CASE_FLAGS), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]{32,}"), 0, 32),
}

# Contexts where a credential is expected. Exactly one capture group participates in a match, and it holds the value.
_CREDENTIAL_NAME = r"(?:pass(?:word|wd|phrase|code)|(?<![a-z])pwd|secret|token|credential|(?:api|access|secret|private)[_-]?key)"
_CREDENTIAL_VALUE = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"',;.:)]))"""
_CREDENTIAL_CONTEXT = re.compile(
    rf"""(?:{_CREDENTIAL_NAME}["']?\x20*+(?:=>|:=|[:=])\x20*+|--{_CREDENTIAL_NAME}\x20|pass(?:word|phrase)\x20is:?\x20|:\x20*+bearer\x20)"""
    rf"{_CREDENTIAL_VALUE}|://[^\s:/@]++:([^\s/@]++)@",
    _IGNORE_CASE_FLAGS,
)

# Variables, templates and function calls, which reference a credential without containing it.
_VARIABLE = r"\$(?:[A-Z_][A-Z0-9_]*+(?![a-z])|[A-Z_][A-Za-z_]*+(?::\w++)?)|%[A-Z_]\w*+%|%\(\w++\)s"
_FIELD = r"\x20*+[A-Za-z_.][\w.\x20|/:-]*+"
_TEMPLATE = (
    rf"\$?\{{\{{{_FIELD}\}}\}}|\$?\{{{_FIELD}\}}|\$\({_FIELD}\)|<{_FIELD}>|\[{_FIELD}\]"
)
_ARGUMENT = r"""[\w.,=\x20]|"[^"\n]*+"|'[^'\n]*+'"""
_ARGUMENTS = rf"(?:{_ARGUMENT}|\((?:{_ARGUMENT})*+\)|\[(?:{_ARGUMENT})*+\])*+"
_CALL = (
    rf"[A-Za-z_][\w.]*+(?:(?:\({_ARGUMENTS}\)|\[{_ARGUMENTS}\])(?:\.[A-Za-z_]\w*+)*+)++"
)
_REFERENCE = rf"(?:{_VARIABLE}|{_TEMPLATE}|{_CALL})"
_INDIRECTION = re.compile(rf"{_REFERENCE}(?:[-_.:/+]?{_REFERENCE})*+[)\]}}]*+")

# Credential contexts that also occur in prose, e.g. "the password is required" or "the secret: nobody knows".
_PROSE_CONTEXT = re.compile(
    r"""pass(?:word|phrase)\x20is:?\x20[^"']|(?<![\w.-])(?:secret|token|credential):\x20++\w++,?\x20\w""",
    re.IGNORECASE,
)

# Vectorised Arrow prefilter. Any text that matches a secret pattern or credential context also matches this.
_PREFILTER_PATTERN = (
    "(?i:pass|pwd|secret|token|credential|key|bearer)|://|AKIA|[0-9a-f]{32}"
)

# Words common in passwords and password placeholders. These rank ahead of the corpus words.
COMMON_WORDS = tuple("""
    password secret admin welcome letmein login master dragon monkey iloveyou sunshine princess football baseball
    shadow hunter summer winter spring autumn root guest user test default changeme change example sample dummy
    placeholder redacted hidden your here key token api value none null true false required todo
    """.split())

# Words used in credential placeholders such as "your_key_here".
_PLACEHOLDER_WORDS = frozenset("""
    password passwd passphrase pass pwd secret credential key token api access private value string changeme change
    example sample dummy placeholder redacted hidden your here enter insert none null undefined true false required todo
    """.split())

# Bounds the dynamic programming table, which grows with its input. Passwords are far shorter; embedded files may not be.
_CHUNK_LENGTH = 4096

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "guess_bits": pa.float64(),
        "attacks": pa.string(),
        "covered": pa.int32(),
        "replacement": pa.string(),
    }
)


def scan_secrets(
    docs: DataFrame, dictionary_words: int = 30000, strong_bits: float = 48
) -> DataFrame:
    """Detect and redact secrets in the full text of each document.

    In addition to `SECRET_PATTERNS` matches, a value in a credential context is reported as a `credential` if its guess
    cost is at least `strong_bits`. Otherwise it is a `weak_credential`, unless it is a placeholder or consists only of
    words in a context that may be prose. Values that are entirely a variable, template or call are not credentials.

    Returns one row per input row with `doc_id`, the redacted `text` and its `spans`, sorted by start and then by kind
    in the order above. `credential` and `weak_credential` spans include `guess_bits` and the matching `attacks`. Spans
    may overlap. Null text is treated as empty; null ids and duplicate rows are scanned like any other row.
    """
    word_ranks = rank_words(docs, dictionary_words)

    @arrow_udf(from_arrow_type(pa.list_(_FINDING_TYPE)))
    def secrets_udf(texts: pa.Array) -> pa.Array:
        flagged_texts = zip(
            texts,
            pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist(),
            strict=True,
        )
        findings = [
            find_secrets(text.as_py(), word_ranks, strong_bits) if is_candidate else []
            for text, is_candidate in flagged_texts
        ]
        return pa.array(findings, pa.list_(_FINDING_TYPE))

    scanned_df = docs.select(
        "doc_id", make_valid_utf8(text_or_empty()).alias("text")
    ).withColumn("spans", secrets_udf("text"))
    return scanned_df.withColumn("text", replace_spans(col("text"), col("spans")))


def rank_words(docs: DataFrame, top_n: int) -> dict[str, int]:
    """Return 1-based ranks for `COMMON_WORDS`, then the `top_n` most frequent words, with ties in code point order."""
    words = regexp_extract_all(
        lower(text_or_empty()), lit(rf"\p{{L}}{{{MIN_WORD},}}"), 0
    )
    word_counts_df = (
        docs.select(explode(words).alias("word"))
        .where(length("word") <= MAX_WORD)
        .groupBy("word")
        .count()
    )
    checkpoint = write_checkpoint(
        word_counts_df.orderBy(desc("count"), "word").limit(top_n)
    )
    top_words = (
        checkpoint.rows.toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])["word"]
        .to_pylist()
    )
    checkpoint.discard()
    return {
        word: rank
        for rank, word in enumerate(dict.fromkeys([*COMMON_WORDS, *top_words]), start=1)
    }


def find_secrets(
    text: str, word_ranks: Mapping[str, int], strong_bits: float
) -> list[dict]:
    """Return the secret spans in a single text, sorted by start offset."""
    pattern_spans = (
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    )
    spans = sorted(
        [*pattern_spans, *_find_credentials(text, word_ranks, strong_bits)],
        key=lambda span: span["start"],
    )
    covered_end = 0
    for span in spans:
        span |= {"covered": covered_end, "replacement": "[SECRET]"}
        covered_end = max(covered_end, span["end"])
    return spans


def _find_credentials(
    text: str, word_ranks: Mapping[str, int], strong_bits: float
) -> Iterator[dict]:
    for match in _CREDENTIAL_CONTEXT.finditer(text):
        value, (start, end) = match[match.lastindex], match.span(match.lastindex)
        if len(value) <= MIN_WORD or _is_indirect(text, start, end):
            continue
        guess_bits, attacks, is_all_filler = _score_value(
            value, word_ranks, in_prose=bool(_PROSE_CONTEXT.match(text, match.start()))
        )
        if guess_bits >= strong_bits or not is_all_filler:
            kind = "credential" if guess_bits >= strong_bits else "weak_credential"
            yield {
                "kind": kind,
                "start": start,
                "end": end,
                "guess_bits": guess_bits,
                "attacks": " ".join(sorted(attacks)),
            }


def _is_indirect(text: str, start: int, end: int) -> bool:
    """Return whether the value consists entirely of variable, template or call references.

    References may extend past an unquoted value, because its match stops at a space, quote or bracket.
    """
    match = _INDIRECTION.match(text, start)
    return bool(match) and (
        match.end() == end if text[start - 1] in "\"'" else match.end() >= end
    )


def _score_value(
    value: str, word_ranks: Mapping[str, int], in_prose: bool
) -> tuple[float, set[str], bool]:
    """Return a value's guess cost in bits, its segment kinds, and whether all segments are filler.

    Long values are scored in chunks and the costs are summed.
    """
    guess_bits = 0.0
    attacks = set()
    is_all_filler = True
    for chunk, count in Counter(
        value[offset : offset + _CHUNK_LENGTH]
        for offset in range(0, len(value), _CHUNK_LENGTH)
    ).items():
        chunk_bits, segments = find_min_cost_segmentation(chunk, word_ranks)
        guess_bits += chunk_bits + log2(count)
        attacks |= {segment.kind for segment in segments}
        is_all_filler &= all(
            _is_filler(chunk, segment, in_prose) for segment in segments
        )
    return guess_bits, attacks, is_all_filler


def _is_filler(value: str, segment: Segment, in_prose: bool) -> bool:
    """Return whether a segment is punctuation, a placeholder word or a single repeated letter.

    In prose, any alphabetic word or repeat segment also counts as filler.
    """
    segment_text = value[segment.start : segment.end].lower()
    if segment.kind in ("word", "repeat") and segment_text.isalpha():
        return (
            in_prose
            or segment_text in _PLACEHOLDER_WORDS
            or len(set(segment_text)) == 1
        )
    return not any(map(str.isalnum, segment_text))
