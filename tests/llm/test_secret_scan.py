import random
import re
from functools import cache

import pytest

from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpora import create_corpus_df, make_edge_case_rows
from waveplan.llm.guess_cost import (
    SEGMENT_OVERHEAD_BITS,
    character_bits,
    find_min_cost_segmentation,
    find_patterns,
)
from waveplan.llm.secret_scan import COMMON_WORDS, find_secrets, scan_secrets

# All passwords, keys and tokens in this file are synthetic test data.
WORD_RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, start=1)}

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def brute_force_secret_spans(text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_secret_spans_match_reference_rules(spark):
    rng = random.Random(1)
    fragments = [
        *"  \"'=:=😀é\n",
        "Token",
        "API_key",
        "toKen",
        "passwd",
        "AKIA",
        "ABCDEF12",
        "0123456789abcdef",
        "x",
    ]
    rows = [
        *((i, "".join(rng.choices(fragments, k=i))) for i in range(400)),
        *make_edge_case_rows(),
    ]
    actual = [
        (
            doc_id,
            tuple(
                (span["kind"], span["start"], span["end"])
                for span in spans
                if span["kind"] in REFERENCE_RULES
            ),
        )
        for doc_id, spans in to_tuples(
            scan_secrets(create_corpus_df(spark, rows)).select("doc_id", "spans")
        )
    ]
    assert_same_rows(
        actual, [(doc_id, brute_force_secret_spans(text)) for doc_id, text in rows]
    )
    assert {span[0] for _, spans in actual for span in spans} == set(REFERENCE_RULES)


def test_frequent_corpus_words_are_treated_as_dictionary_words(spark):
    rows = [(1, "the password is unaufgefordert."), (2, "unaufgefordert " * 3)]
    rows += [(3, "😀 pwd: vkqzjxwplmtrbh; token=abc12345")]
    masked_df = scan_secrets(create_corpus_df(spark, rows), dictionary_words=1).select(
        "doc_id", "text"
    )
    assert_same_rows(masked_df, [*rows[:2], (3, "😀 pwd: [SECRET]; [SECRET]")])


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd", "word"),
        ("nogard", "word"),
        ("Summer24.12.1987", "word date"),
        ("zxcvbnm,", "keyboard"),
        ("1qaz2wsx", "keyboard keyboard"),
        ("k9#k9#k9#k9#", "repeat"),
        ("abcdefgX7q", "sequence brute"),
    ],
)
def test_min_cost_segmentation_selects_expected_patterns(value, kinds):
    assert [
        segment.kind for segment in find_min_cost_segmentation(value, WORD_RANKS)[1]
    ] == kinds.split()


@pytest.mark.parametrize("seed", range(30))
def test_segmentation_cost_is_optimal(seed):
    value = "".join(
        random.Random(seed).choices(
            ["admin", "key", "1999", "asdf", "zzz", "Q", "7", "#", "123"], k=5
        )
    )
    patterns = list(find_patterns(value, WORD_RANKS))

    @cache
    def min_suffix_cost(start: int) -> float:
        candidates = [
            (end, sum(map(character_bits, value[start:end])))
            for end in range(start + 1, len(value) + 1)
        ]
        candidates += [
            (segment.end, segment.bits)
            for segment in patterns
            if segment.start == start
        ]
        return min(
            (
                bits + SEGMENT_OVERHEAD_BITS + min_suffix_cost(end)
                for end, bits in candidates
            ),
            default=0.0,
        )

    bits, segments = find_min_cost_segmentation(value, WORD_RANKS)
    assert bits == pytest.approx(min_suffix_cost(0))
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('passphrase: "v#9 Lq!z7Rw2"', [("credential", "v#9 Lq!z7Rw2")]),
        ("db://app:Summer2019!@host/db", [("weak_credential", "Summer2019!")]),
        ("run --password hunter2 now", [("weak_credential", "hunter2")]),
        (
            "Authorization: Bearer Zk3q9XvB7mTp2LwR",
            [("credential", "Zk3q9XvB7mTp2LwR")],
        ),
        ("The password is required.", []),
        (
            "pwd=your_key_here pwd=xxxxxxxxxx pwd=******** pwd=${DB_PASSWORD} pwd=os.getenv('P')",
            [],
        ),
    ],
)
def test_distinguishes_credentials_from_prose_and_placeholders(text, expected):
    spans = find_secrets(text, WORD_RANKS, strong_bits=48)
    assert [
        (span["kind"], text[span["start"] : span["end"]]) for span in spans
    ] == expected


def extract_credentials(text: str) -> list[str]:
    return [
        text[span["start"] : span["end"]]
        for span in find_secrets(text, WORD_RANKS, 48)
        if "guess_bits" in span
    ]


@pytest.mark.parametrize(
    "context", ['password="{}"', "pwd={} and more", "db://app:{}@host"]
)
@pytest.mark.parametrize(
    "value",
    [
        *(f"{prefix}Xk9!vT2#qLm" for prefix in "$%<{["),
        "Xk9(vT2#qLm",
        "Xk9[vT2]qLm",
        "{Xk9!vT2#qLm}",
        "$Xk9vT2qLm",
    ],
)
def test_detects_passwords_resembling_variable_references(context, value):
    assert extract_credentials(context.format(value)) == [value]


@pytest.mark.parametrize("context", ['pwd="{}"', "pwd={} and more", "connect(pwd={});"])
@pytest.mark.parametrize(
    "value",
    [
        *[
            "$DB_PASS_2",
            "$DbPass",
            "${DB_PASS}",
            "%DB_PASS%",
            "%(db_pass)s",
            "$(cat /run/pw)",
            "${HEAD}-${TAIL}",
        ],
        *[
            "{{ vault.db }}",
            "${{ env.DB }}",
            "{db_pass}",
            "<your own one>",
            "[FILTERED]",
        ],
        *["ask()", "os.environ['DB']", "read(open(path), 'db').strip()"],
    ],
)
def test_ignores_variable_references_templates_and_function_calls(context, value):
    assert extract_credentials(context.format(value)) == []


@pytest.mark.parametrize(
    "context",
    [
        "db://app:{}@host",
        "pwd={}",
        "run --password {} now",
        "secret: {}",
        'the password is "{}"',
    ],
)
@pytest.mark.parametrize("value", ["sunshine", "dragon-monkey", "adminadmin"])
def test_detects_dictionary_word_credentials_in_unambiguous_contexts(context, value):
    assert extract_credentials(context.format(value)) == [value]


@pytest.mark.parametrize(
    "text",
    ["the secret: summer is near", "the password is default", "db://app:password@host"],
)
def test_ignores_prose_and_placeholder_words(text):
    assert extract_credentials(text) == []


def test_long_value_is_scored_without_truncation():
    value = "".join(random.Random(1).choices("abcXYZ019#", k=20_000))
    assert [
        (span["start"], span["end"])
        for span in find_secrets(f"pwd={value}", WORD_RANKS, 48)
    ] == [(4, 20_004)]
