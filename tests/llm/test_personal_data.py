import random
import re

import pytest

from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, generate_text
from waveplan.llm.personal_data import sanitise

# All names, addresses and numbers in this file are synthetic test data.
EMAIL_ADDRESS = "zq@clinic.example"


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_pii_spans(text: str | None) -> frozenset:
    matches = (
        (kind, match)
        for kind, rule in REFERENCE_RULES.items()
        for match in re.finditer(rule[0], text or "")
    )
    return frozenset(
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_RULES[kind][1](match[0])
    )


def test_pii_spans_match_reference_rules(spark):
    rng = random.Random(1)
    fragments = [*"0123456789...  -+@(é😀", "a", "b.c", "10.0.", "255.", "256", "0007"]
    fragments += ["+49 30 1234", "4111 1111 1111 1111"]
    rows = [(i, "".join(rng.choices(fragments, k=150))) for i in range(300)]
    rows += [
        (300, "😀 1.2.3.4 x 17 " * 700),
        (301, "a@b.c+d@e.f 999.1.2.3.4 1.2.3.4.5.6.7.8"),
        *make_edge_case_rows(),
    ]
    rows += [(None, EMAIL_ADDRESS), (302, EMAIL_ADDRESS), (302, EMAIL_ADDRESS)]
    results = to_tuples(
        sanitise(create_corpus_df(spark, rows), min_contexts=10_000).select(
            "doc_id", "spans"
        )
    )
    actual = [
        (doc_id, [(span["kind"], span["start"], span["end"]) for span in spans])
        for doc_id, spans in results
    ]
    assert all(len(spans) == len(set(spans)) for _, spans in actual)
    expected = [(doc_id, brute_force_pii_spans(text)) for doc_id, text in rows]
    assert_same_rows([(doc_id, frozenset(spans)) for doc_id, spans in actual], expected)
    assert {span[0] for _, spans in actual for span in spans} == set(REFERENCE_RULES)


@pytest.fixture(scope="module")
def sanitised(spark) -> dict[int, str]:
    rows = [
        *(
            (
                i,
                f"{generate_text(i, 2)} the oncologist Zyxmund at {EMAIL_ADDRESS} today",
            )
            for i in range(12)
        ),
        *((i, f"the {generate_text(i, 20)} once at today") for i in range(100, 200)),
        *((i, "Quorble wrote to copy@mail.example") for i in range(200, 230)),
        (20, "😀 Ask ZYXMUND, the oncologist."),
        (21, "Quorble is a word"),
        (22, "call +1 10.20.30.40 or 4111-1111-1111-1111!"),
        (23, "7" * 300_000 + " @ " + "x" * 300_000 + " .1"),
    ]
    return dict(
        to_tuples(sanitise(create_corpus_df(spark, rows)).select("doc_id", "text"))
    )


def test_quasi_identifiers_are_generalised_or_redacted_even_without_the_entity(
    sanitised,
):
    assert sanitised[0].endswith(" the onc* [REMOVED] at [EMAIL] today")
    assert sanitised[20] == "😀 Ask [REMOVED], the onc*."


def test_common_words_and_terms_correlated_only_by_duplicates_are_preserved(sanitised):
    assert all(
        sanitised[i] == f"the {generate_text(i, 20)} once at today"
        for i in range(100, 200)
    )
    assert (sanitised[200], sanitised[21]) == (
        "Quorble wrote to [EMAIL]",
        "Quorble is a word",
    )


def test_overlapping_entities_are_masked_once_and_long_character_runs_are_preserved(
    sanitised,
):
    assert sanitised[22] == "call [PHONE] or [CARD]!"
    assert len(sanitised[23]) == 600_006


@pytest.fixture(scope="module")
def letters(spark) -> dict[int, str]:
    filler = "and so on " * 30
    templates = {
        0: f"Zyxmund, {filler} {EMAIL_ADDRESS}",
        10: "Quorble, exp 12/27, card 4111 1111 1111 1111",
        20: "Vexley at 10.1.2.3",
        30: f"Vexley {filler} at 10.1.2.3",
        40: f"Jorvath {filler} jorum at 10.9.9.9",
    }
    rows = [
        (first_id + n, f"{text} {'so ' * n}")
        for first_id, text in templates.items()
        for n in range(5)
    ]
    rows += [(50, "jorum"), (51, "jorum so"), rows[0], rows[0]]
    rows += [(60 + n, f"Wumbert {filler} at 10.7.7.7{'!' * n}") for n in range(5)]
    rows += [(i, "and so on at exp 12/27 card") for i in range(100, 400)]
    return dict(
        to_tuples(sanitise(create_corpus_df(spark, rows)).select("doc_id", "text"))
    )


@pytest.mark.parametrize(
    "doc_id",
    [0, 10, 20, 30],
    ids=["far", "beyond a number", "partly near", "partly far"],
)
def test_identifying_name_is_redacted_regardless_of_distance_to_entity(letters, doc_id):
    assert letters[doc_id].startswith("[REMOVED]")


def test_stem_counts_include_common_non_identifying_terms(letters):
    assert letters[40] == f"[REMOVED] {'and so on ' * 30} jorum at [IP] "


def test_duplicates_differing_only_in_punctuation_do_not_trigger_redaction(letters):
    assert letters[60].startswith("Wumbert")
