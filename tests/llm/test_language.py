from collections import Counter

import pytest
import regex

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    SYLLABLES,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from waveplan.llm import language
from waveplan.llm.language import (
    count_ngrams,
    drop_unidentified,
    identify_language,
    learn_profiles,
)
from waveplan.llm.queries import document_languages, read_documents

LABELLED = [
    (i, generate_text(i, 60, lang).title(), lang)
    for i, lang in enumerate(list(SYLLABLES) * 5)
]
UNLABELLED = [
    (100, "12 + 34 ́"),
    (101, "Совсем другой язык"),
    (102, "sch,ung--keit  pf"),
    *make_edge_case_rows(),
]
PROFILE_SIZE = 120


def rank_ngrams(texts: list[str], profile_size: int) -> dict[str, int]:
    words = [
        f" {word} "
        for text in texts
        for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())
    ]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    ranked_ngrams = sorted(
        counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ranked_ngrams[:profile_size])}


def brute_force_language_id(text: str | None) -> tuple[str, float]:
    if not regex.search(r"\p{L}", text or ""):
        return "und", 0.0
    doc_ranks, distances = rank_ngrams([text], 50), []
    for lang in SYLLABLES:
        profile = rank_ngrams(
            [row[1] for row in LABELLED if row[2] == lang], PROFILE_SIZE
        )
        penalties = (
            abs(profile[ngram] - rank) if ngram in profile else PROFILE_SIZE
            for ngram, rank in doc_ranks.items()
        )
        distances.append((sum(penalties), lang))
    distance, lang = min(distances)
    return lang, 1 - distance / (len(doc_ranks) * PROFILE_SIZE)


@pytest.fixture(scope="module")
def profiles(spark):
    return learn_profiles(
        create_corpus_df(spark, [*LABELLED, *UNLABELLED, (200, "42", "digits")]),
        PROFILE_SIZE,
    )


def test_predictions_match_brute_force_out_of_place_distance(spark, profiles):
    rows = LABELLED + UNLABELLED
    result_df = create_corpus_df(spark, rows).select(
        "doc_id", identify_language(profiles, 50).alias("found")
    )
    assert profiles.languages == ["de", "en", "fr"]
    assert_same_rows(
        result_df.select("doc_id", "found.*"),
        [(row[0], *brute_force_language_id(row[1])) for row in rows],
    )


def test_drops_only_texts_with_no_letters_or_unknown_language(spark, profiles):
    docs = create_corpus_df(spark, LABELLED + UNLABELLED[:9])
    identified_df = drop_unidentified(docs, profiles)
    assert identified_df.dtypes == docs.dtypes
    assert_same_rows(
        identified_df.select("doc_id"),
        [(doc_id,) for doc_id in [*range(15), 102, 9004, 9005, 9005]],
    )


def test_unlabelled_corpus_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = create_corpus_df(spark, [(1, "the and"), (2, "42")])
    empty_profiles = learn_profiles(docs)
    assert_same_rows(
        docs.select(identify_language(empty_profiles)["lang_pred"]),
        [("und",), ("und",)],
    )
    assert_same_rows(drop_unidentified(docs, empty_profiles).select("doc_id"), [(1,)])


def test_ngram_counts_are_independent_of_window_size(monkeypatch):
    texts = [generate_text(1, num_words, "fr") for num_words in range(40, 50)]
    expected = [[values.tolist() for values in count_ngrams(text)] for text in texts]
    monkeypatch.setattr(language, "_WINDOW", 7)
    assert [
        [values.tolist() for values in count_ngrams(text)] for text in texts
    ] == expected


def test_accuracy_on_held_out_documents(spark, sample):
    held_out_df = (
        document_languages(spark, sample)
        .filter("held_out")
        .join(read_documents(spark, sample), "doc_id")
    )
    held_out_count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert 200 < held_out_count < 300
    assert accuracy > 0.98
