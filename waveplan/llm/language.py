"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, SDAIR 1994).

A profile lists the most frequent 1- to 3-character n-grams in the lowercased, space-padded words of a text. The
out-of-place distance between a document and a language is the sum of the rank differences of the document's n-grams.
Each n-gram is encoded as an integer with 21 bits per code point. Frequency ties are broken by ascending encoded value.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    lower,
    regexp_replace,
    row_number,
    trim,
    when,
)

from waveplan.llm.corpus import text_or_empty

UNDETERMINED = "und"

# Profiles are collected to the driver and sent to every task, so cap the number of languages.
MAX_LANGUAGES = 1000

_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_WINDOW = 1 << 19


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to `size` top n-grams per language, stored as one entry per (n-gram, language) and sorted by n-gram."""

    languages: list[str]
    size: int
    ngrams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray

    def distances(self, profile: np.ndarray) -> np.ndarray:
        """Return the out-of-place distance from a document profile to each language. A missing n-gram costs `size`."""
        starts, ends = (
            np.searchsorted(self.ngrams, profile, side) for side in ("left", "right")
        )
        match_counts = ends - starts
        doc_ranks = np.repeat(np.arange(len(profile)), match_counts)
        match_indices = np.arange(len(doc_ranks)) + np.repeat(
            ends - np.cumsum(match_counts), match_counts
        )
        match_scores = np.maximum(
            self.size - np.abs(self.ranks[match_indices] - doc_ranks), 0
        )
        return len(profile) * self.size - np.bincount(
            self.owners[match_indices], match_scores, len(self.languages)
        )

    def nearest(self, words: str, doc_profile_size: int) -> tuple[str, float]:
        """Return the nearest language and its score, 1 - distance / max possible distance. Ties are broken by name."""
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        ngrams, counts = count_ngrams(words)
        profile = ngrams[np.argsort(-counts, kind="stable")[:doc_profile_size]]
        distances = self.distances(profile)
        best_index = int(distances.argmin())
        return self.languages[best_index], 1 - float(distances[best_index]) / (
            len(profile) * self.size
        )


def learn_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Build a ranked n-gram profile for each `lang` value, ignoring rows with a null language or no letters."""
    labelled = docs.select(
        col("lang").cast("string").alias("lang"), _words().alias("words")
    ).dropna(subset="lang")
    counts = labelled.mapInArrow(
        _count_ngrams_by_language, "lang string, ngram long, count long"
    )
    totals = counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "ngram"))
    ranked = totals.select("lang", "ngram", rank.alias("rank")).filter(
        col("rank") <= size
    )
    entries = ranked.limit(MAX_LANGUAGES * size + 1).toArrow().sort_by("ngram")
    if len(entries) > MAX_LANGUAGES * size:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    languages, lang_indices = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    return LanguageProfiles(
        list(languages),
        size,
        entries["ngram"].to_numpy(),
        lang_indices,
        entries["rank"].to_numpy() - 1,
    )


def identify_language(
    profiles: LanguageProfiles, doc_profile_size: int = 300
) -> Column:
    """Predict the language using only the top `doc_profile_size` n-grams of the full `text`.

    Returns a struct of `lang_pred` and `score` (0 to 1). The prediction is `und` with score 0 if the text is null or
    has no letters, or if `profiles` is empty.
    """

    @arrow_udf("lang_pred string, score double")
    def nearest_language(texts: pa.Array) -> pa.Array:
        predictions = [
            profiles.nearest(words.as_py(), doc_profile_size) for words in texts
        ]
        return pa.array(
            predictions,
            pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]),
        )

    return nearest_language(_words())


def drop_unidentified(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.1
) -> DataFrame:
    """Filter out documents that have no letters or whose best language score is below `min_score`.

    All other rows, including duplicates, are unchanged. The score filter is skipped if `profiles` is empty.
    """
    with_letters = docs.filter(_has_letter())
    return (
        with_letters.filter(identify_language(profiles)["score"] >= min_score)
        if profiles.languages
        else with_letters
    )


def count_ngrams(words: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams of single-spaced words and their counts, processing long texts in windows."""
    padded = f" {words} "
    ngrams, counts = _count_window_ngrams(padded[: _WINDOW + 2])
    for start in range(_WINDOW, len(padded), _WINDOW):
        window_ngrams, window_counts = _count_window_ngrams(
            padded[start : start + _WINDOW + 2]
        )
        ngrams, inverse_indices = np.unique(
            np.concatenate([ngrams, window_ngrams]), return_inverse=True
        )
        counts = np.bincount(
            inverse_indices, np.concatenate([counts, window_counts])
        ).astype(np.int64)
    return ngrams, counts


def _count_window_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start within the first `_WINDOW` characters and stay inside one padded word."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    is_letter = code_points != _SPACE
    bigrams = code_points[:-1] << _CODE_POINT_BITS | code_points[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | code_points[2:]
    ngrams = [
        code_points[:_WINDOW][is_letter[:_WINDOW]],
        bigrams[:_WINDOW],
        trigrams[is_letter[1:-1]],
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _words() -> Column:
    """Normalise `text` to lowercase, single-spaced runs of letters and combining marks; empty if it has no letters."""
    normalised = trim(
        regexp_replace(lower(text_or_empty()), r"[^\p{L}\p{M}]{2,}|[^\p{L}\p{M} ]", " ")
    )
    return when(_has_letter(), normalised).otherwise("")


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts_by_language = defaultdict(list)
        for language, words in zip(
            batch["lang"].to_pylist(), batch["words"].to_pylist(), strict=True
        ):
            if words:
                texts_by_language[language].append(words)
        for language, texts in texts_by_language.items():
            ngrams, counts = count_ngrams(" ".join(texts))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "ngram": ngrams,
                    "count": counts,
                }
            )
