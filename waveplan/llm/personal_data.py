"""Information-theoretic sanitisation of personal data (Sánchez and Batet, "C-sanitized", JASIST 2016).

Redacting a protected entity, such as an address, is not enough if a remaining term can re-identify it. An entity c
has information content IC(c) = -log p(c), of which a term t discloses the pointwise mutual information
PMI(c; t) = log p(c | t) / p(c). Both are estimated from document frequencies over the whole corpus. A term that
discloses too large a fraction of any entity's information is generalised to its stem wherever it occurs, or redacted
if the stem also discloses too much.

Only built-in DataFrame functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    exp,
    explode,
    isnull,
    least,
    left,
    length,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from waveplan.llm.corpus import select_keyed_texts, write_checkpoint
from waveplan.llm.spans import explode_matches, match_start, replace_spans
from waveplan.operators.frames import skew_join, union_all
from waveplan.sources.scratch import tidy

TERM_KIND = "term"

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_STEM_LENGTH = 3

# Words are prefiltered against the hash buckets of the revealing terms. The bucket count caps the broadcast size.
_PREFILTER_SLOTS = 1 << 22

_EPSILON = 1e-9


@dataclass(frozen=True)
class Detector:
    """Detects one `kind` of protected entity: matches of `pattern` whose `value` satisfies the SQL predicate `check`.

    `hint` is a cheaper prefilter regex that must match every text containing such an entity.
    """

    kind: str
    pattern: str
    hint: str = ""
    check: str = "true"


_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_TERMS = f"transform(split(reverse({_DIGITS}), ''), (d, at) -> if(at % 2 = 0, int(d), int(d) * 2 % 10 + int(d) DIV 5))"

# Possessive quantifiers and lookbehinds prevent quadratic time and stack overflows on long runs. Matches are unchanged.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"\.[0-9]",
        "forall(split(value, '[.]'), part -> try_cast(part AS INT) <= 255)",
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "[0-9]",
        f"length({_DIGITS}) BETWEEN 13 AND 19 AND aggregate({_LUHN_TERMS}, 0L, (sum, term) -> sum + term) % 10 = 0",
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        f"length({_DIGITS}) BETWEEN 9 AND 15",
    ),
)


@tidy
def sanitise(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_disclosure: float = 0.95,
    min_contexts: int = 3,
) -> DataFrame:
    """Redact protected entities, and the terms that reveal them, from the full text of each document.

    A term co-occurs with an entity if both appear in the same document, at any distance. It is revealing if it
    discloses at least the fraction `max_disclosure` of the entity's information and co-occurs with it in at least
    `min_contexts` differently worded documents. This excludes one-off co-occurrences and their verbatim duplicates.

    Returns one row per input row: `doc_id`, `spans` sorted by start (`kind`, `start`, `end`, `replacement`) and the
    sanitised `text`. Null text is treated as empty. Rows with a null id are processed normally. Duplicate rows are all
    counted and get identical results. Entities of different kinds may overlap; terms inside an entity are not listed.
    """
    texts = select_keyed_texts(docs)
    detections = union_all(_find_mentions(texts, detector) for detector in detectors)
    mentions = write_checkpoint(
        detections.groupBy(detections.columns).agg(count("*").alias("copies"))
    ).rows
    revealing_terms = write_checkpoint(
        _select_revealing_terms(
            measure_disclosure(texts, mentions, min_contexts, max_disclosure)
        )
    ).rows

    entity_spans = mentions.selectExpr(
        "row", "kind", "start", "end", "concat('[', upper(kind), ']') AS replacement"
    )
    span_window = Window.partitionBy("row").orderBy(
        "start", desc("end"), col("kind") == TERM_KIND, "kind"
    )
    span = struct("start", "covered", "end", "kind", "replacement")
    spans = (
        entity_spans.unionByName(_find_term_spans(texts, revealing_terms))
        .withColumn(
            "covered",
            zeroifnull(
                F.max("end").over(
                    span_window.rowsBetween(Window.unboundedPreceding, -1)
                )
            ),
        )
        .filter((col("kind") != TERM_KIND) | (col("end") > col("covered")))
        .groupBy("row")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
    annotated = skew_join(texts, spans, "row", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    return annotated.select(
        "row.doc_id", "spans", replace_spans(col("text"), col("spans")).alias("text")
    )


def measure_disclosure(
    texts: DataFrame, mentions: DataFrame, min_contexts: int, max_disclosure: float
) -> DataFrame:
    """Return each `term` or stem whose maximum `disclosure` (PMI / IC) of any entity is at least `max_disclosure`.

    Only term-entity pairs with at least `min_contexts` distinct contexts are considered. A stem's count is the sum of
    its terms' counts, so it can reach the threshold only if their mean count is within the entity's `limit`. A term is
    pruned for an entity only if both its own count and that mean exceed the limit.
    """
    terms = texts.select(_explode_terms(_words()))
    doc_frequencies = write_checkpoint(
        terms.groupBy("term").agg(count("*").alias("with_term"))
    ).rows
    stem_stats = doc_frequencies.groupBy(_stem().alias("stem")).agg(
        F.sum("with_term").alias("with_term"), avg("with_term").alias("mean")
    )
    term_stats = skew_join(
        doc_frequencies.withColumn("stem", _stem()),
        stem_stats.drop("with_term"),
        "stem",
    )
    term_stats = write_checkpoint(
        term_stats.select("term", least("with_term", "mean").alias("least_count"))
    ).rows

    doc_entities = _find_candidate_entities(
        mentions, texts.count(), min_contexts, max_disclosure
    )
    candidate_docs = skew_join(
        texts,
        write_checkpoint(
            doc_entities.groupBy("row").agg(F.max("limit").alias("limit"))
        ).rows,
        "row",
    )
    tokenised = candidate_docs.select(
        "row", "limit", _words().alias("words")
    ).withColumn("wording", xxhash64("words"))
    doc_terms = tokenised.select(
        "row", "limit", "wording", _explode_terms(col("words"))
    )
    # Prefilter each document's terms by its highest limit before joining them to each of its entities.
    candidate_terms = (
        skew_join(doc_terms, term_stats, "term")
        .filter("least_count <= `limit`")
        .drop("limit")
    )
    cooccurrences = skew_join(candidate_terms, doc_entities, "row").filter(
        "least_count <= `limit`"
    )
    pair_counts = (
        cooccurrences.groupBy("entity", "information", "term")
        .agg(count("*").alias("together"), count_distinct("wording").alias("contexts"))
        .withColumn("term", explode(array("term", _stem())))
        .groupBy("entity", "information", "term")
        .agg(F.sum("together").alias("together"), F.max("contexts").alias("contexts"))
        .filter(col("contexts") >= min_contexts)
    )

    pair_stats = skew_join(
        pair_counts, doc_frequencies.union(stem_stats.drop("mean")), "term"
    )
    pmi = col("information") + log(col("together") / col("with_term"))
    disclosures = pair_stats.groupBy("term").agg(
        F.max(try_divide(pmi, "information")).alias("disclosure")
    )
    return disclosures.filter(col("disclosure") >= max_disclosure)


def _find_candidate_entities(
    mentions: DataFrame, num_docs: int, min_contexts: int, max_disclosure: float
) -> DataFrame:
    """Return the (`row`, `entity`) pairs whose entity a term could reveal, with its `information` and `limit`.

    A term can co-occur with an entity in at most the n documents that contain the entity. A revealing term's document
    frequency is therefore at most `limit` = n * (num_docs / n) ^ (1 - max_disclosure). Entities that appear in every
    document carry no information and are excluded.
    """
    doc_entities = mentions.select("entity", "row", "copies").distinct()
    entity_counts = doc_entities.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        count_distinct("row.content").alias("texts"),
    )
    information = log(num_docs / col("with_entity"))
    max_doc_frequency = col("with_entity") * exp(
        information * (1 - max_disclosure) + _EPSILON
    )
    candidates = entity_counts.filter(
        (col("texts") >= min_contexts) & (col("with_entity") < num_docs)
    )
    candidates = candidates.select(
        "entity", information.alias("information"), max_doc_frequency.alias("limit")
    )
    return write_checkpoint(
        skew_join(doc_entities.drop("copies"), candidates, "entity")
    ).rows


def _find_mentions(texts: DataFrame, detector: Detector) -> DataFrame:
    """Return each `entity` mention that the detector finds, with its span."""
    matches = explode_matches(
        texts.filter(col("text").rlike(detector.hint)), detector.pattern
    ).filter(detector.check)
    return matches.select(
        "row",
        lit(detector.kind).alias("kind"),
        match_start().alias("start"),
        (match_start() + length("value")).alias("end"),
        lower("value").alias("entity"),
    )


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(f"{_TERM_CHARACTER}+"), 0)


def _explode_terms(words: Column) -> Column:
    return explode(array_distinct(words)).alias("term")


def _stem() -> Column:
    return concat(left("term", lit(_STEM_LENGTH)), lit("*"))


def _select_revealing_terms(disclosures: DataFrame) -> DataFrame:
    """Return each revealing `term` and its `replacement`: its stem if shorter and not revealing, else `[REMOVED]`."""
    checkpointed = write_checkpoint(disclosures).rows
    terms = checkpointed.filter(~col("term").endswith("*")).select(
        "term", _stem().alias("stem")
    )
    joined = skew_join(
        terms, checkpointed.toDF("stem", "stem_disclosure"), "stem", "left"
    )
    stem_is_safe = isnull("stem_disclosure") & (length("term") > _STEM_LENGTH)
    return joined.select(
        "term",
        when(stem_is_safe, col("stem")).otherwise("[REMOVED]").alias("replacement"),
    )


def _find_term_spans(texts: DataFrame, revealing_terms: DataFrame) -> DataFrame:
    """Return the spans of all revealing terms. A broadcast prefilter drops nearly all other words before the shuffle."""
    bucket = pmod(xxhash64("term"), lit(_PREFILTER_SLOTS)).alias("slot")
    words = (
        explode_matches(texts, f"{_TERM_CHARACTER}+")
        .withColumn("term", lower("value"))
        .select("*", bucket)
    )
    candidates = words.join(
        broadcast(revealing_terms.select(bucket).distinct()), "slot"
    ).select(
        "row",
        "term",
        match_start().alias("start"),
        (match_start() + length("value")).alias("end"),
    )
    return (
        skew_join(candidates, revealing_terms, "term")
        .drop("term")
        .withColumn("kind", lit(TERM_KIND))
    )
