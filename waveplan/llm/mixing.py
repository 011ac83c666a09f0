"""Weighted mixing of data sources in fixed-length blocks.

Each source's documents are concatenated into a stream of words and split into blocks. The number of slots that each
source fills in an output shard is sampled from a multinomial distribution. A source's n-th slot maps to a block
through a pseudorandom permutation that changes every epoch. Slots are then joined to blocks on the block index.

Only built-in DataFrame functions are used, and all randomness comes from seeded hashes, so results are deterministic
across reruns and task retries. Text is shuffled only by `SourceMix.blocks` and `SourceMix.documents`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from waveplan.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_key,
    row_key,
    repartition_for_compute,
    write_checkpoint,
    text_or_empty,
    word_count,
)
from waveplan.operators.frames import skew_join
from waveplan.operators.ordering import with_row_number

# A mapping by source name, or a sequence assigned round-robin to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_SHUFFLE_ROUNDS = 32
_SAMPLING_BUCKETS = 4096


@dataclass(frozen=True)
class SourceMix:
    """A sampled mix of `docs`.

    `sources` holds the size and target of each source. `layout` holds each document's `offset` in its source's
    `stream`. `slots` holds the `block`, `epoch` and `length` assigned to each slot of each `shard`.
    """

    docs: DataFrame
    block_words: int
    sources: DataFrame
    layout: DataFrame
    slots: DataFrame

    def taken(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled) and `source` for each input row."""
        sampled_counts = (
            self._passages()
            .groupBy("stream", "ordinal")
            .agg(F.sum("words").alias("taken"))
        )
        doc_stats = skew_join(
            self.layout.join(sampled_counts, ["stream", "ordinal"], "left"),
            self.sources,
            "stream",
        )
        return doc_stats.select(
            "row.doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "stream.source",
        )

    def blocks(self) -> DataFrame:
        """Return one row per sampled block: `shard`, `slot`, `source`, `epoch`, `block` and `tokens` (its words).

        A block is partial only at the end of its source's stream or where the source reaches its target.
        """
        passage = struct(
            "shard", "stream", "epoch", "block", "block_offset", "start", "words"
        )
        doc_passages = (
            self._passages()
            .groupBy("row", "ordinal")
            .agg(collect_list(passage).alias("passages"))
        )
        tokenised = self._with_documents(doc_passages).withColumn(
            "tokens", regexp_extract_all("document.text", lit(WORD_PATTERN), 0)
        )
        passage_tokens = transform(
            "passages",
            lambda p: p.withField("tokens", F.slice("tokens", p.start + 1, p.words)),
        )
        sorted_passages = sort_array(collect_list(struct("block_offset", "tokens")))
        blocks = tokenised.select(inline(passage_tokens)).groupBy(
            "shard", "stream", "epoch", "block"
        )
        blocks = blocks.agg(flatten(sorted_passages["tokens"]).alias("tokens"))
        shard_window = Window.partitionBy("shard").orderBy(
            xxhash64("stream", "epoch", "block"), "stream"
        )
        slot = (row_number().over(shard_window) - 1).alias("slot")
        return blocks.select("shard", slot, "stream.source", "epoch", "block", "tokens")

    def documents(self) -> DataFrame:
        """Return the sampled documents with their original columns, one row per epoch in which each is sampled.

        If an epoch samples only some of a document's blocks, `text` contains only those passages.
        """
        passages = sort_array(collect_list(struct("start", "words"))).alias("passages")
        doc_passages = self._passages().groupBy("row", "ordinal", "epoch")
        doc_passages = doc_passages.agg(
            passages, (F.sum("words") == F.max("size")).alias("whole")
        )

        def concat_passages(words: Column) -> Column:
            return array_join(
                flatten(
                    transform(
                        "passages", lambda p: F.slice(words, p.start + 1, p.words)
                    )
                ),
                "",
            )

        # Wrap the words in a single-element array so they are extracted once rather than once per passage.
        spaced_words = array(
            regexp_extract_all("document.text", lit(rf"{WORD_PATTERN}\s*"), 0)
        )
        text = when(col("whole"), col("document.text")).otherwise(
            transform(spaced_words, concat_passages)[0]
        )
        mixed = self._with_documents(doc_passages).select(
            col("document").withField("text", text).alias("document")
        )
        return mixed.select("document.*")

    def _with_documents(self, doc_passages: DataFrame) -> DataFrame:
        return deduplicate_by_key(self.docs, _row_key_with_source()).join(
            doc_passages, "row"
        )

    def _passages(self) -> DataFrame:
        """Return the document spans that make up each slot's block, as a `start` offset and a length in `words`."""
        block_size = self.block_words
        doc_blocks = self.layout.filter("size > 0").selectExpr(
            "*",
            f"explode(sequence(offset DIV {block_size}, (offset + size - 1) DIV {block_size})) AS block",
        )
        start_sql = f"greatest(offset, block * {block_size})"
        end_sql = f"least(offset + size, block * {block_size} + length)"
        passages = doc_blocks.join(self.slots, ["stream", "block"]).selectExpr(
            "*",
            f"int({start_sql} - offset) AS start",
            f"int({start_sql} - block * {block_size}) AS block_offset",
            f"int({end_sql} - {start_sql}) AS words",
        )
        return passages.filter("words > 0")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> SourceMix:
    """Sample a fraction `share` of the corpus's words, split across `source` values in proportion to `weights`.

    Each source is capped at `max_epochs` epochs, and any shortfall is redistributed to the others by weight. Each
    source contributes its target, rounded to the nearest word. Null is treated as a regular source. Sources without a
    weight and null or empty texts contribute nothing. Duplicate rows and rows with a null id are separate documents.
    """
    sizes = write_checkpoint(
        docs.select(
            _row_key_with_source(),
            _stream().alias("stream"),
            word_count(text_or_empty()).alias("size"),
        )
    )
    source_sizes = sizes.rows.groupBy("stream").agg(F.sum("size").alias("source_size"))
    weighted = write_checkpoint(
        _with_weights(source_sizes, weights), words=zeroifnull(F.sum("source_size"))
    )
    targets = _compute_targets(
        weighted.rows, weighted.metrics["words"] * share, max_epochs
    )
    sources = write_checkpoint(
        _with_quotas(targets, block_words), slots=zeroifnull(F.sum("quota"))
    )
    weighted.discard()
    layout = with_row_number(
        sizes.rows, "ordinal", ["row"], ["stream"], sums={"offset": col("size")}
    )
    sizes.discard()
    shard_counts = _sample_shard_counts(
        sources.rows, sources.metrics["slots"], shard_blocks, seed
    )
    return SourceMix(
        docs,
        block_words,
        sources.rows,
        layout,
        write_checkpoint(_assign_blocks_to_slots(shard_counts, block_words, seed)).rows,
    )


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a keyed pseudorandom permutation of 0 to `size` - 1.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, CRYPTO 2012).
    """

    def swap_or_not(value: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - value, size)
        return when(
            xxhash64(key, round_number, greatest(value, partner)) < 0, partner
        ).otherwise(value)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _stream() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _row_key_with_source() -> Column:
    return row_key(_stream())


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("there must be at least one weight, and none may be negative")
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("stream.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    cyclic_weight = get(
        lit([float(weight) for weight in weights]),
        ((col("turn") - 1) % len(weights)).cast("int"),
    )
    return (
        with_row_number(sources, "turn", [asc_nulls_last("stream.source")])
        .withColumn("weight", cyclic_weight)
        .drop("turn")
    )


def _compute_targets(
    sources: DataFrame, word_budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target` word count: its weight times a shared scale factor, capped at `max_epochs` epochs.

    The scale increases until no more sources reach their cap (water-filling). This is Newton's method, so it converges
    in a few iterations of one aggregation each and supports high-cardinality sources such as web hosts. Weights are
    summed as decimals so the result does not depend on summation order.
    """
    cap = col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = cap <= scale * col("weight")
        capped_words, uncapped_weight = (
            sources.filter("weight > 0")
            .agg(
                zeroifnull(F.sum(when(is_capped, cap))),
                F.sum(when(~is_capped, col("weight").cast("decimal(38,20)"))),
            )
            .first()
        )
        if (
            not uncapped_weight
            or (next_scale := (word_budget - capped_words) / float(uncapped_weight))
            <= scale
        ):
            return sources.select(
                "stream",
                "source_size",
                least(cap, scale * col("weight")).alias("target"),
            )
        scale = next_scale


def _with_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word `budget`, slot `quota` and `first_ticket`, the start of its `quota`-wide sampling range."""
    sources = targets.selectExpr(
        "*",
        "bigint(round(target)) AS budget",
        f"(source_size + {block_words - 1}) DIV {block_words} AS blocks",
    )
    quota_sql = f"budget DIV source_size * blocks + (budget % source_size + {block_words - 1}) DIV {block_words}"
    sources = sources.selectExpr("*", f"if(source_size > 0, {quota_sql}, 0) AS quota")
    return with_row_number(
        sources, "turn", ["stream"], sums={"first_ticket": col("quota")}
    ).drop("turn")


def _sample_shard_counts(
    sources: DataFrame, num_slots: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Sample a multinomial `count` per source and `shard`. `drawn` is the source's total over the preceding shards.

    Each slot samples a source with replacement. An extra final shard lets every source fill its remaining quota.
    """
    range_size = max(num_slots, 1)
    bucket_width = -(-range_size // _SAMPLING_BUCKETS)
    active_sources = sources.filter("quota > 0")
    source_buckets = active_sources.selectExpr(
        "*",
        f"explode(sequence(first_ticket DIV {bucket_width}, (first_ticket + quota - 1) DIV {bucket_width})) AS cell",
    )
    samples = sources.sparkSession.range(num_slots).selectExpr(
        f"id DIV {shard_blocks} AS shard",
        f"pmod(xxhash64({seed}, id), {range_size}) AS ticket",
    )
    candidates = skew_join(
        samples.selectExpr("*", f"ticket DIV {bucket_width} AS cell"),
        source_buckets,
        "cell",
    )
    counts = (
        candidates.filter("ticket - first_ticket BETWEEN 0 AND quota - 1")
        .groupBy("shard", "stream")
        .count()
    )
    final_shard = active_sources.selectExpr(
        f"bigint({-(-num_slots // shard_blocks)}) AS shard", "stream", "quota AS count"
    )
    running_totals = with_row_number(
        counts.unionByName(final_shard),
        "turn",
        ["shard"],
        ["stream"],
        sums={"drawn": col("count")},
    )
    return skew_join(running_totals, active_sources, "stream")


def _assign_blocks_to_slots(
    shard_counts: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign a block to every slot within its source's quota. A stream's partial block comes last in each epoch."""
    slots = (
        repartition_for_compute(shard_counts.filter("drawn < quota"), "shard", "stream")
        .selectExpr(
            "*", "explode(sequence(drawn, least(drawn + count, quota) - 1)) AS draw"
        )
        .selectExpr(
            "*",
            "draw DIV blocks AS epoch",
            "draw % blocks AS step",
            f"source_size DIV {block_words} AS whole",
        )
    )
    permuted_block = permute(
        col("step"), col("whole"), xxhash64(lit(seed), "stream", "epoch")
    )
    remaining_words_sql = (
        f"least(source_size, budget - epoch * source_size) - step * {block_words}"
    )
    return slots.select(
        *("shard", "stream", "epoch"),
        when(expr("step < whole"), permuted_block)
        .otherwise(col("step"))
        .alias("block"),
        expr(f"least({block_words}, {remaining_words_sql})").alias("length"),
    )
