"""Sequence packing using variable-sized bin packing (based on Crainic et al., C&OR 2011).

Best-fit decreasing runs over the open bins of all capacities at once. A chunk that fits no open bin opens a new one
with the lowest cost per token. Finally, each bin is resized to the cheapest capacity that holds its contents. Spark
partitions the chunks pseudorandomly into fixed-size groups, which are packed independently.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, greatest, lit, sequence, xxhash64

from waveplan.llm.corpus import row_key, write_checkpoint, text_or_empty, word_count
from waveplan.operators.ordering import with_row_number

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)

_CHUNK_SCHEMA = "doc_id long, item long, start long, length long"
_PLACEMENT_COLUMNS = ("bin_id", "offset", "capacity")


def compute_training_costs(
    lengths: Iterable[int], overhead: float = 64, attention_span: float = 65536
) -> dict[int, float]:
    """Return the cost in tokens of each sequence length: fixed overhead + length + a quadratic attention term."""
    return {
        length: overhead + length + length**2 / attention_span for length in lengths
    }


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    size: Column | None = None,
    group_pieces: int = 4096,
) -> DataFrame:
    """Assign every token of every document to a bin. `costs` maps each allowed bin capacity to its cost.

    `size` is a document's token count and defaults to its word count. Only documents that exceed the largest capacity
    are split. Returns one row per chunk: `doc_id`, `item`, its `start` and `length` in tokens, its `bin_id`, its
    `offset` in the bin, and the bin's `capacity`. `item` is a row number over the input, so duplicate rows and rows
    with a null id are packed as separate documents. An empty document gets one row with length 0 and a null bin. The
    result does not depend on partitioning.
    """
    costs = compute_training_costs(SEQUENCE_LENGTHS) if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "there must be at least one capacity, and all must be positive"
        )
    max_capacity = max(costs)
    size = (
        word_count(text_or_empty())
        if size is None
        else greatest(size.cast("long"), lit(0))
    )
    sizes = write_checkpoint(docs.select(row_key(), size.alias("size")))
    chunk_count = expr(f"greatest((size + {max_capacity - 1}) DIV {max_capacity}, 1)")
    items = with_row_number(
        sizes.rows,
        "item",
        [xxhash64("row"), "row", "size"],
        sums={"pieces_before": chunk_count},
    )
    sizes.discard()
    chunks = items.withColumn(
        "piece", explode(sequence(lit(0), chunk_count - 1))
    ).selectExpr(
        "row.doc_id",
        "item",
        f"piece * {max_capacity} AS start",
        f"least(size - piece * {max_capacity}, {max_capacity}) AS length",
        f"(pieces_before + piece) DIV {group_pieces} AS lot",
    )

    def pack_group(group: pa.Table) -> pa.Table:
        first_bin_id = group["lot"][0].as_py() * group_pieces
        group = group.drop_columns("lot").sort_by(
            [("item", "ascending"), ("start", "ascending")]
        )
        placements = pack_best_fit(group["length"].to_pylist(), costs, first_bin_id)
        for name, values in zip(
            _PLACEMENT_COLUMNS, zip(*placements, strict=True), strict=True
        ):
            group = group.append_column(name, pa.array(values, pa.int64()))
        return group

    return chunks.groupBy("lot").applyInArrow(
        pack_group,
        ", ".join([_CHUNK_SCHEMA, *(f"{name} long" for name in _PLACEMENT_COLUMNS)]),
    )


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float], first_bin_id: int = 0
) -> list[tuple]:
    """Pack `lengths` using best-fit decreasing and return the (bin id, offset, final capacity) of each.

    Zero lengths get (None, None, None). Equal lengths are packed in input order.
    """
    bin_loads: list[int] = []
    open_bins: list[tuple[int, int]] = []
    assignments: dict[int, tuple[int, int]] = {}
    remaining_tokens = sum(lengths)
    for chunk_index in sorted(
        (i for i, length in enumerate(lengths) if length), key=lambda i: -lengths[i]
    ):
        length = lengths[chunk_index]
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit_index)
        else:
            free_space = _choose_cheapest_capacity(
                costs, length, fillable=remaining_tokens
            )
            bin_index = len(bin_loads)
            bin_loads.append(0)
        assignments[chunk_index] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += length
        remaining_tokens -= length
        insort(open_bins, (free_space - length, bin_index))

    capacities = [
        _choose_cheapest_capacity(costs, load, fillable=load) for load in bin_loads
    ]
    placements = [(None, None, None)] * len(lengths)
    for chunk_index, (bin_index, offset) in assignments.items():
        placements[chunk_index] = (
            first_bin_id + bin_index,
            offset,
            capacities[bin_index],
        )
    return placements


def _choose_cheapest_capacity(
    costs: Mapping[int, float], min_capacity: int, fillable: int
) -> int:
    """Return the capacity >= `min_capacity` with the lowest cost per token, given at most `fillable` tokens to pack."""
    candidates = (capacity for capacity in costs if capacity >= min_capacity)
    return min(
        candidates,
        key=lambda capacity: (costs[capacity] / min(capacity, fillable), capacity),
    )
