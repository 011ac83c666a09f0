"""Resolve parent chains by pointer doubling, in O(log n) iterations for a chain of length n."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from waveplan.operators.frames import skew_join
from waveplan.sources.scratch import Stored, read_materialized_parts


def find_chain_ends(pointers: DataFrame) -> DataFrame:
    """Return the chain's `end` and the number of `steps` to it for each distinct `node` that has a `parent`.

    A chain ends at an ID with no parent, which need not appear in `node`. Both columns are null if the chain enters a
    cycle. Cycles are detected when an iteration resolves no chain, since any longer acyclic chain would contain one.
    """
    initial = pointers.filter("parent IS NOT NULL").selectExpr(
        "node", "parent AS end", "1L AS steps", "false AS finished"
    )
    checkpoints = [Stored(initial)]
    while True:
        pending = checkpoints[-1].rows.filter("NOT finished")
        chains = read_materialized_parts(checkpoints).filter("finished").union(pending)
        if 0 in checkpoints[-1].metrics.values():
            return chains.selectExpr(
                "node",
                "IF(finished, `end`, NULL) AS end",
                "IF(finished, steps, NULL) AS steps",
            )
        joined = skew_join(
            pending,
            chains.toDF("end", "next_end", "next_steps", "next_finished"),
            "end",
            "left",
        )
        extended = joined.selectExpr(
            "node",
            "coalesce(next_end, `end`) AS end",
            "steps + coalesce(next_steps, 0) AS steps",
            "coalesce(next_finished, true) AS finished",
        )
        checkpoints.append(
            Stored(
                extended,
                finished=count_if("finished"),
                pending=count_if(~col("finished")),
            )
        )
