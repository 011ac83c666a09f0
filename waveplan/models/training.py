"""What the supervised models share: the held-out split, fitting, and publishing scores with their quality."""

import logging

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, greatest, lit, log1p

from waveplan.sources.loads import load_replace
from waveplan.sources.warehouse import Target, open_warehouse

log = logging.getLogger(__name__)

# Partial sums arrive in any order and change a coefficient's last digits. Dropping those makes runs repeat.
_COEFFICIENT_DECIMALS = 8


def is_holdout(guid: str) -> Column:
    """A quarter of all mailboxes, chosen by GUID so that it is the same in every run, only measures quality."""
    return col(guid).rlike("^[0-3]")


def log_scale(count: Column | str) -> Column:
    """ln(1 + count), where a missing or negative count is 0."""
    return log1p(greatest(count, lit(0)))


def indicator(condition: Column) -> Column:
    """1 where the condition is true, else 0."""
    return condition.eqNullSafe(True).cast("double")


def fit_linear(
    examples: DataFrame, features: list[str], estimator: Estimator
) -> Column | None:
    """Fit a linear model of `label` and return its linear predictor as a native expression.

    Features that never vary are left out. If no feature or not even the label varies, there is nothing to
    learn, and the result is None.
    """
    varies = examples.selectExpr(
        *(f"min({name}) < max({name}) AS {name}" for name in ["label", *features])
    ).first()
    used = [name for name in features if varies[name]]
    if not (used and varies["label"]):
        return None
    vectors = examples.select(
        "label", array_to_vector(array(*used)).alias("features")
    ).persist()
    try:
        model = estimator.fit(vectors)
    finally:
        vectors.unpersist()
    weights = zip([*used, "1"], [*model.coefficients, model.intercept], strict=True)
    return expr(
        " + ".join(
            f"{weight:.{_COEFFICIENT_DECIMALS}f}D * {name}" for name, weight in weights
        )
    )


def publish_scores(
    target: Target, table: str, scores: DataFrame, quality: dict
) -> DataFrame:
    """Store the scores, with their held-out `quality` in the table's notes and in the log."""
    log.info("held-out quality of %s: %s", table, quality)
    warehouse = open_warehouse(scores.sparkSession, target)
    return warehouse.read(
        load_replace(warehouse, table, scores, notes={"held_out_quality": quality})
    )
