"""Test that sketch-based estimates stay within their error bounds of the exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.comparison import fetch_sql_rows, to_tuples
from waveplan.reports.estimates import (
    approx_heavy_trustees,
    approx_size_percentiles,
    approx_wave_reach,
)
from waveplan.sql_fragments import (
    DELEGATIONS_CTE,
    FIRST_WAVES_CTE,
    extract_byte_count,
    text_key,
)


@pytest.fixture(params=["sample", "messy", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_heavy_trustees(actual: list[tuple], exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    assert {trustee for trustee, _, _ in actual} >= {
        trustee for trustee, count in exact_counts.items() if count >= total / 1000
    }
    for trustee, estimate, reported_total in actual:
        assert exact_counts[trustee] >= total / 2000
        assert abs(estimate - exact_counts[trustee]) <= total / 2000
        assert reported_total == total


def test_approx_wave_reach_is_within_error_bounds(spark, folder):
    query = "SELECT wave, trustee FROM delegations JOIN first_waves ON guid = target"
    grants = fetch_sql_rows(
        f"WITH {DELEGATIONS_CTE}, {FIRST_WAVES_CTE} {query}", folder
    )
    actual = to_tuples(approx_wave_reach(spark, folder))
    assert sorted(row[0] for row in actual) == sorted({wave for wave, _ in grants})
    for wave, grant_count, trustee_count, cumulative_count in actual:
        wave_trustees = [
            trustee for grant_wave, trustee in grants if grant_wave == wave
        ]
        assert grant_count == len(wave_trustees)
        assert trustee_count == pytest.approx(len(set(wave_trustees)), rel=0.03, abs=2)
        cumulative_trustees = {
            trustee for grant_wave, trustee in grants if grant_wave <= wave
        }
        assert cumulative_count == pytest.approx(
            len(cumulative_trustees), rel=0.03, abs=2
        )


def test_approx_size_percentiles_are_within_error_bounds(spark, folder):
    sizes = fetch_sql_rows(
        f"""SELECT {text_key("database_name")}, {extract_byte_count("total_item_size")} AS size FROM mailbox_stats
            WHERE disconnect_reason IS NULL AND size IS NOT NULL""",
        folder,
    )
    actual = to_tuples(approx_size_percentiles(spark, folder))
    assert len(actual) == len({name for name, _ in sizes}) + bool(sizes)
    for is_total, database, count, *percentiles, max_size in actual:
        values = np.array(
            [size for name, size in sizes if is_total or name == database]
        )
        assert (count, max_size) == (len(values), values.max())
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert value in values
            assert (
                (values < value).mean() - 0.005
                <= quantile
                <= (values <= value).mean() + 0.005
            )


def test_approx_heavy_trustees_are_within_error_bounds(spark, folder):
    query = f"SELECT {text_key('trustee_object_guid')} AS t, count(*) FROM mailbox_permissions WHERE t IS NOT NULL GROUP BY t"
    assert_heavy_trustees(
        to_tuples(approx_heavy_trustees(spark, folder)),
        dict(fetch_sql_rows(query, folder)),
    )


def test_approx_heavy_trustees_when_cardinality_exceeds_sketch_capacity(spark):
    trustee_expr = "CASE id % 3 WHEN 0 THEN 'hub' WHEN 1 THEN string(id) ELSE 'near' || int(sqrt(id)) END"
    grants_df = spark.range(600_000, numPartitions=16).select(
        expr(trustee_expr).alias("trustee_object_guid")
    )
    actual = to_tuples(approx_heavy_trustees(spark, {"mailbox_permissions": grants_df}))
    assert_heavy_trustees(
        actual, dict(to_tuples(grants_df.groupBy("trustee_object_guid").count()))
    )
