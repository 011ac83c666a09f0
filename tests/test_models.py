"""Test the models, evaluating predictions on mailboxes held out from training."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.builders import grant, make_guid, recipient, size_text, tables, user
from tests.comparison import assert_same_rows, fetch_sql_rows, to_tuples
from waveplan.models.mailbox_size import ESTIMATE_TABLE, estimate_mailbox_size
from waveplan.models.move_failure import RISK_TABLE, predict_move_failure
from waveplan.models.unusual_grants import unusual_grants
from waveplan.models.usage_segments import mailbox_usage_segments
from waveplan.sources.exports import read_table, read_tables
from waveplan.sql_fragments import USAGE_CTE, text_key


def test_failure_risk_ranks_held_out_moves_without_label_leakage(
    spark, sample, warehouse
):
    scores_df = predict_move_failure(spark, sample, warehouse)
    failed_scores, synced_scores = (
        np.array(
            to_tuples(
                scores_df.filter(f"held_out AND failed = {label}").select(
                    "failure_risk"
                )
            )
        )
        for label in (True, False)
    )
    auc = (np.sign(failed_scores - synced_scores.T).mean() + 1) / 2
    assert auc > 0.75
    assert warehouse.current(RISK_TABLE).notes["held_out_quality"][
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.01)

    mailboxes_df, stats_df = read_tables(spark, sample, "mailboxes", "mailbox_stats")
    relabelled_df = mailboxes_df.withColumn(
        "mailbox_move_status", expr("IF(guid < '4', 'Failed', mailbox_move_status)")
    )
    rerun_df = predict_move_failure(
        spark, {"mailboxes": relabelled_df, "mailbox_stats": stats_df}
    )
    assert_same_rows(
        rerun_df.select("guid", "failure_risk"),
        scores_df.select("guid", "failure_risk"),
    )


def test_failure_risk_labels_and_scores_every_mailbox_in_dirty_data(spark, messy):
    labels_query = f"""SELECT {text_key("guid")} AS id,
                        CASE WHEN bool_or({text_key("mailbox_move_status")} = 'failed') THEN true
                             WHEN bool_or({text_key("mailbox_move_status")} = 'synced') THEN false END, id < '4'
                 FROM mailboxes WHERE {text_key("organization")} = 'emd' GROUP BY id"""
    scores_df = predict_move_failure(spark, messy).filter(
        "failure_risk BETWEEN 0 AND 1"
    )
    assert_same_rows(
        scores_df.drop("failure_risk"), fetch_sql_rows(labels_query, messy)
    )


@pytest.mark.parametrize(
    ("statuses", "risk"),
    [(["None"], 1 / 2), (["Failed", "Failed"], 3 / 4), (["Failed", "Synced"], 1 / 2)],
)
def test_failure_risk_falls_back_to_smoothed_rate_without_training_signal(
    spark, statuses, risk
):
    mailboxes = [
        recipient(make_guid(5 + i), mailbox_move_status=status)
        for i, status in enumerate(statuses)
    ]
    scores_df = predict_move_failure(
        spark, tables(spark, mailboxes=mailboxes, mailbox_stats=[])
    )
    assert to_tuples(scores_df.select("failure_risk")) == [(risk,)] * len(statuses)


def test_size_estimates_are_accurate_on_held_out_mailboxes_without_label_leakage(
    spark, sample, warehouse
):
    estimates_df = estimate_mailbox_size(spark, sample, warehouse)
    ratios = np.array(
        to_tuples(
            estimates_df.filter("held_out AND size_bytes > 0").selectExpr(
                "estimated_bytes / size_bytes"
            )
        )
    )
    within_factor_two = ((ratios >= 0.5) & (ratios <= 2)).mean()
    assert within_factor_two > 0.8
    assert warehouse.current(ESTIMATE_TABLE).notes["held_out_quality"][
        "within_factor_two"
    ] == pytest.approx(within_factor_two)

    modified_size = expr("IF(mailbox_guid < '4', '(1 bytes)', total_item_size)")
    stats_df = read_table(spark, sample, "mailbox_stats").withColumn(
        "total_item_size", modified_size
    )
    rerun_df = estimate_mailbox_size(spark, {"mailbox_stats": stats_df})
    assert_same_rows(rerun_df.drop("size_bytes"), estimates_df.drop("size_bytes"))


def test_size_estimates_are_finite_for_every_mailbox_in_dirty_data(spark, messy):
    estimates_df = estimate_mailbox_size(spark, messy).filter(
        "estimated_bytes BETWEEN 0 AND 1e19"
    )
    expected = fetch_sql_rows(
        f"WITH {USAGE_CTE} SELECT mailbox_guid, size_bytes FROM usage", messy
    )
    assert_same_rows(estimates_df.select("mailbox_guid", "size_bytes"), expected)


def test_segments_have_low_variance_and_are_ordered_by_mailbox_size(spark, sample):
    rows = np.array(
        to_tuples(mailbox_usage_segments(spark, sample).drop("mailbox_guid"))
    )
    log_features = np.log1p(rows[:, :3])
    segments = rows[:, 3] - 1
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = np.array(
        [scaled_features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() > 0.99
    assert (
        squared_distances[np.arange(len(rows)), segments].sum()
        < 0.35 * (scaled_features**2).sum()
    )
    mean_sizes = [rows[segments == segment, 0].mean() for segment in range(4)]
    assert mean_sizes == sorted(mean_sizes)


@pytest.mark.parametrize(
    ("sizes", "segments"),
    [([5], [1]), ([5, 5, 5], [1, 1, 1]), ([900, 5, 5], [2, 1, 1])],
)
def test_mailboxes_with_identical_features_share_a_segment(spark, sizes, segments):
    counts = {"item_count": 3, "deleted_item_count": 0}
    stats = [
        {"mailbox_guid": str(i), "total_item_size": size_text(size)} | counts
        for i, size in enumerate(sizes)
    ]
    stats += [
        {"mailbox_guid": "unsized"} | counts,
        stats[0] | {"mailbox_guid": "negative", "item_count": -1},
    ]
    segments_df = mailbox_usage_segments(
        spark, tables(spark, mailbox_stats=stats)
    ).orderBy("mailbox_guid")
    assert [row.segment for row in segments_df.collect()] == segments


def test_unusual_grants_flags_outliers_regardless_of_access_breadth_and_keeps_all_pairs(
    spark,
):
    team_by_user = {f"{team}.{i}": team for team in range(12) for i in range(20)}
    users = [
        user(name, department=f"d{team}", company=f"c{team}", city=f"t{team}")
        for name, team in team_by_user.items()
    ]
    team_grants = [
        grant(name, f"{team}.{i}")
        for name, team in team_by_user.items()
        for i in range(3)
    ]
    auditor_grants = [grant(f"0.{i}", f"1.{i}") for i in range(15)]
    outlier_pairs = [("5.7", "2.0"), *(("11.19", f"{team}.1") for team in range(10))]
    edge_case_grants = [
        grant(trustee, target, permission_type="SendAs")
        for trustee, target in outlier_pairs
    ]
    edge_case_grants += [grant(name, "2.0") for name in (None, "blank", "gone")]
    edge_case_grants += [grant("staff", "2.0", trustee_recipient_type="MailGroup")]
    source = tables(
        spark,
        master_users=[*users, user("blank")],
        mailbox_permissions=team_grants + auditor_grants + edge_case_grants,
    )
    rows_by_pair = {
        (row.trustee_object_guid, row.target_object_guid): row
        for row in unusual_grants(spark, source).collect()
    }

    assert len(rows_by_pair) == len(team_grants + auditor_grants + edge_case_grants)
    assert {pair for pair, row in rows_by_pair.items() if row.is_unusual} == set(
        outlier_pairs
    )
    assert rows_by_pair["11.19", "2.1"].trustee_departments == 11
    assert rows_by_pair["11.19", "2.1"].priority > rows_by_pair["5.7", "2.0"].priority
    reasons = [
        rows_by_pair[name, "2.0"].unscored_reason
        for name in (None, "blank", "gone", "staff", "2.0", "2.1")
    ]
    assert reasons == [
        "unresolved_trustee",
        "no_traits",
        "unknown_trustee",
        "group_trustee",
        "own_mailbox",
        None,
    ]
    assert rows_by_pair[None, "2.0"].unresolved_identity == "corp\\none"


@pytest.mark.parametrize(
    "job",
    [
        predict_move_failure,
        estimate_mailbox_size,
        mailbox_usage_segments,
        unusual_grants,
    ],
)
def test_empty_tables_return_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0
