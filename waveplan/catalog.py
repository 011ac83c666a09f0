"""Job registry, grouped by topic. Each job takes a SparkSession and a source and returns a DataFrame."""

from waveplan.audits import addresses, cloud, grants, preflight, quality
from waveplan.graph import delegations, lineage, planning
from waveplan.models import mailbox_size, move_failure, unusual_grants, usage_segments
from waveplan.plans import (
    consolidation,
    cycle,
    drills,
    extracts,
    relational,
    rescan,
    staging,
    user_sync,
    wave_plan,
)
from waveplan.reports import (
    candidates,
    crossings,
    estimates,
    history,
    outsiders,
    progress,
    storage,
    top,
    transfers,
)
from waveplan.streaming import directory, edits, permissions

JOBS_BY_TOPIC = {
    "Staging": (
        staging.refresh_staging,
        staging.stage_directory_users,
        staging.stage_cloud_users,
        staging.stage_recipients,
        staging.stage_mailboxes,
        staging.stage_mailbox_stats,
        staging.load_permission_csv,
        staging.load_batch_csv,
        rescan.permission_rescan_merge,
        extracts.ingest_json_records,
        extracts.conform_text_types,
        extracts.select_attribute_set,
        extracts.serialize_lists_xml,
        relational.load_relational_table,
        relational.publish_staging_database,
    ),
    "Users and waves": (
        cycle.planning_cycle,
        cycle.rescan_report_changes,
        user_sync.sync_users,
        user_sync.sync_user_changes,
        user_sync.user_attribute_changes,
        consolidation.consolidate_directories,
        wave_plan.set_wave,
        wave_plan.add_wave_members,
    ),
    "Reports": (
        candidates.candidate_list,
        candidates.cross_wave_peers,
        candidates.candidate_peer_counts,
        outsiders.wave_outsiders,
        outsiders.wave_outsiders_all_waves,
        top.top_targets,
        top.top_trustees,
        crossings.wave_crossing_matrix,
        crossings.wave_outage_timeline,
        crossings.wave_move_suggestions,
        crossings.wave_edit_impact,
        crossings.group_grant_wave_spread,
        history.wave_assignment_history,
        transfers.wave_size_summary,
        transfers.wave_transfer_batches,
        transfers.pilot_sample,
        progress.migration_progress,
        progress.manager_rollup,
        storage.largest_mailboxes_per_database,
        storage.dormant_mailboxes,
        storage.ownerless_mailboxes,
        storage.recoverable_quota_usage,
        estimates.approx_wave_reach,
        estimates.approx_size_percentiles,
        estimates.approx_heavy_trustees,
    ),
    "Audits": (
        preflight.wave_preflight,
        quality.profile_max_lengths,
        quality.check_constraints,
        quality.quarantine_preview,
        quality.wave_membership_conflicts,
        quality.batch_plan_differences,
        cloud.cloud_identity_match,
        cloud.cloud_twin_audit,
        cloud.wave_license_readiness,
        cloud.license_service_usage,
        addresses.proxy_address_conflicts,
        addresses.unaccepted_address_domains,
        grants.eligibility_funnel,
        grants.stale_grants,
        grants.group_grant_coverage,
        grants.send_on_behalf_reconciliation,
    ),
    "Graphs": (
        delegations.delegation_clusters,
        delegations.delegation_communities,
        delegations.delegation_rank,
        delegations.wave_closure,
        delegations.spread_waves_to_unassigned,
        delegations.approx_similar_mailboxes,
        lineage.grant_lineage,
        lineage.forwarding_chains,
        lineage.nested_group_members,
        planning.plan_waves_by_cluster,
        planning.plan_waves_min_crossing,
    ),
    "Models": (
        move_failure.predict_move_failure,
        mailbox_size.estimate_mailbox_size,
        usage_segments.mailbox_usage_segments,
        unusual_grants.unusual_grants,
    ),
    "Streams": (
        edits.stream_wave_edits,
        edits.stream_edit_activity,
        permissions.stream_permission_ingest,
        permissions.stream_top_trustees,
        permissions.stream_cross_wave_alerts,
        directory.stream_directory_upsert,
    ),
    "Recovery drills": (drills.refresh_staging_restart, drills.sync_users_restart),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
