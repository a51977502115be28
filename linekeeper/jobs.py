"""Registry of the jobs exposed by the CLI, keyed by name."""

from linekeeper.models import (
    contact_success,
    forecast,
    load_duration,
    next_status,
    segments,
)
from linekeeper.plans import (
    balance_summary,
    base_tables,
    bucketed_master,
    debtors,
    debts,
    deliveries,
    estimates,
    feed_checks,
    load_summary,
    loading,
    matching,
    phone_book,
    refresh,
    reports,
    resumable_load,
    run_log,
    service_master,
    status_history,
    whole_day,
    worklist,
)
from linekeeper.streaming import actions, feed, files, live_refresh

JOBS = {
    job.__name__: job
    for job in (
        refresh.refresh_phone_status,
        refresh.incremental_phone_refresh,
        refresh.replay_daily_refresh,
        refresh.phone_change_log,
        refresh.cascade_counts,
        refresh.phone_state_transitions,
        matching.normalise_phones,
        matching.phone_candidates,
        matching.phone_candidates_excluding,
        matching.phone_status_cascade,
        matching.apply_single_pass,
        matching.conflicting_service_phones,
        matching.candidate_funnel,
        matching.unmatched_phone_reasons,
        phone_book.missing_debtor_phones,
        phone_book.merge_duplicate_phones,
        phone_book.shared_phone_numbers,
        phone_book.near_miss_phone_matches,
        phone_book.phone_format_profile,
        service_master.merge_service_status,
        service_master.upsert_service_master,
        service_master.export_service_changes,
        service_master.unmatched_delta_rows,
        service_master.service_status_rollup,
        bucketed_master.merge_bucketed_master,
        feed_checks.validate_service_delta,
        feed_checks.delta_key_violations,
        feed_checks.client_delta_probe,
        feed_checks.superseded_delta_rows,
        feed_checks.delta_feed_quality,
        feed_checks.delta_volume_anomalies,
        status_history.service_status_history,
        status_history.service_status_transitions,
        status_history.flapping_services,
        status_history.daily_status_census,
        loading.expand_file_templates,
        loading.input_readiness,
        loading.fetch_daily_files,
        loading.stage_daily_files,
        loading.daily_load,
        loading.feed_gaps,
        loading.silent_load_failures,
        resumable_load.resume_daily_load,
        resumable_load.daily_load_restart,
        deliveries.route_partner_files,
        deliveries.read_zipped_files,
        deliveries.read_service_delta,
        deliveries.redelivery_differences,
        deliveries.stale_deliveries,
        run_log.parse_run_settings,
        run_log.notification_recipients,
        run_log.file_arrival_times,
        run_log.stage_durations,
        run_log.append_failure_log,
        run_log.run_outages,
        load_summary.load_audit,
        load_summary.load_summary_outbox,
        reports.export_daily_report,
        reports.export_report_backfill,
        reports.compose_report_lines,
        reports.unexported_actions,
        debts.load_debt_transactions,
        debts.reconcile_debt_files,
        debts.debt_aging,
        debts.attribute_payments,
        balance_summary.debt_balance_summary,
        balance_summary.balance_summary_outbox,
        worklist.collection_worklist,
        whole_day.whole_day_cycle,
        base_tables.snapshot_base_tables,
        base_tables.referential_integrity,
        debtors.debtor_overview,
        debtors.action_status_as_of,
        debtors.debtor_clusters,
        debtors.contact_trace_hops,
        estimates.approx_distinct_phones,
        estimates.approx_reported_clients,
        estimates.approx_delivery_lag,
        estimates.approx_frequent_phones,
        forecast.status_forecast,
        contact_success.contact_success_model,
        next_status.next_status_model,
        load_duration.load_duration_model,
        segments.debtor_segments,
        live_refresh.stream_delta_refresh,
        feed.stream_latest_status,
        feed.stream_delta_dedup,
        feed.stream_delta_hourly_counts,
        files.stream_file_ingest,
        files.stream_input_readiness,
        actions.stream_report_export,
        actions.stream_contact_sessions,
    )
}
