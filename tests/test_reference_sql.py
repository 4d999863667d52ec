"""Every query that carries reference SQL returns the same rows as DuckDB running it."""

import pytest

from jobtrail.plans import diagnosis, entries, logs, reference_sql, runtime, status, streaming, workflow
from tests.helpers import assert_same

QUERIES = {
    "error_signatures": diagnosis.error_signatures,
    "compute_usage_by_user": diagnosis.compute_usage_by_user,
    "verdict_counts": workflow.verdict_counts,
    "workflow_verdicts": workflow.workflow_verdicts,
    "submission_intake": workflow.submission_intake,
    "status_state_upsert": status.status_state_upsert,
    "latest_status_terminal_wins": status.latest_status_terminal_wins,
    "dedup_status_events": status.dedup_status_events,
    "confirm_terminals": status.confirm_terminals,
    "fingerprint_status_events": status.fingerprint_status_events,
    "shard_status_events": status.shard_status_events,
    "late_status_updates": status.late_status_updates,
    "step_durations": status.step_durations,
    "step_outcomes_by_image": status.step_outcomes_by_image,
    "exit_code_distribution": status.exit_code_distribution,
    "stuck_steps": status.stuck_steps,
    "orphan_status_jobs": status.orphan_status_jobs,
    "redelivery_report": status.redelivery_report,
    "steps_missing_logs": status.steps_missing_logs,
    "status_history": status.status_history,
    "select_managed_docker_events": runtime.select_managed_docker_events,
    "loggable_pods": runtime.loggable_pods,
    "log_store_ingest": logs.log_store_ingest,
    "flush_ledger": logs.flush_ledger,
    "dedup_log_events": logs.dedup_log_events,
    "fingerprint_log_events": logs.fingerprint_log_events,
    "log_page": logs.log_page,
    "log_gaps": logs.log_gaps,
    "expire_logs": logs.expire_logs,
    "log_volume_by_step": logs.log_volume_by_step,
    "top_noisy_jobs": logs.top_noisy_jobs,
    "read_stream_after": entries.read_stream_after,
    "triage_failed_deliveries": entries.triage_failed_deliveries,
    "stream_backlog_report": entries.stream_backlog_report,
    "retain_newest_entries": entries.retain_newest_entries,
    "classify_log_severity": logs.classify_log_severity,
    "severity_counts_by_job": logs.severity_counts_by_job,
    "search_log_terms": logs.search_log_terms,
    "search_log_phrase": logs.search_log_phrase,
    "k8s_job_statuses": runtime.k8s_job_statuses,
    "status_changes": runtime.status_changes,
    "attach_exit_codes": runtime.attach_exit_codes,
    "pod_failures": runtime.pod_failures,
    "image_pull_failures": runtime.image_pull_failures,
    "docker_snapshot_reconcile": runtime.docker_snapshot_reconcile,
    "workflow_transitions": workflow.workflow_transitions,
    "cleanup_readiness": workflow.cleanup_readiness,
    "workflow_state": workflow.workflow_state,
    "step_progress": workflow.step_progress,
    "daily_workflow_summary": workflow.daily_workflow_summary,
    "workflow_event_log": workflow.workflow_event_log,
    "workflow_history": workflow.workflow_history,
    "verdict_causes": workflow.verdict_causes,
    "decode_status_entries": entries.decode_status_entries,
    "decode_log_entries": entries.decode_log_entries,
    "decode_workflow_entries": entries.decode_workflow_entries,
    "quarantine_entries": entries.quarantine_entries,
    "docker_status_forwarding": runtime.docker_status_forwarding,
    "lookup_workflows": workflow.lookup_workflows,
    "step_failure_rate_by_image": status.step_failure_rate_by_image,
    "stage_funnel": workflow.stage_funnel,
    "merge_pod_failures": runtime.merge_pod_failures,
    "streaming_status_upsert": streaming.streaming_status_upsert,
    "streaming_log_store": streaming.streaming_log_store,
    "streaming_docker_forwarding": streaming.streaming_docker_forwarding,
    "streaming_quarantine": streaming.streaming_quarantine,
    "streaming_live_fanout": streaming.streaming_live_fanout,
    "streaming_pod_failure_watch": streaming.streaming_pod_failure_watch,
    "streaming_status_dedup": streaming.streaming_status_dedup,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, name, scale):
    from tests.helpers import data_dir

    sql = reference_sql().get(name)
    if sql is None:
        pytest.skip("no reference SQL")
    folder = data_dir(scale)
    assert_same(QUERIES[name](spark, folder), sql, folder)
