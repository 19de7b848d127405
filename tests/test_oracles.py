"""Each job against its reference SQL, on the same tables (DuckDB over the Parquet files)."""

import pytest

from qosmos.plans import exports as X
from qosmos.plans import load as L
from qosmos.plans import pipelines as P
from qosmos.plans import review as R
from qosmos.plans import samples as S
from qosmos.plans import telemetry as T
from qosmos.plans import tracking as K
from tests.conftest import assert_same, data_dir, duck_rows, spark_rows

CASES = {
    "coerce_latency": (T.coerce_latency, T.COERCE_LATENCY_SQL),
    "qos_summary": (T.qos_summary, T.QOS_SUMMARY_SQL),
    "gate_nulls": (T.gate_nulls, T.GATE_NULLS_SQL),
    "gate_complete": (T.gate_complete, T.GATE_COMPLETE_SQL),
    "aggregate_cluster": (T.aggregate_cluster, T.AGGREGATE_CLUSTER_SQL),
    "resample_mean": (T.resample_mean, T.RESAMPLE_MEAN_SQL),
    "qos_score": (T.qos_score, T.QOS_SCORE_SQL),
    "join_placements": (T.join_placements, T.JOIN_PLACEMENTS_SQL),
    "migration_plan": (T.migration_plan, T.MIGRATION_PLAN_SQL),
    "migration_rule": (T.migration_rule, T.MIGRATION_RULE_SQL),
    "reactive_migration": (T.reactive_migration, T.REACTIVE_MIGRATION_SQL),
    "worst_cluster": (T.worst_cluster, T.WORST_CLUSTER_SQL),
    "sla_breach": (T.sla_breach, T.SLA_BREACH_SQL),
    "pipeline_indicators": (T.pipeline_indicators, T.PIPELINE_INDICATORS_SQL),
    "dedup_ordered": (T.dedup_ordered, T.DEDUP_ORDERED_SQL),
    "frame_rate": (T.frame_rate, T.FRAME_RATE_SQL),
    "split_chrono": (T.split_chrono, T.SPLIT_CHRONO_SQL),
    "rebase_sessions": (T.rebase_sessions, T.REBASE_SESSIONS_SQL),
    "chain_series": (T.chain_series, T.CHAIN_SERIES_SQL),
    "calendar_fields": (L.calendar_fields, L.CALENDAR_FIELDS_SQL),
    "calendar_scaled": (L.calendar_scaled, L.CALENDAR_SCALED_SQL),
    "select_features": (L.select_features, L.SELECT_FEATURES_SQL),
    "split_overlap": (L.split_overlap, L.SPLIT_OVERLAP_SQL),
    "split_fixed": (L.split_fixed, L.SPLIT_FIXED_SQL),
    "forecast_naive": (L.forecast_naive, L.FORECAST_NAIVE_SQL),
    "forecast_ets": (L.forecast_ets, L.FORECAST_ETS_SQL),
    "backtest": (L.backtest, L.BACKTEST_SQL),
    "forecast_evaluation": (L.forecast_evaluation, L.FORECAST_EVALUATION_SQL),
    "corr_metric": (L.corr_metric, L.CORR_METRIC_SQL),
    "windows_seq2seq": (L.windows_seq2seq, L.WINDOWS_SEQ2SEQ_SQL),
    "window_latest": (L.window_latest, L.WINDOW_LATEST_SQL),
    "decompose": (L.decompose, L.DECOMPOSE_SQL),
    "scale_minmax": (L.scale_minmax, L.SCALE_MINMAX_SQL),
    "scale_standard": (L.scale_standard, L.SCALE_STANDARD_SQL),
    "runs_search": (K.runs_search, K.RUNS_SEARCH_SQL),
    "runs_latest": (K.runs_latest, K.RUNS_LATEST_SQL),
    "runs_pending": (K.runs_pending, K.RUNS_PENDING_SQL),
    "metrics_decode": (K.metrics_decode, K.METRICS_DECODE_SQL),
    "model_resolve": (K.model_resolve, K.MODEL_RESOLVE_SQL),
    "qos_spread": (K.qos_spread, K.QOS_SPREAD_SQL),
    "recommend_node": (K.recommend_node, K.RECOMMEND_NODE_SQL),
    "node_recommendation": (K.node_recommendation, K.NODE_RECOMMENDATION_SQL),
    "select_best": (K.select_best, K.SELECT_BEST_SQL),
    "error_metrics": (K.error_metrics, K.ERROR_METRICS_SQL),
    "r2_residuals": (K.r2_residuals, K.R2_RESIDUALS_SQL),
    "loss_metrics": (K.loss_metrics, K.LOSS_METRICS_SQL),
    "merge_timeline": (K.merge_timeline, K.MERGE_TIMELINE_SQL),
    "qos_upload": (K.qos_upload, K.QOS_UPLOAD_SQL),
    "placement_decision": (K.placement_decision, K.PLACEMENT_DECISION_SQL),
    "header_validation": (X.header_validation, X.HEADER_VALIDATION_SQL),
    "csv_scan": (X.csv_scan, X.CSV_SCAN_SQL),
    "latest_file_scan": (X.latest_file_scan, X.LATEST_FILE_SCAN_SQL),
    "metric_select": (S.metric_select, S.METRIC_SELECT_SQL),
    "metric_align": (S.metric_align, S.METRIC_ALIGN_SQL),
    "metric_rate": (S.metric_rate, S.METRIC_RATE_SQL),
    "query_status_metrics": (S.query_status_metrics, S.QUERY_STATUS_METRICS_SQL),
    "query_node_cpu": (S.query_node_cpu, S.QUERY_NODE_CPU_SQL),
    "query_server_cpu": (S.query_server_cpu, S.QUERY_SERVER_CPU_SQL),
    "query_server_mem": (S.query_server_mem, S.QUERY_SERVER_MEM_SQL),
    "query_node_mem": (S.query_node_mem, S.QUERY_NODE_MEM_SQL),
    "interpolate_forward": (T.interpolate_forward, T.INTERPOLATE_FORWARD_SQL),
    "interpolate_fill": (T.interpolate_fill, T.INTERPOLATE_FILL_SQL),
    "inference_set_build": (P.inference_set_build, P.INFERENCE_SET_BUILD_SQL),
    "forecast_publish": (P.forecast_publish, P.FORECAST_PUBLISH_SQL),
    "forecast_rows": (P.forecast_rows, P.FORECAST_ROWS_SQL),
    "proactive_migration": (P.proactive_migration, P.PROACTIVE_MIGRATION_SQL),
    "training_set_build": (P.training_set_build, P.TRAINING_SET_BUILD_SQL),
    "windows_next": (L.windows_next, L.WINDOWS_NEXT_SQL),
    "patchify": (L.patchify, L.PATCHIFY_SQL),
    "normalize_window": (L.normalize_window, L.NORMALIZE_WINDOW_SQL),
    "decompose_multi": (L.decompose_multi, L.DECOMPOSE_MULTI_SQL),
    "top_periods": (L.top_periods, L.TOP_PERIODS_SQL),
    "metrics_encode": (K.metrics_encode, K.METRICS_ENCODE_SQL),
    "project_declared": (X.project_declared, X.PROJECT_DECLARED_SQL),
    "forecast_run_log": (K.forecast_run_log, K.FORECAST_RUN_LOG_SQL),
    "latency_training_set": (P.latency_training_set, P.LATENCY_TRAINING_SET_SQL),
    "proactive_decision_review": (R.proactive_decision_review, R.PROACTIVE_DECISION_REVIEW_SQL),
    "forecast_skill": (R.forecast_skill, R.FORECAST_SKILL_SQL),
    "latency_incidents": (R.latency_incidents, R.LATENCY_INCIDENTS_SQL),
    "migration_replay": (R.migration_replay, R.MIGRATION_REPLAY_SQL),
    "archive_append": (P.archive_append, P.ARCHIVE_APPEND_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, duck, name):
    job, sql = CASES[name]
    got = spark_rows(job(spark, data_dir()))
    exp = duck_rows(duck, sql)
    assert_same(got, exp)
