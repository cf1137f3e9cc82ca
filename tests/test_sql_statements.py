"""Each named job against the SQL statement of its result, on the smallest
scale and on the tables with nulls, repeats and repeated keys."""

import pytest

from panelcast.plans import jobs_forecasts as jf
from panelcast.plans import jobs_importance as ji
from panelcast.plans import jobs_panel as jp
from tests.compare import assert_same, duck

PAIRS = [
    (jp.panel_ingest, jp.PANEL_INGEST_SQL),
    (jp.macro_ingest, jp.MACRO_INGEST_SQL),
    (jp.parse_dates, jp.PARSE_DATES_SQL),
    (jp.feather_ingest, jp.FEATHER_INGEST_SQL),
    (jp.end_date_filter, jp.END_DATE_FILTER_SQL),
    (jp.next_return_label, jp.NEXT_RETURN_LABEL_SQL),
    (jp.macro_join, jp.MACRO_JOIN_SQL),
    (jp.time_split, jp.TIME_SPLIT_SQL),
    (jp.period_count, jp.PERIOD_COUNT_SQL),
    (jp.min_history_filter, jp.MIN_HISTORY_FILTER_SQL),
    (jp.history_repeats, jp.HISTORY_REPEATS_SQL),
    (jp.history_rebalance, jp.HISTORY_REBALANCE_SQL),
    (jp.panel_order, jp.PANEL_ORDER_SQL),
    (jp.sanitize, jp.SANITIZE_SQL),
    (jp.feature_selection, jp.FEATURE_SELECTION_SQL),
    (jp.three_factor_selection, jp.THREE_FACTOR_SELECTION_SQL),
    (jp.split_union, jp.SPLIT_UNION_SQL),
    (jp.standardize, jp.STANDARDIZE_SQL),
    (jp.sanitize_scaled, jp.SANITIZE_SCALED_SQL),
    (jp.prepare_panel, jp.PREPARE_PANEL_SQL),
    (jp.finite_check, jp.FINITE_CHECK_SQL),
    (jp.prepared_panel_sink, jp.PREPARED_PANEL_SINK_SQL),
    (jf.forecast_keys, jf.FORECAST_KEYS_SQL),
    (jf.forecast_mean, jf.FORECAST_MEAN_SQL),
    (jf.id_mapping_join, jf.ID_MAPPING_JOIN_SQL),
    (jf.forecast_actual_join, jf.FORECAST_ACTUAL_JOIN_SQL),
    (jf.r2_oos, jf.R2_OOS_SQL),
    (jf.forecast_error, jf.FORECAST_ERROR_SQL),
    (jf.evaluate_forecasts, jf.EVALUATE_FORECASTS_SQL),
    (jf.metric_sink, jf.METRIC_SINK_SQL),
    (jf.portfolio_weights, jf.PORTFOLIO_WEIGHTS_SQL),
    (jf.leg_returns, jf.LEG_RETURNS_SQL),
    (jf.leg_union, jf.LEG_UNION_SQL),
    (jf.net_value, jf.NET_VALUE_SQL),
    (jf.backtest, jf.BACKTEST_SQL),
    (jf.drawdown, jf.DRAWDOWN_SQL),
    (jf.max_drawdown, jf.MAX_DRAWDOWN_SQL),
    (jf.forecast_dir_scan, jf.FORECAST_DIR_SCAN_SQL),
    (jf.net_value_sink, jf.NET_VALUE_SINK_SQL),
    (jf.net_value_upsert, jf.NET_VALUE_UPSERT_SQL),
    (jf.net_value_report, jf.NET_VALUE_REPORT_SQL),
    (ji.importance_csv_scan, ji.IMPORTANCE_CSV_SCAN_SQL),
    (ji.feature_union, ji.FEATURE_UNION_SQL),
    (ji.importance_merge, ji.IMPORTANCE_MERGE_SQL),
    (ji.importance_share, ji.IMPORTANCE_SHARE_SQL),
    (ji.overall_importance, ji.OVERALL_IMPORTANCE_SQL),
    (ji.importance_ranking, ji.IMPORTANCE_RANKING_SQL),
    (ji.importance_scoring, ji.IMPORTANCE_SCORING_SQL),
    (ji.importance_zscore, ji.IMPORTANCE_ZSCORE_SQL),
    (ji.huber_transform, ji.HUBER_TRANSFORM_SQL),
    (ji.importance_csv_sink, ji.IMPORTANCE_CSV_SINK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, root, scale, job, sql):
    data_dir = f"{root}/{scale}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)
