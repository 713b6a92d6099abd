"""Tests that every query with reference SQL returns the same columns, types and rows as DuckDB."""

import pytest

from footfall.plans import (
    dashboard,
    ingest,
    purchase,
    sentiment,
    sessions,
    streams,
    traffic,
)
from tests.support import assert_same_rows, run_sql

QUERIES_AND_SQL = {
    traffic.clickstream_summary_exact: traffic.CLICKSTREAM_SUMMARY_SQL,
    traffic.report_csv_export: traffic.REPORT_TABLES_SQL,
    traffic.page_counts_repartitioned: traffic.PAGE_COUNTS_BY_LAYOUT_SQL,
    traffic.event_counts: traffic.EVENT_COUNTS_SQL,
    traffic.hourly_events: traffic.HOURLY_EVENTS_SQL,
    traffic.page_reach_exact: traffic.PAGE_REACH_SQL,
    traffic.daily_conversion: traffic.DAILY_CONVERSION_SQL,
    traffic.daily_peaks: traffic.DAILY_PEAKS_SQL,
    traffic.region_clickstream_summary: traffic.REGION_CLICKSTREAM_SUMMARY_SQL,
    traffic.cohort_retention: traffic.COHORT_RETENTION_SQL,
    sessions.event_gaps: sessions.EVENT_GAPS_SQL,
    sessions.sessionize_events: sessions.SESSIONIZE_EVENTS_SQL,
    sessions.session_table: sessions.SESSION_TABLE_SQL,
    sessions.session_stats_by_gap: sessions.SESSION_STATS_BY_GAP_SQL,
    sessions.session_ordinal_stats: sessions.SESSION_ORDINAL_STATS_SQL,
    sessions.per_user_apply: sessions.SESSION_STEPS_SQL,
    sessions.user_activity_features: sessions.USER_ACTIVITY_FEATURES_SQL,
    sessions.entry_page_conversion: sessions.ENTRY_PAGE_CONVERSION_SQL,
    sessions.session_funnel: sessions.SESSION_FUNNEL_SQL,
    sessions.page_transitions: sessions.PAGE_TRANSITIONS_SQL,
    sessions.page_revenue_attribution: sessions.PAGE_REVENUE_SQL,
    ingest.event_csv_ingest: ingest.PARSED_LINES_SQL,
    ingest.beacon_decode: ingest.DECODED_BEACONS_SQL,
    ingest.event_feeds_union: ingest.COMBINED_FEEDS_SQL,
    ingest.event_category_codes: ingest.EVENT_CATEGORY_CODES_SQL,
    ingest.event_schema_audit: ingest.DELIVERY_AUDIT_SQL,
    ingest.purchase_json_export: ingest.PURCHASES_SQL,
    dashboard.customer_dashboard: dashboard.DASHBOARD_PANELS_SQL,
    dashboard.customer_kpi_cards: dashboard.KPI_CARDS_SQL,
    dashboard.selection_income_histogram: dashboard.SELECTION_HISTOGRAMS_SQL,
    dashboard.selection_spend_points: dashboard.SELECTION_SPEND_POINTS_SQL,
    dashboard.region_options: dashboard.REGION_OPTIONS_SQL,
    dashboard.income_histogram: dashboard.INCOME_HISTOGRAM_SQL,
    dashboard.purchase_rate_by_region: dashboard.PURCHASE_RATE_BY_REGION_SQL,
    dashboard.spend_by_age_points: dashboard.SPEND_POINTS_SQL,
    dashboard.spend_by_age_profile: dashboard.SPEND_PROFILE_SQL,
    purchase.prospect_preview: purchase.PROSPECT_PREVIEW_SQL,
    purchase.purchase_feature_matrix: purchase.FEATURE_MATRIX_SQL,
    purchase.prospect_standard_scale: purchase.STANDARDISED_PROSPECTS_SQL,
    purchase.prospect_feature_drift: purchase.FEATURE_DRIFT_SQL,
    purchase.purchase_rule_score: purchase.RULE_SCORE_SQL,
    purchase.rule_accuracy_auc: purchase.RULE_ACCURACY_AUC_SQL,
    purchase.rule_class_report: purchase.RULE_CLASS_REPORT_SQL,
    sentiment.review_tokens: sentiment.REVIEW_TOKENS_SQL,
    sentiment.review_vocabulary: sentiment.REVIEW_VOCABULARY_SQL,
    sentiment.review_tfidf: sentiment.REVIEW_TFIDF_SQL,
    sentiment.new_review_vectors: sentiment.NEW_REVIEW_VECTORS_SQL,
    streams.stream_event_store: streams.EVENT_STORE_SQL,
    streams.stream_hourly_events: streams.HOURLY_EVENT_TOTALS_SQL,
    streams.stream_sessions: streams.SESSION_SPANS_SQL,
    streams.stream_daily_conversion: streams.DAILY_BUYERS_SQL,
    streams.stream_region_kpis: streams.REGION_FIGURES_SQL,
}


def get_column_types(arrow_table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in arrow_table.schema
    ]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", QUERIES_AND_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(QUERIES_AND_SQL[query], data_dir)
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "query",
    [
        sessions.event_gaps,
        sessions.page_transitions,
        sessions.per_user_apply,
        traffic.page_reach_exact,
        dashboard.spend_by_age_profile,
        purchase.rule_accuracy_auc,
        purchase.prospect_feature_drift,
        sessions.page_revenue_attribution,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql_with_small_chunks(
    spark, awkward_dir, tiny_pieces, query
):
    assert_same_rows(
        query(spark, awkward_dir), run_sql(QUERIES_AND_SQL[query], awkward_dir)
    )
