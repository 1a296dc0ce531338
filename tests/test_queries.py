"""Test that every query with an exact result matches its reference SQL in DuckDB."""

import pytest

from mealmill.queries import (
    ingestion,
    ingestion_sql,
    insights,
    insights_sql,
    loading,
    loading_sql,
    reporting,
    reporting_sql,
    streams,
    streams_sql,
    transformation,
    transformation_sql,
    upkeep,
    upkeep_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    ingestion.scan_csv: ingestion_sql.CSV_RECORDS,
    ingestion.check_schema: ingestion_sql.HEADER_CHECK,
    ingestion.job_ingest: ingestion_sql.INGESTED_FILES,
    ingestion.sink_quarantine: ingestion_sql.QUARANTINED_LINES,
    ingestion.scan_latest_batch: ingestion_sql.LATEST_BATCH,
    ingestion.land_csv_batches: ingestion_sql.LANDED_AS_CSV,
    ingestion.route_records: ingestion_sql.ROUTED_RECORDS,
    ingestion.batch_quality: ingestion_sql.BATCH_QUALITY,
    ingestion.quarantine_reasons: ingestion_sql.REJECTION_REASONS,
    ingestion.quarantine_sample: ingestion_sql.REJECTION_SAMPLE,
    ingestion.quarantine_replay: ingestion_sql.REPLAY_DISPOSITIONS,
    ingestion.raw_column_profile: ingestion_sql.COLUMN_PROFILE,
    ingestion.arrival_latency: ingestion_sql.ARRIVAL_LATENCY,
    ingestion.feed_drift: ingestion_sql.FEED_DRIFT,
    transformation.job_transform: transformation_sql.CURATED_BATCHES,
    transformation.dedup_first: transformation_sql.DEDUPLICATED_ORDERS,
    transformation.dedup_metrics: transformation_sql.DUPLICATE_COUNTS,
    transformation.duplicate_conflicts: transformation_sql.CONFLICTING_DUPLICATES,
    transformation.normalise_text: transformation_sql.NORMALISED_TEXT,
    transformation.mask_pii: transformation_sql.MASKED_ORDERS,
    transformation.derive_columns: transformation_sql.DERIVED_COLUMNS,
    transformation.impute_median: transformation_sql.IMPUTED_RATINGS,
    transformation.imputation_impact: transformation_sql.IMPUTATION_EFFECT,
    loading.job_load: loading_sql.BATCH_LOADS,
    loading.append_new_orders: loading_sql.APPENDED_ORDERS,
    loading.upsert_orders: loading_sql.UPSERTED_TABLE,
    loading.job_nightly_restart: loading_sql.NIGHTLY_RECONCILIATION,
    loading.job_reprocess_landing: loading_sql.REPROCESSED_ORDERS,
    loading.load_conflicts: loading_sql.KEY_CONFLICTS,
    loading.sink_partitioned: loading_sql.PARTITION_PROFILE,
    loading.load_profile: loading_sql.TABLE_PROFILE,
    loading.masking_audit: loading_sql.MASKING_LEAKS,
    loading.remask_leaks: loading_sql.REMASKED_ORDERS,
    loading.reidentification_risk: loading_sql.REIDENTIFICATION_RISK,
    loading.table_integrity: loading_sql.INTEGRITY_FINDINGS,
    loading.late_order_restatements: loading_sql.RESTATEMENTS,
    loading.double_submits: loading_sql.DOUBLE_SUBMITS,
    loading.price_outliers: loading_sql.PRICE_OUTLIERS,
    reporting.top_restaurants: reporting_sql.TOP_RESTAURANTS,
    reporting.status_distribution: reporting_sql.STATUS_DISTRIBUTION,
    reporting.peak_hours: reporting_sql.PEAK_HOURS,
    reporting.weekend_vs_weekday: reporting_sql.WEEKEND_VS_WEEKDAY,
    reporting.price_bucket_volume: reporting_sql.PRICE_BUCKET_VOLUME,
    reporting.cancellation_rate: reporting_sql.CANCELLATION_RATE,
    reporting.city_revenue: reporting_sql.CITY_REVENUE,
    reporting.job_report: reporting_sql.ALL_REPORTS,
    reporting.scan_day: reporting_sql.REPORTS_OF_LAST_DAY,
    reporting.job_end_to_end: reporting_sql.REPORTS_FROM_FILES,
    reporting.daily_summary: reporting_sql.DAILY_SUMMARY,
    reporting.daily_summary_refresh: reporting_sql.REFRESHED_SUMMARY,
    reporting.sql_query: reporting_sql.RESTAURANTS_ABOVE_CITY_AVERAGE,
    streams.stream_ingest: streams_sql.ROUTED_MESSAGES,
    streams.stream_mask_enrich: streams_sql.CURATED_MESSAGES,
    streams.stream_daily_revenue: streams_sql.DAILY_REVENUE,
    streams.stream_quality_alert: streams_sql.HOURLY_QUALITY,
    streams.stream_delivery_health: streams_sql.HOURLY_DELIVERIES,
    streams.stream_dedup: streams_sql.FIRST_DELIVERIES,
    streams.stream_day_close: streams_sql.CLOSED_DAYS,
    streams.stream_cancellation_rate: streams_sql.LIVE_CANCELLATION_RATES,
    streams.stream_load: streams_sql.STREAMED_ORDERS,
    streams.stream_end_to_end: streams_sql.REPORTS_FROM_QUEUE,
    upkeep.erase_customers: upkeep_sql.ERASED_STORES,
    upkeep.rekey_tokens: upkeep_sql.KEYED_STORES,
    upkeep.job_release_batches: upkeep_sql.RELEASED_ORDERS,
    upkeep.compact_table: upkeep_sql.COMPACTED_ORDERS,
    upkeep.register_table: upkeep_sql.ROW_COUNTS_BEFORE_AFTER_LOAD,
    upkeep.rollback_load: upkeep_sql.ROW_COUNTS_AFTER_ROLLBACK,
    insights.restaurant_scorecard: insights_sql.SCORECARD,
    insights.restaurant_trend: insights_sql.REVENUE_TREND,
    insights.cancellation_spikes: insights_sql.CANCELLATION_SPIKES,
    insights.top_dishes: insights_sql.TOP_DISHES,
    insights.approx_popular_dishes: insights_sql.POPULAR_DISHES,
    insights.restaurant_overlap: insights_sql.COMPETITORS,
    insights.restaurant_name_clusters: insights_sql.NAME_CLUSTERS,
    insights.daily_city_leaders: insights_sql.DAILY_LEADERS,
    insights.revenue_cube: insights_sql.REVENUE_CUBE,
    insights.demand_heatmap: insights_sql.DEMAND_HEATMAP,
    insights.customer_value: insights_sql.CUSTOMER_VALUE,
    insights.customer_retention: insights_sql.WEEKLY_RETENTION,
    insights.customer_households: insights_sql.HOUSEHOLDS,
    insights.adjusted_ratings: insights_sql.ADJUSTED_RATINGS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_reference_sql_on_sample_data(spark, snapshot, query):
    assert_matches_sql(query(spark, snapshot), snapshot, REFERENCE_SQL[query])


@parametrize_queries
@pytest.mark.usefixtures("as_if_huge")
def test_matches_reference_sql_on_edge_cases_and_skewed_data(
    spark, odd_snapshot, query
):
    assert_matches_sql(query(spark, odd_snapshot), odd_snapshot, REFERENCE_SQL[query])
