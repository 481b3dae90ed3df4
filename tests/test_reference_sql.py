"""Spark jobs against independent DuckDB statements over the real tables."""

import pytest

from eventloom.plans import pages, store, topic

from helpers import duckdb_rows, spark_rows, tables

CASES = {
    "parse_envelopes": (topic.parse_envelopes, topic.ENVELOPE_FIELDS_SQL),
    "deduplicate_events": (store.deduplicate_events, store.DEDUPLICATED_EVENTS_SQL),
    "monthly_event_counts": (store.monthly_event_counts, store.MONTHLY_EVENT_COUNTS_SQL),
    "app_daily_activity": (store.app_daily_activity, store.APP_DAILY_ACTIVITY_SQL),
    "app_version_daily_users": (store.app_version_daily_users, store.APP_VERSION_DAILY_USERS_SQL),
    "device_model_counts": (store.device_model_counts, store.DEVICE_MODEL_COUNTS_SQL),
    "town_action_counts": (store.town_action_counts, store.TOWN_ACTION_COUNTS_SQL),
    "first_day_users": (store.first_day_users, store.FIRST_DAY_USERS_SQL),
    "network_type_daily_share": (store.network_type_daily_share, store.NETWORK_TYPE_DAILY_SHARE_SQL),
    "sdk_version_counts": (store.sdk_version_counts, store.SDK_VERSION_COUNTS_SQL),
    "referrer_host_counts": (store.referrer_host_counts, store.REFERRER_HOST_COUNTS_SQL),
    "delivery_delay_quantiles": (store.delivery_delay_quantiles, store.DELIVERY_DELAY_QUANTILES_SQL),
    "late_arrival_report": (store.late_arrival_report, store.LATE_ARRIVAL_REPORT_SQL),
    "duplicate_event_report": (store.duplicate_event_report, store.DUPLICATE_EVENT_REPORT_SQL),
    "retention_cohorts": (store.retention_cohorts, store.RETENTION_COHORTS_SQL),
    "conversion_funnel": (store.conversion_funnel, store.CONVERSION_FUNNEL_SQL),
    "find_collection_gaps": (store.find_collection_gaps, store.COLLECTION_GAPS_SQL),
    "refresh_daily_activity": (store.refresh_daily_activity, store.CHANGED_ACTIVITY_SQL),
    "scan_event_dates": (store.scan_event_dates, store.SCAN_EVENT_DATES_SQL),
    "load_region_names": (pages.load_region_names, pages.REGION_NAMES_SQL),
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, sf):
    fn, sql = CASES[name]
    d = tables(sf)
    got = fn(spark, d)
    cols = got.columns
    assert spark_rows(got, cols) == duckdb_rows(sql, d, cols)
