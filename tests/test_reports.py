"""Each report job against its plain-SQL statement, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from farelane.plans import fleet, green_questions, landing_logs, quality, trip_reports
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (trip_reports.daily_trip_summary, trip_reports.DAILY_TRIP_SUMMARY_SQL),
    (trip_reports.zone_revenue_by_month, trip_reports.ZONE_REVENUE_BY_MONTH_SQL),
    (trip_reports.top_revenue_zones, trip_reports.TOP_REVENUE_ZONES_SQL),
    (trip_reports.zone_pair_trip_counts, trip_reports.ZONE_PAIR_TRIP_COUNTS_SQL),
    (trip_reports.hourly_pickups_by_zone, trip_reports.HOURLY_PICKUPS_BY_ZONE_SQL),
    (trip_reports.payment_type_totals, trip_reports.PAYMENT_TYPE_TOTALS_SQL),
    (trip_reports.daily_dropoff_vendor_counts, trip_reports.DAILY_DROPOFF_VENDOR_COUNTS_SQL),
    (trip_reports.short_trip_share_by_zone, trip_reports.SHORT_TRIP_SHARE_BY_ZONE_SQL),
    (trip_reports.zero_fare_count, trip_reports.ZERO_FARE_COUNT_SQL),
    (trip_reports.zone_revenue_share_by_borough, trip_reports.ZONE_REVENUE_SHARE_BY_BOROUGH_SQL),
    (green_questions.short_trip_count, green_questions.SHORT_TRIP_COUNT_SQL),
    (green_questions.longest_trip_day, green_questions.LONGEST_TRIP_DAY_SQL),
    (green_questions.top_revenue_zone, green_questions.TOP_REVENUE_ZONE_SQL),
    (green_questions.max_tip_by_zone_pair, green_questions.MAX_TIP_BY_ZONE_PAIR_SQL),
    (green_questions.top_tip_dropoff_per_pickup_zone, green_questions.TOP_TIP_DROPOFF_PER_PICKUP_ZONE_SQL),
    (green_questions.top_tip_dropoff_zone, green_questions.TOP_TIP_DROPOFF_ZONE_SQL),
    (green_questions.daily_zone_revenue, green_questions.DAILY_ZONE_REVENUE_SQL),
    (green_questions.longest_trip_day_per_month, green_questions.LONGEST_TRIP_DAY_PER_MONTH_SQL),
    (green_questions.short_trip_counts_by_month, green_questions.SHORT_TRIP_COUNTS_BY_MONTH_SQL),
    (fleet.monthly_trip_counts_by_type, fleet.MONTHLY_TRIP_COUNTS_BY_TYPE_SQL),
    (fleet.vendor_month_counts, fleet.VENDOR_MONTH_COUNTS_SQL),
    (fleet.borough_revenue_by_month, fleet.BOROUGH_REVENUE_BY_MONTH_SQL),
    (fleet.stray_month_rows, fleet.STRAY_MONTH_ROWS_SQL),
    (fleet.unmatched_zone_ids, fleet.UNMATCHED_ZONE_IDS_SQL),
    (quality.trip_duration_outliers, quality.TRIP_DURATION_OUTLIERS_SQL),
    (quality.duplicate_row_summary, quality.DUPLICATE_ROW_SUMMARY_SQL),
    (quality.trip_null_profile, quality.TRIP_NULL_PROFILE_SQL),
    (quality.zone_name_collisions, quality.ZONE_NAME_COLLISIONS_SQL),
    (landing_logs.landing_attempt_summary, landing_logs.LANDING_ATTEMPT_SUMMARY_SQL),
    (landing_logs.audit_landing, landing_logs.AUDIT_LANDING_SQL),
    (landing_logs.latest_load_state, landing_logs.LATEST_LOAD_STATE_SQL),
    (landing_logs.landing_load_reconciliation, landing_logs.LANDING_LOAD_RECONCILIATION_SQL),
    (quality.fare_component_check, quality.FARE_COMPONENT_CHECK_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same(job(spark, path), duck(path), sql)
