"""Command line: run a report job over a data folder and show or save its result.

    python -m farelane list
    python -m farelane run top_revenue_zones /data/trips --show 20
    python -m farelane run daily_trip_summary /data/trips --output /data/reports/daily
    python -m farelane backfill /landing/csv yellow 2020-01 2021-07 trips.yellow --budget 1000
"""

from __future__ import annotations

import argparse

from farelane.plans import (approx, csv_loads, csv_reports, fleet, green_questions, landing_logs, layouts, quality,
                            trip_reports)
from farelane.session import build_session

REPORTS = {
    fn.__name__: fn for fn in [
        trip_reports.daily_trip_summary, trip_reports.zone_revenue_by_month, trip_reports.top_revenue_zones,
        trip_reports.zone_pair_trip_counts, trip_reports.hourly_pickups_by_zone, trip_reports.payment_type_totals,
        trip_reports.daily_dropoff_vendor_counts, trip_reports.short_trip_share_by_zone,
        trip_reports.zero_fare_count, trip_reports.zone_revenue_share_by_borough, green_questions.short_trip_count, green_questions.longest_trip_day,
        green_questions.top_revenue_zone, green_questions.top_tip_dropoff_zone,
        green_questions.max_tip_by_zone_pair, green_questions.top_tip_dropoff_per_pickup_zone,
        green_questions.daily_zone_revenue, green_questions.longest_trip_day_per_month,
        green_questions.short_trip_counts_by_month, fleet.monthly_trip_counts_by_type,
        fleet.vendor_month_counts, fleet.borough_revenue_by_month, fleet.stray_month_rows,
        fleet.unmatched_zone_ids, quality.trip_duration_outliers, quality.duplicate_row_summary,
        quality.trip_null_profile, quality.zone_name_collisions, approx.approx_distinct_zone_pairs,
        approx.approx_trip_distance_quantiles, approx.approx_heavy_pickup_zones,
        landing_logs.landing_attempt_summary, landing_logs.audit_landing, landing_logs.latest_load_state,
        landing_logs.landing_load_reconciliation, quality.fare_component_check,
        layouts.yellow_column_size_profile, csv_reports.csv_rejected_records, csv_reports.csv_file_profile,
        csv_reports.csv_schema_detect,
    ]
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="farelane")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the report jobs")
    run = sub.add_parser("run", help="run a report job")
    run.add_argument("job", choices=sorted(REPORTS))
    run.add_argument("data_dir", help="folder holding <table>.parquet for each table")
    run.add_argument("--output", help="write the result as Parquet here instead of showing it")
    run.add_argument("--show", type=int, default=20, help="rows to show")
    run.add_argument("--master", default="local[*]")
    load = sub.add_parser("backfill", help="load a range of monthly gzip CSV files into a month-partitioned table")
    load.add_argument("folder", help="folder holding {taxi}_tripdata_YYYY-MM.csv.gz files")
    load.add_argument("taxi_type", choices=["yellow", "green"])
    load.add_argument("start", help="first month, YYYY-MM")
    load.add_argument("end", help="last month, YYYY-MM (included)")
    load.add_argument("table", help="target table; rejected records go to <table>_rejects")
    load.add_argument("--budget", type=int, default=1000, help="rejected records allowed per file")
    load.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(REPORTS):
            print(name)
        return
    spark = build_session(args.master)
    if args.command == "backfill":
        report = csv_loads.backfill_month_range(spark, args.folder, args.taxi_type, args.start, args.end,
                                                args.table, f"{args.table}_rejects", args.budget)
        report.report.orderBy("source_month").show(report.report.count(), truncate=False)
        spark.stop()
        return
    result = REPORTS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
