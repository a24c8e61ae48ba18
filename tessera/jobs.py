"""Command-line runner for the jobs: ``python -m tessera.jobs NAME TABLES_DIR [--out PATH]``.

Runs one job over a folder of input Parquet tables and either shows its first
rows or writes the whole result as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tessera.plans import (
    cancellations,
    comparables,
    evaluation,
    features,
    market,
    model_drift,
    model_runs,
    model_tuning,
    price_drivers,
    price_index,
    price_range,
    pricing,
    profiling,
    report_refresh,
    revenue_revisions,
    standardise,
    star_feed,
    star_jobs,
    upload_merge,
    uploads,
)
from tessera.streaming import feed, record_history

JOBS = {
    "dedupe_rows": features.dedupe_rows,
    "sale_month_parts": features.sale_month_parts,
    "remaining_lease_months": features.remaining_lease_months,
    "flat_age": features.flat_age,
    "storey_midpoint": features.storey_midpoint,
    "clean_features": features.clean_features,
    "clean_feature_summary": features.clean_feature_summary,
    "transaction_ids": features.transaction_ids,
    "table_shape": profiling.table_shape,
    "table_preview": profiling.table_preview,
    "null_counts": profiling.null_counts,
    "missing_ranking": profiling.missing_ranking,
    "duplicate_count": profiling.duplicate_count,
    "duplicate_examples": profiling.duplicate_examples,
    "value_counts": profiling.value_counts,
    "numeric_columns": profiling.numeric_columns,
    "describe_numeric": profiling.describe_numeric,
    "five_number_summary": profiling.five_number_summary,
    "booking_profile": profiling.booking_profile,
    "dim_location": star_jobs.dim_location,
    "dim_flat": star_jobs.dim_flat,
    "dim_lease": star_jobs.dim_lease,
    "dim_time": star_jobs.dim_time,
    "resale_star_build": star_jobs.resale_star_build,
    "star_round_trip_check": star_jobs.star_round_trip_check,
    "resale_star_incremental_merge": star_feed.resale_star_incremental_merge,
    "market_report_suite": star_jobs.market_report_suite,
    "resale_star_stream_merge": star_feed.resale_star_stream_merge,
    "priciest_towns": market.priciest_towns,
    "cheapest_towns": market.cheapest_towns,
    "top_sales": market.top_sales,
    "top_sales_per_year": market.top_sales_per_year,
    "modal_type_by_town": market.modal_type_by_town,
    "modal_floor_by_town": market.modal_floor_by_town,
    "price_by_town_type": market.price_by_town_type,
    "priciest_street": market.priciest_street,
    "yearly_price_growth": market.yearly_price_growth,
    "price_range_by_area": market.price_range_by_area,
    "area_extent": market.area_extent,
    "large_flat_count": market.large_flat_count,
    "sales_by_area": market.sales_by_area,
    "town_liquidity": market.town_liquidity,
    "price_per_sqm": market.price_per_sqm,
    "modal_type_by_year": market.modal_type_by_year,
    "monthly_revenue_growth": market.monthly_revenue_growth,
    "town_market_share": market.town_market_share,
    "storey_premium": market.storey_premium,
    "lease_depreciation": market.lease_depreciation,
    "price_outliers": market.price_outliers,
    "town_price_quartiles_approx": market.town_price_quartiles_approx,
    "town_yearly_price_growth": market.town_yearly_price_growth,
    "flat_type_price_per_sqm_trend": market.flat_type_price_per_sqm_trend,
    "resale_feed_stream_ingest": feed.resale_feed_stream_ingest,
    "monthly_revenue_stream": feed.monthly_revenue_stream,
    "feed_batch_audit": feed.feed_batch_audit,
    "resale_record_history": record_history.resale_record_history,
    "monthly_revenue_revisions": revenue_revisions.monthly_revenue_revisions,
    "resale_csv_ingest": uploads.resale_csv_ingest,
    "csv_reject_summary": uploads.csv_reject_summary,
    "metrics_latest_by_model": model_runs.metrics_latest_by_model,
    "model_leaderboard": model_runs.model_leaderboard,
    "metrics_log_append": model_runs.metrics_log_append,
    "regression_metrics": evaluation.regression_metrics,
    "training_rows_load": pricing.training_rows_load,
    "category_index": pricing.category_index,
    "feature_vectors": pricing.feature_vectors,
    "scaled_features": pricing.scaled_features,
    "sale_feature_prep": pricing.sale_feature_prep,
    "price_model_linear": pricing.price_model_linear,
    "price_model_forest": pricing.price_model_forest,
    "price_model_boosted": pricing.price_model_boosted,
    "model_batch_scoring": pricing.model_batch_scoring,
    "model_comparison": pricing.model_comparison,
    "comparable_sales_estimate": comparables.comparable_sales_estimate,
    "constant_quality_price_index": price_index.constant_quality_price_index,
    "price_model_tuning": model_tuning.price_model_tuning,
    "price_model_drift": model_drift.price_model_drift,
    "market_report_refresh": report_refresh.market_report_refresh,
    "sales_standardise": standardise.sales_standardise,
    "split_feature_vectors": pricing.split_feature_vectors,
    "star_table_preview": star_jobs.star_table_preview,
    "resale_upload_merge": upload_merge.resale_upload_merge,
    "price_drivers": price_drivers.price_drivers,
    "price_estimate_range": price_range.price_estimate_range,
    "booking_cancellation_model": cancellations.booking_cancellation_model,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run one tessera job over a folder of Parquet tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding resale_raw.parquet and the other input tables")
    parser.add_argument("--out", help="write the whole result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
