"""Command line: run one job over a source folder.

    python -m ledgerline list
    python -m ledgerline ecommerce_medallion_run --source /data/sales
    python -m ledgerline incremental_sales_load --source /data/sales --state /data/state/sales_load
    python -m ledgerline monthly_revenue --source /data/sales --output /data/out/monthly --format parquet

Without ``--output`` the result is shown (at most ``--show`` rows). The
Spark session comes from the environment (``spark-submit`` settings or
defaults); the shared folder for job state is ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from .plans import analytics_jobs, audits, buyers, channels, ecommerce_jobs, incremental_jobs, learning_jobs, monthly_close, profile, retail, retail_star
from .streaming import jobs as streaming_jobs

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "clean_orders": ecommerce_jobs.clean_orders_table,
    "clean_customers": ecommerce_jobs.clean_customers_table,
    "clean_products": ecommerce_jobs.clean_products_table,
    "sales_master": ecommerce_jobs.sales_master_table,
    "monthly_revenue": ecommerce_jobs.monthly_revenue_table,
    "segment_ranking": ecommerce_jobs.segment_ranking_table,
    "product_performance": ecommerce_jobs.product_performance_table,
    "regional_sales": ecommerce_jobs.regional_sales_table,
    "ecommerce_layer_counts": ecommerce_jobs.ecommerce_layer_counts,
    "ecommerce_medallion_run": ecommerce_jobs.ecommerce_medallion_run,
    "clean_retail_sales": retail.clean_sales_table,
    "retail_monthly_revenue_by_region": retail.monthly_revenue_by_region_table,
    "retail_top_products": retail.top_products_table,
    "rep_scorecard": retail.rep_scorecard_table,
    "retail_segment_summary": retail.segment_summary_table,
    "retail_layer_counts": retail.retail_layer_counts,
    "retail_medallion_run": retail.retail_medallion_run,
    "all_channels_sales_run": channels.all_channels_sales_run,
    "incremental_sales_load": incremental_jobs.incremental_sales_load,
    "incremental_load_series": incremental_jobs.incremental_load_series,
    "sales_upsert_merge": incremental_jobs.sales_upsert_merge,
    "source_snapshot_as_of": incremental_jobs.source_snapshot_as_of,
    "sale_version_history": incremental_jobs.sale_version_history,
    "load_reconciliation": incremental_jobs.load_reconciliation,
    "customer_lifetime_value": analytics_jobs.customer_lifetime_value,
    "cohort_retention": analytics_jobs.cohort_retention,
    "rfm_customer_scores": analytics_jobs.rfm_customer_scores,
    "category_co_purchase": analytics_jobs.category_co_purchase,
    "state_revenue_rollup": analytics_jobs.state_revenue_rollup,
    "customer_revenue_classes": buyers.customer_revenue_classes,
    "anonymised_sales_export": buyers.anonymised_sales_export,
    "monthly_close_run": monthly_close.monthly_close_run,
    "retail_star_schema_run": retail_star.retail_star_schema_run,
    "raw_table_profile": profile.raw_table_profile,
    "duplicate_key_report": audits.duplicate_key_report,
    "orders_quarantine": audits.orders_quarantine,
    "customers_quarantine": audits.customers_quarantine,
    "retail_sales_quarantine": audits.retail_sales_quarantine,
    "customer_segments": learning_jobs.customer_kmeans_segments,
    "revenue_forecast": learning_jobs.monthly_revenue_forecast,
    "repeat_buyer_propensity": learning_jobs.repeat_buyer_propensity,
    "stream_orders_cleaning": streaming_jobs.stream_orders_cleaning,
    "stream_orders_quarantine": streaming_jobs.stream_orders_quarantine,
    "stream_sales_feed_apply": streaming_jobs.stream_sales_feed_apply,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--source", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--state", help="folder in which the job keeps its state between calls")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; use 'list'")
    if not args.source:
        parser.error("--source is required")
    if args.state and "state_dir" not in signature(JOBS[args.job]).parameters:
        parser.error(f"{args.job} keeps no state between calls")
    spark = SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.source, **({"state_dir": args.state} if args.state else {}))
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
