"""Physical plans: pushdown, pruning, bounded top-k, no Python in the hot path."""

from __future__ import annotations

import datetime as dt
import io
import contextlib
import os

from ledgerline.plans import analytics_jobs as aj
from ledgerline.plans import audits
from ledgerline.plans import ecommerce as ec
from ledgerline.plans import ecommerce_jobs as ej
from ledgerline.plans import incremental as inc
from ledgerline.plans import incremental_jobs as ij
from ledgerline.plans import retail
from ledgerline.sources.tables import read_table

from .conftest import data_root

AT = dt.datetime(2025, 1, 1)


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_change_range_is_pushed_into_the_scan(spark, sf0001):
    versions = read_table(spark, sf0001, "sales_versions")
    plan = plan_of(inc.copy_changes(versions, dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 15)))
    assert "PushedFilters: [IsNotNull(UpdatedAt), GreaterThan(UpdatedAt" in plan
    assert "LessThanOrEqual(UpdatedAt" in plan


def test_top_k_avoids_a_full_sort(spark, sf0001):
    plan = plan_of(retail.top_products(retail.clean_sales(retail.read_sales(spark, sf0001), AT)))
    assert "TakeOrderedAndProject" in plan


def test_monthly_report_reads_only_orders(spark, sf0001):
    plan = plan_of(ec.monthly_revenue(ej.master_frame(spark, sf0001)))
    assert "shop_customers" not in plan and "shop_products" not in plan


def test_reports_project_only_needed_columns(spark, sf0001):
    plan = plan_of(ec.segment_ranking(ej.master_frame(spark, sf0001)))
    scan_lines = [l for l in plan.splitlines() if l.startswith("ReadSchema") and "UnitPrice" in l]
    assert not scan_lines


def test_no_python_evaluation_in_any_job(spark, sf0001):
    jobs = [
        ej.monthly_revenue_table, ej.product_performance_table, retail.clean_sales_table,
        aj.category_co_purchase, aj.cohort_retention, aj.approx_customers_by_state_month,
        aj.customer_lifetime_value,
    ]
    for job in jobs:
        plan = plan_of(job(spark, sf0001))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_dedupe_reduces_before_the_shuffle(spark, sf0001):
    plan = plan_of(ec.clean_orders(read_table(spark, sf0001, "shop_orders"), AT))
    assert "partial_min" in plan


def test_next_mark_reads_only_deciding_columns(spark, sf0001):
    plan = plan_of(ij.next_load_mark(spark, sf0001))
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert schema.count(":") == 1 + 3 and "Amount" not in schema


def test_orders_are_reduced_before_they_meet_customers(spark, sf0001):
    """One account with many orders must reach the join as one row."""
    for job in (aj.customer_lifetime_value, aj.segment_revenue_by_state, aj.age_band_revenue, aj.repeat_purchase_rate):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        join = plan.index("Join LeftOuter") if "Join LeftOuter" in plan else plan.index("Join Inner")
        assert "sum(" in plan[join:] or "count(1)" in plan[join:]


def test_reports_without_the_master_reduce_orders_first(spark, sf0001):
    raw = ej.read_shop(spark, sf0001)
    orders, customers = ec.clean_orders(raw.orders, AT), ec.clean_customers(raw.customers, AT)
    lost = audits.orphan_orders(orders, [("customer", "CustomerID", customers, raw.customers)])
    for report in (ec.segment_ranking_by_customer(orders, customers), lost):
        plan = report._jdf.queryExecution().optimizedPlan().toString()
        assert "sum(NetAmount" in plan[plan.rindex("Join"):]


def test_orders_of_a_very_large_account_are_split(spark):
    limits = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    before = {name: spark.conf.get(name, None) for name in limits}
    for name, value in limits.items():
        spark.conf.set(name, value)
    try:
        master = ej.master_frame(spark, os.path.join(data_root(), "sf0.1"))
        master.collect()
        assert "skew=true" in master._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
