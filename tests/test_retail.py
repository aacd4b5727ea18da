"""Retail job: cleaning, the four stored reports and the extra retail reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.plans import retail

from .oracle import assert_same, rows_of

AT = dt.datetime(2025, 1, 1)

CASES = [
    (retail.monthly_revenue_by_region_table, retail.RETAIL_MONTHLY_REVENUE_BY_REGION_SQL),
    (retail.top_products_table, retail.RETAIL_TOP_PRODUCTS_SQL),
    (retail.rep_scorecard_table, retail.REP_SCORECARD_SQL),
    (retail.segment_summary_table, retail.RETAIL_SEGMENT_SUMMARY_SQL),
    (retail.retail_layer_counts, retail.RETAIL_LAYER_COUNTS_SQL),
    (retail.region_running_total_table, retail.RETAIL_REGION_RUNNING_TOTAL_SQL),
    (retail.rep_rank_within_region_table, retail.REP_RANK_WITHIN_REGION_SQL),
    (retail.category_discount_table, retail.RETAIL_CATEGORY_DISCOUNT_SQL),
    (retail.year_over_year_by_region_table, retail.RETAIL_YEAR_OVER_YEAR_BY_REGION_SQL),
    (retail.daily_revenue_table, retail.RETAIL_DAILY_REVENUE_SQL),
    (retail.segment_region_mix_table, retail.RETAIL_SEGMENT_REGION_MIX_SQL),
    (retail.stored_period_mismatch_table, retail.STORED_PERIOD_MISMATCH_SQL),
    (retail.rep_monthly_trend_table, retail.RETAIL_REP_MONTHLY_TREND_SQL),
    (retail.retail_quarantine, retail.RETAIL_SALES_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:5] + CASES[-1:], ids=[c[0].__name__ for c in CASES[:5] + CASES[-1:]])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_quarantine_plus_clean_is_input(spark, odd):
    raw = retail.read_sales(spark, odd).count()
    clean = retail.clean_sales_table(spark, odd).count()
    assert clean + retail.retail_quarantine(spark, odd).count() == raw


def test_medallion_run_is_rerunnable(spark, sf0001):
    first = rows_of(retail.retail_medallion_run(spark, sf0001, namespace="retail_test"))
    second = retail.retail_medallion_run(spark, sf0001, namespace="retail_test")
    assert rows_of(second) == first
    assert_same(second, sf0001, retail.RETAIL_MEDALLION_RUN_SQL)


SCHEMA = (
    "SaleID long, SaleDate date, Year int, Month int, ProductName string, Category string, Region string, "
    "SalesRep string, CustomerSegment string, Status string, Quantity int, NetAmount decimal(18,2), "
    "Discount_Pct int"
)


def _sale(sid, status="Completed", name=" tent\t", amount="5.00"):
    return (sid, dt.date(2024, 1, 1), 2024, 1, name, "Camp", "north ", "Rep", "Consumer", status, 1,
            Decimal(amount), 10)


def test_status_is_matched_before_standardising(spark):
    rows = [_sale(1), _sale(2, "completed"), _sale(3, "Completed "), _sale(4, "COMPLETED"), _sale(5, None)]
    out = retail.clean_sales(spark.createDataFrame(rows, SCHEMA), AT).collect()
    assert [(r.SaleID, r.Status, r.ProductName, r.Region) for r in out] == [(1, "COMPLETED", "TENT\t", "NORTH")]


def test_top_products_tie_break(spark):
    rows = [_sale(i, name=f"P{i:02d}", amount="10.00") for i in range(11)]
    top = retail.top_products(retail.clean_sales(spark.createDataFrame(rows, SCHEMA), AT)).collect()
    assert [r.ProductName for r in top] == [f"P{i:02d}" for i in range(10)]
