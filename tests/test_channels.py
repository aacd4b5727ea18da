"""Both sales channels in one table: the report, its totals and reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import channels, ecommerce_jobs, retail

from .oracle import assert_same, rows_of


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_report_matches_sql(spark, tables, request):
    source = request.getfixturevalue(tables)
    assert_same(channels.all_channels_sales_run(spark, source), source, channels.ALL_CHANNELS_REVENUE_SQL)


def test_months_agree_with_the_report_of_each_channel(spark, sf0001):
    channels.all_channels_sales_run(spark, sf0001)
    report = channels.all_channels_sales_run(spark, sf0001)  # the second run replaces both tables
    per_month = report.groupBy("Year", "Month").agg(F.sum("shop_revenue").alias("shop"), F.sum("retail_revenue").alias("retail"))
    shop = ecommerce_jobs.monthly_revenue_table(spark, sf0001).select("Year", "Month", "TotalRevenue")
    stores = retail.monthly_revenue_by_region_table(spark, sf0001).groupBy("Year", "Month").agg(F.sum("TotalRevenue"))
    assert rows_of(per_month.where("shop <> 0").select("Year", "Month", "shop")) == rows_of(shop)
    assert rows_of(per_month.where("retail <> 0").select("Year", "Month", "retail")) == rows_of(stores)
