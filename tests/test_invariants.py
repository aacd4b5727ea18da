"""Invariants across reports and loads."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.plans import ecommerce as ec
from ledgerline.plans import ecommerce_jobs as ej
from ledgerline.plans import incremental as inc

from .oracle import rows_of

AT = dt.datetime(2025, 1, 1)


def test_report_totals_agree(spark, sf001):
    silver = ej.build_silver(ej.read_shop(spark, sf001), AT)
    clean_total = silver.orders.agg(F.sum("NetAmount")).first()[0]
    monthly = ec.monthly_revenue(silver.master)
    assert monthly.agg(F.sum("TotalRevenue")).first()[0] == clean_total
    assert monthly.agg(F.sum("TotalOrders")).first()[0] == silver.orders.count()

    regional = ec.regional_sales(silver.master).collect()
    last, total = {}, {}
    for r in regional:
        total[r.ShippingState] = total.get(r.ShippingState, Decimal(0)) + r.TotalRevenue
        prev = last.get(r.ShippingState)
        if prev is None or (r.Year, r.Month) > prev[0]:
            last[r.ShippingState] = ((r.Year, r.Month), r.revenuebyState)
    assert {s: v for s, (_, v) in last.items()} == total


def test_reports_do_not_depend_on_partitioning(spark, sf0001):
    raw = ej.read_shop(spark, sf0001)
    one = ej.ShopInputs(raw.orders.coalesce(1), raw.customers.coalesce(1), raw.products.coalesce(1))
    many = ej.ShopInputs(raw.orders.repartition(7), raw.customers.repartition(5), raw.products.repartition(3))
    for report in (ec.segment_ranking, ec.product_performance, ec.regional_sales):
        assert rows_of(report(ej.build_silver(one, AT).master)) == rows_of(report(ej.build_silver(many, AT).master))


VERSIONS = ("ChangeID long, SaleID long, StoreCode string, Quantity int, Amount decimal(18,2), Status string, "
            "Note string, UpdatedAt timestamp_ntz, CommittedAt timestamp_ntz")
MARKS = "TableName string, LastLoadedAt timestamp_ntz"
BASE = dt.datetime(2024, 3, 1)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck), database=None)
@given(
    cuts=st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=4, unique=True),
    fail_at=st.sets(st.integers(min_value=0, max_value=4)),
)
def test_any_series_of_cut_points_ends_like_one_full_load(spark, scratch, cuts, fail_at):
    # Made-up feed: change times rise with ChangeID and changes become visible as
    # they happen, so no version is late; NULL-stamped versions belong to sales
    # of their own (a load never copies them).
    rows = []
    for i in range(40):
        ts = BASE + dt.timedelta(hours=17 * i)
        if i % 13 == 0:
            rows.append((100 + i, 1000 + i, "ST-1", 1, Decimal(i), "Open", None, None, ts))
        else:
            rows.append((100 + i, i % 9, "ST-1", 1, Decimal(i), "Open", None, ts, ts))
    versions = spark.createDataFrame(rows, VERSIONS)
    marks = spark.createDataFrame([("SalesData", None), ("Other", BASE)], MARKS)
    state = inc.LoadState(os.path.join(scratch, f"prop-{'-'.join(map(str, sorted(cuts)))}-{len(fail_at)}"))
    inc.prepare_state(state, marks, inc.source_table(versions))
    times = [BASE + dt.timedelta(days=c) for c in sorted(cuts)] + [BASE + dt.timedelta(days=40)]
    for k, t in enumerate(times):
        source = inc.source_table(versions, t)
        if k in fail_at:
            try:
                inc.incremental_load(spark, source, state, fail_before_mark=True)
            except inc.InterruptedLoad:
                pass
        inc.incremental_load(spark, source, state)
    final = inc.source_table(versions).where(F.col("UpdatedAt").isNotNull())
    assert rows_of(inc.destination_table(spark, state, inc.source_table(versions))) == rows_of(final)
    marks_now = {r.TableName: r.LastLoadedAt for r in inc.current_marks(inc.control_table(spark, state)).collect()}
    assert marks_now["Other"] == BASE
    assert marks_now["SalesData"] == final.agg(F.max("UpdatedAt")).first()[0]
