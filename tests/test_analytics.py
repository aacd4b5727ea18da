"""Analytics over the master table, checked against DuckDB or exact counts."""

from __future__ import annotations

import math

import pytest

from ledgerline.operators.ranking import count_strictly_below
from ledgerline.plans import analytics_jobs as aj

from .oracle import assert_same, duck
from ledgerline.plans.ecommerce_jobs import SILVER_SQL

CASES = [
    (aj.customer_lifetime_value, aj.CUSTOMER_LIFETIME_VALUE_SQL),
    (aj.monthly_revenue_by_category, aj.MONTHLY_REVENUE_BY_CATEGORY_SQL),
    (aj.monthly_revenue_growth, aj.MONTHLY_REVENUE_GROWTH_SQL),
    (aj.top_products_per_category, aj.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (aj.segment_revenue_by_state, aj.SEGMENT_REVENUE_BY_STATE_SQL),
    (aj.brand_performance, aj.BRAND_PERFORMANCE_SQL),
    (aj.new_vs_returning_monthly, aj.NEW_VS_RETURNING_MONTHLY_SQL),
    (aj.cohort_retention, aj.COHORT_RETENTION_SQL),
    (aj.repeat_purchase_rate, aj.REPEAT_PURCHASE_RATE_SQL),
    (aj.age_band_revenue, aj.AGE_BAND_REVENUE_SQL),
    (aj.customer_registration_lag, aj.CUSTOMER_REGISTRATION_LAG_SQL),
    (aj.category_co_purchase, aj.CATEGORY_CO_PURCHASE_SQL),
    (aj.payment_method_revenue, aj.PAYMENT_METHOD_REVENUE_SQL),
    (aj.state_revenue_rollup, aj.STATE_REVENUE_ROLLUP_SQL),
    (aj.rfm_customer_scores, aj.RFM_CUSTOMER_SCORES_SQL),
    (aj.category_return_rate, aj.CATEGORY_RETURN_RATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_trend_matches_sql_within_rounding(spark, sf001):
    assert_same(aj.state_revenue_trend(spark, sf001), sf001, aj.STATE_REVENUE_TREND_SQL, float_digits=6)


def _exact(source_dir, sql):
    con = duck(source_dir)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def test_approx_customers_within_five_percent(spark, sf001):
    got = {(r.ShippingState, r.Year, r.Month): (r.approx_customers, r.orders)
           for r in aj.approx_customers_by_state_month(spark, sf001).collect()}
    exact = _exact(sf001, f"""WITH {SILVER_SQL}
        SELECT ShippingState, year(OrderDate), month(OrderDate), count(DISTINCT CustomerID), count(*) FROM master
        WHERE ShippingState IS NOT NULL AND ShippingState <> 'Unknown' GROUP BY 1, 2, 3""")
    assert len(got) == len(exact)
    for s, y, m, c, n in exact:
        approx, orders = got[(s, y, m)]
        assert orders == n
        assert math.floor(c * 0.95 + 0.5) <= approx <= math.floor(c * 1.05 + 0.5)


def test_quantiles_within_one_percent_rank(spark, sf001):
    got = {r.Category: r for r in aj.approx_order_value_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    try:
        vals = con.execute(f"WITH {SILVER_SQL} SELECT Category, NetAmount FROM master WHERE has_product").fetchall()
    finally:
        con.close()
    by_cat = {}
    for c, v in vals:
        by_cat.setdefault(c, []).append(v)
    assert set(by_cat) == set(got)
    for c, xs in by_cat.items():
        n = len(xs)
        assert got[c].n == n
        for q, v in [(0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)]:
            assert sum(1 for x in xs if x < v) <= (q + 0.01) * n
            assert sum(1 for x in xs if x <= v) >= (q - 0.01) * n


def test_heavy_products_bounds(spark, sf001):
    got = {r.ProductID: r.approx_orders for r in aj.approx_top_products(spark, sf001).collect()}
    counts = _exact(sf001, f"WITH {SILVER_SQL} SELECT ProductID, count(*) FROM clean_orders GROUP BY 1")
    n = sum(c for _, c in counts)
    for pid, c in counts:
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
        if pid in got:
            assert abs(got[pid] - c) <= 0.005 * n


def test_count_strictly_below_with_ties(spark):
    # Many ties on one value, spread over several ranges.
    values = [5] * 40 + list(range(100)) + [-3, -3]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    got = {r.id: r.b for r in count_strictly_below(df, "v", "b", ranges=8).collect()}
    for i, v in enumerate(values):
        assert got[i] == sum(1 for w in values if w < v)


def test_scores_of_no_customers(spark, sf0001):
    from ledgerline.plans import analytics, ecommerce, ecommerce_jobs
    from ledgerline.session import audit_time

    orders = ecommerce.clean_orders(ecommerce_jobs.read_shop(spark, sf0001).orders.limit(0), audit_time())
    assert analytics.rfm_scores(orders).count() == 0
