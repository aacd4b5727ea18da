"""Reports on exact medians, and product recommendations."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import median

import pytest

from ledgerline.operators.medians import middle_sums
from ledgerline.plans import ecommerce, outliers, recommendations
from ledgerline.plans.ecommerce_jobs import read_shop
from ledgerline.session import audit_time

from .oracle import assert_same

CASES = [
    (outliers.order_amount_outliers, outliers.ORDER_AMOUNT_OUTLIERS_SQL),
    (outliers.sale_status_durations, outliers.SALE_STATUS_DURATIONS_SQL),
    (recommendations.customer_product_recommendations, recommendations.CUSTOMER_PRODUCT_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[case[0].__name__ for case in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same(job(spark, source), source, sql)


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_medians_do_not_depend_on_ranges(spark, width):
    rnd, groups = random.Random(4), defaultdict(list)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([1, None]), rnd.randint(-30, 30)) for _ in range(500)] + [("one", 1, 5), ("two", 1, -5), ("two", 1, 8)]
    for a, b, value in rows:
        groups[a, b].append(value)
    df = spark.createDataFrame([*rows, ("none", 1, None)], "a string, b int, value long")
    found = {(row.a, row.b): (row.n, row.middle_sum / 2) for row in middle_sums(df, ["a", "b"], "value", width).collect()}
    assert found == {key: (len(values), median(values)) for key, values in groups.items()}


def test_recommendations_by_join_are_the_same(spark, sf0001):
    shop = read_shop(spark, sf0001)
    orders, products = ecommerce.clean_orders(shop.orders, audit_time()), ecommerce.clean_products(shop.products, audit_time())
    sent, joined = (sorted(recommendations.recommend_products(orders, products, sent_pairs=n).collect()) for n in (10**9, 0))
    assert sent == joined and sent
    assert recommendations.recommend_products(orders.limit(0), products).count() == 0
