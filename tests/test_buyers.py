"""Customer classes, active customers and the anonymised export."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.running import number_and_sum
from ledgerline.plans import buyers

from .oracle import assert_same

CASES = [
    (buyers.customer_revenue_classes, buyers.CUSTOMER_REVENUE_CLASSES_SQL),
    (buyers.trailing_active_customers, buyers.TRAILING_ACTIVE_CUSTOMERS_SQL),
    (buyers.anonymised_sales_export, buyers.ANONYMISED_SALES_EXPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[case[0].__name__ for case in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same(job(spark, source), source, sql)


def test_running_sums_with_ties(spark):
    """Most rows share one value, which then lies in several ranges."""
    df = spark.range(500).select("id", F.when(F.col("id") < 400, 7).otherwise(F.col("id")).alias("value"))
    total, expected = 0, []
    for number, (value, i) in enumerate(sorted((7 if i < 400 else i, i) for i in range(500)), 1):
        total += value
        expected.append((i, value, number, total))
    found = number_and_sum(df, [F.asc("value"), F.asc("id")], "value", "number", "total").orderBy("number").collect()
    assert [tuple(row) for row in found] == expected
    assert number_and_sum(df.limit(0), [F.asc("value")], "value", "number", "total").count() == 0


def test_profiles_shown_fit_enough_buyers(spark):
    profiles = [("NY", "F", "Gold", "18-24")] * 3 + [("LA", "F", "Gold", "18-24"), ("SF", "F", "Gold", "18-24"), (None, "F", "Gold", "18-24")] + [("NY", None, "Gold", None)]
    people = spark.createDataFrame(list(enumerate(map(list, profiles))), "CustomerID long, p array<string>")
    people = people.select("CustomerID", *(F.col("p")[i].alias(name) for i, name in enumerate(buyers.PROFILE)))
    found = {tuple(row)[:4]: tuple(row)[4:] for row in buyers.shown_profiles(people, least=3).collect()}
    shown = Counter(found[profile] for profile in profiles)
    assert shown == {("NY", "F", "Gold", "18-24"): 3, ("*", "F", "Gold", "18-24"): 3, ("*",) * 4: 1}
