"""E-commerce job: cleaning rules, master join and the four reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.enrich import ColumnClashError
from ledgerline.functions.text import title_trim
from ledgerline.plans import ecommerce as ec
from ledgerline.plans import ecommerce_jobs as jobs

from .oracle import assert_same, rows_of

AT = dt.datetime(2025, 1, 1, 12, 0, 0)


def test_monthly_revenue_matches_sql(spark, sf001):
    assert_same(jobs.monthly_revenue_table(spark, sf001), sf001, jobs.MONTHLY_REVENUE_SQL)


def test_segment_ranking_matches_sql(spark, sf001):
    assert_same(jobs.segment_ranking_table(spark, sf001), sf001, jobs.SEGMENT_RANKING_SQL)


def test_product_performance_matches_sql(spark, sf001):
    assert_same(jobs.product_performance_table(spark, sf001), sf001, jobs.PRODUCT_PERFORMANCE_SQL)


def test_regional_sales_matches_sql(spark, sf001):
    assert_same(jobs.regional_sales_table(spark, sf001), sf001, jobs.REGIONAL_SALES_SQL)


ODD_CASES = [
    (jobs.monthly_revenue_table, jobs.MONTHLY_REVENUE_SQL),
    (jobs.segment_ranking_table, jobs.SEGMENT_RANKING_SQL),
    (jobs.product_performance_table, jobs.PRODUCT_PERFORMANCE_SQL),
    (jobs.regional_sales_table, jobs.REGIONAL_SALES_SQL),
    (jobs.ecommerce_layer_counts, jobs.ECOMMERCE_LAYER_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_reports_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_layer_counts_match_sql(spark, sf001):
    assert_same(jobs.ecommerce_layer_counts(spark, sf001), sf001, jobs.ECOMMERCE_LAYER_COUNTS_SQL)


def test_medallion_run_twice_replaces_tables(spark, sf0001):
    first = rows_of(jobs.ecommerce_medallion_run(spark, sf0001, namespace="shop_test"))
    second = jobs.ecommerce_medallion_run(spark, sf0001, namespace="shop_test")
    assert rows_of(second) == first
    assert_same(second, sf0001, jobs.ECOMMERCE_MEDALLION_RUN_SQL)
    region = spark.read.table("shop_test.region_sales_salesdata")
    assert "ShippingState" in region.columns


def test_master_keeps_every_clean_order(spark, sf001):
    raw = jobs.read_shop(spark, sf001)
    silver = jobs.build_silver(raw, AT)
    assert silver.master.count() == silver.orders.count()
    assert silver.master.columns == ec.MASTER_COLUMNS


def test_clean_output_columns(spark, sf0001):
    assert [f.simpleString() for f in jobs.clean_orders_table(spark, sf0001).schema.fields] == [
        "OrderID:bigint", "CustomerID:bigint", "ProductID:bigint", "OrderDate:date", "Quantity:int",
        "NetAmount:decimal(18,2)", "Status:string", "ShippingState:string", "PaymentMethod:string",
        "Orders_ProcessedAt:timestamp",
    ]
    assert jobs.clean_products_table(spark, sf0001).columns == [
        "ProductID", "ProductName", "Category", "Brand", "ProductStatus", "UnitPrice", "Products_ProcessedAt",
    ]


def test_column_clash_is_reported(spark):
    orders = spark.createDataFrame([(1, 10, 100, "x")], "OrderID long, CustomerID long, ProductID long, Note string")
    customers = spark.createDataFrame([(10, "a")], "CustomerID long, Note string")
    products = spark.createDataFrame([(100, "p")], "ProductID long, ProductName string")
    with pytest.raises(ColumnClashError, match="Note"):
        ec.sales_master(orders, customers, products)


ORDER_SCHEMA = (
    "OrderID long, CustomerID long, ProductID long, OrderDate date, Quantity int, "
    "NetAmount decimal(18,2), Status string, ShippingState string, PaymentMethod string"
)


def _order(oid, status="Delivered", amount="10.00", cust=1, state="Ohio"):
    return (oid, cust, 5, dt.date(2023, 1, 2), 1, None if amount is None else Decimal(amount), status, state, "Card")


def test_order_status_rules(spark):
    rows = [_order(1, "cancelled"), _order(2, None), _order(3, " Cancelled "), _order(4, "Returned"),
            _order(5, "CANCELED")]
    out = ec.clean_orders(spark.createDataFrame(rows, ORDER_SCHEMA), AT)
    got = {r.OrderID: r.Status for r in out.collect()}
    assert got == {3: " CANCELLED ", 4: "RETURNED", 5: "CANCELED"}


def test_invalid_survivor_removes_key(spark):
    # The copies differ only in NetAmount and a NULL sorts last, so 10.00 survives.
    rows = [_order(1, amount=None), _order(1, amount="10.00")]
    out = ec.clean_orders(spark.createDataFrame(rows, ORDER_SCHEMA), AT)
    assert [r.NetAmount for r in out.collect()] == [Decimal("10.00")]
    # With different customers the lower CustomerID survives even though its amount is NULL.
    rows = [_order(2, amount=None, cust=1), _order(2, amount="10.00", cust=2)]
    out = ec.clean_orders(spark.createDataFrame(rows, ORDER_SCHEMA), AT)
    assert out.count() == 0


def test_survivor_independent_of_partitioning(spark):
    rows = [_order(7, status=s, amount=a) for s, a in [("b", "3.00"), ("a", "3.00"), ("a", "2.00"), ("z", "1.00")]]
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    one = rows_of(ec.clean_orders(df.coalesce(1), AT).drop("Orders_ProcessedAt"))
    many = rows_of(ec.clean_orders(df.repartition(4), AT).drop("Orders_ProcessedAt"))
    assert one == many
    assert one[0][5] == Decimal("1.00")


CUSTOMER_SCHEMA = (
    "CustomerID long, FirstName string, LastName string, Email string, Gender string, Age int, "
    "City string, State string, CustomerSegment string, RegistrationDate string, IsActive string"
)


def _customer(cid, active="Yes", age=30, segment="consumer", reg="2021-01-05", city="  new   YORK "):
    return (cid, "o'bRIEN mary-jane", "SMITH", " A@B.com ", " male", age, city, "ohio ", segment, reg, active)


def test_customer_rules(spark):
    rows = [_customer(1, active=" no "), _customer(2, active=None), _customer(3, active="N"),
            _customer(4, active="false"), _customer(5, age=17), _customer(6, age=18), _customer(7, age=80),
            _customer(8, age=81), _customer(9, age=None), _customer(10, segment=None, city=None),
            _customer(11, segment=" UNKNOWN", reg="2021-02-30"), _customer(12, reg="05/01/2021"),
            _customer(13, reg="2021-1-5"), _customer(14, reg="")]
    out = {r.CustomerID: r for r in ec.clean_customers(spark.createDataFrame(rows, CUSTOMER_SCHEMA), AT).collect()}
    assert sorted(out) == [3, 4, 6, 7, 10, 11, 12, 13, 14]
    r = out[3]
    assert (r.FirstName, r.LastName, r.City, r.State, r.Gender, r.Email, r.IsActive) == (
        "O'brien Mary-jane", "Smith", "New   York", "Ohio", "Male", "A@B.com", "N")
    assert r.RegistrationDate == dt.date(2021, 1, 5)
    assert out[4].IsActive == "FALSE"
    assert (out[10].City, out[10].CustomerSegment) == ("Unknown", "Unknown")
    assert out[11].CustomerSegment == "Unknown"
    assert [out[i].RegistrationDate for i in (11, 12, 13, 14)] == [None, None, None, None]


def test_reports_on_small_master(spark):
    schema = ec.MASTER_COLUMNS
    base = {c: None for c in schema}
    base["Orders_ProcessedAt"] = AT

    def row(**kw):
        r = dict(base)
        r.update(kw)
        return tuple(r[c] for c in schema)

    master_schema = jobs.build_silver(jobs.read_shop(spark, _sf()), AT).master.schema
    rows = [
        row(OrderID=1, CustomerID=1, CustomerSegment="A", NetAmount=Decimal("10.00"), OrderDate=dt.date(2023, 12, 1),
            ShippingState="S"),
        row(OrderID=2, CustomerID=2, CustomerSegment="B", NetAmount=Decimal("10.00"), OrderDate=dt.date(2024, 1, 1),
            ShippingState="S"),
        row(OrderID=3, CustomerID=3, CustomerSegment="C", NetAmount=Decimal("5.00"), OrderDate=dt.date(2024, 1, 1),
            ShippingState="Unknown"),
        row(OrderID=4, CustomerID=3, CustomerSegment="Unknown", NetAmount=Decimal("1.01"),
            OrderDate=dt.date(2024, 1, 1), ShippingState=None),
    ]
    master = spark.createDataFrame(rows, master_schema)
    seg = {r.CustomerSegment: r.RevenueRank for r in ec.segment_ranking(master).collect()}
    assert seg == {"A": 1, "B": 1, "C": 2}
    reg = [(r.Year, r.Month, r.revenuebyState) for r in ec.regional_sales(master).collect()]
    assert reg == [(2023, 12, Decimal("10.00")), (2024, 1, Decimal("20.00"))]
    mean = ec.monthly_revenue(master.where(F.col("OrderID") >= 3)).collect()[0]
    assert mean.AvgOrderValue == Decimal("3.01")


def _sf():
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_nan_amount_counts_as_missing(spark):
    schema = ORDER_SCHEMA.replace("NetAmount decimal(18,2)", "NetAmount double")
    rows = [(1, 1, 5, dt.date(2023, 1, 2), 1, float("nan"), "Delivered", "Ohio", "Card"),
            (2, 1, 5, dt.date(2023, 1, 2), 1, 3.5, "Delivered", "Ohio", "Card")]
    out = ec.clean_orders(spark.createDataFrame(rows, schema), AT)
    assert [r.OrderID for r in out.collect()] == [2]


def test_title_case_takes_the_upper_case_form(spark):
    row = spark.sql("SELECT 'ǆep ǉUBAV  smith-JONES' AS name").select(title_trim("name")).first()
    assert row[0] == "Ǆep Ǉubav  Smith-jones"


def test_run_stores_the_row_count_of_every_layer(spark, sf0001):
    jobs.ecommerce_medallion_run(spark, sf0001)
    assert rows_of(spark.read.table(jobs.LAYERS_TABLE)) == rows_of(jobs.ecommerce_layer_counts(spark, sf0001))
