"""Streaming jobs: final results equal the batch results under any batch split
and across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import ecommerce as ec
from ledgerline.plans import ecommerce_jobs as ej
from ledgerline.plans import incremental as inc
from ledgerline.sources import schemas
from ledgerline.streaming import feed, jobs
from ledgerline.streaming import orders as ost

from .oracle import rows_of

AT = __import__("datetime").datetime(2025, 1, 1)


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files with a mixed row order, one per batch."""
    shuffled = df.withColumn("_r", F.rand(7)).orderBy("_r").drop("_r").repartition(parts)
    shuffled.write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _landing(spark, src, files, dst, upto):
    os.makedirs(dst, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(dst, f)
        if not os.path.exists(target):
            os.link(os.path.join(src, f), target)


def test_orders_stream_matches_batch_across_restart(spark, sf0001, scratch):
    raw = spark.read.parquet(os.path.join(sf0001, "shop_orders.parquet"))
    src = os.path.join(scratch, "orders_split")
    files = _split(spark, raw, src, 4)
    landing = os.path.join(scratch, "orders_landing")
    stream = ost.OrdersStream(os.path.join(scratch, "orders_stream"))
    for upto in (2, 4):  # stop after half the files, then restart on the rest
        _landing(spark, src, files, landing, upto)
        source = feed.stream_files(spark, landing, schemas.SHOP_ORDERS, max_files_per_trigger=1)
        ost.run_orders_stream(spark, source, stream, reports=("monthly", "regional"), at=AT)
    like = ec.clean_orders(spark.createDataFrame([], raw.schema), AT)
    got = ost.silver_orders(spark, stream, spark.createDataFrame([], raw.schema), AT)
    assert rows_of(got) == rows_of(ec.clean_orders(raw, AT))
    master = ej.build_silver(ej.read_shop(spark, sf0001), AT).master
    month_state = ost.latest_snapshot(spark, stream.monthly, spark.createDataFrame([], ost.MONTH_STATE_SCHEMA))
    assert rows_of(ost.monthly_report(month_state)) == rows_of(ec.monthly_revenue(master))
    regional_like = ec.regional_sales(like)
    assert rows_of(ost.regional_snapshot(spark, stream, regional_like)) == rows_of(ec.regional_sales(master))


def test_feed_streams_match_batch(spark, sf0001, scratch):
    raw = spark.read.parquet(os.path.join(sf0001, "sales_versions.parquet"))
    # Replays arrive again in a later file, after newer versions.
    doubled = raw.unionByName(raw.where(F.col("ChangeID") % 3 == 0))
    src = os.path.join(scratch, "feed_split")
    _split(spark, doubled, src, 3)
    root = os.path.join(scratch, "feed_apply")
    source = feed.stream_files(spark, src, schemas.SALES_VERSIONS, max_files_per_trigger=1)
    feed.apply_feed(spark, source, root)
    want = inc.source_as_of(raw).select(*feed.REPLICA_COLUMNS)
    assert rows_of(feed.replica(spark, root)) == rows_of(want)

    droot = os.path.join(scratch, "feed_dedupe")
    feed.dedupe_feed(feed.stream_files(spark, src, schemas.SALES_VERSIONS, max_files_per_trigger=1), droot)
    assert rows_of(spark.read.parquet(os.path.join(droot, "log"))) == rows_of(inc.distinct_versions(raw))


def test_registered_streams_run(spark, sf0001):
    assert jobs.stream_late_change_alerts(spark, sf0001).count() >= 0
    totals = jobs.stream_store_hourly_totals(spark, sf0001)
    assert totals.columns == ["StoreCode", "hour_start", "amount", "versions"]
    mr = jobs.stream_monthly_revenue(spark, sf0001)
    assert rows_of(mr) == rows_of(ej.monthly_revenue_table(spark, sf0001))


@pytest.mark.parametrize("job,sql", [
    (jobs.stream_sales_feed_apply, jobs.SALES_FEED_REPLICA_SQL),
    (jobs.stream_feed_replay_dedupe, jobs.FEED_DISTINCT_VERSIONS_SQL),
    (jobs.stream_late_change_alerts, jobs.LATE_CHANGE_ALERTS_SQL),
])
def test_feed_jobs_match_sql(spark, sf001, job, sql):
    from .oracle import assert_same
    assert_same(job(spark, sf001), sf001, sql)


@pytest.fixture(scope="module")
def many_files(spark, sf0001, tmp_path_factory):
    """The raw tables of the streams, each stored as a folder of files."""
    root = tmp_path_factory.mktemp("many_files")
    for name in ("sales_versions", "shop_orders"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).repartition(3).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("job", [
    jobs.stream_feed_replay_dedupe,
    jobs.stream_late_change_alerts,
    jobs.stream_regional_sales,
    jobs.stream_store_hourly_totals,
    jobs.stream_monthly_revenue,
    jobs.stream_sales_feed_apply,
])
def test_streams_read_tables_of_many_files(spark, sf0001, many_files, job):
    got = rows_of(job(spark, many_files))
    assert got and got == rows_of(job(spark, sf0001))


@pytest.mark.parametrize("job", [
    jobs.stream_feed_replay_dedupe, jobs.stream_late_change_alerts, jobs.stream_regional_sales, jobs.stream_store_hourly_totals,
])
def test_streams_of_empty_tables_give_no_rows(spark, sf0001, tmp_path, job):
    for name in ("sales_versions", "shop_orders"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = job(spark, str(tmp_path))
    assert got.columns == job(spark, sf0001).columns and got.count() == 0


def test_hourly_totals_equal_brute_force_for_closed_hours(spark, sf0001):
    out = jobs.stream_store_hourly_totals(spark, sf0001)
    from .oracle import assert_same
    # One input file is one batch, so nothing is late; an hour is emitted once
    # the watermark (latest change time minus one day) has passed its end.
    sql = """
    WITH v AS (SELECT DISTINCT * FROM sales_versions WHERE UpdatedAt IS NOT NULL),
    w AS (SELECT max(UpdatedAt) - INTERVAL 1 DAY AS mark FROM v)
    SELECT StoreCode, date_trunc('hour', UpdatedAt) AS hour_start, CAST(sum(Amount) AS DECIMAL(38,2)) AS amount,
           count(*) AS versions
    FROM v, w GROUP BY StoreCode, date_trunc('hour', UpdatedAt), w.mark
    HAVING date_trunc('hour', UpdatedAt) + INTERVAL 1 HOUR <= w.mark
    """
    assert_same(out, sf0001, sql)


def test_compaction_keeps_results(spark, sf0001, scratch):
    raw = spark.read.parquet(os.path.join(sf0001, "shop_orders.parquet"))
    src = os.path.join(scratch, "orders_split_compact")
    _split(spark, raw, src, 5)
    stream = ost.OrdersStream(os.path.join(scratch, "orders_stream_compact"))
    source = feed.stream_files(spark, src, schemas.SHOP_ORDERS, max_files_per_trigger=1)
    ost.run_orders_stream(spark, source, stream, reports=("monthly", "regional"), at=AT, compact_every=2)
    assert ost.last_compaction(spark, stream) is not None
    like = spark.createDataFrame([], raw.schema)
    assert rows_of(ost.silver_orders(spark, stream, like, AT)) == rows_of(ec.clean_orders(raw, AT))
    master = ej.build_silver(ej.read_shop(spark, sf0001), AT).master
    month_state = ost.latest_snapshot(spark, stream.monthly, spark.createDataFrame([], ost.MONTH_STATE_SCHEMA))
    assert rows_of(ost.monthly_report(month_state)) == rows_of(ec.monthly_revenue(master))
    regional_like = ec.regional_sales(ec.clean_orders(like, AT))
    assert rows_of(ost.regional_snapshot(spark, stream, regional_like)) == rows_of(ec.regional_sales(master))


def test_order_reports_when_a_batch_takes_the_last_order(spark, tmp_path):
    """An order, its cancelled copy that replaces it, then another order; all made up for the test."""
    row = "{id}L AS OrderID, {customer}L AS CustomerID, 1L AS ProductID, date'2024-05-01' AS OrderDate, 1 AS Quantity, " \
          "{amount}BD AS NetAmount, '{status}' AS Status, 'Ohio' AS ShippingState, 'Card' AS PaymentMethod"
    batches = [dict(id=1, customer=9, amount="10.00", status="Shipped"), dict(id=1, customer=2, amount="10.00", status="Cancelled"),
               dict(id=2, customer=9, amount="5.00", status="Shipped")]
    stream, landing = ost.OrdersStream(str(tmp_path / "stream")), str(tmp_path / "landing")
    for batch in batches:
        order = spark.sql("SELECT " + row.format(**batch)).to(spark.createDataFrame([], schemas.SHOP_ORDERS).schema)
        order.coalesce(1).write.mode("append").parquet(landing)
        source = feed.stream_files(spark, landing, schemas.SHOP_ORDERS, max_files_per_trigger=1)
        ost.run_orders_stream(spark, source, stream, reports=("monthly", "regional"), at=AT)
        clean = ec.clean_orders(spark.read.parquet(landing), AT)
        state = ost.latest_snapshot(spark, stream.monthly, spark.createDataFrame([], ost.MONTH_STATE_SCHEMA))
        assert rows_of(ost.monthly_report(state)) == rows_of(ec.monthly_revenue(clean))
        report = ost.regional_snapshot(spark, stream, ec.regional_sales(clean).limit(0))
        assert rows_of(report) == rows_of(ec.regional_sales(clean))
