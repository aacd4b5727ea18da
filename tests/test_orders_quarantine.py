"""The quarantine of an order stream equals that of a batch run, in any order and across failures."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.audits import ORDERS_QUARANTINE_SQL
from ledgerline.sources import schemas
from ledgerline.streaming import feed, jobs
from ledgerline.streaming.quarantine import COPIES, OrdersQuarantine, repeat_copies

from .oracle import assert_same, duck_rows, rows_of


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_quarantine_matches_sql(spark, tables, request):
    source = request.getfixturevalue(tables)
    assert_same(jobs.stream_orders_quarantine(spark, source), source, ORDERS_QUARANTINE_SQL)


def test_batches_restart_and_repeated_batch(spark, odd, tmp_path):
    orders = spark.read.parquet(os.path.join(odd, "shop_orders.parquet"))
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    for part in range(3):  # each part arrives after the stream has stopped
        rows = orders.where(F.pmod(F.xxhash64("CustomerID", "Status"), F.lit(3)) == part)
        rows.coalesce(1).write.mode("append").parquet(landing)
        source = feed.stream_files(spark, landing, schemas.SHOP_ORDERS, max_files_per_trigger=1)
        quarantine = OrdersQuarantine(spark, root, source.schema, buckets=4)
        quarantine.run(source)
    expected = duck_rows(odd, ORDERS_QUARANTINE_SQL)
    assert rows_of(quarantine.read()) == expected
    assert quarantine.rows.read().agg(F.sum(COPIES)).first()[0] == orders.count()
    quarantine.add_batch(rows, quarantine.rows.latest()["batch"])  # as after a failure just before the end
    assert rows_of(quarantine.read()) == expected


def test_failure_between_the_two_tables(spark, odd, tmp_path, monkeypatch):
    orders = spark.read.parquet(os.path.join(odd, "shop_orders.parquet"))
    quarantine = OrdersQuarantine(spark, str(tmp_path), orders.schema, buckets=4)

    def fail(*args, **kwargs):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(quarantine.removed, "replace", fail)
        with pytest.raises(OSError):
            quarantine.add_batch(orders, 0)
    quarantine.add_batch(orders, 0)
    assert rows_of(quarantine.read()) == duck_rows(odd, ORDERS_QUARANTINE_SQL)


def test_many_copies_are_repeated_exactly(spark):
    rows = spark.createDataFrame([("a", 250_001), ("b", 100_000), ("c", 1)], f"name string, {COPIES} long")
    assert rows_of(repeat_copies(rows).groupBy("name").count()) == [("a", 250_001), ("b", 100_000), ("c", 1)]
