"""Command line and session-setting independence."""

from __future__ import annotations

import os

from ledgerline.__main__ import JOBS, main
from ledgerline.plans import ecommerce_jobs as ej
from ledgerline.plans import incremental_jobs as ij

from .oracle import assert_same, rows_of


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_job_writes_its_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "cli-monthly")
    assert main(["monthly_revenue", "--source", sf0001, "--output", out]) == 0
    assert rows_of(spark.read.parquet(out)) == rows_of(ej.monthly_revenue_table(spark, sf0001))


def test_loads_do_not_depend_on_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert_same(ij.incremental_sales_load(spark, sf001), sf001, ij.INCREMENTAL_SALES_LOAD_SQL)
        assert_same(ij.copy_changed_rows(spark, sf001), sf001, ij.COPY_CHANGED_ROWS_SQL)
        assert_same(ij.feed_commit_lag(spark, sf001), sf001, ij.FEED_COMMIT_LAG_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
