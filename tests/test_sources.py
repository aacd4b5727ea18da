"""Sinks and size checks."""

from __future__ import annotations

import pytest

from ledgerline.sources.sinks import partitioned_overwrite, table_overwrite, table_row_counts

from .oracle import rows_of


def test_partitioned_rewrite_drops_values_no_longer_present(spark):
    first = spark.createDataFrame([("A", 1), ("B", 2), ("N/A", 3)], "state string, v int")
    partitioned_overwrite(first, "layout_check", ["state"], namespace="sink_test")
    second = spark.createDataFrame([("A", 10)], "state string, v int")
    name = partitioned_overwrite(second, "layout_check", ["state"], namespace="sink_test")
    assert rows_of(spark.read.table(name).select("state", "v")) == [("A", 10)]


def test_overwrite_replaces_and_counts(spark):
    name = table_overwrite(spark.range(5), "count_check", namespace="sink_test")
    name = table_overwrite(spark.range(3), "count_check", namespace="sink_test")
    assert [tuple(r) for r in table_row_counts(spark, [name]).collect()] == [("count_check", 3)]


def test_a_failed_rewrite_leaves_the_old_table(spark):
    name = table_overwrite(spark.range(5), "failed_check", namespace="sink_test")
    broken = spark.range(3).selectExpr("if(id = 2, cast(raise_error('stop') as bigint), id) AS id")
    with pytest.raises(Exception, match="stop"):
        table_overwrite(broken, "failed_check", namespace="sink_test")
    assert spark.read.table(name).count() == 5
    assert spark.read.table(table_overwrite(spark.range(2), "failed_check", namespace="sink_test")).count() == 2
