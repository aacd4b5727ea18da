"""Month-end close, roll back of loads, the retail star and the profile of raw tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import monthly_close, profile, retail, retail_star, rollback
from ledgerline.session import audit_time

from .oracle import assert_same, duck, rows_of

CASES = [
    (monthly_close.monthly_close_run, monthly_close.MONTHLY_CLOSE_RUN_SQL),
    (retail_star.retail_star_schema_run, retail_star.RETAIL_STAR_SCHEMA_RUN_SQL),
    (rollback.load_rollback_and_catch_up, rollback.LOAD_ROLLBACK_AND_CATCH_UP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[case[0].__name__ for case in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same(job(spark, source), source, sql)


def test_closed_months_stay_as_they_were(spark, sf0001, scratch):
    """A call with later changes adds their months and does not touch the files of earlier ones."""
    folder, state = os.path.join(scratch, "until_may"), os.path.join(scratch, "book")
    for name, time in (("sales_versions", "CommittedAt"), ("sales_deletions", "DeletedAt")):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        rows.where(F.col(time) < "2024-05-20").write.parquet(f"{folder}/{name}.parquet")
    early = rows_of(monthly_close.monthly_close_run(spark, folder, state))
    files = {file for file in spark.read.parquet(f"{state}/close").where("Month < 5").inputFiles() if "Month=5" not in file}
    late = monthly_close.monthly_close_run(spark, sf0001, state)
    assert set(early) - {row for row in early if row[:2] == (2024, 5)} < set(rows_of(late))
    assert files and files < set(spark.read.parquet(f"{state}/close").inputFiles())
    assert_same(late, sf0001, monthly_close.MONTHLY_CLOSE_RUN_SQL)


def test_star_gives_back_the_clean_sales(spark, odd):
    clean = retail.clean_sales(retail.read_sales(spark, odd), audit_time())
    tables = retail_star.star_tables(clean)
    joined = tables[retail_star.FACTS]
    for name, (key, _) in retail_star.DIMENSIONS.items():
        assert tables[name].count() == tables[name].select(key).distinct().count()
        joined = joined.join(tables[name], key)
    columns = [name for name in clean.columns if name != "ProcessedAt"]
    assert rows_of(joined.select(columns)) == rows_of(clean.select(columns))


def test_profile_of_made_up_rows(spark):
    time = dt.datetime(2024, 1, 2, 3, 4, 5)
    rows = [(10, Decimal("2.50"), "b", time), (9, Decimal("-3.00"), "B", time.replace(microsecond=250_000)), (9, None, "", None), (None, None, "b", None)]
    df = spark.createDataFrame(rows, "whole int, amount decimal(18,2), `odd.name` string, time timestamp_ntz")
    found = {row[0]: tuple(row)[1:] for row in profile.column_profile(df).collect()}
    assert found == {
        "whole": (4, 1, 2, "9", "10", "9", 2),
        "amount": (4, 2, 2, "-3.00", "2.50", "-3.00", 1),
        "odd.name": (4, 0, 3, "", "b", "b", 2),
        "time": (4, 2, 2, "2024-01-02 03:04:05", "2024-01-02 03:04:05.25", "2024-01-02 03:04:05", 1),
    }
    assert {tuple(row)[1:] for row in profile.column_profile(df.limit(0)).collect()} == {(0, 0, 0, None, None, None, 0)}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_profile_of_raw_tables(spark, request, folder):
    source, expected = request.getfixturevalue(folder), []
    con = duck(source)
    for table in profile.RAW_TABLES:
        for name, *_ in con.execute(f"DESCRIBE {table}").fetchall():
            counts = Counter(dict(con.execute(f'SELECT "{name}", count(*) FROM {table} GROUP BY 1').fetchall()))
            gaps = counts.pop(None, 0)
            top = min(counts, key=lambda value: (-counts[value], value), default=None)
            expected.append((table, name, counts.total() + gaps, gaps, len(counts), counts[top]))
    found = profile.raw_table_profile(spark, source)
    assert rows_of(found.select("table_name", "column_name", "row_count", "null_count", "distinct_count", "top_count")) == sorted(expected)
