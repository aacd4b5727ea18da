"""Audit reports: duplicates, orphans, bad dates, status spellings, quarantines."""

from __future__ import annotations

import pytest

from ledgerline.plans import audits, retail
from ledgerline.plans import ecommerce_jobs as ej

from .oracle import assert_same

CASES = [
    (audits.duplicate_key_report, audits.DUPLICATE_KEY_REPORT_SQL),
    (audits.orphan_order_report, audits.ORPHAN_ORDER_REPORT_SQL),
    (audits.registration_date_audit, audits.REGISTRATION_DATE_AUDIT_SQL),
    (audits.order_status_profile, audits.ORDER_STATUS_PROFILE_SQL),
    (audits.orders_quarantine, audits.ORDERS_QUARANTINE_SQL),
    (audits.customers_quarantine, audits.CUSTOMERS_QUARANTINE_SQL),
    (audits.retail_sales_quarantine, retail.RETAIL_SALES_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_quarantine_and_clean_partition_the_input(spark, odd):
    raw = ej.read_shop(spark, odd)
    clean = ej.clean_orders_table(spark, odd).count()
    assert clean + audits.orders_quarantine(spark, odd).count() == raw.orders.count()
    clean_c = ej.clean_customers_table(spark, odd).count()
    assert clean_c + audits.customers_quarantine(spark, odd).count() == raw.customers.count()
