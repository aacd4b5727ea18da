"""Date parsing and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO calendar date written exactly as four-digit year, two-digit month and
# two-digit day joined by hyphens.
ISO_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: Column | str) -> Column:
    """Parse text strictly as ``yyyy-MM-dd``; anything else gives NULL.

    Unpadded parts, other separators, surrounding spaces, empty text and
    impossible dates such as Feb 30 all give NULL, under ANSI mode too.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def year_of(c: Column | str) -> Column:
    return F.year(_col(c)).cast("int")


def month_of(c: Column | str) -> Column:
    return F.month(_col(c)).cast("int")


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so whole-month differences are plain subtraction."""
    return _col(year) * F.lit(12) + _col(month) - F.lit(1)


def micros_between(start: str, end: str) -> Column:
    """Microseconds from one time without time zone to another, whatever the session's time zone."""
    lag = F.col(end) - F.col(start)
    part = lambda name: F.extract(F.lit(name), lag).cast("decimal(20,6)")
    seconds = part("DAY") * F.lit(86_400) + part("HOUR") * F.lit(3_600) + part("MINUTE") * F.lit(60) + part("SECOND")
    return (seconds * F.lit(1_000_000)).cast("bigint")
