"""Text standardisation used by the cleaning steps.

``trim`` removes only the ordinary space (U+0020) at both ends; tabs and
no-break spaces stay. Title case upper-cases the first character and every
character that follows a space, and lower-cases the rest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove U+0020 at both ends only."""
    return F.trim(_col(c))


def title_case(c: Column | str) -> Column:
    """Upper-case after a space or at the start, lower-case elsewhere.

    Four letters that join two, such as ``ǆ``, have a title form besides their
    upper-case form; they take the upper-case one.
    """
    return F.translate(F.initcap(_col(c)), "ǅǈǋǲ", "ǄǇǊǱ")


def title_trim(c: Column | str) -> Column:
    """Title case, then trim spaces: how names, places and labels are tidied."""
    return trim_spaces(title_case(c))


def upper_trim(c: Column | str) -> Column:
    """Upper case, then trim spaces: how codes and flags are tidied."""
    return trim_spaces(F.upper(_col(c)))


def digit_shape(c: Column | str) -> Column:
    """Replace every ASCII digit with ``9`` to expose the layout of a value."""
    return F.regexp_replace(_col(c), "[0-9]", "9")
