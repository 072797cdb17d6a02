"""Reading raw feed text as typed values.

Every feed column arrives as text. These expressions never raise: malformed
text, impossible dates and numbers too large for the target type become null,
which is what the cleansing rules then filter on.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
SCORE_TYPE = "decimal(5,2)"

# A strict calendar date: four-digit year, two-digit month and day, hyphen separated.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_date_col(value) -> Column:
    """A date literal or column: accepts ``datetime.date``, ``'yyyy-MM-dd'`` text or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, _dt.date):
        return F.lit(value)
    return F.lit(_dt.date.fromisoformat(str(value)))


def parse_money(col: Column | str, absolute: bool = False) -> Column:
    """Money text -> decimal(18,2), half up.

    Every comma is removed first (so ``12,50`` reads 1250.00 and ``1.234,56``
    reads 1.23); surrounding white space is ignored; malformed or too large
    text is null. ``absolute`` drops the sign, as transaction amounts do.
    """
    value = F.regexp_replace(_c(col), ",", "").try_cast(MONEY_TYPE)
    return F.abs(value) if absolute else value


def parse_score(col: Column | str) -> Column:
    """Fraud score text -> decimal(5,2), half up; commas are not removed, so ``0,85`` is null."""
    return _c(col).try_cast(SCORE_TYPE)


def parse_date(col: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` date; anything else (time part, other layouts, impossible days) is null."""
    c = _c(col)
    return F.when(c.rlike(STRICT_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
