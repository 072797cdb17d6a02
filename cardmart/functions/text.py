"""Text normalisation used by the cleansing rules.

Trimming removes the space character only, at both ends; tabs and other white
space are kept, so a padded value with a tab stays distinct from the clean one.
Title case upper-cases the first character of each space-separated word and
lower-cases the rest (``dis-chem`` -> ``Dis-chem``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_spaces(col: Column | str) -> Column:
    return F.trim(_c(col))


def title_case(col: Column | str) -> Column:
    return F.initcap(F.trim(_c(col)))


def trim_upper(col: Column | str) -> Column:
    return F.upper(F.trim(_c(col)))


def trim_lower(col: Column | str) -> Column:
    return F.lower(F.trim(_c(col)))
