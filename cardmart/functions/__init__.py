"""Column expressions: parsing raw text, normalising text and the business rules."""

from cardmart.functions.parsing import as_date_col, parse_date, parse_money, parse_score
from cardmart.functions.text import title_case, trim_spaces, trim_upper, trim_lower
from cardmart.functions import rules

__all__ = [
    "as_date_col",
    "parse_date",
    "parse_money",
    "parse_score",
    "title_case",
    "trim_spaces",
    "trim_upper",
    "trim_lower",
    "rules",
]
