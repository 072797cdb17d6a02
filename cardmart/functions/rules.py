"""Business rules of the card pipeline as column expressions.

Thresholds are parameters; their defaults are the rules the pipeline ships with.
Comparisons keep SQL's three-valued logic: a null input gives a null flag
unless a rule says otherwise.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmart.functions.parsing import as_date_col

# Age bands: below 25 is Youth, up to 45 Adult, older Senior.
YOUTH_BELOW = 25
ADULT_UP_TO = 45
# Card tiers by credit limit.
PLATINUM_FROM = 100000
GOLD_FROM = 50000
# Share of the credit limit reported as available credit.
AVAILABLE_SHARE = Decimal("0.8")
# Fraud rule: amount strictly above 10000 or score strictly above 0.80.
FRAUD_AMOUNT_ABOVE = 10000
FRAUD_SCORE_ABOVE = Decimal("0.80")
# Spend bands: below 100 Low, up to 500 Medium, else High.
LOW_SPEND_BELOW = 100
MEDIUM_SPEND_UP_TO = 500
HIGH_VALUE_FROM = 5000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def age(dob: Column | str, as_of) -> Column:
    """Whole years between the birth year and the as-of year; birthdays are ignored."""
    return (F.year(as_date_col(as_of)) - F.year(_c(dob))).cast("int")


def age_group(age_col: Column | str) -> Column:
    a = _c(age_col)
    return F.when(a < YOUTH_BELOW, "Youth").when(a <= ADULT_UP_TO, "Adult").otherwise("Senior")


def is_valid_email(email: Column | str) -> Column:
    """Contains ``@``; null stays null."""
    return _c(email).contains("@")


def card_tier(limit: Column | str) -> Column:
    lim = _c(limit)
    return F.when(lim >= PLATINUM_FROM, "Platinum").when(lim >= GOLD_FROM, "Gold").otherwise("Silver")


def is_expired(expiry: Column | str, as_of) -> Column:
    """Expired strictly before the as-of date: a card is valid on its expiry day."""
    return _c(expiry) < as_date_col(as_of)


def available_credit(limit: Column | str) -> Column:
    return (_c(limit) * F.lit(AVAILABLE_SHARE)).cast("decimal(18,2)")


def is_high_risk(level: Column | str) -> Column:
    return _c(level) == F.lit("HIGH")


def merchant_segment(category: Column | str) -> Column:
    cat = _c(category)
    return F.when(cat == "TRAVEL", "Premium").when(cat == "GAMBLING", "Risky").otherwise("Standard")


def is_fraud(amount: Column | str, score: Column | str) -> Column:
    """Three-valued OR: a null score with an amount at or below the limit gives null."""
    return (_c(amount) > F.lit(FRAUD_AMOUNT_ABOVE)) | (_c(score) > F.lit(FRAUD_SCORE_ABOVE))


def spend_category(amount: Column | str) -> Column:
    a = _c(amount)
    return (
        F.when(a < LOW_SPEND_BELOW, "Low Spend")
        .when(a <= MEDIUM_SPEND_UP_TO, "Medium Spend")
        .otherwise("High Spend")
    )


def is_high_value(amount: Column | str) -> Column:
    return _c(amount) >= F.lit(HIGH_VALUE_FROM)


def transaction_hour(date_col: Column | str) -> Column:
    """Hour of the parsed transaction date; the feed carries dates only, so this is 0."""
    return F.hour(_c(date_col).cast("timestamp")).cast("int")


def day_name(date_col: Column | str) -> Column:
    """Full English weekday name (Monday ... Sunday)."""
    return F.date_format(_c(date_col), "EEEE")


def date_key(date_col: Column | str) -> Column:
    """``yyyyMMdd`` as an integer."""
    d = _c(date_col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def is_weekend(date_col: Column | str) -> Column:
    return F.dayofweek(_c(date_col)).isin(1, 7)


def record_status(is_current: Column | str) -> Column:
    return F.when(_c(is_current), "Active").otherwise("Expired")


def rate_pct(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator x 100`` for row counts, rounded half up to 2 decimals.

    Computed in integer arithmetic, so halves round up exactly instead of
    depending on how a double represents them; null when the denominator is 0.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    hundredths = F.floor((n * 20000 + d) / (d * 2))
    return F.when(d > 0, hundredths / F.lit(100.0))


def ratio_pct(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """``numerator / denominator x 100`` for decimal measures, rounded half up; null on a zero denominator."""
    scaled = numerator.cast("decimal(38,8)") * 100
    return F.round(F.try_divide(scaled, denominator.cast("decimal(38,8)")), digits).cast("double")


def mean_half_up(col: Column | str, digits: int) -> Column:
    """Mean of a decimal column rounded half up to ``digits`` decimals, in one rounding step.

    ``avg`` on decimals rounds its result to six decimals first, which can
    move a value across a half (0.2170497 -> 0.217050 -> 0.2171). Dividing the
    decimal sum by the count keeps enough digits for a single exact rounding;
    null when there are no values.
    """
    c = _c(col)
    return F.round(F.try_divide(F.sum(c), F.count(c).cast("decimal(20,0)")), digits)


def fraud_count(flag: Column | str = "IsFraud") -> Column:
    """Rows flagged as fraud; a null flag counts as not fraud."""
    return F.count_if(F.coalesce(_c(flag), F.lit(False)))
