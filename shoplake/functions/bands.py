"""Threshold bands. Null inputs fall into the last band on purpose."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stock thresholds of the inventory bands: at most 10 is low, at most 50 is watched.
LOW_STOCK_MAX = 10
WATCH_STOCK_MAX = 50


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def inventory_risk(stock, low_max: int = LOW_STOCK_MAX, watch_max: int = WATCH_STOCK_MAX) -> Column:
    """LOW_STOCK, WATCH or HEALTHY; a null stock is HEALTHY."""
    s = _c(stock)
    return (
        F.when(s <= low_max, F.lit("LOW_STOCK"))
        .when(s <= watch_max, F.lit("WATCH"))
        .otherwise(F.lit("HEALTHY"))
    )


def age_group(age) -> Column:
    """Age bands 18-24, 25-34, 35-44, 45-54, 55+; under 18 joins 18-24, null joins 55+."""
    a = _c(age)
    return (
        F.when(a < 25, F.lit("18-24"))
        .when(a < 35, F.lit("25-34"))
        .when(a < 45, F.lit("35-44"))
        .when(a < 55, F.lit("45-54"))
        .otherwise(F.lit("55+"))
    )


def sentiment_label(rating) -> Column:
    """POSITIVE from 4 stars, NEUTRAL at 3, NEGATIVE otherwise (null included)."""
    r = _c(rating)
    return F.when(r >= 4, F.lit("POSITIVE")).when(r == 3, F.lit("NEUTRAL")).otherwise(F.lit("NEGATIVE"))


def discount_band(pct) -> Column:
    """Line discount band: none, 0-10, 10-20, 20+, negative or unknown."""
    p = _c(pct)
    return (
        F.when(p.isNull(), F.lit("unknown"))
        .when(p < 0, F.lit("negative"))
        .when(p == 0, F.lit("none"))
        .when(p <= 10, F.lit("0-10"))
        .when(p <= 20, F.lit("10-20"))
        .otherwise(F.lit("20+"))
    )
