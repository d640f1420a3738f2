"""Money arithmetic.

Amounts are doubles, as the source sends them. Sums over many lines are taken
in decimal so that the result does not depend on partitioning or row order;
a double sum of the same lines can differ in the last bit between runs, which
flips a rounded cent. Rounding is half up on the decimal value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used for exact sums of money amounts (six places keep unrounded
# differences such as gross minus net exact to the micro-unit).
SUM_TYPE = "decimal(30,6)"

# Share of net line value counted as gross margin.
MARGIN_RATE = 0.35


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def round2(x) -> Column:
    """Round half up to two places and return a double."""
    return F.round(_c(x), 2).cast("double")


_MICRO = 1_000_000


def exact_sum(x) -> Column:
    """Exact sum of a double money column, as ``decimal(38,6)``; null when every value is null.

    Each value is taken in micro-units and split into whole units and the
    micro-unit remainder; both parts are summed as ``long`` (fast, map-side
    combinable, and independent of row order), then joined once per group.
    Whole units of a line stay far below 2^53, so the split is exact.
    """
    micros = F.rint(_c(x) * F.lit(float(_MICRO))).cast("long")
    whole = F.floor(micros / F.lit(_MICRO)).cast("long")
    rest = micros - whole * F.lit(_MICRO)
    return (
        F.sum(whole).cast("decimal(38,6)") + F.sum(rest).cast("decimal(38,6)") / F.lit(_MICRO).cast("decimal(38,6)")
    ).cast("decimal(38,6)")


def safe_ratio(num, den) -> Column:
    """num / den in decimal with 13 places, null when den is 0 or null.

    The operand types are chosen so that the quotient keeps its places: a wider
    numerator would leave six, and rounding those again can shift a cent.
    """
    n, d = _c(num), _c(den)
    return F.when(d != 0, n.cast("decimal(25,6)") / d.cast("decimal(22,6)"))


def net_unit_price(price, pct) -> Column:
    """price * (1 - pct / 100), rounded half up to cents."""
    return round2(_c(price) * (F.lit(1.0) - _c(pct) / F.lit(100.0)))


def discount_pct(gross, net) -> Column:
    """(gross - net) / gross * 100 rounded to cents when gross > 0, else 0.0."""
    g, n = _c(gross), _c(net)
    return F.when(g > 0, round2((g - n) / g * F.lit(100.0))).otherwise(F.lit(0.0))


def gross_margin_proxy(net) -> Column:
    """Net line value times the margin rate, rounded half up to cents."""
    return round2(_c(net) * F.lit(MARGIN_RATE))
