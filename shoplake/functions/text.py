"""Text normalisation and parsing of dates sent as text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def title_case(x) -> Column:
    """Upper-case each white-space-separated word's first letter, lower-case the rest, keep spacing."""
    c = _c(x)
    # initcap only knows spaces as gaps, so other white space gets one for the while.
    spaced = F.regexp_replace(c, r"([\t-\r])", "$1 ")
    return F.when(c.rlike(r"[\t-\r]"), F.regexp_replace(F.initcap(spaced), r"([\t-\r]) ", "$1")).otherwise(F.initcap(c))


def blank_to_default(x, default: str = "other") -> Column:
    """A null or all-space value becomes ``default``; anything else is kept untrimmed."""
    c = _c(x)
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit(default)).otherwise(c)


def full_name(first, last) -> Column:
    """First and last name joined by one space, skipping a null part, then title-cased."""
    return title_case(F.concat_ws(" ", _c(first), _c(last)))


def category_label(name, slug) -> Column:
    """The looked-up category name, else the slug with hyphens as spaces, title-cased."""
    return F.coalesce(_c(name), title_case(F.regexp_replace(_c(slug), "-", " ")))


def parse_ymd_date(x) -> Column:
    """``yyyy-M-d`` text (month and day with or without a leading zero) as a date; else null."""
    c = _c(x)
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
        F.try_to_date(c, "yyyy-M-d"),
    )


# ISO-8601 instant: date, 'T', time with optional fraction, and a zone (Z or +hh:mm).
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"
)


def parse_iso_instant(x) -> Column:
    """An ISO-8601 instant as a timestamp; null when null, zone-less or not a real time."""
    c = _c(x)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp"))


def optional_column(df: DataFrame, name: str, alias: str | None = None, dtype: str = "string") -> Column:
    """The top-level column ``name`` cast to ``dtype`` if the frame has it, else a typed null.

    Lets a projection survive a batch in which the source left a field out.
    """
    target = alias or name
    if name in df.columns:
        return F.col(name).try_cast(dtype).alias(target)
    return F.lit(None).cast(dtype).alias(target)
