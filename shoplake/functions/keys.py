"""Surrogate and natural keys, and time-zone-independent renderings of instants."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def sales_line_id(cart_id, product_id) -> Column:
    """Cart and product id as decimal text joined by '-'."""
    return F.concat_ws("-", _c(cart_id).cast("string"), _c(product_id).cast("string"))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_timestamp_text(ts) -> Column:
    """An instant as UTC text ``yyyy-MM-dd HH:mm:ss[.fraction]``, trailing zeros of the fraction dropped.

    Built from the epoch microseconds so that the session time zone plays no part.
    """
    micros = F.unix_micros(_c(ts))
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    of_day = micros - days * F.lit(_MICROS_PER_DAY)
    secs = F.floor(of_day / F.lit(1_000_000))
    frac = (of_day - secs * F.lit(1_000_000)).cast("int")
    hh = F.lpad(F.floor(secs / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor((secs % 3600) / 60).cast("string"), 2, "0")
    ss = F.lpad((secs % 60).cast("string"), 2, "0")
    date_text = F.date_from_unix_date(days.cast("int")).cast("string")
    frac_text = F.when(
        frac > 0, F.concat(F.lit("."), F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", ""))
    ).otherwise(F.lit(""))
    return F.when(
        micros.isNotNull(),
        F.concat(date_text, F.lit(" "), hh, F.lit(":"), mm, F.lit(":"), ss, frac_text),
    )


def review_id(product_id, email, ts) -> Column:
    """SHA-256 hex of product id, reviewer email and UTC review time joined by '|', nulls skipped."""
    return F.sha2(
        F.concat_ws("|", _c(product_id).cast("string"), _c(email), utc_timestamp_text(ts)),
        256,
    )


def row_fingerprint(*cols) -> list[Column]:
    """Two independently seeded 64-bit hashes of whole rows, as columns ``_fp1`` and ``_fp2``.

    The row is first written as JSON text (field names included, timestamps to
    the microsecond), so a value moving between columns or nested fields
    changes the text; hashing columns directly would not see that, because a
    null column adds nothing to the hash. Deduplicating on the pair lets a
    shuffle carry 16 bytes per row rather than every column; with 128 bits a
    collision among 10^12 rows has a probability near 10^-15.
    """
    c = [F.col(x) if isinstance(x, str) else x for x in cols]
    text = F.to_json(F.struct(*c), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return [F.xxhash64(text).alias("_fp1"), F.xxhash64(F.lit("second seed"), text).alias("_fp2")]
