"""Column expressions: conversions, phone cleaning, keys and dates.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comtam.session import LOCAL_TZ

# Characters a hand-typed phone number may carry that are not part of it:
# ASCII whitespace, parentheses, plus and minus. Dots are kept.
PHONE_NOISE = r"[\s()+\-]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros_to_timestamp(c) -> Column:
    """Epoch microseconds, possibly held as text, as a timestamp; bad input is null."""
    return F.timestamp_micros(_col(c).try_cast("long"))


def string_to_decimal(c, precision: int = 10, scale: int = 0) -> Column:
    """Money sent as text. Rounds half up; malformed or too wide values are null."""
    return _col(c).try_cast(T.DecimalType(precision, scale))


def normalize_phone(c, country_code: str = "84") -> Column:
    """Strip typing noise, then turn a leading country code into a trunk ``0``."""
    stripped = F.regexp_replace(_col(c), PHONE_NOISE, "")
    return F.regexp_replace(stripped, f"^{country_code}", "0")


def mask_phone(c) -> Column:
    """First three characters, ``****``, last three. Display masking only:
    values of six characters or fewer are not hidden."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.left(c, F.lit(3)), F.lit("****"), F.right(c, F.lit(3)))
    )


def surrogate_key(*cols) -> Column:
    """MD5 hex of the parts joined by ``|``; timestamps use Spark's text form
    (``yyyy-MM-dd HH:mm:ss`` plus trailing-zero-trimmed fraction)."""
    return F.md5(F.concat_ws("|", *[_col(c).cast("string") for c in cols]))


def date_key(c) -> Column:
    """The day of a date or timestamp as an integer ``yyyyMMdd``."""
    return F.date_format(_col(c), "yyyyMMdd").cast("int")


def local_wall_clock(c, tz: str = LOCAL_TZ) -> Column:
    """A UTC instant as the wall-clock time of ``tz`` (session zone UTC)."""
    return F.from_utc_timestamp(_col(c), tz)


def business_date(c, tz: str = LOCAL_TZ) -> Column:
    """The calendar date of a UTC instant in ``tz``; rolls over at 17:00 UTC for UTC+7."""
    return F.to_date(local_wall_clock(c, tz))


def month_text(c) -> Column:
    return F.date_format(_col(c), "yyyy-MM")
