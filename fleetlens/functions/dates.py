"""Date parsing and calendar arithmetic as Spark column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.text import _col, strip

# ISO 8601 calendar date, optionally followed by a time of day (T or space separated,
# minutes required, seconds and up to six fractional digits optional).
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$"


def _parse_stripped(s: Column, fmt: str | None = None) -> Column:
    if fmt is not None:
        return F.try_to_timestamp(s, F.lit(fmt)).cast("timestamp_ntz")
    return F.when(s.rlike(ISO_DATETIME_PATTERN), s.try_cast("timestamp_ntz"))


def parse_date_lenient(col: Column | str, fmt: str | None = None) -> Column:
    """Stripped date text as ``timestamp_ntz``; anything unreadable gives NULL.

    By default the text must be an ISO date, optionally with a time. Blank text,
    day-first dates, words and impossible dates such as 2024-02-30 all give NULL. The
    pattern check keeps Spark's permissive cast (``'2024'``, ``'2024-1-5'``) out;
    ``try_cast`` then rejects dates that do not exist. ``fmt`` (a Spark datetime pattern
    such as ``'dd/MM/yyyy'``) reads one explicit format instead.
    """
    return _parse_stripped(strip(col), fmt)


def malformed_date(col: Column | str, fmt: str | None = None) -> Column:
    """True for non-blank text that is not a date (ISO by default, else ``fmt``)."""
    s = strip(col)
    return F.coalesce((s != F.lit("")) & _parse_stripped(s, fmt).isNull(), F.lit(False))


def parse_date_strict(col: Column | str, what: str = "date", fmt: str | None = None) -> Column:
    """As :func:`parse_date_lenient`, but malformed non-blank text fails the job.

    Written as ``coalesce(parsed, ...)`` so a valid value is parsed once; the blank and
    error checks run only for values that did not parse.
    """
    s = strip(col)
    failure = F.raise_error(F.concat(F.lit(f"malformed {what}: "), _col(col).cast("string")))
    fallback = F.when(F.coalesce(s == F.lit(""), F.lit(True)), F.lit(None)).otherwise(failure)
    return F.coalesce(_parse_stripped(s, fmt), fallback.cast("timestamp_ntz"))


def as_date(value: str | dt.date | None) -> Column:
    """A date parameter as a literal column; ``None`` means the session's current date."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def as_timestamp(value: str | dt.datetime) -> Column:
    """A naive timestamp parameter as a ``timestamp_ntz`` literal.

    Built from ISO text, so neither the machine's nor the session's time zone applies.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _forward_age(a: Column, b: Column) -> tuple[Column, Column]:
    """Total months and days from ``a`` to ``b`` for ``a <= b``."""
    borrow = (F.dayofmonth(b) < F.dayofmonth(a)).cast("int")
    months = (
        (F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a)) - borrow
    )
    days = F.dayofmonth(b) - F.dayofmonth(a) + borrow * F.dayofmonth(F.last_day(a))
    return months, days


def calendar_age(start: Column | str, as_of: Column | str) -> tuple[Column, Column, Column]:
    """Calendar age from ``start`` to ``as_of`` as (years, months, days) integer columns.

    For ``a <= b``: borrow a month when day(b) < day(a); the borrowed days are the length
    of **a's** month. For ``a > b`` the age from b to a, negated. NULL gives NULL.
    2024-01-15 to 2024-03-01 is 0 years, 1 month, 17 days.
    """
    a, b = _col(start), _col(as_of)
    fwd_m, fwd_d = _forward_age(a, b)
    back_m, back_d = _forward_age(b, a)
    forward = a <= b
    months = F.when(forward, fwd_m).otherwise(-back_m)
    days = F.when(forward, fwd_d).otherwise(-back_d)
    # Truncating division keeps years and months the same sign for negated ages.
    years = (months / 12).cast("int")
    rem = months - years * 12
    return years.cast("int"), rem.cast("int"), days.cast("int")


def month_start(col: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(_col(col).cast("date"), "month")
