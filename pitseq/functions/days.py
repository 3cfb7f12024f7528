"""Day and time helpers that do not depend on the session time zone.

Every source files its rows under a text day such as ``dt=2025-08-15`` or a
bare ``2025-08-15``. A day is only valid when, after removing one leading
``dt=``, the rest is exactly a ``YYYY-MM-DD`` calendar date; anything else
(other case, spaces, other separators, impossible dates) is null.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a valid day once one leading "dt=" is removed: digits as '#'.
DAY_MASK = "####-##-##"
PREFIX = "dt="

MICROS_PER_DAY = 86_400_000_000

_ISO_DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def parse_day(col: Column | str) -> Column:
    """The DATE a ``dt`` text names, or null when it is not a valid day.

    One leading ``dt=`` is removed; the rest must have exactly the shape
    ``YYYY-MM-DD`` in ASCII digits (checked by mapping digits to '#', which
    is much cheaper per row than a regular expression) and be a real
    calendar date (``try_cast`` gives null for 2025-02-30).
    """
    c = F.col(col) if isinstance(col, str) else col
    rest = F.when(c.startswith(PREFIX), c.substr(len(PREFIX) + 1, 1 << 30)).otherwise(c)
    return F.when(F.translate(rest, "0123456789", "##########") == F.lit(DAY_MASK), rest.try_cast("date"))


def day_texts(day: _dt.date) -> list[str]:
    """The only two ``dt`` texts that parse to ``day``; usable as a pushed-down IN filter."""
    iso = day.isoformat()
    return [f"dt={iso}", iso]


def day_text_between(col: Column | str, since: _dt.date | None, before: _dt.date | None) -> Column:
    """True for every text of a day with since <= day < before, and for some texts of no day.

    Plain comparisons, so that file scans can skip by them; ``parse_day``
    has to decide afterwards.
    """
    c = F.col(col) if isinstance(col, str) else col
    forms = []
    for prefix in (PREFIX, ""):
        form = c >= F.lit(prefix + (since.isoformat() if since else "0"))
        forms.append(form & (c < F.lit(prefix + before.isoformat())) if before else form)
    return forms[0] | forms[1]


def utc_midnight(date_col: Column | str) -> Column:
    """Midnight UTC at the start of a DATE, as a TIMESTAMP instant."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.timestamp_micros(F.unix_date(c).cast("long") * F.lit(MICROS_PER_DAY))


def utc_date(ts_col: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP instant."""
    c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_start_micros(day: _dt.date) -> int:
    """Microseconds since the epoch at midnight UTC starting ``day``."""
    return (day - _dt.date(1970, 1, 1)).days * MICROS_PER_DAY


def as_day(value: str | _dt.date, name: str = "day") -> _dt.date:
    """Validate a day parameter; raises ValueError for anything but YYYY-MM-DD."""
    if isinstance(value, _dt.datetime):
        raise ValueError(f"{name} must be a date, not a datetime: {value!r}")
    if isinstance(value, _dt.date):
        return value
    if not isinstance(value, str) or not _ISO_DAY.fullmatch(value):
        raise ValueError(f"{name} must be a YYYY-MM-DD date, got {value!r}")
    try:
        return _dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"{name} is not a calendar date: {value!r}") from exc


def day_range(first: str | _dt.date, last: str | _dt.date) -> list[_dt.date]:
    """All days from ``first`` to ``last`` inclusive; raises if the range is reversed."""
    a, b = as_day(first, "first"), as_day(last, "last")
    if b < a:
        raise ValueError(f"last day {b} is before first day {a}")
    return [a + _dt.timedelta(days=i) for i in range((b - a).days + 1)]


def positive(value: int, name: str) -> int:
    """Validate a count parameter such as N or S."""
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be an integer >= 1, got {value!r}")
    return value
