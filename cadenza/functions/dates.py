"""Date and time expressions.

Invoice times are timestamps without time zone.  A reporting date ``as_of``
replaces "today": analyses take it as a parameter so that a rerun gives the
same answer.  Day counts are calendar-day differences of dates, ignoring the
time of day.  Date windows are closed intervals whose bounds are taken at
00:00, so later times on the last day fall outside.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str | None


def _text(d: dt.date | str) -> str:
    return d.isoformat() if isinstance(d, dt.date) else str(d)


def as_of_date(as_of: DateLike) -> Column:
    """The reporting date as a date literal; today when ``as_of`` is None."""
    if as_of is None:
        return F.current_date()
    return F.lit(_text(as_of)).cast("date")


def midnight(d: dt.date | str) -> Column:
    """A date taken at 00:00, as a timestamp without time zone."""
    return F.lit(_text(d)).cast("date").cast("timestamp_ntz")


def in_window(ts: Column | str, window: tuple[DateLike, DateLike]) -> Column:
    """True when ``ts`` lies between the window's bounds at 00:00, both inclusive."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    lower, upper = window
    return ts.between(midnight(lower), midnight(upper))


def days_since(ts: Column | str, as_of: DateLike) -> Column:
    """Calendar days from the date of ``ts`` to ``as_of``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.datediff(as_of_date(as_of), F.to_date(ts))


def months_before(as_of: DateLike, months: int) -> Column:
    """``as_of`` minus whole calendar months (end of month clamped), at 00:00."""
    return F.add_months(as_of_date(as_of), -int(months)).cast("timestamp_ntz")


def month_label(ts: Column | str) -> Column:
    """The calendar month of a timestamp as 'yyyy-MM'; NULL for NULL."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "yyyy-MM")
