"""Date expressions that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchcredit.functions.text import strip_ws

# Year-month-day with a four-digit year and one- or two-digit month and day,
# optionally followed by a space or 'T' and a time of day.
_ISO_DAY = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T]([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?$"


def iso_date_or_null(text: Column) -> Column:
    """The calendar day of an ISO-style date text; NULL for other layouts or impossible days."""
    stripped = strip_ws(text)
    ok = stripped.rlike(_ISO_DAY)
    y = F.regexp_extract(stripped, _ISO_DAY, 1)
    m = F.lpad(F.regexp_extract(stripped, _ISO_DAY, 2), 2, "0")
    d = F.lpad(F.regexp_extract(stripped, _ISO_DAY, 3), 2, "0")
    return F.when(ok, F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd"))


def week_start(day: Column) -> Column:
    """The Monday on or before the given date."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def minutes_since_epoch(ts: Column) -> Column:
    """Whole minutes since 1970-01-01 00:00 for a wall-clock (NTZ) timestamp."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 1440 + F.hour(ts) * 60 + F.minute(ts)
