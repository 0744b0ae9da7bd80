"""Time expressions that never depend on the session time zone.

Sale instants arrive as local text with an offset (``2022-05-01 19:04:11+08:00``), a ``Z``
suffix, optional fractions of a second, or no zone at all. Each is turned into an instant by
stating its offset explicitly, so the result is the same in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.config import MICROS_PER_WEEK

_OFFSET_AT_END = r"[+-][0-9]{2}:[0-9]{2}$"
_INSTANT_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"


def parse_instant(text: Column) -> Column:
    """Parse local time text with an optional offset into a UTC instant; bad text gives NULL."""
    t = F.trim(text)
    explicit = (
        F.when(t.rlike(_OFFSET_AT_END), t)
        .when(t.endswith("Z"), F.concat(F.regexp_replace(t, "Z$", ""), F.lit("+00:00")))
        .otherwise(F.concat(t, F.lit("+00:00")))
    )
    return F.try_to_timestamp(explicit, F.lit(_INSTANT_FORMAT))


def parse_naive_as_utc(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` with no zone as a UTC instant.

    A date alone means midnight. Text that fits neither shape gives NULL.
    """
    t = F.trim(text)
    full = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.concat(t, F.lit(" 00:00:00"))).otherwise(t)
    return F.try_to_timestamp(F.concat(full, F.lit("+00:00")), F.lit(_INSTANT_FORMAT))


def hour_as_written(text: Column) -> Column:
    """The hour printed in local time text, before any zone conversion."""
    hour = F.regexp_extract(text, r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([0-9]{2})", 1)
    return F.when(hour != "", hour.cast("int"))


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of an instant."""
    return F.unix_micros(ts)


def age_micros(as_of_us: int, ts: Column) -> Column:
    """Microseconds from an instant to the clock ``as_of_us``; NULL stays NULL."""
    return F.lit(as_of_us) - F.unix_micros(ts)


def to_weeks(duration_us: Column) -> Column:
    """A duration in microseconds as fractional weeks."""
    return duration_us.cast("double") / F.lit(float(MICROS_PER_WEEK))


def instant_literal(as_of_us: int) -> Column:
    """An instant literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(as_of_us))


def midnight_after(day: Column) -> Column:
    """Midnight UTC at the start of the day after a date."""
    return F.timestamp_micros((F.unix_date(day).cast("long") + 1) * F.lit(86_400_000_000))


def weekday_monday_zero(day: Column) -> Column:
    """Day of week with Monday as 0 and Sunday as 6."""
    return F.weekday(day)


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant, whatever the session time zone."""
    hour_us = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(hour_us)).cast("long") * F.lit(hour_us))


def parse_day(text: Column) -> Column:
    """A ``YYYY-MM-DD`` day; text of another shape gives NULL rather than an error."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
