"""Shared constants and small helpers for clocks and sizes."""

from __future__ import annotations

from datetime import datetime, timezone

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_WEEK = 604_800_000_000

# The reference clock of the shipped order data: midnight UTC after its last trading day.
DEFAULT_AS_OF = "2023-04-01T00:00:00+00:00"

# Largest rule or vocabulary table that may be broadcast or brought to the driver.
MAX_SMALL_TABLE_ROWS = 100_000


def as_of_micros(as_of: str | datetime | int) -> int:
    """Return an instant as microseconds since the epoch.

    Accepts epoch microseconds, an aware ``datetime`` or ISO-8601 text. Naive values are
    read as UTC so that results never depend on the machine's zone.
    """
    if isinstance(as_of, int):
        return as_of
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    delta = as_of - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
