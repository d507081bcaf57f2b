"""Event-countdown and ride-condition features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for "no event ahead" in minutes: a missing countdown counts as this far away.
NO_EVENT_MINUTES = 240.0

SEGMENTS = ("ALL_EVENTS", "P1_NIGHT", "NO_EVENTS", "OTHER")


def time_to_next_event(*countdowns: Column, cap: float = NO_EVENT_MINUTES, future_only: bool = False) -> Column:
    """least(coalesce(c, cap) for each countdown, cap).

    By default a passed event (negative countdown) wins, as the historic feature did;
    ``future_only`` ignores negative countdowns instead.
    """
    parts = []
    for c in countdowns:
        v = F.when(c >= 0, c) if future_only else c
        parts.append(F.coalesce(v.cast("double"), F.lit(cap)))
    return F.least(*parts, F.lit(cap))


def nearest_event(*countdowns: Column) -> Column:
    """Smallest absolute non-null countdown; null when all are null."""
    return F.least(*[F.abs(c.cast("double")) for c in countdowns])


def within(value: Column, minutes: float) -> Column:
    """1 when value <= minutes, 0 otherwise (also when null)."""
    return F.when(value <= minutes, 1).otherwise(0)


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when it is false or unknown."""
    return F.when(cond, 1).otherwise(0)


def load_ratio(wait: Column, capacity: Column) -> Column:
    """wait / (capacity + 1); null when either is null or the divisor is 0."""
    return F.try_divide(wait.cast("double"), capacity.cast("double") + 1.0)


def null_pattern_segment(a: Column, b: Column, c: Column) -> Column:
    """Segment of a row by which of three countdowns are present.

    ALL_EVENTS when all three; P1_NIGHT when (a or c) and not b; NO_EVENTS when none;
    OTHER for the remaining patterns (b present with a or c missing).
    """
    ha, hb, hc = a.isNotNull(), b.isNotNull(), c.isNotNull()
    return (F.when(ha & hb & hc, "ALL_EVENTS")
            .when((ha | hc) & ~hb, "P1_NIGHT")
            .when(~ha & ~hb & ~hc, "NO_EVENTS")
            .otherwise("OTHER"))


# Countdowns that each segment's models may use.
SEGMENT_COUNTDOWNS = {
    "ALL_EVENTS": ("time_to_parade_1", "time_to_parade_2", "time_to_night_show"),
    "P1_NIGHT": ("time_to_parade_1", "time_to_night_show"),
    "NO_EVENTS": (),
    "OTHER": (),
}
