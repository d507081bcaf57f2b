"""Calendar features of a timestamp column, all native Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month groups of the season code: winter, autumn, spring, summer.
SEASON_MONTHS = {0: (12, 1, 2), 1: (9, 10, 11), 2: (3, 4, 5), 3: (6, 7, 8)}
# Months flagged as school-holiday months.
VACATION_MONTHS = (2, 4, 7, 8, 12)
# Inclusive year*100+month range of the exceptional period flag.
PERIOD_RANGE = (202001, 202205)


def weekday(ts: Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(ts)


def minute_of_day(ts: Column) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)


def is_weekend(ts: Column) -> Column:
    return (weekday(ts) >= 5).cast("int")


def cyclical(value: Column, period: float) -> tuple[Column, Column]:
    """(sin, cos) of 2*pi*value/period."""
    angle = value.cast("double") * (2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def season_code(month: Column) -> Column:
    """Dec-Feb 0, Sep-Nov 1, Mar-May 2, Jun-Aug 3, anything else (or null) -1."""
    expr = F.lit(-1)
    for code in sorted(SEASON_MONTHS, reverse=True):
        expr = F.when(month.isin(*SEASON_MONTHS[code]), F.lit(code)).otherwise(expr)
    return expr


def period_flag(ts: Column, lo: int = PERIOD_RANGE[0], hi: int = PERIOD_RANGE[1]) -> Column:
    """1 when year*100+month lies in [lo, hi], else 0."""
    ym = F.year(ts) * 100 + F.month(ts)
    return F.when(ym.between(lo, hi), 1).otherwise(0)


def vacation_flag(month: Column, months=VACATION_MONTHS) -> Column:
    return F.when(month.isin(*months), 1).otherwise(0)


def centered_hour(ts: Column, centre: float = 15.0, scale: float = 6.0) -> Column:
    """(hour - centre) / scale: the opening day's middle at 0."""
    return (F.hour(ts).cast("double") - centre) / scale


def year_offset(ts: Column, base: int = 2019) -> Column:
    return F.year(ts) - base


def calendar_columns(ts: Column) -> dict[str, Column]:
    """All calendar parts, cyclical encodings and flags of ``ts`` by output name."""
    hour_sin, hour_cos = cyclical(F.hour(ts), 24)
    wd_sin, wd_cos = cyclical(weekday(ts), 7)
    mn_sin, mn_cos = cyclical(minute_of_day(ts), 1440)
    return {
        "year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts), "hour": F.hour(ts),
        "minute": F.minute(ts), "weekday": weekday(ts), "minute_of_day": minute_of_day(ts),
        "weekend": is_weekend(ts),
        "hour_sin": hour_sin, "hour_cos": hour_cos, "weekday_sin": wd_sin, "weekday_cos": wd_cos,
        "minute_sin": mn_sin, "minute_cos": mn_cos,
        "season": season_code(F.month(ts)), "period_flag": period_flag(ts),
        "vacation_flag": vacation_flag(F.month(ts)),
    }
