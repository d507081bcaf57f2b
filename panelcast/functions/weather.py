"""Weather encodings: comfort scores, threshold bands and seasonal oddities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.events import flag


def _clip01(x: Column) -> Column:
    return F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))


def comfort_score(temp: Column, humidity: Column, rain: Column) -> Column:
    """clip01(1-|t-20|/25) * clip01(1-|h-50|/50) * (0.3 if rain > 0), clipped to [0, 1].

    Null when temperature or humidity is null; a null or NaN rain counts as dry.
    """
    t_part = _clip01(1.0 - F.abs(temp - 20.0) / 25.0)
    h_part = _clip01(1.0 - F.abs(humidity - 50.0) / 50.0)
    rain_factor = F.when(~F.isnan(rain) & (rain > 0), 0.3).otherwise(1.0)
    score = _clip01(t_part * h_part * rain_factor)
    return F.when(temp.isNotNull() & humidity.isNotNull(), score)


def comfort_score_full(temp: Column, humidity: Column, rain: Column, wind: Column, snow: Column) -> Column:
    """Comfort score further halved by wind > 15 m/s and cut to a fifth by any snow."""
    wind_factor = F.when(wind > 15, 0.5).otherwise(1.0)
    snow_factor = F.when(snow > 0, 0.2).otherwise(1.0)
    return comfort_score(temp, humidity, rain) * wind_factor * snow_factor


def band_flags(temp: Column, humidity: Column, rain: Column, wind: Column, snow: Column) -> dict[str, Column]:
    """Eleven 0/1 threshold flags; bands share their edges (18 and 25 set two flags)."""
    return {
        "t_cold": flag(temp < 10),
        "t_cool": flag(temp.between(10, 18)),
        "t_mild": flag(temp.between(18, 25)),
        "t_warm": flag(temp.between(25, 30)),
        "t_hot": flag(temp > 30),
        "rain_any": flag(rain > 0),
        "rain_heavy": flag(rain > 2),
        "snow_any": flag(snow > 0),
        "windy": flag(wind > 15),
        "dry_air": flag(humidity < 40),
        "humid": flag(humidity > 70),
    }


def out_of_season(month: Column, temp: Column) -> dict[str, Column]:
    """Cold summer (Jun-Aug, temp < 15) and warm winter (Dec-Feb, temp > 25) flags."""
    return {
        "cold_summer": flag(month.isin(6, 7, 8) & (temp < 15)),
        "warm_winter": flag(month.isin(12, 1, 2) & (temp > 25)),
    }
