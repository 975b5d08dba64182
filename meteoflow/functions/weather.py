"""Derived weather quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnus-formula coefficients used by the producers (over water, degrees C).
MAGNUS_A = 17.27
MAGNUS_B = 237.7

# Condition groups that count as precipitation.
RAIN_GROUPS = ["Rain", "Thunderstorm"]


def dew_point(temp: Column, humidity: Column) -> Column:
    """Dew point in degrees C from temperature and relative humidity.

    g = a*T/(b+T) + ln(RH/100); dew point = b*g/(a-g), computed in double
    precision and rounded half-even to 2 decimals.  Null when an input is null
    or the humidity is not positive, where the logarithm is undefined.
    """
    t = temp.cast("double")
    rh = humidity.cast("double")
    g = F.try_divide(F.lit(MAGNUS_A) * t, F.lit(MAGNUS_B) + t) + F.log(rh / F.lit(100.0))
    value = F.try_divide(F.lit(MAGNUS_B) * g, F.lit(MAGNUS_A) - g)
    return F.when(rh > 0, F.bround(value, 2))


def is_rain(weather_main: Column) -> Column:
    """True when the condition group reports precipitation."""
    return weather_main.isin(RAIN_GROUPS)
