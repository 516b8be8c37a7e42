"""Weather domain definitions: weather codes, plausible ranges and extreme event thresholds."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels for weather codes 0 to 20, indexed by code.
WEATHER_LABELS = (
    "Normal",
    "Fog",
    "HeavyFog",
    "Thunder",
    "SmallHail",
    "Hail",
    "Glaze",
    "Dust",
    "Smoke",
    "Blowing",
    "Tornado",
    "HighWind",
    "Mist",
    "Drizzle",
    "FreezingDrizzle",
    "Rain",
    "FreezingRain",
    "Snow",
    "UnknownPrecip",
    "Ground",
    "Freezing",
)
WEATHER_CODES = range(len(WEATHER_LABELS))
TORNADO = WEATHER_LABELS.index("Tornado")

# Extreme event types, in order of precedence.
EVENT_TYPES = ("extreme_heat", "extreme_cold", "heavy_rain", "heavy_snow", "tornado")

# Minimum and maximum physically plausible air temperature, in tenths of a degree.
PLAUSIBLE_TENTHS = (-900, 600)

# Thresholds for a station's hot, cold and rainy days per year.
HOT_DAY_C = 35.0
COLD_DAY_C = -10.0
RAINY_DAY_MM = 1.0


@dataclass(frozen=True)
class EventThresholds:
    """Inclusive thresholds for classifying a reading as an extreme event."""

    heat_c: float = 45.0
    cold_c: float = -30.0
    rain_mm: float = 100.0
    snow_mm: int = 300


DEFAULT_EVENT_THRESHOLDS = EventThresholds()


def is_weather_code(column: str) -> Column:
    """Check whether a value is a known weather code."""
    return F.col(column).between(WEATHER_CODES[0], WEATHER_CODES[-1])


def weather_label(column: str) -> Column:
    """Return the label for a weather code, or null if the code is unknown."""
    return F.get(F.lit(list(WEATHER_LABELS)), F.col(column).cast("int"))


def is_plausible_temperature(column: str) -> Column:
    """Check whether a temperature in tenths of a degree is physically plausible."""
    return F.col(column).between(*PLAUSIBLE_TENTHS)


def extract_country_code(station_id: str) -> Column:
    """Extract the two-character country code prefix from a station ID."""
    return F.substring(station_id, 1, 2)


def is_in_countries(station_id: str, country_codes: Iterable[str]) -> Column:
    """Match station IDs by country code prefix, in a form that allows Parquet predicate pushdown."""
    return reduce(
        or_,
        (F.col(station_id).startswith(code) for code in country_codes),
        F.lit(False),
    )


def event_type(thresholds: EventThresholds = DEFAULT_EVENT_THRESHOLDS) -> Column:
    """Return the first extreme event type that an enriched reading matches, or null if none."""
    rules = (
        F.col("temp_max_c") >= thresholds.heat_c,
        F.col("temp_min_c") <= thresholds.cold_c,
        F.col("precipitation_mm") >= thresholds.rain_mm,
        F.col("snowfall_mm") >= thresholds.snow_mm,
        F.col("weather_type") == TORNADO,
    )
    return F.coalesce(
        *(F.when(rule, label) for rule, label in zip(rules, EVENT_TYPES, strict=True))
    )
