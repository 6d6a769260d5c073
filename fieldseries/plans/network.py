"""Aggregate a sensor archive's quality-flagged sub-daily readings to one row per station and day.

Readings are pre-aggregated to sensor-days before any shuffle, so stations with many readings do not cause skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fieldseries.functions import named_columns
from fieldseries.functions.numbers import double, finite_or_null
from fieldseries.functions.units import fraction_to_percent
from fieldseries.operators.placement import allow_skew_join
from fieldseries.operators.series import densify_daily
from fieldseries.schemas import SENSOR_KEY, STATION_KEY

DepthRange = tuple[float, float]

# Depths in metres below ground.
TOPSOIL = (0.0, 0.05)
SOIL_LAYERS = {"surface": TOPSOIL, "root": (0.05, 0.3), "deep": (0.3, 1.0)}

STATION_DAY_KEY = (*STATION_KEY, "obs_date")
TOTALS_SCHEMA = (
    "network string, site string, variable_name string, sensor_id bigint, obs_date date, "
    "total double, readings bigint, above_zero bigint"
)

VALUE_EXPR = finite_or_null("obs_value")
IS_GOOD_QUALITY = "flag = 'G'"
IS_MOISTURE = "variable_name = 'soil_moisture'"
IS_TEMPERATURE = "variable_name = 'soil_temperature'"
IS_SNOW = "variable_name = 'snow_depth'"
# Snow is measured at the surface and is used regardless of its quality flag.
IS_SNOW_READING = f"{IS_SNOW} AND depth_from = 0 AND depth_to = 0"


def _usable_condition(
    min_depth: str, max_depth: str, good: str = IS_GOOD_QUALITY
) -> str:
    soil_condition = f"({IS_MOISTURE} OR {IS_TEMPERATURE}) AND {good} AND depth_from >= {min_depth} AND depth_to <= {max_depth}"
    # Keep the NaN check separate: unlike the other predicates, it cannot be pushed down to the scan.
    return f"((({soil_condition}) OR ({IS_SNOW_READING})) AND {finite_or_null('depth_from - depth_to')} IS NOT NULL)"


def is_usable_reading(depth_range: DepthRange = TOPSOIL) -> str:
    """Return a SQL predicate matching good-quality soil readings within the depth range, and snow readings."""
    return _usable_condition(*map(double, depth_range))


def is_usable_sensor(depth_range: DepthRange = TOPSOIL) -> str:
    """Return a SQL predicate matching sensors whose readings can satisfy :func:`is_usable_reading`."""
    return _usable_condition(*map(double, depth_range), good="true")


def sensor_day_totals(
    readings: DataFrame, by: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Compute the sum and counts per sensor and day, which :func:`merge_totals` can combine across loads."""
    return readings.groupBy(
        *SENSOR_KEY, *by, *named_columns(obs_date="date(obs_time)")
    ).agg(
        *named_columns(
            total=f"sum({VALUE_EXPR})",
            readings=f"count({VALUE_EXPR})",
            above_zero=f"count_if({VALUE_EXPR} > 0)",
            **extra_aggs,
        )
    )


def merge_totals(totals: DataFrame, **extra_aggs: str) -> DataFrame:
    """Sum the :func:`sensor_day_totals` rows for the same sensor and day."""
    return totals.groupBy(*SENSOR_KEY, "obs_date").agg(
        *named_columns(
            total="sum(total)",
            readings="sum(readings)",
            above_zero="sum(above_zero)",
            **extra_aggs,
        )
    )


def station_means(
    totals: DataFrame, by: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Average sensor-days into station-days, weighting sensors equally and dropping days with no moisture sensor."""
    mean_expr = "avg(try_divide(total, readings))"
    daily = totals.groupBy(*STATION_KEY, *by, "obs_date").agg(
        *named_columns(
            swc=fraction_to_percent(f"{mean_expr} FILTER (WHERE {IS_MOISTURE})"),
            ts=f"{mean_expr} FILTER (WHERE {IS_TEMPERATURE})",
            snow_day=f"count_if({IS_SNOW} AND above_zero > 0) > 0",
            spanned=f"bool_or({IS_MOISTURE})",
            **extra_aggs,
        )
    )
    return daily.filter("spanned").drop("spanned")


def _build_dense_station_days(
    usable_readings: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    return station_means(
        densify_daily(
            sensor_day_totals(usable_readings, by), [*SENSOR_KEY, *by], only=IS_MOISTURE
        ),
        by,
    )


def network_days_from_totals(totals: DataFrame) -> DataFrame:
    """Compute :func:`network_days` from the :func:`sensor_day_totals` of usable readings."""
    daily = station_means(densify_daily(totals, SENSOR_KEY, only=IS_MOISTURE))
    return daily.filter("NOT snow_day").select("obs_date", *STATION_KEY, "swc", "ts")


def station_days(readings: DataFrame, depth_range: DepthRange = TOPSOIL) -> DataFrame:
    """Return one row per station and day in the date range of any of its moisture sensors, with snow days flagged."""
    return _build_dense_station_days(readings.filter(is_usable_reading(depth_range)))


def network_days(
    readings: DataFrame,
    depth_range: DepthRange = TOPSOIL,
    combine_sensors: bool = True,
    legacy_snow_rule: bool = False,
) -> DataFrame:
    """Compute daily soil moisture (in percent) and soil temperature per station, excluding snow days.

    ``combine_sensors=False`` and ``legacy_snow_rule=True`` reproduce legacy tables: see :func:`_paired_sensor_days` and
    :func:`_apply_legacy_snow_rule`. Each adds the ids of the sensors that contributed to a row.
    """
    if combine_sensors and not legacy_snow_rule:
        daily = station_days(readings, depth_range).filter("NOT snow_day")
    else:
        soil_readings = readings.filter(f"NOT {IS_SNOW}")
        daily = (
            station_days(soil_readings, depth_range)
            if combine_sensors
            else _paired_sensor_days(soil_readings, depth_range)
        )
        if legacy_snow_rule:
            daily = _apply_legacy_snow_rule(daily, readings)
        else:
            daily = daily.join(
                daily_snow_cover(readings).filter("snow_day"),
                list(STATION_DAY_KEY),
                "left_anti",
            )
    sensor_id_cols = [
        column for column in daily.columns if column.endswith("_sensor_id")
    ]
    return daily.select("obs_date", *STATION_KEY, *sensor_id_cols, "swc", "ts")


def soil_profiles(
    readings: DataFrame, layers: Mapping[str, DepthRange] = SOIL_LAYERS
) -> DataFrame:
    """Compute :func:`network_days` for several named depth ranges in a single pass over the readings."""
    layer_structs = ", ".join(
        f"('{name}', {double(top)}, {double(bottom)})"
        for name, (top, bottom) in layers.items()
    )
    full_depth_range = min(top for top, _ in layers.values()), max(
        bottom for _, bottom in layers.values()
    )
    layer_readings = readings.filter(is_usable_reading(full_depth_range)).selectExpr(
        "*", f"inline(array({layer_structs})) AS (layer, top, bottom)"
    )
    daily = _build_dense_station_days(
        layer_readings.filter(_usable_condition("top", "bottom")), by=["layer"]
    )
    return daily.filter("NOT snow_day").drop("snow_day")


def daily_snow_cover(readings: DataFrame) -> DataFrame:
    """Flag snow cover for every station-day with a snow reading."""
    grouped = readings.filter(IS_SNOW_READING).groupBy(
        *STATION_KEY, *named_columns(obs_date="date(obs_time)")
    )
    snow_aggs = named_columns(
        readings="count(*)",
        snow_readings=f"count_if({VALUE_EXPR} > 0)",
        max_depth=f"max({VALUE_EXPR})",
    )
    return grouped.agg(*snow_aggs).selectExpr("*", "snow_readings > 0 AS snow_day")


def _paired_sensor_days(readings: DataFrame, depth_range: DepthRange) -> DataFrame:
    """Return one row per moisture sensor, temperature sensor and day, matching the legacy tables."""
    sensor_days = densify_daily(
        sensor_day_totals(readings.filter(is_usable_reading(depth_range))), SENSOR_KEY
    )
    mean_expr = "try_divide(total, readings)"
    moisture = sensor_days.filter(IS_MOISTURE).select(
        *STATION_DAY_KEY,
        *named_columns(
            moisture_sensor_id="sensor_id", swc=fraction_to_percent(mean_expr)
        ),
    )
    temperature = sensor_days.filter(IS_TEMPERATURE).select(
        *STATION_DAY_KEY,
        *named_columns(temperature_sensor_id="sensor_id", ts=mean_expr),
    )
    return moisture.join(temperature, list(STATION_DAY_KEY), "left")


def _apply_legacy_snow_rule(daily: DataFrame, readings: DataFrame) -> DataFrame:
    """Apply the inverted legacy snow filter: keep a day once per snow sensor that spans it and recorded no bare ground.

    Networks without any snow sensor keep all their days.
    """
    snow_readings = readings.filter(IS_SNOW_READING)
    passing_sensor_days = (
        densify_daily(sensor_day_totals(snow_readings), SENSOR_KEY)
        .filter("readings <=> above_zero")
        .selectExpr(*STATION_DAY_KEY, "sensor_id AS snow_sensor_id")
    )
    networks_with_snow_sensors = snow_readings.selectExpr(
        "network", "true AS tested"
    ).distinct()
    return (
        daily.join(passing_sensor_days, list(STATION_DAY_KEY), "left")
        .join(allow_skew_join(networks_with_snow_sensors), "network", "left")
        .filter("snow_sensor_id IS NOT NULL OR tested IS NULL")
    )
