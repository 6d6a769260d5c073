"""Daily tower and network station tables: site catalogs, their union and records excluded during harmonisation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fieldseries.functions import named_columns
from fieldseries.operators.series import smooth_series
from fieldseries.plans.towers import IS_FROZEN
from fieldseries.schemas import STATION_KEY

SOURCE_STATION_KEY = ("source", "origin", "site")


def site_catalog(daily: DataFrame, sites: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the coordinates, date range and row count of every listed site that has daily rows."""
    date_ranges = daily.groupBy(*keys).agg(
        *named_columns(
            start_date="min(obs_date)", end_date="max(obs_date)", day_rows="count(*)"
        )
    )
    return sites.select(*keys, "latitude", "longitude").join(date_ranges, list(keys))


def left_out_stations(
    readings: DataFrame, stations: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the network stations missing from the catalog because they have no daily rows or are unlisted."""
    join_keys = list(STATION_KEY)
    empty_stations = stations.join(catalog, join_keys, "left_anti")
    unlisted_stations = (
        readings.select(*join_keys).distinct().join(stations, join_keys, "left_anti")
    )
    return empty_stations.selectExpr(*join_keys, "'no_daily_rows' AS reason").union(
        unlisted_stations.selectExpr(*join_keys, "'unlisted'")
    )


def combine_sources(tower_days: DataFrame, network_days: DataFrame) -> DataFrame:
    """Union the daily tower and network rows. Variables that a source does not measure are null."""
    towers = tower_days.selectExpr(
        "'tower' AS source",
        "site_id AS origin",
        "site",
        "obs_date",
        "swc",
        "ts",
        "ta",
        "p",
    )
    network = network_days.selectExpr(
        "'network' AS source", "network AS origin", "site", "obs_date", "swc", "ts"
    )
    return towers.unionByName(network, allowMissingColumns=True)


def excluded_days(all_tower_days: DataFrame, all_network_days: DataFrame) -> DataFrame:
    """Return the frozen tower days and snow-covered network days in the unfiltered inputs, with their values."""
    excluded = combine_sources(
        all_tower_days.filter(IS_FROZEN), all_network_days.filter("snow_day")
    )
    reason_expr = "IF(source = 'tower', 'frozen', 'snow') AS reason"
    return excluded.selectExpr(
        *SOURCE_STATION_KEY, "obs_date", reason_expr, "swc", "ts"
    )


def climate_series(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return soil moisture and soil temperature with their 15-row moving averages, for station climate charts."""
    return smooth_series(
        daily.select(*keys, "obs_date", "swc", "ts"), keys, ["swc", "ts"]
    )
