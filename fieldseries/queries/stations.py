"""Queries on tower downloads and the sensor archive."""

from pyspark.sql import DataFrame, SparkSession

from fieldseries.jobs.harmonise import harmonise, write_rejected_lines
from fieldseries.jobs.refresh import DailyStore
from fieldseries.plans import network, sensors, stations, towers
from fieldseries.plans.towers import TowerDownload
from fieldseries.queries import delivery_period_filters, create_scratch_project
from fieldseries.schemas import STATION_KEY
from fieldseries.sources.files import create_scratch_folder
from fieldseries.sources.tables import read_table


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def _load_tower_days(
    spark: SparkSession, data_dir: str, drop_frozen: bool = True
) -> DataFrame:
    return towers.tower_days(
        TowerDownload.read(spark, data_dir).readings(), drop_frozen
    )


def quarantine_tower_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed lines of accepted tower files, with reasons, so that providers can fix them."""
    return write_rejected_lines(
        create_scratch_project(spark, data_dir),
        TowerDownload.read(spark, data_dir).rejected_lines(),
    )


def tower_column_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns occur across tower files and which of them the harmonisation job uses."""
    return TowerDownload.read(spark, data_dir).column_census()


def tower_site_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the harmonisation job and return each tower's coordinates and first and last harmonised date."""
    project = create_scratch_project(spark, data_dir, source="towers")
    harmonise(project)
    return project.catalog.read()


def moisture_since_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tower's gap-filled daily soil moisture and days since rain, including frozen days."""
    return towers.moisture_since_rain(
        _load_tower_days(spark, data_dir, drop_frozen=False)
    )


def harmonise_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the harmonisation job and return daily topsoil moisture and temperature per network station."""
    return harmonise(create_scratch_project(spark, data_dir))


def network_site_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed station's coordinates and first and last harmonised date."""
    project = create_scratch_project(spark, data_dir)
    harmonise(project)
    return project.catalog.read()


def left_out_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations missing from the network catalog because they are unlisted or have no daily rows."""
    readings = _load_readings(spark, data_dir)
    stations_df = read_table(spark, data_dir, "stations")
    catalog = stations.site_catalog(
        network.network_days(readings), stations_df, STATION_KEY
    )
    return stations.left_out_stations(readings, stations_df, catalog)


def harmonise_network_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table using the legacy rules: sensors are not combined and the snow check is inverted."""
    daily_df = network.network_days(
        _load_readings(spark, data_dir), combine_sensors=False, legacy_snow_rule=True
    )
    return daily_df.selectExpr(
        *network.STATION_DAY_KEY, f"* EXCEPT ({', '.join(network.STATION_DAY_KEY)})"
    )


def moisture_by_depth_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily soil moisture and temperature at the surface, in the root zone and below it."""
    return network.soil_profiles(_load_readings(spark, data_dir))


def daily_snow_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snow cover flag per station and day."""
    return network.daily_snow_cover(_load_readings(spark, data_dir))


def refresh_station_daily(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Build the daily table incrementally, loading one batch per equal interval of delivery time."""
    readings = _load_readings(spark, data_dir)
    store = DailyStore(spark, create_scratch_folder(spark, "daily"))
    for batch_no, predicate in enumerate(
        delivery_period_filters(readings, num_batches)
    ):
        store.apply(readings.filter(predicate), f"load{batch_no}")
    return store.daily.read()


def sensor_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means of each sensor's good-quality readings, with no missing dates."""
    return sensors.sensor_daily_means(_load_readings(spark, data_dir))


def sensor_flag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality flags per network and variable, showing what the quality filter drops and why."""
    return sensors.flag_report(_load_readings(spark, data_dir))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's runs of consecutive days without a usable reading."""
    return sensors.outages(_load_readings(spark, data_dir))


def probe_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each topsoil moisture sensor's deviation from the other sensors at its station."""
    return sensors.probe_disagreement(_load_readings(spark, data_dir))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles (dry, typical and wet levels) per station and variable."""
    return sensors.reading_quantiles(_load_readings(spark, data_dir))


def approx_archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations, sensors and station-days with good-quality data per variable, by year and overall."""
    return sensors.archive_coverage(_load_readings(spark, data_dir))


def combined_station_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the tower and network daily tables."""
    return stations.combine_sources(
        _load_tower_days(spark, data_dir),
        network.network_days(_load_readings(spark, data_dir)),
    )


def excluded_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days that harmonisation drops as frozen or snow-covered, along with their values."""
    all_tower_days = _load_tower_days(spark, data_dir, drop_frozen=False)
    return stations.excluded_days(
        all_tower_days, network.station_days(_load_readings(spark, data_dir))
    )


def smooth_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's moisture and soil temperature with their 15-row moving averages, for plotting."""
    return stations.climate_series(
        combined_station_daily(spark, data_dir), stations.SOURCE_STATION_KEY
    )
