"""First pipeline stage: harmonise raw station data into a daily table and a site catalog."""

from collections.abc import Sequence
from functools import partial
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldseries.jobs.ingest import SensorFileStore
from fieldseries.jobs.project import Project
from fieldseries.operators.placement import materialise
from fieldseries.operators.series import sort_panel_for_write
from fieldseries.plans import network, towers
from fieldseries.plans.stations import climate_series, left_out_stations, site_catalog
from fieldseries.plans.towers import METEO_SUFFIX, TowerDownload
from fieldseries.schemas import STATION_KEY, TOWER_KEY
from fieldseries.session import run_concurrently
from fieldseries.sources import sensor_files
from fieldseries.sources.downloads import list_download
from fieldseries.sources.lines import TextFiles
from fieldseries.sources.routing import RoutedRows, LineCounts, route
from fieldseries.sources.sensor_files import SensorDownload
from fieldseries.sources.tables import (
    read_validated_csv,
    read_table,
    create_small_dataframe,
)
from fieldseries.sources.tower_files import ATTRIBUTE_SUFFIX, read_site_attributes
from fieldseries.sources.versions import download_version, table_version

_SOURCE_TABLES = {
    "network": ("sensor_readings", "stations"),
    "towers": ("tower_lines", "site_attributes"),
}


def harmonise(project: Project) -> DataFrame:
    """Write the configured source's daily table, rejected records and, last, its catalog. Return the daily table."""
    settings = project.settings
    settings.require("station_dir")
    listing = _list_station_files(project)
    label = f"{_settings_fingerprint(project)}.{_input_version(project, listing)}"
    daily, catalog = (
        _harmonise_towers if settings.source == "towers" else _harmonise_network
    )(project, listing, label)
    if settings.climate_series:
        project.publish(
            f"{settings.source}/climate_series", climate_series(daily, settings.keys)
        )
    project.catalog.replace(catalog, _catalog_label(project))
    return daily


def is_harmonised(project: Project, check_input_version: bool = False) -> bool:
    """Return whether the stored daily table was built with the current settings, and the catalog from that table."""
    fingerprint, _, version = ["", *project.daily.labels()][-1].partition(".")
    if fingerprint != _settings_fingerprint(project) or project.catalog.labels()[
        -1:
    ] != [_catalog_label(project)]:
        return False
    return not check_input_version or version == _input_version(
        project, _list_station_files(project)
    )


def require_harmonised(project: Project) -> None:
    """Raise ``FileNotFoundError`` unless :func:`is_harmonised` is true."""
    if not is_harmonised(project):
        raise FileNotFoundError(
            f"no harmonising with these settings has finished in {project.daily.path}"
        )


def load_sensor_files(project: Project) -> DataFrame:
    """Ingest the sensor download in ``delivery_dir`` into the store in ``station_dir`` and return its stations."""
    project.settings.require("delivery_dir", "station_dir")
    store = SensorFileStore(project.spark, project.settings.station_dir)
    store.load(project.settings.delivery_dir)
    return store.stations.read()


def _open_tower_download(project: Project, listing: DataFrame | None) -> TowerDownload:
    """Open the tower download in ``station_dir``. Other file types are listed but not read."""
    spark = project.spark
    station_dir = project.settings.station_dir
    if listing is None:
        return TowerDownload.read(spark, station_dir)
    text_files, attributes = run_concurrently(
        spark,
        lambda: TextFiles.read(
            listing.filter(~listing.file_path.endswith(ATTRIBUTE_SUFFIX)),
            station_dir,
            METEO_SUFFIX,
        ),
        lambda: materialise(read_site_attributes(listing, station_dir)),
    )
    return TowerDownload(text_files, attributes)


def write_skipped_files(project: Project, download: TowerDownload) -> DataFrame:
    """Write the list of skipped files with their rejection reasons."""
    return project.publish("towers/rejected_files", download.rejected_files())


def write_rejected_lines(project: Project, rejected_lines: DataFrame) -> DataFrame:
    """Write malformed lines with their rejection reasons so that the data provider can fix them."""
    return project.publish("towers/rejected_lines", rejected_lines)


def _settings_fingerprint(project: Project) -> str:
    input_settings = (
        "station_dir",
        "station_format",
        "multiline_csv",
        "networks",
        "sites",
    )
    return project.settings.fingerprint(
        *input_settings, "depth_range", "drop_frozen", "climate_series"
    )


def _list_station_files(project: Project) -> DataFrame | None:
    """List the files in ``station_dir`` if it holds a raw download; return ``None`` for tables or a store."""
    settings = project.settings
    is_download = (settings.source, settings.station_format) in (
        ("towers", "csv"),
        ("network", "stm"),
    )
    return list_download(project.spark, settings.station_dir) if is_download else None


def _input_version(project: Project, listing: DataFrame | None) -> str:
    spark = project.spark
    settings = project.settings
    station_dir = project.settings.station_dir
    if listing is not None:
        return download_version(listing)
    if load_ids := SensorFileStore(spark, station_dir).files.labels():
        return load_ids[-1]
    return table_version(
        spark,
        *(
            f"{station_dir}/{name}.{settings.station_format}"
            for name in _SOURCE_TABLES[settings.source]
        ),
    )


def _catalog_label(project: Project) -> str:
    return f"daily{project.daily.commits()[-1].number}"


def _write_rejects_and_validate(
    project: Project, line_counts: LineCounts, **rejects: DataFrame
) -> None:
    """Write the rejected records and line counts, then fail if the rejection rate exceeds ``max_rejected_share``."""
    spark = project.spark
    source = project.settings.source
    tables = rejects | {
        "line_counts": create_small_dataframe(
            spark, [line_counts], "lines bigint, rejected_lines bigint"
        )
    }
    run_concurrently(
        spark,
        *(
            partial(project.publish, f"{source}/{name}", df)
            for name, df in tables.items()
        ),
    )
    line_counts.require_at_most(project.settings.max_rejected_share)


def _harmonise_towers(
    project: Project, listing: DataFrame | None, label: str
) -> tuple[DataFrame, DataFrame]:
    settings = project.settings
    download = _open_tower_download(project, listing)
    totals = download.routed_totals()
    _write_rejects_and_validate(
        project,
        totals.tally,
        rejected_files=download.rejected_files(),
        rejected_lines=totals.rejected(),
    )
    tower_days = towers.tower_days_from_totals(
        totals.accepted().filter(_optional_isin("site_id", settings.sites)),
        settings.drop_frozen,
    )
    daily = project.daily.replace(sort_panel_for_write(tower_days, TOWER_KEY), label)
    return daily, site_catalog(daily, download.sites, TOWER_KEY)


def _harmonise_network(
    project: Project, listing: DataFrame | None, label: str
) -> tuple[DataFrame, DataFrame]:
    settings = project.settings
    station_filter = _optional_isin("network", settings.networks) & _optional_isin(
        "site", settings.sites
    )
    if listing is not None:
        tables = _load_sensor_files(project, listing)
    else:
        tables = (
            _load_csv(project)
            if settings.station_format == "csv"
            else _load_parquet(project, station_filter)
        )
    station_days, readings, stations = (
        table.filter(station_filter) for table in tables
    )
    daily, reporting_stations = run_concurrently(
        project.spark,
        lambda: project.daily.replace(
            sort_panel_for_write(station_days, STATION_KEY), label
        ),
        lambda: materialise(readings.select(*STATION_KEY).distinct()),
    )
    catalog = materialise(site_catalog(daily, stations, STATION_KEY))
    project.publish(
        "network/rejected_stations",
        left_out_stations(reporting_stations, stations, catalog),
    )
    return daily, catalog


def _aggregate_sensor_days(
    project: Project, lines: DataFrame, *group_cols: str
) -> RoutedRows:
    """Aggregate lines by sensor, day and ``used`` flag. Each distinct rejected line forms its own group."""
    lines = lines.selectExpr(
        "*", f"{network.is_usable_reading(project.settings.depth_range)} AS used"
    )
    return route(
        network.sensor_day_totals(
            lines, [*group_cols, "used", "rejected"], lines="count(*)"
        ),
        lines="lines",
    )


def _load_sensor_files(
    project: Project, listing: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse a download in one pass, write its rejected records and return its daily table, sensor-days and stations."""
    download = SensorDownload.read(listing, project.settings.station_dir)
    routed = _aggregate_sensor_days(
        project, download.data_lines(), "file_path", "longitude", "latitude"
    )
    skipped_files = sensor_files.rejected_files(download.files)
    totals = routed.accepted()
    _write_rejects_and_validate(
        project,
        routed.tally,
        rejected_files=skipped_files,
        rejected_lines=routed.rejected(),
    )
    return (
        network.network_days_from_totals(totals.filter("used")),
        totals,
        sensor_files.stations_of(totals),
    )


def _load_csv(project: Project) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the daily table, sensor-days and stations from CSV. Duplicate rejects in a file are counted in ``lines``."""
    spark, settings = project.spark, project.settings
    readings, raw_stations = (
        read_validated_csv(
            spark.read,
            f"{settings.station_dir}/{name}.csv",
            name,
            multiLine=settings.multiline_csv,
        )
        for name in _SOURCE_TABLES["network"]
    )
    totals, stations = run_concurrently(
        spark,
        lambda: _aggregate_sensor_days(project, readings),
        lambda: route(raw_stations),
    )
    line_counts = LineCounts(*map(add, totals.tally, stations.tally))
    _write_rejects_and_validate(
        project,
        line_counts,
        rejected_rows=totals.rejected("lines").union(stations.rejected("1L")),
    )
    return (
        network.network_days_from_totals(totals.accepted().filter("used")),
        totals.accepted(),
        stations.accepted(),
    )


def _load_parquet(
    project: Project, station_filter: Column
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the daily table, reporting stations and stations from Parquet, or from a store pruned to needed sensors."""
    spark = project.spark
    station_dir = project.settings.station_dir
    depth_range = project.settings.depth_range
    if (store := SensorFileStore(spark, station_dir)).files.commits():
        readings = store.readings(
            station_filter & F.expr(network.is_usable_sensor(depth_range))
        )
        stations = store.stations.read()
        return network.network_days(readings, depth_range), stations, stations
    readings, stations = (
        read_table(spark, station_dir, name) for name in _SOURCE_TABLES["network"]
    )
    return network.network_days(readings, depth_range), readings, stations


def _optional_isin(column: str, values: Sequence[str]) -> Column:
    return F.col(column).isin(*values) if values else F.lit(True)
