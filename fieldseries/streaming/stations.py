"""Streaming daily aggregates of station readings and tower files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldseries.functions import named_columns
from fieldseries.operators.incremental import fold_in
from fieldseries.plans import network
from fieldseries.plans.network import IS_MOISTURE, STATION_DAY_KEY, TOPSOIL, DepthRange
from fieldseries.plans.towers import METEO_SUFFIX, TowerDownload
from fieldseries.session import run_concurrently
from fieldseries.sources.downloads import (
    LISTING_SCHEMA,
    Scan,
    list_download,
    escape_glob,
    with_split_metadata,
    relative_path,
    with_fixed_splits,
)
from fieldseries.sources.files import qualified
from fieldseries.sources.lines import TextFiles
from fieldseries.sources.outputs import KeyedTable, Table
from fieldseries.sources.tables import STREAM_OPTIONS
from fieldseries.streaming import Stream

SENSOR_DAYS_PER_TASK = 250_000

# Matches meteorological files that the file source can discover and open. They must also be larger than a BOM.
_IS_STANDARD_PATH = rf"endswith(file_path, '{METEO_SUFFIX}') AND file_path NOT RLIKE r'(\A|/)[_.]|:|\._COPYING_/'"
_BOM_BYTES = 3
_PROBE_DAY_KEY = ("site_id", "column_name", "obs_date")
_STATION_DAYS_SCHEMA = "network string, site string, obs_date date, moisture_readings bigint, swc double, ts double, snow_day boolean"


def station_daily_stream(
    readings: DataFrame, output_dir: str, depth_range: DepthRange = TOPSOIL
) -> Stream:
    """Build a stream of moisture, temperature and snow state for each station-day with a valid moisture reading."""
    spark = readings.sparkSession
    totals_table = Table(
        spark,
        f"{output_dir}/totals",
        network.TOTALS_SCHEMA,
        cluster_by=("obs_date", "sensor_id"),
    )
    daily_table = KeyedTable(
        spark, f"{output_dir}/daily", _STATION_DAYS_SCHEMA, keys=STATION_DAY_KEY
    )

    def aggregate_daily(affected_totals: DataFrame) -> DataFrame:
        count_expr = f"sum(readings) FILTER (WHERE {IS_MOISTURE})"
        means = network.station_means(
            network.merge_totals(affected_totals), moisture_readings=count_expr
        )
        return means.filter("moisture_readings > 0")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        fold_in(
            network.sensor_day_totals(batch_df),
            batch_label,
            totals_table,
            daily_table,
            STATION_DAY_KEY,
            aggregate_daily,
            SENSOR_DAYS_PER_TASK,
        )

    return Stream(
        readings.filter(network.is_usable_reading(depth_range)),
        output_dir,
        daily_table,
        process_batch,
    )


def tower_file_stream(
    download_dir: str, attributes: DataFrame, output_dir: str
) -> Stream:
    """Build a stream of daily values per probe from complete files arriving anywhere under ``download_dir``.

    The value is the daily sum for precipitation and the daily mean otherwise. Rejected files and lines are appended
    to separate tables in ``output_dir``.

    Spark's file source ingests the standard meteorological files. It skips hidden and empty files, so each batch
    also picks up any other new files. These are recorded before processing so that a retried batch reads the same set.
    """
    spark = attributes.sparkSession
    other_files_table = Table(spark, f"{output_dir}/other_files", LISTING_SCHEMA)
    file_path = relative_path(qualified(spark, download_dir))
    base_schema = "site_id string, column_name string, obs_date date, readings bigint, missing bigint"
    totals_table = Table(
        spark,
        f"{output_dir}/totals",
        f"{base_schema}, total double",
        cluster_by=("obs_date", "site_id"),
    )
    daily_table = KeyedTable(
        spark,
        f"{output_dir}/daily",
        f"{base_schema}, daily_value double",
        keys=_PROBE_DAY_KEY,
    )

    def aggregate_daily(affected_totals: DataFrame) -> DataFrame:
        value_expr = "IF(column_name = 'P', coalesce(sum(total), 0), try_divide(sum(total), sum(readings)))"
        aggregations = named_columns(
            daily_value=value_expr, readings="sum(readings)", missing="sum(missing)"
        )
        return affected_totals.groupBy(*_PROBE_DAY_KEY).agg(*aggregations)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        text_files = TextFiles.of_scan(Scan(batch_df, file_path), _IS_STANDARD_PATH)
        other_files = list_download(spark, download_dir).filter(
            f"NOT ({_IS_STANDARD_PATH} AND size > {_BOM_BYTES})"
        )
        other_files = other_files.join(
            other_files_table.read(), "file_path", "left_anti"
        )
        if batch_label in other_files_table.labels() or not (
            batch_label in totals_table.labels() or other_files.isEmpty()
        ):
            text_files = text_files.union(
                TextFiles.read(
                    other_files_table.append(other_files, batch_label),
                    download_dir,
                    METEO_SUFFIX,
                )
            )
        elif text_files.files.isEmpty():
            return
        download = TowerDownload(text_files, attributes)
        routed = download.routed_totals()
        new_totals = totals_table.append(
            routed.accepted().select(totals_table.columns), batch_label
        )
        rejected_files = download.rejected_files()
        rejected_lines = routed.rejected()
        run_concurrently(
            spark,
            lambda: fold_in(
                new_totals,
                batch_label,
                totals_table,
                daily_table,
                _PROBE_DAY_KEY,
                aggregate_daily,
            ),
            lambda: Table.like(rejected_files, f"{output_dir}/rejected_files").append(
                rejected_files, batch_label
            ),
            lambda: Table.like(rejected_lines, f"{output_dir}/rejected_lines").append(
                rejected_lines, batch_label
            ),
        )

    options = STREAM_OPTIONS | {"pathGlobFilter": f"*{METEO_SUFFIX}"}
    lines = with_split_metadata(
        with_fixed_splits(spark).readStream.load(
            escape_glob(download_dir), format="text", **options
        )
    )
    lines = lines.filter(f"_metadata.file_size > {_BOM_BYTES}").filter(
        _is_readable_path(file_path)
    )
    # An empty rate stream triggers a micro-batch even when the only new files are ones the file source skips.
    heartbeat = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    ).filter("value < 0")
    return Stream(
        heartbeat.select().unionByName(lines, allowMissingColumns=True),
        output_dir,
        daily_table,
        process_batch,
        interval="1 minute",
    )


def _is_readable_path(file_path: Column) -> Column:
    """Check that the path has no colon, which Hadoop cannot handle.

    This runs for every line, so ``file_path`` is evaluated only when the raw location may contain a colon.
    """
    after_scheme = F.substr(
        F.col("location"), F.length(F.substring_index("location", "/", 1)) + 1
    )
    return ~(
        after_scheme.contains(":") | after_scheme.contains("%3A")
    ) | ~file_path.contains(":")
