"""Parse raw tower files with varying headers and aggregate them to one row per tower and day."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fieldseries.functions import named_columns, evaluate_once
from fieldseries.functions.numbers import coerce_numeric, null_sentinels
from fieldseries.functions.times import parse_compact_time
from fieldseries.operators.placement import (
    broadcast_if_small,
    measured,
    estimate_row_bytes,
    allow_skew_join,
)
from fieldseries.operators.series import (
    densify_daily,
    add_dry_streak,
    interpolate_daily,
)
from fieldseries.schemas import TOWER_KEY
from fieldseries.sources.lines import TextFiles
from fieldseries.sources.routing import RoutedRows, route
from fieldseries.sources.tables import read_table

# Provider naming conventions for meteorological data files, their variable metadata files, and the
# timestamp column.
METEO_SUFFIX = "_METEO_01.csv"
VARIABLE_INFO_SUFFIX = "VARINFO_METEO_01.csv"
TIME_COLUMN = "TIMESTAMP_START"

# Header name regex for each variable family. Probe suffixes are a single character, so SWC_10 does not match.
COLUMN_FAMILIES = {
    "time": TIME_COLUMN,
    "p": "P",
    "ta": "TA|TA_.",
    "swc": "SWC_.",
    "ts": "TS_.",
}

# Soil temperature below 0 degrees. The tolerance keeps a mean of exactly 0 unfrozen regardless of summation order.
IS_FROZEN = "coalesce(ts < -1e-13, false)"


def column_family(column: str) -> str:
    """Return a SQL expression that maps a header name to its variable family, or ``unused``."""
    cases = (
        rf"WHEN {column} RLIKE r'(?s)\A({regex})\z' THEN '{family}'"
        for family, regex in COLUMN_FAMILIES.items()
    )
    return f"CASE {' '.join(cases)} ELSE 'unused' END"


def site_id_from_path(file_path: str) -> str:
    """Return a SQL expression for the second ``_``-separated token of the file name, or null if there is none."""
    return f"get(split(substring_index({file_path}, '/', -1), '_'), 1)"


def pivot_site_attributes(attributes: DataFrame) -> DataFrame:
    """Pivot to one row per tower with its name and coordinates, keeping the first value of a duplicate attribute."""
    attr_names = {
        "site": "SITE_NAME",
        "latitude": "LOCATION_LAT",
        "longitude": "LOCATION_LONG",
    }
    agg_exprs = {
        c: f"min_by(datavalue, line_no) FILTER (WHERE variable_name = '{v}')"
        for c, v in attr_names.items()
    }
    return (
        attributes.groupBy("site_id")
        .agg(*named_columns(**agg_exprs))
        .selectExpr(
            "site_id",
            "nullif(site, '') AS site",
            f"{coerce_numeric('latitude')} AS latitude",
            f"{coerce_numeric('longitude')} AS longitude",
        )
        .selectExpr(
            "*",
            "site IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AS complete",
        )
    )


@dataclass(frozen=True)
class TowerDownload:
    """The raw text files and site attribute rows of a tower download folder."""

    text: TextFiles
    attributes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "TowerDownload":
        """Read a download stored as two Parquet tables."""
        lines, attributes = (
            read_table(spark, folder, name)
            for name in ("tower_lines", "site_attributes")
        )
        return cls(TextFiles.of_lines(lines), attributes)

    @cached_property
    def sites(self) -> DataFrame:
        """The towers that have a name and coordinates."""
        return (
            pivot_site_attributes(self.attributes).filter("complete").drop("complete")
        )

    @cached_property
    def _judged(self) -> tuple[DataFrame, Row]:
        """Each file's header ``columns`` and validation ``status``, and the estimated ``bytes`` of all layouts."""
        files = self.text.files.select(
            "*",
            *named_columns(
                columns="coalesce(split(header, ','), array())",
                site_id=site_id_from_path("file_path"),
            ),
        )
        status = f"""CASE
            WHEN NOT endswith(file_path, '{METEO_SUFFIX}') OR endswith(file_path, '{VARIABLE_INFO_SUFFIX}')
                THEN 'ignored'
            WHEN NOT array_contains(columns, '{TIME_COLUMN}') THEN 'no_timestamp'
            WHEN NOT array_contains(columns, 'P') THEN 'no_precipitation'
            WHEN site IS NULL THEN 'no_site'
            ELSE 'accepted' END AS status"""
        with_sites = files.join(allow_skew_join(self.sites), "site_id", "left")
        status_df = with_sites.selectExpr(
            "file_path", "site_id", "site", status, "data_lines", "columns"
        )
        return measured(
            status_df,
            bytes=f"sum({estimate_row_bytes(status_df.columns)} + 48 * size(columns))",
        )

    @property
    def _files(self) -> DataFrame:
        return self._judged[0]

    @cached_property
    def _data_lines(self) -> DataFrame:
        """Data lines of accepted files, split into ``fields``. Invalid lines have ``rejected`` set and a null time."""
        probes = f"filter(array_distinct(columns), c -> {column_family('c')} NOT IN ('time', 'unused'))"
        layouts = self._files.filter("status = 'accepted'").selectExpr(
            "file_path",
            *TOWER_KEY,
            "size(columns) AS header_fields",
            f"array_position(columns, '{TIME_COLUMN}') - 1 AS time_field",
            f"transform({probes}, c -> struct(c AS column_name, array_position(columns, c) - 1 AS field)) AS probes",
        )
        time_expr = parse_compact_time(
            "IF(size(fields) = header_fields, get(fields, int(time_field)), NULL)"
        )
        reason = (
            "IF(size(fields) = header_fields, 'bad_timestamp', 'field_count') AS reason"
        )
        rejection = f"struct(file_path, line_no, {reason}, size(fields) AS field_count, header_fields, line_text)"
        return (
            self.text.lines.filter("line_no > 1")
            .join(broadcast_if_small(layouts, self._judged[1].bytes), "file_path")
            .selectExpr("*", "split(line_text, ',') AS fields")
            .selectExpr("*", f"{evaluate_once(time_expr)} AS obs_time")
            .selectExpr("*", f"IF(obs_time IS NULL, {rejection}, NULL) AS rejected")
        )

    def intake(self) -> DataFrame:
        """Return every file with its ``status``: ``accepted`` or the first validation check it failed."""
        return self._files.select("file_path", "site_id", "status", "data_lines")

    def rejected_files(self) -> DataFrame:
        """Return the files from :meth:`intake` that were not accepted."""
        return self.intake().filter("status != 'accepted'")

    def rejected_lines(self) -> DataFrame:
        """Return the malformed lines of accepted files, each with its rejection ``reason``."""
        return self._data_lines.filter("rejected IS NOT NULL").select("rejected.*")

    def column_census(self) -> DataFrame:
        """Return each header name's family and file and site counts, to detect probes with unrecognised names."""
        header_names = self._files.filter("status != 'ignored'").selectExpr(
            "site_id", "status", "explode(array_distinct(columns)) AS column_name"
        )
        return header_names.groupBy("column_name").agg(
            *named_columns(
                family=column_family("column_name"),
                files="count(*)",
                accepted_files="count_if(status = 'accepted')",
                sites="count(DISTINCT site_id)",
            )
        )

    def readings(self) -> DataFrame:
        """Return one row per valid line and probe column. Sentinel and unparseable values become null."""
        return _parse_probe_values(
            self._data_lines.filter("obs_time IS NOT NULL")
        ).drop("rejected")

    def routed_totals(self) -> RoutedRows:
        """Compute per-file :func:`probe_day_totals` and :meth:`rejected_lines` in a single parsing pass."""
        # Every line is counted under column P. Each rejected line forms its own group, so it survives aggregation.
        probes = F.expr(
            "IF(obs_time IS NULL, array(struct('P' AS column_name, 0L AS field)), probes)"
        )
        values = _parse_probe_values(self._data_lines.withColumn("probes", probes))
        totals = probe_day_totals(values, (*TOWER_KEY, "file_path", "rejected"))
        return route(totals, lines="IF(column_name = 'P', readings + missing, 0)")


def _parse_probe_values(lines: DataFrame) -> DataFrame:
    return (
        lines.selectExpr("*", "inline(probes)")
        .selectExpr(
            "file_path",
            *TOWER_KEY,
            "rejected",
            "obs_time",
            "column_name",
            "get(fields, int(field)) AS text",
        )
        .selectExpr(
            "* EXCEPT (text)", f"{null_sentinels(coerce_numeric('text'))} AS obs_value"
        )
    )


def probe_day_totals(readings: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Compute sums and counts per probe and day, as partial aggregates that can be merged across files or batches."""
    return readings.groupBy(
        *keys, "column_name", *named_columns(obs_date="date(obs_time)")
    ).agg(
        *named_columns(
            total="sum(obs_value)",
            readings="count(obs_value)",
            missing="count_if(obs_value IS NULL)",
        )
    )


def tower_days(readings: DataFrame, drop_frozen: bool = True) -> DataFrame:
    """Aggregate readings to one row per tower and day, covering the date range of each of its files.

    Moisture and temperatures are unweighted means of the probes' daily means; ``p`` is the daily sum, or 0 if there
    are no values. Moisture probes do not work in frozen soil, so frozen days are dropped if ``drop_frozen`` is true.
    """
    return tower_days_from_totals(
        probe_day_totals(readings, (*TOWER_KEY, "file_path")), drop_frozen
    )


def tower_days_from_totals(totals: DataFrame, drop_frozen: bool = True) -> DataFrame:
    """Compute :func:`tower_days` from per-file :func:`probe_day_totals`."""
    # Every valid line has a P field, so densifying that column alone covers the file's date range.
    densified = densify_daily(
        totals, [*TOWER_KEY, "file_path", "column_name"], only="column_name = 'P'"
    )
    probe_totals = densified.groupBy(*TOWER_KEY, "obs_date", "column_name").agg(
        *named_columns(
            family=column_family("column_name"),
            total="sum(total)",
            readings="sum(readings)",
        )
    )
    mean_exprs = {
        f: f"avg(try_divide(total, readings)) FILTER (WHERE family = '{f}')"
        for f in ("swc", "ts", "ta")
    }
    daily_df = probe_totals.groupBy("obs_date", *TOWER_KEY).agg(
        *named_columns(
            **mean_exprs, p="coalesce(sum(total) FILTER (WHERE family = 'p'), 0)"
        )
    )
    return daily_df.filter(f"NOT {IS_FROZEN}") if drop_frozen else daily_df


def moisture_since_rain(daily_df: DataFrame, fill_limit: int = 30) -> DataFrame:
    """Return a dense daily series per tower with interpolated moisture and the number of days since rain."""
    keys = ["site_id"]
    densified = densify_daily(
        daily_df.selectExpr("site_id", "obs_date", "swc", "swc AS measured", "p"), keys
    )
    return add_dry_streak(
        interpolate_daily(densified, keys, ["swc"], fill_limit), keys
    ).selectExpr(
        "site_id",
        "obs_date",
        "swc",
        "measured IS NULL AND swc IS NOT NULL AS filled",
        "p",
        "dd",
    )
