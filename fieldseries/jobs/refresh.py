"""Incrementally update the network's daily table as new batches arrive, without a full rebuild."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fieldseries.functions import named_columns
from fieldseries.operators.incremental import fold_in
from fieldseries.operators.placement import materialise
from fieldseries.operators.series import calendar
from fieldseries.plans import network
from fieldseries.plans.network import IS_MOISTURE, STATION_DAY_KEY, TOPSOIL, DepthRange
from fieldseries.schemas import SENSOR_KEY
from fieldseries.sources.outputs import KeyedTable, Table

_SENSOR_SCHEMA = "network string, site string, variable_name string, sensor_id bigint"


@dataclass(frozen=True)
class DailyStore:
    """Incrementally maintained daily table. Load cost scales with the affected days, not with the full history."""

    spark: SparkSession
    folder: str
    depth_range: DepthRange = TOPSOIL

    @property
    def daily(self) -> KeyedTable:
        """The output table. Its commit labels are the IDs of the applied loads."""
        schema = "network string, site string, obs_date date, swc double, ts double, last_delivered_at timestamp_ntz"
        return KeyedTable(
            self.spark, f"{self.folder}/daily", schema, keys=STATION_DAY_KEY
        )

    @property
    def _totals(self) -> Table:
        schema = f"{network.TOTALS_SCHEMA}, last_delivered_at timestamp_ntz"
        return Table(
            self.spark,
            f"{self.folder}/totals",
            schema,
            cluster_by=("obs_date", "sensor_id"),
        )

    @property
    def _spans(self) -> KeyedTable:
        schema = f"{_SENSOR_SCHEMA}, first_day date, last_day date"
        return KeyedTable(self.spark, f"{self.folder}/spans", schema, keys=SENSOR_KEY)

    def apply(self, readings: DataFrame, load_id: str) -> None:
        """Merge one load of new, late-arriving and resent readings. Idempotent: an applied load is skipped."""
        applied_loads = self.daily.labels()
        if load_id in applied_loads:
            return
        if incomplete_loads := set(self._totals.labels()) - {*applied_loads, load_id}:
            raise RuntimeError(
                f"load {incomplete_loads.pop()!r} was interrupted and must be applied again first"
            )

        # Tag unusable readings instead of dropping them, because they still count towards last_delivered_at.
        variable_expr = f"IF({network.is_usable_reading(self.depth_range)}, variable_name, 'unused') AS variable_name"
        tagged_readings = readings.selectExpr("* EXCEPT (variable_name)", variable_expr)
        totals = materialise(
            network.sensor_day_totals(
                tagged_readings, last_delivered_at="max(delivered_at)"
            )
        )
        spans = self._widened_spans(totals)
        # New sensor-days are computed against the old date ranges, so write them before updating the ranges.
        appended = self._totals.append(
            totals.unionByName(_new_sensor_days(spans), allowMissingColumns=True),
            load_id,
        )
        self._spans.merge(spans.drop("old_first", "old_last"), load_id)
        fold_in(
            appended, load_id, self._totals, self.daily, STATION_DAY_KEY, _changed_days
        )

    def _widened_spans(self, totals: DataFrame) -> DataFrame:
        """Return the date range of each moisture sensor in the load, before and after the load is applied."""
        old_spans = self._spans.read().selectExpr(
            *SENSOR_KEY, "first_day AS old_first", "last_day AS old_last"
        )
        load_spans = (
            totals.filter(IS_MOISTURE)
            .groupBy(*SENSOR_KEY)
            .agg(*named_columns(low="min(obs_date)", high="max(obs_date)"))
        )
        return load_spans.join(old_spans, list(SENSOR_KEY), "left").selectExpr(
            *old_spans.columns,
            "least(low, old_first) AS first_day",
            "greatest(high, old_last) AS last_day",
        )


def _new_sensor_days(spans: DataFrame) -> DataFrame:
    """Return the sensor-days added by extending the date ranges. Each gets an output row even without a reading."""
    leading_range = "struct(first_day AS start_date, coalesce(date_sub(old_first, 1), last_day) AS end_date)"
    trailing_range = "struct(date_add(old_last, 1) AS start_date, last_day AS end_date)"
    return calendar(
        spans.selectExpr(
            *SENSOR_KEY, f"inline(array({leading_range}, {trailing_range}))"
        ),
        SENSOR_KEY,
    )


def _changed_days(totals: DataFrame) -> DataFrame:
    extra_aggs = {"last_delivered_at": "max(last_delivered_at)"}
    station_days = network.station_means(
        network.merge_totals(totals, **extra_aggs), **extra_aggs
    )
    return station_days.withColumnRenamed("snow_day", "deleted")
