"""Tests that the station-day aggregation scales by adding tasks rather than increasing task size."""

from fieldseries.streaming import stations
from tests.building import values_by_date, make_reading, table
from tests.scans import recorded_plans


def test_station_day_partition_count_scales_with_sensor_days(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stations, "SENSOR_DAYS_PER_TASK", 1)
    num_days = spark.sparkContext.defaultParallelism + 1
    readings = table(
        spark, "sensor_readings", [make_reading(i + 1, 0.25) for i in range(num_days)]
    )
    stream = stations.station_daily_stream(readings, str(tmp_path))
    for num_batches in 1, 2:
        with recorded_plans(spark) as plans:
            stream.apply(readings, f"batch{num_batches}")
        assert f", {num_batches * num_days}), REPARTITION_BY_NUM" in plans[-1]
    assert values_by_date(stream.table.read(), "moisture_readings") == [2] * num_days
