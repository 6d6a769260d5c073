"""Builders for small test inputs. All names, places and measurements are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fieldseries.plans.scenes import SceneArchive
from fieldseries.plans.towers import TowerDownload
from fieldseries.schemas import TABLE_SCHEMAS
from fieldseries.sources.lines import TextFiles
from fieldseries.sources.tables import create_small_dataframe

FIRST_DAY = date(2019, 1, 1)


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is ``FIRST_DAY``."""
    return FIRST_DAY + timedelta(days=number - 1)


def make_timestamp(number: int, hour: int = 0) -> datetime:
    return datetime.combine(day(number), datetime.min.time()) + timedelta(hours=hour)


def epoch_ms(number: int, hour: int = 0) -> int:
    return int(make_timestamp(number, hour).replace(tzinfo=UTC).timestamp() * 1000)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build an input table from dictionaries, filling missing columns with null."""
    columns = [field.split()[0] for field in TABLE_SCHEMAS[name].split(", ")]
    return create_small_dataframe(
        spark,
        [tuple(row.get(column) for column in columns) for row in rows],
        TABLE_SCHEMAS[name],
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values_by_date(df: DataFrame, column: str) -> list:
    return [value for _, value in collect_sorted(df, "obs_date", column)]


def make_reading(
    number: int, value: float | None, variable: str = "soil_moisture", **overrides
) -> dict:
    """Build a surface reading flagged as good on day ``number``."""
    return {
        "sensor_id": 1,
        "network": "N",
        "site": "A",
        "variable_name": variable,
        "depth_from": 0.0,
        "depth_to": 0.0,
        "obs_time": make_timestamp(number, 23),
        "obs_value": value,
        "flag": "G",
        "delivered_at": make_timestamp(number + 1),
    } | overrides


def station(
    site: str = "A", x: int = 0, y: int = 0, first: int = 1, last: int = 5, **overrides
) -> dict:
    """Build a station at the centre of a ``GRID`` cell."""
    coordinates = {
        "longitude": (x + 0.5) * GRID["step_lon"],
        "latitude": (y + 0.5) * GRID["step_lat"],
    }
    return {
        "network": "N",
        "site": site,
        **coordinates,
        "start_date": day(first),
        "end_date": day(last),
    } | overrides


GRID = {
    "grid_id": "g",
    "origin_lon": 0.0,
    "origin_lat": 0.0,
    "step_lon": 1 / 64,
    "step_lat": 1 / 64,
    "cell_m": 20.0,
}


def make_extra_grids(count: int) -> list[dict]:
    """Build copies of ``GRID``, each with its origin one degree further east."""
    return [
        GRID | {"grid_id": f"g{number}", "origin_lon": float(number)}
        for number in range(1, count + 1)
    ]


def make_scene(
    image_id: int, product: str, number: int = 1, hour: int = 23, **overrides
) -> dict:
    """Build a scene on ``GRID`` that passes every filter for its product."""
    return {
        "image_id": image_id,
        "product": product,
        "scene_id": f"{number}-{hour}",
        "grid_id": "g",
        "time_ms": epoch_ms(number, hour),
        "cloudy_pct": 10.0,
        "solar_azimuth": 180.0,
        "polarisations": ["VH", "VV"],
        "instrument_mode": "IW",
        "delivered_at": make_timestamp(number + 1),
    } | overrides


def make_pixel(image_id: int, x: int = 0, y: int = 0, **bands) -> dict:
    return {"image_id": image_id, "x": x, "y": y, **bands}


def archive(
    spark: SparkSession, scenes: list, pixels: list, grids: Iterable = (GRID,)
) -> SceneArchive:
    return SceneArchive(
        table(spark, "grids", grids),
        table(spark, "scenes", scenes),
        table(spark, "pixels", pixels),
    )


def answer(
    number: int, product: str = "reanalysis", hour: int = 12, site: str = "A", **bands
) -> dict:
    """Build an image service response for a point."""
    acquisition = {
        "scene_id": f"{number:03d}-{hour:02d}",
        "time_ms": epoch_ms(number, hour),
    }
    return {
        "site": site,
        "product": product,
        **acquisition,
        "longitude": 0.0,
        "latitude": 0.0,
        **bands,
    }


def make_tower_attributes(
    site_id: str, name: str | None = "Tower", latitude: str = "0.01"
) -> list[dict]:
    values = {"SITE_NAME": name, "LOCATION_LAT": latitude, "LOCATION_LONG": "0.01"}
    return [
        {
            "site_id": site_id,
            "line_no": line_no,
            "variable_name": variable,
            "datavalue": value,
        }
        for line_no, (variable, value) in enumerate(values.items(), start=2)
    ]


def download(spark, contents: dict[str, str]) -> TowerDownload:
    """Build a download from file contents. Tower A has valid attributes; tower B has a malformed latitude."""
    lines = [
        {"file_path": path, "line_no": line_no, "line_text": line}
        for path, text in contents.items()
        for line_no, line in enumerate(text.split("\n"), start=1)
    ]
    attributes = make_tower_attributes("A") + make_tower_attributes(
        "B", latitude="47,1"
    )
    text = TextFiles.of_lines(table(spark, "tower_lines", lines))
    return TowerDownload(text, table(spark, "site_attributes", attributes))


def write_files(directory: Path, contents: Mapping[str, str]) -> str:
    """Write text files at paths relative to ``directory`` and return the directory path."""
    for name, text in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def write_tables(
    spark: SparkSession, directory: Path, **tables: Iterable[Mapping]
) -> str:
    """Write input tables as Parquet and return the directory path."""
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(str(directory / f"{name}.parquet"))
    return str(directory)
