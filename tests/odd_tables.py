"""Small synthetic input tables with nulls, NaNs, duplicates and orphan rows, for queries with no SQL equivalent."""

from itertools import product
from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from fieldseries.model.network import Network
from tests.building import GRID, make_pixel, make_reading, make_scene, station, table
from tests.modelling import HOLDOUT_ROWS, generate_panel_rows

DAY_OFFSETS = [-3, *range(1, 21)]
QUALITY_FLAGS = ["G", "G", "G ", None]


def write_edge_case_tables(spark: SparkSession, output_dir: str) -> str:
    """Write all input tables to ``output_dir`` and return that path."""
    rng = np.random.default_rng(0)
    scenes, pixels = _generate_images(rng)
    tables = {
        "stations": [station(name, i, i, last=20) for i, name in enumerate("ABC")]
        + [station("D", latitude=None)],
        "sensor_readings": _generate_readings(rng),
        "grids": [GRID],
        "scenes": scenes,
        "pixels": pixels + pixels[::7] + [make_pixel(999, vv=-7.0)],
        "model_panel": _generate_panel(),
        "holdout_sites": [
            *HOLDOUT_ROWS,
            *[{"site": "s2", "split": "test"}] * 2,
            {"site": "nowhere", "split": "test"},
            {},
        ],
        "model_weights": _generate_weights(rng),
        **dict.fromkeys(
            ["tower_lines", "sensor_lines", "site_attributes", "point_samples"], []
        ),
    }
    for name, rows in tables.items():
        pq.write_table(
            table(spark, name, rows).toArrow(), f"{output_dir}/{name}.parquet"
        )
    return output_dir


def _maybe_corrupt(value: float, rng: np.random.Generator) -> float | None:
    return value if rng.random() > 0.06 else [None, nan, inf][rng.integers(3)]


def _generate_readings(rng: np.random.Generator) -> list[dict]:
    base_values = {"soil_moisture": 0.25, "soil_temperature": 8.0}
    rows = [
        make_reading(
            day_offset,
            _maybe_corrupt(base_value * rng.uniform(0.5, 1.5), rng),
            variable,
            site=site,
            flag=flag,
        )
        | {"sensor_id": ord(site)}
        for site, (variable, base_value), day_offset, flag in product(
            "ABCDE", base_values.items(), DAY_OFFSETS, QUALITY_FLAGS
        )
    ]
    return rows + rows[::5] + [make_reading(4, 30.0, "snow_depth")]


def _generate_images(rng: np.random.Generator) -> tuple[list[dict], list[dict]]:
    base_values = {
        "reflectance": {"b4": 800, "b8": 2200, "b8a": 2400, "b11": 1500},
        "cloud_probability": {"probability": 40},
        "radar": {"vv": -11, "vh": -18},
        "surface_temperature": {"lst_day_1km": 14000},
        "reanalysis": {"mean_2m_air_temperature": 280, "total_precipitation": 0.001},
    }
    scenes, pixels = [], []
    for image_id, (day_offset, (name, bands)) in enumerate(
        product([1, 2, 9, 20], base_values.items())
    ):
        scenes.append(
            make_scene(
                image_id,
                name,
                day_offset,
                solar_azimuth=None if day_offset == 2 else 151.0,
            )
        )
        for x, y in product(range(-7, 3 + day_offset // 2), range(-4, 9)):
            cloud_factor = (
                3 if name == "cloud_probability" and day_offset == 9 and x < -1 else 1
            )
            values = {
                band: _maybe_corrupt(
                    cloud_factor * base_value * rng.uniform(0.5, 1.5), rng
                )
                for band, base_value in bands.items()
            }
            pixels.append(
                make_pixel(image_id, x, y, scl=4 if "b8" in bands else None, **values)
            )
    return scenes, pixels


def _generate_panel() -> list[dict]:
    rows = generate_panel_rows(9)
    edge_case_rows = [
        rows[0] | {"ts": 99.0},
        rows[1] | {"site": None},
        rows[2] | {"date_text": "31/02/2019"},
        rows[3] | {"date_text": "1/1/2015"},
        rows[4] | {"site": "S0 ", "ta": inf},
        rows[5] | {"site": "never labelled", "soil_moisture": None},
    ]
    return rows + [
        row | {"row_id": len(rows) + i} for i, row in enumerate(edge_case_rows)
    ]


def _generate_weights(rng: np.random.Generator) -> list[dict]:
    return [
        {
            "epoch_no": epoch_no,
            "layer": tensor.layer,
            "tensor": tensor.name,
            "row_no": row_no,
            "col_no": col_no,
        }
        | {"weight": rng.normal(0, 0.3)}
        for epoch_no, tensor in product([1, 7, 3], Network().tensors)
        for row_no, col_no in product(range(tensor.rows), range(tensor.columns))
    ]
