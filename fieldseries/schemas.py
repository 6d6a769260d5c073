"""Input table schemas and the column groups shared across plans."""

STATION_KEY = ("network", "site")
SENSOR_KEY = (*STATION_KEY, "variable_name", "sensor_id")
TOWER_KEY = ("site_id", "site")
PIXEL_KEY = ("image_id", "x", "y")

REFLECTANCE_BANDS = ("b4", "b8", "b8a", "b11")
POINT_BANDS = (
    *REFLECTANCE_BANDS,
    "lst_day_1km",
    "vv",
    "vh",
    "mean_2m_air_temperature",
    "total_precipitation",
)
PIXEL_BANDS = (
    *REFLECTANCE_BANDS,
    "probability",
    *POINT_BANDS[len(REFLECTANCE_BANDS) :],
)

# Model input features. The order must match the model weights.
FEATURES = ("ts", "ta", "p", "vv", "vh", "ndvi", "ndwi")


def columns_ddl(columns: tuple[str, ...], data_type: str = "double") -> str:
    """Return a DDL fragment that declares all ``columns`` with the same data type."""
    return ", ".join(f"{column} {data_type}" for column in columns)


TABLE_SCHEMAS = {
    "tower_lines": "file_path string, line_no int, line_text string",
    "site_attributes": "site_id string, line_no int, variable_name string, datavalue string",
    "stations": (
        "network string, site string, longitude double, latitude double, start_date date, end_date date, "
        "remarks string"
    ),
    "sensor_readings": (
        "sensor_id bigint, network string, site string, variable_name string, depth_from double, "
        "depth_to double, obs_time timestamp_ntz, obs_value double, flag string, delivered_at timestamp_ntz"
    ),
    "sensor_lines": "file_path string, line_no int, line_text string",
    "grids": "grid_id string, "
    + columns_ddl(("origin_lon", "origin_lat", "step_lon", "step_lat", "cell_m")),
    "scenes": (
        "image_id bigint, product string, scene_id string, grid_id string, time_ms bigint, cloudy_pct double, "
        "solar_azimuth double, polarisations array<string>, instrument_mode string, delivered_at timestamp_ntz"
    ),
    "pixels": (
        f"image_id bigint, x int, y int, {columns_ddl(REFLECTANCE_BANDS)}, scl int, "
        + columns_ddl(PIXEL_BANDS[len(REFLECTANCE_BANDS) :])
    ),
    "point_samples": (
        "site string, product string, scene_id string, time_ms bigint, longitude double, latitude double, "
        + columns_ddl(POINT_BANDS, "string")
    ),
    "model_panel": "row_id bigint, date_text string, site string, soil_moisture double, "
    + columns_ddl(FEATURES),
    "holdout_sites": "site string, split string",
    "model_weights": "epoch_no int, layer string, tensor string, row_no int, col_no int, weight double",
}

# Columns that must be populated for an input row to be valid.
REQUIRED_COLUMNS = {
    "sensor_readings": (*SENSOR_KEY, "obs_time"),
    "stations": STATION_KEY,
}
