"""Configuration shared by all jobs. It is validated on construction, before any job runs."""

import hashlib
import json
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import date
from pathlib import Path

from fieldseries.model.training import TrainingConfig
from fieldseries.plans.network import TOPSOIL, DepthRange
from fieldseries.plans.panel import Calendar
from fieldseries.plans.remote import REMOTE_VARIABLES, RemoteRules
from fieldseries.schemas import FEATURES, STATION_KEY, TOWER_KEY

SOURCE_KEYS = {"network": STATION_KEY, "towers": TOWER_KEY}


@dataclass(frozen=True)
class Settings:
    """Data locations and processing options.

    Attributes:
        work_dir: Root output folder. Outputs are written to ``<work_dir>/<project>``.
        project: Project name, used as the output subfolder.
        multiline_csv: Allow line breaks in CSV values. Each file is then read by a single task.
        source: ``network`` for a sensor archive, ``towers`` for a tower download.
        station_dir: Folder containing the station data.
        station_format: ``parquet`` for tables or a store; ``csv`` or ``stm`` (networks only) for raw downloads.
        networks: Sensor networks to include; all if empty.
        sites: Network station names or tower ids to include; all if empty.
        depth_range: Depth range in metres within which a network sensor must lie.
        drop_frozen: Drop tower days with frozen soil.
        max_rejected_share: Maximum fraction of malformed lines. Above it, harmonisation aborts and keeps its old tables.
        climate_series: Also write each station's smoothed series for visual inspection.
        scene_dir: Folder containing the ``grids``, ``scenes`` and ``pixels`` tables, or a scene store.
        points_dir: Folder with a ``point_samples`` table or point request results, used for features instead of images.
        requests_file: Points and date ranges to sample into ``points_dir``, as CSV or Parquet rows like ``stations``.
        delivery_dir: Folder containing a new image export or sensor download to ingest into a store.
        variables: Feature table columns and model inputs (case-insensitive).
        overwrite_variables: Prefer remote variables over station measurements.
        remote: Rules for converting images to daily values.
        panel_file: CSV panel to train on instead of the feature table.
        panel_columns: The library's names for the columns of ``panel_file``, in order, if it has a custom layout.
        holdout_file: CSV of ``site, split`` listing the panel's validation and test sites.
        held_out_share: Fraction of the feature table's stations sampled for each of the validation and test splits.
        calendar: Date range covered by the model's sequences.
        recipe: Model architecture and training configuration.
        model_dir: Saved model to apply instead of the one trained by this project.
    """

    work_dir: str
    project: str = "soil_moisture"
    multiline_csv: bool = False

    source: str = "network"
    station_dir: str | None = None
    station_format: str = "csv"
    networks: tuple[str, ...] = ()
    sites: tuple[str, ...] = ()
    depth_range: DepthRange = TOPSOIL
    drop_frozen: bool = True
    max_rejected_share: float = 1.0
    climate_series: bool = False

    scene_dir: str | None = None
    points_dir: str | None = None
    requests_file: str | None = None
    delivery_dir: str | None = None
    variables: tuple[str, ...] = FEATURES
    overwrite_variables: bool = False
    remote: RemoteRules = RemoteRules()

    panel_file: str | None = None
    panel_columns: tuple[str, ...] = ()
    holdout_file: str | None = None
    held_out_share: float = 0.1
    calendar: Calendar = Calendar()
    recipe: TrainingConfig = TrainingConfig()
    model_dir: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(
            self,
            "variables",
            tuple(dict.fromkeys(name.lower() for name in self.variables)),
        )
        depths = self.depth_range
        formats = (
            ("csv", "parquet", "stm")
            if self.source == "network"
            else ("csv", "parquet")
        )
        checks = {
            "work_dir must be given": self.work_dir,
            "project must be a plain name": re.fullmatch(
                r"[^\W_][\w.-]*", self.project
            ),
            f"source must be one of {sorted(SOURCE_KEYS)}": self.source in SOURCE_KEYS,
            f"station_format must be one of {formats}": self.station_format in formats,
            "networks must be a list of names": not isinstance(self.networks, str),
            "sites must be a list of names": not isinstance(self.sites, str),
            "depth_range must be [top, bottom]": len(depths) == 2
            and depths[0] <= depths[1],
            f"variables must be among {REMOTE_VARIABLES}": set(self.variables)
            <= set(REMOTE_VARIABLES),
            "max_rejected_share must lie in [0, 1]": 0 <= self.max_rejected_share <= 1,
            "held_out_share must lie in [0, 0.5)": 0 <= self.held_out_share < 0.5,
        }
        if errors := [message for message, passed in checks.items() if not passed]:
            raise ValueError("invalid settings: " + "; ".join(errors))
        network = replace(self.recipe.network, inputs=max(len(self.variables), 1))
        object.__setattr__(self, "recipe", replace(self.recipe, network=network))

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load settings from a TOML, JSON or YAML file. YAML requires PyYAML."""
        text = Path(path).read_text(encoding="utf-8")
        suffix = Path(path).suffix
        if suffix in (".yml", ".yaml"):
            try:
                import yaml
            except ImportError as exc:
                raise ValueError(
                    "YAML settings need PyYAML; TOML and JSON work without"
                ) from exc
            return _build_dataclass(cls, yaml.safe_load(text))
        return _build_dataclass(
            cls, json.loads(text) if suffix == ".json" else tomllib.loads(text)
        )

    @property
    def keys(self) -> tuple[str, ...]:
        """The key columns that identify a site in the configured source."""
        return SOURCE_KEYS[self.source]

    @property
    def remote_source(self) -> str:
        """The name of the setting that holds the input folder for remote variables."""
        return "points_dir" if self.points_dir else "scene_dir"

    def require(self, *names: str) -> None:
        """Raise ``ValueError`` if any of the named settings is unset or empty."""
        if missing := [name for name in names if not getattr(self, name)]:
            raise ValueError(f"invalid settings: this job needs {', '.join(missing)}")

    def fingerprint(self, *names: str, after: str = "") -> str:
        """Return a short hash of the named settings and the upstream state described by ``after``."""
        serialised = repr([after, *(getattr(self, name) for name in names)])
        return hashlib.sha256(serialised.encode()).hexdigest()[:12]


def _build_dataclass(dataclass_type: type, values: Mapping):
    """Recursively build a dataclass instance from a mapping of plain values."""
    field_types = {field.name: field.type for field in fields(dataclass_type)}
    if unknown_keys := sorted(set(values) - set(field_types)):
        raise ValueError(f"invalid settings: unknown keys {unknown_keys}")
    kwargs = {}
    for name, value in values.items():
        if is_dataclass(field_types[name]):
            value = _build_dataclass(field_types[name], value)
        elif field_types[name] is date and isinstance(value, str):
            value = date.fromisoformat(value)
        elif field_types[name] is bool and not isinstance(value, bool):
            raise ValueError(f"invalid settings: {name} must be true or false")
        kwargs[name] = tuple(value) if isinstance(value, list) else value
    return dataclass_type(**kwargs)
