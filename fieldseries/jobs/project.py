"""Access to a project's outputs, stored under ``<work_dir>/<project>``."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from fieldseries.jobs.scene_store import SceneStore
from fieldseries.plans.features import BASE_VARIABLES, feature_columns
from fieldseries.plans.scenes import EXPORT_TABLES, SceneArchive
from fieldseries.schemas import TABLE_SCHEMAS, columns_ddl
from fieldseries.settings import Settings
from fieldseries.sources.outputs import Table
from fieldseries.sources.tables import read_table
from fieldseries.sources.versions import table_version

_VARIABLES_BY_SOURCE = {"network": ("swc", "ts"), "towers": BASE_VARIABLES}


@dataclass(frozen=True)
class Project:
    """Job context holding the Spark session and settings."""

    spark: SparkSession
    settings: Settings

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.settings.work_dir}/{self.settings.project}/{name}"

    @property
    def modelled(self) -> str:
        """The subdirectory for modelling outputs, named after the input dataset."""
        return "panel" if self.settings.panel_file else self.settings.source

    @property
    def daily(self) -> Table:
        """The harmonised daily station table for the configured source."""
        schema = f"obs_date date, {columns_ddl(self.settings.keys, 'string')}, {columns_ddl(_VARIABLES_BY_SOURCE[self.settings.source])}"
        return Table(
            self.spark, self.path(f"{self.settings.source}/daily"), schema, "csv"
        )

    @property
    def catalog(self) -> Table:
        """The site catalog, with the coordinates and date range of each station in the daily table."""
        attributes_ddl = "latitude double, longitude double, start_date date, end_date date, day_rows bigint"
        schema = f"{columns_ddl(self.settings.keys, 'string')}, {attributes_ddl}"
        return Table(
            self.spark, self.path(f"{self.settings.source}/catalog"), schema, "json"
        )

    def features(self, variables: Sequence[str]) -> Table:
        """Return the feature table with the schema produced by compiling ``variables``."""
        schema = f"obs_date date, {columns_ddl(self.settings.keys, 'string')}, {columns_ddl(feature_columns(variables))}"
        return Table(
            self.spark, self.path(f"{self.settings.source}/features"), schema, "csv"
        )

    @property
    def scene_store(self) -> SceneStore:
        """The scene store in ``scene_dir``."""
        self.settings.require("scene_dir")
        return SceneStore(self.spark, self.settings.scene_dir)

    @property
    def own_answers(self) -> Table:
        """The table of point samples that the ``answer`` job writes to ``points_dir``."""
        self.settings.require("points_dir")
        schema = f"{TABLE_SCHEMAS['point_samples']}, network string, image_id bigint"
        return Table(self.spark, f"{self.settings.points_dir}/answers", schema)

    def scenes(
        self, version: str | None = None, periods: DataFrame | None = None
    ) -> SceneArchive:
        """Read the images in ``scene_dir``, which holds either a :class:`SceneStore` or an export.

        For an export, footprints are computed once per ``version`` of its files and cached in the project directory.
        For a store, passing ``periods`` prunes the read to the months that they cover.
        """
        if self.scene_store.scenes.commits():
            return (
                self.scene_store.read()
                if periods is None
                else self.scene_store.during(periods)
            )
        export = SceneArchive.read(self.spark, self.settings.scene_dir)
        version = version or self._export_version()
        bounds = export.image_bounds()
        cache_table = Table.like(bounds, self.path("footprints"))
        footprints = (
            cache_table.read()
            if cache_table.labels()[-1:] == [version]
            else cache_table.replace(bounds, version)
        )
        return replace(export, footprints=footprints)

    def answers(self) -> DataFrame:
        """Read the point samples in ``points_dir``, preferring the ``answer`` job's output to an image service's."""
        if self.own_answers.commits():
            return self.own_answers.read().drop("network", "image_id")
        return read_table(self.spark, self.settings.points_dir, "point_samples")

    def remote_version(self) -> str:
        """Return a version string that changes whenever the remote source's files change."""
        settings = self.settings
        if commits := (
            self.own_answers if settings.points_dir else self.scene_store.scenes
        ).commits():
            return f"load{commits[-1].number}"
        if settings.points_dir:
            return table_version(
                self.spark, f"{settings.points_dir}/point_samples.parquet"
            )
        return self._export_version()

    def _export_version(self) -> str:
        return table_version(
            self.spark,
            *(f"{self.settings.scene_dir}/{name}.parquet" for name in EXPORT_TABLES),
        )

    def published(self, name: str) -> DataFrame:
        """Read the current version of an output written by :meth:`publish`, such as ``network/errors``."""
        data_dirs = Table(self.spark, self.path(name), schema="").folders()
        if not data_dirs:
            raise FileNotFoundError(f"nothing is written yet in {self.path(name)}")
        return self.spark.read.parquet(*data_dirs)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the Parquet output ``name`` with ``df`` and return the data read back from storage."""
        df = df.coalesce(1) if df.isLocal() else df
        return Table.like(
            df, self.path(name), partition_by=tuple(partition_by)
        ).replace(df)
