"""Output tables with atomic, idempotent writes.

Each write goes to a new subfolder, ``commit=<number>-<kind>-<label>``, and becomes visible once a marker of the
same name exists in ``_commits``. A ``full`` commit supersedes all earlier commits, a ``delta`` adds to them, and
``since<number>`` compacts the commits from that number onwards. The label identifies the load or batch and is used
to detect retries. Nothing is ever deleted: readers of the previous version are unaffected, and superseded folders
are left to the storage retention policy. Each table supports a single writer at a time.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from fieldseries.sources import files
from fieldseries.sources.tables import (
    READ_OPTIONS,
    WRITE_OPTIONS,
    create_small_dataframe,
)


def to_schema_ddl(df: DataFrame) -> str:
    """Return the schema of ``df`` as a DDL string."""
    return ", ".join(f"{column} {data_type}" for column, data_type in df.dtypes)


class Commit(NamedTuple):
    """A completed write."""

    number: int
    kind: str
    label: str

    @property
    def folder(self) -> str:
        return f"commit={self.number:08d}-{self.kind}-{quote(self.label, safe='')}"

    @classmethod
    def parse(cls, folder: str) -> "Commit":
        number, kind, label = folder.removeprefix("commit=").split("-", 2)
        return cls(int(number), kind, unquote(label))


@dataclass(frozen=True)
class Table:
    """An output table that supports full overwrites and appends.

    The current rows span at most ``max_folders`` folders. Compaction sorts them by ``cluster_by``, so that filters
    on those columns skip most files and, in the remaining files, most Parquet pages (``page_rows`` rows each).
    """

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    max_folders: int = 16
    page_rows: int = 20_000

    @classmethod
    def like(cls, df: DataFrame, path: str, **table_options) -> Self:
        """Create a table with the same schema as ``df``."""
        return cls(df.sparkSession, path, to_schema_ddl(df), **table_options)

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(", ")]

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        return self._listed(f"{self.path}/_commits")

    def labels(self) -> list[str]:
        """Return the labels of the completed commits, oldest first."""
        return [commit.label for commit in self.commits() if commit.label]

    def folders(self) -> list[str]:
        """Return the folders that hold the current rows, for external tools to read."""
        return [f"{self.path}/{commit.folder}" for _, commit in self._current()]

    def read(self) -> DataFrame:
        """Read the current rows. The result is empty before the first write."""
        return self.within(self.folders())

    def within(self, folders: list[str]) -> DataFrame:
        """Read the given commit or partition folders without listing any others."""
        return self._load(folders, self.schema)

    def replace(self, df: DataFrame, label: str = "run") -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        return self._load([self._write(df, "full", label)], self.schema)

    def written(self, *labels: str) -> DataFrame:
        """Read the rows committed under the given labels."""
        return self._load(
            [f"{self.path}/{c.folder}" for c in self.commits() if c.label in labels],
            self.schema,
        )

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append ``df`` unless ``label`` is already committed. Return the rows stored under that label."""
        if label in self.labels():
            return self.written(label)
        self._make_room()
        return self._load([self._write(df, "delta", label)], self.schema)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Cluster rows for writing. Range partitioning gives each file few key values and splits oversized ones."""
        if not self.cluster_by:
            return df.hint("rebalance")
        sort_columns = [*self.partition_by, *self.cluster_by]
        return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)

    def _current(self) -> list[tuple[int, Commit]]:
        """Return ``(first commit number covered, commit)`` for each commit not yet superseded, oldest first."""
        active_commits = []
        for commit in self.commits():
            first_number = {"full": 0, "delta": commit.number}.get(commit.kind)
            first_number = (
                int(commit.kind.removeprefix("since"))
                if first_number is None
                else first_number
            )
            active_commits = [
                *(entry for entry in active_commits if entry[0] < first_number),
                (first_number, commit),
            ]
        return active_commits

    def _make_room(self) -> None:
        """Compact the newest folders, plus older ones no larger than their total, to limit write amplification."""
        active_commits = self._current()
        if len(active_commits) < max(self.max_folders, 2):
            return
        sizes, num_to_compact = [
            commit.number - first_number + 1 for first_number, commit in active_commits
        ], 2
        while num_to_compact < len(sizes) and sizes[-num_to_compact - 1] <= sum(
            sizes[-num_to_compact:]
        ):
            num_to_compact += 1
        df = self._load(
            [
                f"{self.path}/{commit.folder}"
                for _, commit in active_commits[-num_to_compact:]
            ],
            self.schema,
        )
        self._write(
            self.clustered(df), f"since{active_commits[-num_to_compact][0]}", label=""
        )

    def _listed(self, folder: str) -> list[Commit]:
        return [
            Commit.parse(name)
            for name in files.list_names(self.spark, folder)
            if name.startswith("commit=")
        ]

    def _write(self, df: DataFrame, kind: str, label: str) -> str:
        # Uncommitted attempts keep their numbers, so a retry never writes into their folders.
        number = (
            max((attempt.number for attempt in self._listed(self.path)), default=0) + 1
        )
        folder = Commit(number, kind, label).folder
        options = {
            **WRITE_OPTIONS[self.file_format],
            "parquet.page.row.count.limit": self.page_rows,
        }
        df.write.save(
            f"{self.path}/{folder}",
            self.file_format,
            partitionBy=self.partition_by or None,
            **options,
        )
        files.write_bytes(self.spark, f"{self.path}/_commits/{folder}")
        return f"{self.path}/{folder}"

    def _load(self, folders: list[str], schema: str, *extra_columns: str) -> DataFrame:
        if not folders:
            return create_small_dataframe(self.spark, [], schema)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .options(**READ_OPTIONS[self.file_format])
        )
        if self.file_format == "csv":
            reader = reader.option("multiLine", True)
        return (
            reader.option("basePath", self.path)
            .load(folders)
            .selectExpr(*self.columns, *extra_columns)
        )


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A merge-on-read output table with one row per key. Upserts write only the changed rows."""

    keys: tuple[str, ...]
    max_folders: int = 32

    def read(self) -> DataFrame:
        """Return the latest version of each key, excluding deleted keys."""
        folders = self.folders()
        if not folders:
            return super().read()
        versions_df = self._load(
            folders, f"{self.schema}, deleted boolean", "deleted", "commit"
        )
        if len(folders) > 1:
            version_rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY commit DESC) AS age"
            versions_df = versions_df.selectExpr("*", version_rank_expr).filter(
                "age = 1"
            )
        return versions_df.filter("deleted IS NOT TRUE").drop(
            "age", "deleted", "commit"
        )

    def merge(self, changes_df: DataFrame, label: str) -> None:
        """Upsert rows by key, at most once per ``label``. Rows with ``deleted`` set to true delete their key."""
        if label in self.labels():
            return
        self._write(changes_df, "delta", label)
        if len(self.folders()) > self.max_folders:
            self._write(self.clustered(self.read()), "full", label="")
