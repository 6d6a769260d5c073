"""List every file in a download and read it with Spark's built-in readers.

Spark's file discovery skips empty files and names matching ``_*`` or ``.*``, but every file in a download must be
accounted for. This module therefore lists the files itself and passes explicit paths to the readers. The few files
whose names Spark still rejects are read from temporary copies.
"""

import re
from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseries.operators.placement import (
    materialise,
    repartition_for_compute,
    default_task_count,
)
from fieldseries.sources import files, storage
from fieldseries.sources.tables import create_small_dataframe

LISTING_SCHEMA = "file_path string, size bigint, modified_ns bigint"
SPLIT_BYTES = 32 << 20

_SCHEME_AND_HOST_PATTERN = r"\A\w+:(//[^/]*)?"
_ENTRY_SCHEMA = pa.schema(
    {"file_path": "string", "size": "int64", "modified_ns": "int64", "is_file": "bool"}
)
_ENTRIES_PER_BATCH = 10_000


class Scan(NamedTuple):
    """Rows tagged with their split's ``location`` and ``block_start``, plus an expression for their ``file_path``."""

    rows: DataFrame
    file_path: Column


def list_download(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files currently under ``folder``, returning ``LISTING_SCHEMA`` rows.

    A single task expands folders until there are enough to distribute, then their subtrees are listed in parallel.
    """
    root = files.qualified(spark, folder)
    entry_schema = f"{LISTING_SCHEMA}, is_file boolean"
    if not storage.is_folder(root):
        raise FileNotFoundError(folder)
    root_df = create_small_dataframe(spark, [("", None, None, False)], entry_schema)
    entries_df = repartition_for_compute(
        root_df.mapInArrow(
            partial(_expand_folders, root, 4 * default_task_count(spark)), entry_schema
        ),
        "file_path",
    )
    return materialise(
        entries_df.mapInArrow(partial(_expand_folders, root, None), entry_schema).drop(
            "is_file"
        )
    )


def scan_files(
    listing_df: DataFrame,
    folder: str,
    file_format: str,
    schema: str,
    split_bytes: int = SPLIT_BYTES,
    **options,
) -> Scan:
    """Read the listed files. Splits and tasks are deterministic across repeated runs of the scan."""
    spark = listing_df.sparkSession
    root = files.qualified(listing_df.sparkSession, folder)
    paths = sorted(
        listing_df.filter("size > 0").select("file_path").toArrow()[0].to_pylist()
    )
    unsupported_paths = {
        path for path in paths if _is_unsupported_path(f"{root}/{path}")
    }
    locations, file_path = [
        f"{root}/{path}" for path in paths if path not in unsupported_paths
    ], relative_path(root)
    if unsupported_paths:
        copy_folder = files.qualified(
            spark, files.create_scratch_folder(spark, "copies")
        )
        copy_pairs = [
            (f"{root}/{path}", f"{copy_folder}/{path.encode().hex('/', -100)}.copy")
            for path in sorted(unsupported_paths)
        ]
        create_small_dataframe(
            spark, copy_pairs, "source string, target string"
        ).mapInArrow(_copy_files, "nothing int").collect()
        locations += [target for _, target in copy_pairs]
        original_path = F.unhex(
            F.regexp_replace(relative_path(copy_folder), r"/|\.copy", "")
        ).cast("string")
        file_path = F.when(
            F.contains("location", F.lit(copy_folder.rpartition("/")[2])), original_path
        ).otherwise(file_path)

    df = create_small_dataframe(
        spark, [], f"{schema}, location string, block_start bigint"
    )
    if locations:
        reader = with_fixed_splits(spark, split_bytes).read.options(
            recursiveFileLookup=True, **options
        )
        df = df.union(
            with_split_metadata(
                reader.load(
                    [escape_glob(path) for path in locations], file_format, schema
                )
            )
        )
    return Scan(df, file_path)


def with_split_metadata(df: DataFrame) -> DataFrame:
    """Add ``location`` and ``block_start`` columns identifying the file split each row came from."""
    return df.selectExpr(
        "*",
        "_metadata.file_path AS location",
        "_metadata.file_block_start AS block_start",
    )


def relative_path(root: str) -> Column:
    """Decode the ``location`` column, which Spark reports as a URL, into a path relative to the qualified ``root``."""
    path = F.url_decode(
        F.replace(
            F.regexp_replace("location", _SCHEME_AND_HOST_PATTERN, ""),
            F.lit("+"),
            F.lit("%2B"),
        )
    )
    return F.substr(
        path, F.lit(len(re.sub(_SCHEME_AND_HOST_PATTERN, "", root).rstrip("/")) + 2)
    )


def escape_glob(location: str) -> str:
    """Escape glob characters so that Spark treats the location as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def _is_unsupported_path(location: str) -> bool:
    """Check for hidden names, which Spark skips, and colons in a file name or globbed path, which Hadoop rejects."""
    path = re.sub(_SCHEME_AND_HOST_PATTERN, "", location)
    return bool(re.search(r"(/[_.]|:)[^/]*\Z|\._COPYING_\Z", path)) or (
        ":" in path and escape_glob(path) != path
    )


def with_fixed_splits(
    spark: SparkSession, split_bytes: int = SPLIT_BYTES
) -> SparkSession:
    """Return a new session with fixed file splits. By default they depend on the executor count, which can change.

    The session also caps listing parallelism, since Spark would otherwise start one task per folder.
    """
    read_session = spark.newSession()
    num_tasks = default_task_count(spark)
    fs_settings = {
        key: spark.conf.get(key)
        for key, _ in spark.sql("SET").collect()
        if key.startswith("fs.")
    }
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes // 128,
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks,
    }
    for key, value in (fs_settings | settings).items():
        read_session.conf.set(key, value)
    return read_session


def _expand_folders(
    root: str, pending_limit: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand folders breadth-first until at least ``pending_limit`` are queued or none remain."""

    def iter_entries() -> Iterator[tuple]:
        entries = (
            entry for batch in batches for entry in zip(*batch.to_pydict().values())
        )
        pending_folders = deque()
        while True:
            for entry in entries:
                if entry[-1]:
                    yield entry
                else:
                    pending_folders.append(entry)
            if not pending_folders or (
                pending_limit and len(pending_folders) >= pending_limit
            ):
                break
            entries = storage.list_entries(
                root,
                [pending_folders.popleft()[0] for _ in range(len(pending_folders))],
            )
        yield from pending_folders

    for chunk in batched(iter_entries(), _ENTRIES_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=_ENTRY_SCHEMA)


def _copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for copy_pair in (row for batch in batches for row in batch.to_pylist()):
        with storage.open_file(copy_pair["source"]) as source, storage.create_file(
            copy_pair["target"]
        ) as target:
            target.upload(source)
    return iter(())
