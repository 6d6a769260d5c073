"""Helpers for folders and small files on any Hadoop file system that Spark is configured for."""

import tempfile
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    """Return the Hadoop file system and path for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualified(spark: SparkSession, location: str) -> str:
    """Qualify a location with its scheme and host, so that it resolves identically on every node."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return []
    # Fetch the paths as a single string, since every JVM call is a round trip.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(
        location.rpartition("/")[2] for location in joined_paths.split("\0") if location
    )


def write_bytes(spark: SparkSession, location: str, content: bytes = b"") -> None:
    """Create a small file atomically. An existing file is never overwritten."""
    file_system, path = _resolve(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    write_path = path.suffix(f".{uuid.uuid4().hex}.draft") if content else path
    with closing(file_system.create(write_path, False)) as stream:
        stream.write(content)
    if content and not file_system.rename(write_path, path):
        raise OSError(f"could not create {location}")


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Return the contents of a small file."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only local sessions fall back to a temporary folder: on a cluster, it would be lost along with its
    node.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="fieldseries-")
    if not checkpoint_dir:
        context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique subfolder of the shared folder. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder
