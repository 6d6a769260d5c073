"""Detect changes to input files from their metadata, without reading their contents."""

import hashlib

from pyspark.sql import DataFrame, SparkSession


def table_version(spark: SparkSession, *locations: str) -> str:
    """Hash the paths, sizes and modification times of the files that Spark would read under ``locations``."""
    listing_df = spark.read.load(
        list(locations), format="binaryFile", recursiveFileLookup=True
    )
    return _digest(
        tuple(
            listing_df.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).collect()[0]
        )
    )


def download_version(listing_df: DataFrame) -> str:
    """Hash a download's file listing. Unlike :func:`table_version`, this includes hidden and empty files."""
    return _digest(
        tuple(
            listing_df.selectExpr(
                "bit_xor(xxhash64(file_path, size, modified_ns))"
            ).collect()[0]
        )
    )


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:12]
