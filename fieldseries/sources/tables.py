"""Readers for Parquet and CSV input tables, always with an explicit schema."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from fieldseries.schemas import REQUIRED_COLUMNS, TABLE_SCHEMAS

# Standard CSV that preserves commas, quotes and surrounding whitespace in values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

WRITE_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {**_CSV_OPTIONS, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
}
READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    # An unquoted empty field is always null. Setting an unused null marker preserves a quoted "" as an empty string.
    # With enforceSchema disabled, a file with reordered columns fails instead of silently swapping values.
    "csv": {**_CSV_OPTIONS, "nullValue": "\0", "enforceSchema": False},
}
# By default Spark skips files over a week older than the newest it has seen, which is common in unpacked downloads.
STREAM_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}

REJECTED_RECORD_TYPE = "struct<file_path: string, reason: string, record: string>"


def read_files(
    spark: SparkSession, path: str, name: str, file_format: str = "parquet", **options
) -> DataFrame:
    """Read a file or folder using the schema of the input table ``name``.

    CSV files are splittable by default, so pass ``multiLine=True`` if values contain line breaks.
    """
    options = {**READ_OPTIONS[file_format], **options}
    return spark.read.load(
        path, format=file_format, schema=TABLE_SCHEMAS[name], **options
    )


def stream_files(
    spark: SparkSession, folder: str, name: str, file_format: str = "parquet", **options
) -> DataFrame:
    """Stream the input table ``name`` from files that land in ``folder`` or any of its subfolders."""
    options = {**READ_OPTIONS[file_format], **STREAM_OPTIONS, **options}
    return spark.readStream.load(
        folder, format=file_format, schema=TABLE_SCHEMAS[name], **options
    )


def read_table(
    spark: SparkSession, folder: str, name: str, file_format: str = "parquet", **options
) -> DataFrame:
    """Read ``<folder>/<name>.<file_format>``."""
    return read_files(
        spark, f"{folder}/{name}.{file_format}", name, file_format, **options
    )


def read_validated_csv(
    reader: DataFrameReader | DataStreamReader, path: str, name: str, **options
) -> DataFrame:
    """Read and validate the input table ``name`` from CSV. Malformed rows are null except for the ``rejected`` struct.

    Fields are read as strings and cast here. Spark would parse only the columns that a query uses, so the same row
    could be valid in one query and malformed in another.
    """
    column_types = dict(field.split() for field in TABLE_SCHEMAS[name].split(", "))
    schema = ", ".join(f"{column} string" for column in (*column_types, "malformed"))
    options = {
        **READ_OPTIONS["csv"],
        "columnNameOfCorruptRecord": "malformed",
        "columnPruning": False,
        **options,
    }
    cast_exprs = {
        column: f"try_cast({column} AS {data_type})"
        for column, data_type in column_types.items()
    }
    rejection_cases = [
        "WHEN malformed IS NOT NULL THEN 'field_count'",
        *(
            f"WHEN {column} != '' AND {cast_expr} IS NULL THEN 'bad_{column}'"
            for column, cast_expr in cast_exprs.items()
        ),
        *(
            f"WHEN {cast_exprs[column]} IS NULL THEN 'no_{column}'"
            for column in REQUIRED_COLUMNS[name]
        ),
    ]
    raw_df = reader.load(path, format="csv", schema=schema, **options)
    validated_df = raw_df.selectExpr(
        "*", "_metadata.file_path", f"CASE {' '.join(rejection_cases)} END AS reason"
    )
    record_expr = (
        f"coalesce(malformed, to_csv(struct({', '.join(column_types)}))) AS record"
    )
    return validated_df.selectExpr(
        *(
            f"IF(reason IS NULL, {cast_expr}, NULL) AS {column}"
            for column, cast_expr in cast_exprs.items()
        ),
        f"IF(reason IS NULL, NULL, struct(file_path, reason, {record_expr})) AS rejected",
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow avoids the Python tasks that a plain list would need."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
