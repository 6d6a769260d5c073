"""DataFrame helpers shared by the corpus operators: document keys, Arrow UDFs, lookup joins and prefix scans."""

import typing
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, count
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldseries.llm.arrays import list_sizes, chunk_slices
from fieldseries.sources.tables import create_small_dataframe

OutputMapper = Callable[[Column], Mapping[str, Column]]

NULL_ID_SENTINEL = 2**63 - 1

# Tasks process about this much text at a time, which bounds memory use and keeps their arrays in the CPU cache.
CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_of(name: str) -> Column:
    """Read a column as text, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(quoted_col(name).cast("string"), F.lit("")))


def id_nulls_last(name: str) -> Column:
    """Cast an id column to bigint, replacing null with a sentinel that sorts last."""
    return F.coalesce(quoted_col(name).cast("bigint"), F.lit(NULL_ID_SENTINEL))


def document_key(id_col: str, *content_cols: str) -> Column:
    """Build a document key from the id and a content hash, which distinguishes documents that share an id."""
    return F.struct(
        id_nulls_last(id_col).alias("id"),
        F.hash(*map(text_of, content_cols)).alias("version"),
    )


def _chunk_by_bytes(values: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    if pa.types.is_list(values.type):
        sizes = 4 * list_sizes(values).astype(np.int64)
    else:
        sizes = pc.fill_null(pc.binary_length(values), 0).to_numpy().astype(np.int64)
    return chunk_slices(sizes + _ROW_OVERHEAD_BYTES, chunk_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_col: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches at row boundaries into chunks holding about ``chunk_bytes`` of ``chunk_col``."""
    for batch in batches:
        for chunk in _chunk_by_bytes(batch[chunk_col], chunk_bytes):
            yield batch[chunk]


def chunked_arrow_udf(
    func: Callable[..., pa.Array], result_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on chunks of its input, sized by the bytes in its first argument."""

    def apply_in_chunks(
        batches: typing.Iterator[pa.Array],
    ) -> typing.Iterator[pa.Array]:
        for batch in batches:
            args = batch if isinstance(batch, tuple) else (batch,)
            for chunk in _chunk_by_bytes(args[0], chunk_bytes):
                yield func(*(arg[chunk] for arg in args))

    return F.arrow_udf(apply_in_chunks, result_type)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter that calls ``factory`` once per Python worker and reuses the result across tasks.

    A worker retains its copy of a broadcast variable until it runs other work, so an empty one serves as the cache.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create():
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for name in map("working_{}".format, count()) if name not in existing_names
    )


def struct_fields(*names: str) -> OutputMapper:
    """Return an output mapper that extracts the named struct fields as columns."""
    return lambda struct: {name: struct[name] for name in names}


def with_derived_columns(
    df: DataFrame, value: Column, output_mapper: OutputMapper
) -> DataFrame:
    """Add the columns that ``output_mapper`` derives from the expensive expression ``value``.

    The value is wrapped in ``explode`` so that the optimiser does not re-evaluate it for every filter on an output.
    """
    name = temp_column_name(df)
    return (
        df.select("*", F.explode(F.array(value)).alias(name))
        .withColumns(dict(output_mapper(F.col(name))))
        .drop(name)
    )


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_mapper: OutputMapper
) -> DataFrame:
    """Left join ``lookup_df`` on its ``key`` column and add the columns that ``output_mapper`` derives from the match.

    The mapper receives the matched row as a struct, which is null if there is no match.
    """
    key_col = temp_column_name(df)
    keyed_df = df.withColumn(key_col, join_key)
    match_col = temp_column_name(keyed_df)
    packed_df = lookup_df.select(
        F.col("key").alias(key_col),
        F.struct(*lookup_df.drop("key").columns).alias(match_col),
    )
    return (
        keyed_df.join(packed_df, key_col, "left")
        .withColumns(dict(output_mapper(F.col(match_col))))
        .drop(key_col, match_col)
    )


def with_prefix_scan(
    df: DataFrame, order_cols: Sequence[str], agg_name: str, **values: Column
) -> DataFrame:
    """Add an exclusive prefix scan: the ``sum`` or ``max`` of each non-negative value over preceding rows, or 0.

    Rows are ordered by ``part``, their source partition, and then by ``order_cols``. Each partition is scanned
    independently and combined with the totals of earlier partitions. ``df`` is read twice, so materialise it first.
    """
    agg_func, combine_values, combine_cols = {
        "sum": (F.sum, add, add),
        "max": (F.max, max, F.greatest),
    }[agg_name]
    totals = sorted(
        df.groupBy("part")
        .agg(*(agg_func(value).alias(name) for name, value in values.items()))
        .collect()
    )
    offsets = zip(
        *(
            accumulate([row[name] or 0 for row in totals], combine_values, initial=0)
            for name in values
        )
    )
    offset_rows = [(row.part, offset) for row, offset in zip(totals, offsets)]
    joined_df = df.join(
        F.broadcast(
            create_small_dataframe(
                df.sparkSession, offset_rows, "part int, carried array<bigint>"
            )
        ),
        "part",
    )
    preceding_window = (
        Window.partitionBy("part")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scan_cols = {
        name: combine_cols(
            F.col("carried")[i],
            F.coalesce(agg_func(value).over(preceding_window), F.lit(0)),
        )
        for i, (name, value) in enumerate(values.items())
    }
    return joined_df.withColumns(scan_cols).drop("carried")
