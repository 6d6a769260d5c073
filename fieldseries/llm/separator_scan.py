"""Count tokens per document in flat, unindexed token files where a separator id terminates each document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseries.llm.arrays import to_list_array, to_struct_array
from fieldseries.llm.frames import with_prefix_scan
from fieldseries.operators.placement import materialise, default_task_count
from fieldseries.sources.downloads import list_download
from fieldseries.sources.files import qualified
from fieldseries.sources.storage import open_file

_BLOCK_ORDER = ("path", "first")
_BLOCK_SCHEMA = "path string, first bigint, tokens bigint, last_end bigint, documents array<struct<start: int, end: int>>"


def count_document_tokens(
    spark: SparkSession,
    folder: str,
    separator_id: int,
    dtype: str = "<u2",
    suffix: str = ".bin",
    block_tokens: int = 1 << 23,
) -> DataFrame:
    """Return ``document_no`` (0-based), ``start``, ``n_tokens`` (including separator) and ``terminated`` per document.

    Files under ``folder`` that end in ``suffix`` contain token ids of the NumPy type ``dtype``. They are read as one
    stream in path order, so a document may span any number of blocks and files. Blocks are scanned independently, then
    a prefix scan over their summaries gives each block the preceding document count and the start offset of any
    document that continues into it.

    Consecutive separators produce an empty document with a token count of 1. Ids after the last separator form a
    document that is not ``terminated``. Files and folders named ``_*`` or ``.*`` are not skipped. A file
    truncated in the middle of an id raises an error, since all subsequent counts would be unreliable.
    """
    bytes_per_token = np.dtype(dtype).itemsize
    listing_df = list_download(spark, folder).filter(
        F.col("file_path").endswith(suffix) & (F.col("size") > 0)
    )
    path = F.concat(F.lit(f"{qualified(spark, folder)}/"), "file_path")
    files_df = listing_df.select(path.alias("path"), F.col("size").alias("length"))
    [(total_bytes, truncated_path)] = files_df.selectExpr(
        "sum(length)", f"min(IF(length % {bytes_per_token} = 0, NULL, path))"
    ).collect()
    if truncated_path:
        raise ValueError(
            f"{truncated_path} does not hold a whole number of {bytes_per_token}-byte ids"
        )

    def scan_partition(batches):
        for batch in batches:
            for block in batch.to_pylist():
                yield _scan_block(
                    **block, separator_id=separator_id, dtype=np.dtype(dtype)
                )

    blocks_df = files_df.selectExpr(
        "*",
        f"explode(sequence(0L, length div {bytes_per_token} - 1, {block_tokens}L)) AS first",
    )
    blocks_df = blocks_df.selectExpr(
        "path",
        "first",
        f"least({block_tokens}L, length div {bytes_per_token} - first) AS tokens",
    )
    partitioned_df = blocks_df.repartitionByRange(
        default_task_count(spark), *_BLOCK_ORDER
    )
    scanned_df = materialise(
        partitioned_df.mapInArrow(scan_partition, _BLOCK_SCHEMA).withColumn(
            "part", F.spark_partition_id()
        )
    )
    return _merge_block_spans(scanned_df, total=(total_bytes or 0) // bytes_per_token)


def _scan_block(
    path: str, first: int, tokens: int, separator_id: int, dtype: np.dtype
) -> pa.RecordBatch:
    """Find the separator-terminated spans in a block. The first span may continue a document from an earlier block."""
    with open_file(path) as file:
        token_ids = np.frombuffer(
            file.read_at(tokens * dtype.itemsize, first * dtype.itemsize), dtype, tokens
        )
    boundaries = np.append(0, np.flatnonzero(token_ids == separator_id) + 1).astype(
        np.int32
    )
    summary = pa.RecordBatch.from_pylist(
        [
            {
                "path": path,
                "first": first,
                "tokens": tokens,
                "last_end": int(boundaries[-1]),
            }
        ]
    )
    documents = to_list_array(
        to_struct_array(start=boundaries[:-1], end=boundaries[1:]),
        np.array([0, len(boundaries) - 1]),
    )
    return summary.append_column("documents", documents)


def _merge_block_spans(blocks_df: DataFrame, total: int) -> DataFrame:
    blocks_df = with_prefix_scan(
        blocks_df,
        _BLOCK_ORDER,
        "sum",
        offset=F.col("tokens"),
        closed=F.size("documents"),
    )
    blocks_df = with_prefix_scan(
        blocks_df,
        _BLOCK_ORDER,
        "max",
        open_since=F.expr("IF(last_end > 0, offset + last_end, 0)"),
    )
    trailing_span_sql = "array(struct(int(last_end) AS start, int(tokens) AS end))"
    spans_sql = f"IF(offset + tokens = {total} AND last_end < tokens, concat(documents, {trailing_span_sql}), documents)"
    start_sql = "IF(number = 0, open_since, offset + stretch.start)"
    return blocks_df.selectExpr(
        "*", f"posexplode({spans_sql}) AS (number, stretch)"
    ).selectExpr(
        "closed + number AS document_no",
        f"{start_sql} AS start",
        f"offset + stretch.end - {start_sql} AS n_tokens",
        "stretch.end <= last_end AS terminated",
    )
