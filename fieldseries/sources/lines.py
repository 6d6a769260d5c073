"""Read text files as numbered lines, for formats where each file's header determines how to parse the rest."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldseries.functions import named_columns
from fieldseries.operators.placement import (
    broadcast_if_small,
    measured,
    estimate_row_bytes,
)
from fieldseries.sources.downloads import SPLIT_BYTES, Scan, scan_files

_SPLIT_KEY = ("location", "block_start")


@dataclass(frozen=True)
class TextFiles:
    """Per-file metadata and numbered lines for a set of text files.

    Attributes:
        files: ``file_path``, the first line as ``header``, and the number of remaining lines as ``data_lines``.
        lines: ``file_path, line_no, line_text``.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def of_lines(cls, lines_df: DataFrame) -> "TextFiles":
        """Build from a table of already numbered lines."""
        # Grouping by the header keeps the pass over all lines a hash aggregate.
        files_df = (
            lines_df.groupBy(
                "file_path", *named_columns(header="IF(line_no = 1, line_text, NULL)")
            )
            .agg(*named_columns(data_lines="count_if(line_no > 1)"))
            .groupBy("file_path")
            .agg(*named_columns(header="max(header)", data_lines="sum(data_lines)"))
        )
        return cls(files_df, lines_df)

    @classmethod
    def of_scan(cls, scan: Scan, path_filter: Column | str = "true") -> "TextFiles":
        """Build from a scan of Spark's text source, keeping non-empty files that match ``path_filter``.

        Large files stay split across tasks, and their lines are never shuffled. A first pass counts the lines in
        each split, and the running total of those counts gives each split's starting line number.
        """
        rows_df = scan.rows.selectExpr("*", "monotonically_increasing_id() AS row_id")
        header_expr = "min_by(IF(block_start = 0, value, NULL), row_id)"
        splits_df = rows_df.groupBy(*_SPLIT_KEY).agg(
            *named_columns(lines="count(*)", first_id="min(row_id)", header=header_expr)
        )
        preceding_lines_expr = (
            "sum(lines) OVER (PARTITION BY location ORDER BY block_start) - lines"
        )
        splits_df = splits_df.select(
            "*",
            scan.file_path.alias("file_path"),
            *named_columns(shift=f"{preceding_lines_expr} + 1 - first_id"),
        )
        offset_columns = *_SPLIT_KEY, "file_path", "shift"
        splits_df, metrics = measured(
            splits_df.filter(path_filter),
            bytes=f"sum({estimate_row_bytes(offset_columns)})",
        )

        lines_df = rows_df.join(
            broadcast_if_small(splits_df.select(*offset_columns), metrics.bytes),
            list(_SPLIT_KEY),
        )
        return cls(
            splits_df.groupBy("file_path").agg(
                *named_columns(header="max(header)", data_lines="sum(lines) - 1")
            ),
            lines_df.selectExpr(
                "file_path", "int(row_id + shift) AS line_no", "value AS line_text"
            ),
        )

    @classmethod
    def read(
        cls,
        listing_df: DataFrame,
        folder: str,
        suffix: str = "",
        split_bytes: int = SPLIT_BYTES,
    ) -> "TextFiles":
        """Read the listed files in a folder. Files not ending in ``suffix`` are not opened and have only a path."""
        has_suffix = F.endswith("file_path", F.lit(suffix))
        text_files = cls.of_scan(
            scan_files(
                listing_df.filter(has_suffix),
                folder,
                "text",
                "value string",
                split_bytes,
            )
        )
        files_df = listing_df.select("file_path").join(
            text_files.files, "file_path", "left"
        )
        return cls(
            files_df.withColumn(
                "data_lines", F.when(has_suffix, F.coalesce("data_lines", F.lit(0)))
            ),
            text_files.lines,
        )

    def union(self, other: "TextFiles") -> "TextFiles":
        return TextFiles(
            self.files.unionByName(other.files), self.lines.unionByName(other.lines)
        )
