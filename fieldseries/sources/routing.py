"""Quarantine malformed rows in the same write that stores valid rows, so that input is parsed only once.

Readers add a ``rejected`` struct to every row. It is null for valid rows and otherwise gives the source and reason.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from fieldseries.operators.placement import observed
from fieldseries.sources.files import create_scratch_folder

VERDICT_EXPR = "IF(rejected IS NULL, 'accepted', 'rejected') AS verdict"


class LineCounts(NamedTuple):
    """Total and rejected line counts."""

    lines: int
    rejected_lines: int

    @staticmethod
    def measures(lines: str = "1L") -> dict[str, str]:
        """Return the aggregates to observe. ``lines`` is a SQL expression for the number of input lines per row."""
        rejected_lines_expr = f"IF(rejected IS NULL, 0, {lines})"
        return {
            "lines": f"coalesce(sum({lines}), 0)",
            "rejected_lines": f"coalesce(sum({rejected_lines_expr}), 0)",
        }

    def require_at_most(self, max_rejected_share: float) -> None:
        if self.rejected_lines > max_rejected_share * self.lines:
            raise ValueError(
                f"{self.rejected_lines} of {self.lines} lines are unreadable, over max_rejected_share"
            )


@dataclass(frozen=True)
class RoutedRows:
    """Stored rows partitioned by ``verdict``, so that accepted and rejected rows can be read independently."""

    stored: DataFrame
    tally: LineCounts | None = None

    def accepted(self) -> DataFrame:
        return self.stored.filter("verdict = 'accepted'").drop("verdict", "rejected")

    def rejected(self, *extra_columns: str) -> DataFrame:
        return self.stored.filter("verdict = 'rejected'").selectExpr(
            "rejected.*", *extra_columns
        )


def route(df: DataFrame, lines: str = "1L") -> RoutedRows:
    """Write rows to a scratch folder partitioned by ``verdict``, observing :meth:`LineCounts.measures`."""
    spark = df.sparkSession
    folder = create_scratch_folder(df.sparkSession, "routed")
    classified_df, observation = observed(
        df.selectExpr("*", VERDICT_EXPR), **LineCounts.measures(lines)
    )
    classified_df.write.parquet(folder, mode="append", partitionBy="verdict")
    return RoutedRows(
        spark.read.schema(classified_df.schema).parquet(folder),
        LineCounts(**observation.get),
    )
