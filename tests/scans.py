"""Helpers for inspecting Spark scan metrics and physical plans."""

from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of rows read by its Parquet scans."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().startswith("Scan parquet"):
            total += node.metrics().apply("numOutputRows").value()
        children = [node.children().apply(i) for i in range(node.children().size())]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return total


@contextmanager
def recorded_plans(spark: SparkSession):
    """Record the physical plan of every DataFrame that is written, checkpointed, counted or collected."""
    plans, dataframe_cls = [], type(spark.range(0))

    def wrap_action(action):
        def wrapper(target, *args, **kwargs):
            df = target if isinstance(target, DataFrame) else target._df
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(target, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in (
            dataframe_cls,
            "checkpoint collect count isEmpty toArrow",
        ), (DataFrameWriter, "parquet save"):
            for name in method_names.split():
                patch.setattr(cls, name, wrap_action(getattr(cls, name)))
        yield plans
