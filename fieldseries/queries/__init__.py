"""Predefined queries over a folder of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that write intermediate outputs use a scratch folder; use ``fieldseries.jobs`` to persist them. Where a
query can be expressed in plain SQL, ``sql/`` holds the equivalent DuckDB statement, and the tests compare the two.
"""

import re
from datetime import timedelta
from importlib import resources
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from fieldseries.jobs.project import Project
from fieldseries.schemas import TABLE_SCHEMAS
from fieldseries.settings import Settings
from fieldseries.sources.files import create_scratch_folder


def create_scratch_project(spark: SparkSession, data_dir: str, **settings) -> Project:
    """Create a project that reads the tables in ``data_dir`` and writes to a new scratch folder."""
    defaults = {
        "station_dir": data_dir,
        "station_format": "parquet",
        "scene_dir": data_dir,
    }
    return Project(
        spark,
        Settings(
            work_dir=create_scratch_folder(spark, "project"), **{**defaults, **settings}
        ),
    )


def delivery_period_filters(df: DataFrame, num_periods: int) -> list[str]:
    """Return SQL predicates that split rows into ``num_periods`` equal ``delivered_at`` intervals, earliest first."""
    [(min_time, max_time)] = df.selectExpr(
        "min(delivered_at)", "max(delivered_at)"
    ).collect()
    if min_time is None:
        return ["true"]
    interval = (max_time - min_time) / num_periods + timedelta(microseconds=1)
    bounds = (
        f"TIMESTAMP_NTZ'{min_time + i * interval}'" for i in range(num_periods + 1)
    )
    return [
        f"delivered_at >= {start} AND delivered_at < {end}"
        for start, end in pairwise(bounds)
    ]


def load_sql(name: str) -> str:
    """Load the DuckDB statement ``sql/<name>.sql`` with its dependencies, ready to run on views of the input tables."""
    return prepend_dependencies(_read_statement(name))


def prepend_dependencies(statement: str) -> str:
    """Recursively resolve the dependencies on a statement's ``-- uses:`` line and prepend them as CTEs.

    An entry ``name as alias`` also exposes a statement or input table under that alias to subsequent entries.
    """
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        dependencies = " ".join(re.findall(r"^-- uses:(.*)", sql, re.MULTILINE))
        for name, alias in re.findall(r"(\w+)(?: as (\w+))?", dependencies):
            if name not in ctes and name not in TABLE_SCHEMAS:
                collect_dependencies(_read_statement(name))
                ctes[name] = _read_statement(name)
            if alias:
                ctes[alias] = f"SELECT * FROM {name}\n"

    collect_dependencies(statement)
    ctes["result"] = statement
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
        + "\nSELECT * FROM result"
    )


def _read_statement(name: str) -> str:
    return (resources.files(__name__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
