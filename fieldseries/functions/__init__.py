"""Builders for scalar and aggregate Spark SQL expressions.

Each helper takes column names or SQL expressions and returns a SQL string. This makes helpers composable and
sends a whole expression to the JVM in one call instead of one call per operator. Use them with ``selectExpr``,
``where`` or :func:`named_columns`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Convert ``name="sql"`` pairs to aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def evaluate_once(expression: str) -> str:
    """Wrap an expression so that it is evaluated once per row, even when used in a filter.

    Predicate pushdown inlines a plain expression into every pushed filter, but a generator acts as a barrier.
    Like any generator, the result must be a top-level expression in a ``select``.
    """
    return f"explode(array({expression}))"
