"""Helpers for running reference SQL in DuckDB and comparing tables regardless of row order."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fieldseries.schemas import TABLE_SCHEMAS

FLOAT_TOLERANCE = 1e-9


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against views of the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows. Doubles are compared with a tolerance; null and NaN are distinct."""
    actual, expected = (
        _sort_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _sort_table(table: pa.Table) -> pa.Table:
    exact_columns = [
        column
        for column in table.columns
        if not (column.type == pa.float64() or pa.types.is_nested(column.type))
    ]
    rounded_columns = [
        pc.round(column, 7) for column in table.columns if column.type == pa.float64()
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(exact_columns + rounded_columns)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} has other lengths"
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    assert (
        actual.type == expected.type
    ), f"{name} is {actual.type} instead of {expected.type}"
    if actual.type == pa.float64():
        values = (array.to_numpy(zero_copy_only=False) for array in (actual, expected))
        np.testing.assert_allclose(
            *values, rtol=FLOAT_TOLERANCE, atol=FLOAT_TOLERANCE, err_msg=name
        )
    else:
        assert actual.equals(expected), f"{name} differs: {expected.diff(actual)[:500]}"
