"""Operators for DataFrames that hold many daily time series.

A series is the set of rows that share ``keys``, with at most one row per ``obs_date``. Its length is bounded by the
number of days, not the number of raw readings, so a window over one series is safe even for the busiest site.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fieldseries.functions import named_columns

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"


def date_window_clause(keys: Sequence[str], frame: str = "") -> str:
    """Return a SQL window clause partitioned by ``keys`` and ordered by date."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY obs_date {frame})"


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row by ``order_by``, including any null values.

    This uses an aggregation, so hot keys are reduced before the shuffle and streaming DataFrames are supported.
    """
    value_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    # This is a sort-based aggregation, which is fastest when the most granular key comes first.
    first_rows_df = df.groupBy(*reversed(keys)).agg(
        *named_columns(head=f"min(struct({', '.join([*order_by, *value_cols])}))")
    )
    return first_rows_df.selectExpr(
        *(column if column in keys else f"head.{column}" for column in df.columns)
    )


def sort_panel_for_write(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort so that each series is written to a single file in date order."""
    return daily_df.repartition(*keys).sortWithinPartitions(*keys, "obs_date")


def calendar(periods_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each period into one row per day from ``start_date`` to ``end_date``. Drop null or reversed periods."""
    dates_expr = "explode(sequence(start_date, end_date)) AS obs_date"
    return periods_df.filter("start_date <= end_date").selectExpr(*keys, dates_expr)


def densify_daily(
    daily_df: DataFrame,
    keys: Sequence[str],
    only: str = "true",
    span_of: Sequence[str] = (),
) -> DataFrame:
    """Insert a row of nulls for every missing day within each series that matches the ``only`` predicate.

    If ``span_of``, a subset of the keys, is given, each series is also extended to the date range of that group.
    """
    start_expr, end_expr = "obs_date", "obs_date"
    if span_of:
        start_expr, end_expr = (
            f"{agg}(obs_date) OVER (PARTITION BY {', '.join(span_of)})"
            for agg in ("min", "max")
        )
        start_expr = f"IF(lag(obs_date) {date_window_clause(keys)} IS NULL, {start_expr}, obs_date)"
    end_expr = (
        f"coalesce(date_sub(lead(obs_date) {date_window_clause(keys)}, 1), {end_expr})"
    )
    date_ranges_df = daily_df.selectExpr(
        "*",
        f"IF({only}, sequence({start_expr}, {end_expr}), array(obs_date)) AS stretch",
    )
    output_exprs = {
        column: f"IF(day = obs_date, {column}, NULL)" for column in daily_df.columns
    }
    output_exprs.update({key: key for key in keys}, obs_date="day")
    return date_ranges_df.selectExpr("*", "explode(stretch) AS day").select(
        *named_columns(**output_exprs)
    )


def interpolation_expr(
    current: tuple[str, str],
    preceding: tuple[str, str],
    following: tuple[str, str],
    limit: int,
) -> str:
    """Return a SQL expression that fills a null value from its nearest non-null neighbours.

    ``current``, ``preceding`` and ``following`` are (value, position) pairs. At least one neighbour must be within
    ``limit``. If both exist, the fill is linear regardless of the distance to the other; if only one exists, its
    value is copied. The middle of a gap longer than twice the limit therefore stays null.
    """
    (value, position), (prev_value, prev_pos), (next_value, next_pos) = (
        current,
        preceding,
        following,
    )
    prev_distance = f"({position} - {prev_pos})"
    next_distance = f"({next_pos} - {position})"
    linear_expr = f"{prev_value} + ({next_value} - {prev_value}) * {prev_distance} / ({next_pos} - {prev_pos})"
    return f"""CASE WHEN {value} IS NOT NULL THEN {value}
        WHEN least({prev_distance}, {next_distance}) <= {limit} THEN coalesce({linear_expr}, {prev_value}, {next_value}) END"""


def interpolate(
    df: DataFrame, window: str, position: str, columns: Sequence[str], limit: int
) -> DataFrame:
    """Fill each column's nulls using :func:`interpolation_expr`, over a ``window`` ordered by ``position``."""
    pos_expr = f"double({position})"
    neighbour_exprs = {}
    output_exprs = {column: column for column in df.columns}
    for c in columns:
        # lag and lead are each a single pass over the same sort; an unbounded following frame would be quadratic.
        for side, window_func in ("before", "lag"), ("after", "lead"):
            neighbour_exprs[f"{c}_{side}"] = f"{window_func}({c}) IGNORE NULLS {window}"
            neighbour_exprs[f"{c}_{side}_at"] = (
                f"{window_func}(IF({c} IS NULL, NULL, {pos_expr})) IGNORE NULLS {window}"
            )
        output_exprs[c] = interpolation_expr(
            (c, pos_expr),
            (f"{c}_before", f"{c}_before_at"),
            (f"{c}_after", f"{c}_after_at"),
            limit,
        )
    return df.select("*", *named_columns(**neighbour_exprs)).select(
        *named_columns(**output_exprs)
    )


def interpolate_daily(
    daily_df: DataFrame, keys: Sequence[str], columns: Sequence[str], limit: int
) -> DataFrame:
    """Apply :func:`interpolate` by date, filling nulls up to ``limit`` days from a non-null value."""
    return interpolate(
        daily_df, date_window_clause(keys), "unix_date(obs_date)", columns, limit
    )


def days_since(condition: str, keys: Sequence[str]) -> str:
    """Return a SQL expression for the number of days since ``condition`` was last true in a series.

    The result is 0 on a matching day. Before the first match, it counts from 1 at the start of the series.
    """
    cumulative_window = date_window_clause(keys, _CUMULATIVE_FRAME)
    last_match_date = f"coalesce(max(IF({condition}, obs_date, NULL)) {cumulative_window}, date_sub(min(obs_date) {cumulative_window}, 1))"
    return f"datediff(obs_date, {last_match_date})"


def add_dry_streak(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``dd``, the number of consecutive days without rain. A day with null ``p`` counts as dry."""
    return daily_df.selectExpr("*", f"double({days_since('p > 0', keys)}) AS dd")


def smooth_series(
    daily_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    rows_before: int = 11,
    rows_after: int = 3,
) -> DataFrame:
    """Add ``<column>_smooth``, a row-based moving average that is null unless its window is full and has no nulls."""
    window = date_window_clause(
        keys, f"ROWS BETWEEN {rows_before} PRECEDING AND {rows_after} FOLLOWING"
    )
    window_size = rows_before + 1 + rows_after
    return daily_df.selectExpr(
        "*",
        *(
            f"IF(count({c}) {window} = {window_size}, avg({c}) {window}, NULL) AS {c}_smooth"
            for c in columns
        ),
    )
