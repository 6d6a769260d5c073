"""Build the daily feature table from station measurements and remote variables, and report on it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fieldseries.functions import named_columns
from fieldseries.functions.statistics import correlation, error_scores
from fieldseries.operators.series import days_since, add_dry_streak
from fieldseries.plans.points import answered_features
from fieldseries.plans.remote import RemoteRules, remote_features
from fieldseries.plans.scenes import SceneArchive
from fieldseries.schemas import FEATURES, STATION_KEY

# The first measurement columns of every feature table. They are null if neither source provides them.
BASE_VARIABLES = ("swc", "ts", "ta", "p")


def feature_columns(variables: Sequence[str]) -> tuple[str, ...]:
    """Return the measurement columns of a feature table, in order."""
    return tuple(dict.fromkeys([*BASE_VARIABLES, *variables]))


def variables_to_fetch(
    station_columns: Sequence[str], variables: Sequence[str], overwrite: bool
) -> list[str]:
    """Return the variables to fetch from the remote source. Dry days require precipitation from either source."""
    required = dict.fromkeys(
        "p" if variable == "dd" else variable for variable in variables
    )
    return [
        variable
        for variable in required
        if variable not in station_columns or (overwrite and variable in variables)
    ]


def compile_features(
    daily: DataFrame,
    catalog: DataFrame,
    keys: Sequence[str],
    source: SceneArchive | DataFrame,
    variables: Sequence[str] = FEATURES,
    overwrite: bool = False,
    rules: RemoteRules = RemoteRules(),
) -> DataFrame:
    """Build one row per catalog site and day in its date range. ``source`` is an archive or point query results.

    If both sources provide a variable, the station column takes precedence unless ``overwrite`` is set. Precedence
    applies to whole columns, so gaps in a soil probe's data are never filled with surface temperature.
    """
    remote_variables = variables_to_fetch(daily.columns, variables, overwrite)
    fetch_features = (
        remote_features if isinstance(source, SceneArchive) else answered_features
    )
    remote = fetch_features(catalog, keys, source, remote_variables, rules)
    features = remote.join(daily.drop(*remote_variables), [*keys, "obs_date"], "left")
    output_cols = feature_columns(
        [*(c for c in daily.columns if c not in (*keys, "obs_date")), *variables]
    )
    if "dd" in output_cols:
        features = add_dry_streak(features.drop("dd"), keys)
    existing_cols = features.columns
    return features.selectExpr(
        "obs_date",
        *keys,
        *(c if c in existing_cols else f"double(NULL) AS {c}" for c in output_cols),
    )


def feature_coverage(features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report the completeness of each variable per site, to help select sites for training."""
    variables = [
        column for column in features.columns if column not in (*keys, "obs_date")
    ]
    gaps = features.selectExpr(
        "*", *(f"{days_since(f'{v} IS NOT NULL', keys)} AS {v}_gap" for v in variables)
    )
    summary_structs = ", ".join(
        f"""struct('{v}' AS variable_name, count(*) AS total_days, count({v}) AS present_days,
            count({v}, swc) AS labelled_days, bigint(max({v}_gap)) AS longest_gap)"""
        for v in variables
    )
    return (
        gaps.groupBy(*keys)
        .agg(*named_columns(summaries=f"array({summary_structs})"))
        .selectExpr(*keys, "inline(summaries)")
    )


def station_remote_agreement(
    daily: DataFrame, remote: DataFrame, keys: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Score remote values against station measurements, to assess whether they are a suitable replacement."""
    join_keys = [*keys, "obs_date"]
    joined = daily.join(
        remote.selectExpr(*join_keys, *(f"{v} AS remote_{v}" for v in variables)),
        join_keys,
    )
    stack_args = ", ".join(f"'{v}', {v}, remote_{v}" for v in variables)
    pairs = joined.selectExpr(
        *keys,
        f"stack({len(variables)}, {stack_args}) AS (variable_name, station, remote)",
    )
    return (
        pairs.filter("station IS NOT NULL AND remote IS NOT NULL")
        .groupBy(*keys, "variable_name")
        .agg(
            *named_columns(
                paired_days="count(*)",
                **error_scores("remote - station"),
                correlation=correlation("station", "remote"),
            )
        )
    )


def drydown_curve(network_days: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate topsoil moisture by network and number of days since rain."""
    joined = network_days.filter("swc IS NOT NULL").join(
        weather.filter("p IS NOT NULL"), [*STATION_KEY, "obs_date"]
    )
    return joined.groupBy("network", *named_columns(dry_days="int(dd)")).agg(
        *named_columns(
            station_days="count(*)",
            stations="count(DISTINCT site)",
            mean_swc="avg(swc)",
            min_swc="min(swc)",
            max_swc="max(swc)",
        )
    )
