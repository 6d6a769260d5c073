"""Transform raw point responses from an image service into daily variables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fieldseries.functions import named_columns
from fieldseries.functions.numbers import coerce_numeric
from fieldseries.operators.ordered import interpolate_by_position
from fieldseries.operators.series import (
    calendar,
    densify_daily,
    first_row_per_key,
    date_window_clause,
)
from fieldseries.plans.remote import (
    REMOTE_VARIABLES,
    RemoteRules,
    convert_bands,
    merge_variables,
    merge_over_periods,
    get_required_products,
)
from fieldseries.plans.scenes import OBS_DATE_EXPR
from fieldseries.schemas import POINT_BANDS

SERIES_KEY = ("site", "product")
SAMPLE_ORDER = ("time_ms", "scene_id")

_COORDINATE_KEY = ("longitude", "latitude")


def parse_samples(responses: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Add ``obs_date`` and parse the bands as numbers. Unparseable values become null; duplicates are kept."""
    band_exprs = (f"{coerce_numeric(band)} AS {band}" for band in POINT_BANDS)
    return responses.selectExpr(
        *SERIES_KEY, "scene_id", "time_ms", OBS_DATE_EXPR, *band_exprs, *extra_columns
    )


def clean_samples(responses: DataFrame) -> DataFrame:
    """Apply :func:`parse_samples` and deduplicate by point, product and scene."""
    return parse_samples(responses).dropDuplicates([*SERIES_KEY, "scene_id"])


def first_sample_per_day(samples: DataFrame) -> DataFrame:
    """Return the first sample per point, product and day, even if its values are null."""
    daily_key = [*SERIES_KEY, "obs_date"]
    return first_row_per_key(
        samples.selectExpr(*daily_key, f"* EXCEPT ({', '.join(daily_key)})"),
        daily_key,
        SAMPLE_ORDER,
    )


def daily_samples(responses: DataFrame) -> DataFrame:
    """Apply :func:`first_sample_per_day` and add missing dates across the range of all of a point's products."""
    first_samples = first_sample_per_day(parse_samples(responses)).drop("time_ms")
    return densify_daily(
        first_samples.repartition("site"), SERIES_KEY, span_of=["site"]
    )


def interpolate_observations(responses: DataFrame, limit: int = 2) -> DataFrame:
    """Interpolate null bands from samples up to ``limit`` rows before or after, regardless of elapsed time."""
    return interpolate_by_position(
        clean_samples(responses), SERIES_KEY, SAMPLE_ORDER, POINT_BANDS, limit
    )


def point_features(
    responses: DataFrame,
    variables: Sequence[str] = REMOTE_VARIABLES,
    interpolate_index: bool = True,
    sample_fill_limit: int = 0,
) -> DataFrame:
    """Return one row per point and day with the requested variables.

    A positive ``sample_fill_limit`` applies :func:`interpolate_observations` before resampling to daily rows.
    """
    samples = (
        interpolate_observations(responses, sample_fill_limit)
        if sample_fill_limit
        else parse_samples(responses)
    )
    products = get_required_products(variables)
    first_samples = first_sample_per_day(
        convert_bands(samples, ["site", *SAMPLE_ORDER], products)
    )
    return merge_variables(
        first_samples, ["site"], SAMPLE_ORDER, products, interpolate_index
    ).select("site", "obs_date", *variables)


def answered_features(
    sites: DataFrame,
    keys: Sequence[str],
    responses: DataFrame,
    variables: Sequence[str] = REMOTE_VARIABLES,
    rules: RemoteRules = RemoteRules(),
) -> DataFrame:
    """Return one row per site and day of its period, joining responses on exact coordinates, not on point name.

    The service has already filtered, masked and scaled its images, so the corresponding rules are ignored.
    """
    if not variables:
        return calendar(sites, keys)
    products = get_required_products(variables)
    order_by = [*SAMPLE_ORDER, "point"]
    parsed = parse_samples(responses, _COORDINATE_KEY).withColumnRenamed(
        "site", "point"
    )
    samples = convert_bands(parsed, [*_COORDINATE_KEY, *order_by], products)
    first_samples = _join_to_sites(
        first_row_per_key(samples, [*_COORDINATE_KEY, "product", "obs_date"], order_by),
        sites,
        keys,
    )
    return merge_over_periods(
        first_samples, sites, keys, order_by, products, rules
    ).select(*keys, "obs_date", *variables)


def find_unmatched_sites(
    sites: DataFrame, keys: Sequence[str], responses: DataFrame
) -> DataFrame:
    """Return the sites that have no response within their period."""
    matched_sites = (
        _join_to_sites(
            responses.selectExpr(*_COORDINATE_KEY, OBS_DATE_EXPR).distinct(),
            sites,
            keys,
        )
        .select(*keys)
        .distinct()
    )
    return sites.join(matched_sites, list(keys), "left_anti").selectExpr(
        *keys, "'no_answers' AS reason"
    )


def _join_to_sites(
    samples: DataFrame, sites: DataFrame, keys: Sequence[str]
) -> DataFrame:
    periods = sites.select(*keys, *_COORDINATE_KEY, "start_date", "end_date")
    return samples.join(periods, list(_COORDINATE_KEY)).filter(
        "obs_date BETWEEN start_date AND end_date"
    )


def dry_spells(features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarise each run of consecutive dry days. Requires dense daily series with ``p``, ``dd`` and ``ndvi``."""
    dry_days = features.selectExpr(
        "*", f"lead(obs_date) {date_window_clause(keys)} IS NULL AS last_day"
    ).filter("dd > 0")
    return dry_days.groupBy(
        *keys, *named_columns(start_date="date_sub(obs_date, int(dd) - 1)")
    ).agg(
        *named_columns(
            end_date="max(obs_date)",
            spell_days="int(count(*))",
            unknown_days="int(count_if(p IS NULL))",
            ongoing="bool_or(last_day)",
            ndvi_start="min_by(ndvi, obs_date)",
            ndvi_end="max_by(ndvi, obs_date)",
        )
    )
