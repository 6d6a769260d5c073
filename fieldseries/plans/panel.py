"""Transform a daily site panel into standardised model input sequences."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from fieldseries.functions import named_columns, evaluate_once
from fieldseries.functions.numbers import double, finite_or_null
from fieldseries.functions.statistics import correlation
from fieldseries.functions.times import date_literal, parse_day_first_date
from fieldseries.operators.series import first_row_per_key
from fieldseries.schemas import FEATURES

LABEL = "soil_moisture"
IS_LABELLED = f"{LABEL} IS NOT NULL"
SPLITS = ("train", "validation", "test")

SCALER_SCHEMA = (
    "feature string, value_count bigint, mean_value double, std_value double"
)


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range shared by all sequences. The default spans 1,200 days."""

    start: date = date(2017, 3, 28)
    end: date = date(2020, 7, 9)

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the calendar ends on {self.end}, before it starts on {self.start}"
            )

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def covers(self) -> str:
        """SQL predicate that is true when ``obs_date`` is within the date range."""
        return (
            f"obs_date BETWEEN {date_literal(self.start)} AND {date_literal(self.end)}"
        )


class FeatureStatistics(NamedTuple):
    """One row of :func:`scaler_statistics`."""

    feature: str
    value_count: int
    mean_value: float | None
    std_value: float | None


@dataclass(frozen=True)
class Scaler:
    """Per-feature standardisation statistics, in the model's input order."""

    statistics: tuple[FeatureStatistics, ...]

    @classmethod
    def from_rows(cls, rows: Iterable[Row], features: Sequence[str]) -> "Scaler":
        """Build a scaler for ``features`` from the collected rows of :func:`scaler_statistics`."""
        stats_by_feature = {
            row.feature: FeatureStatistics(
                *(row[field] for field in FeatureStatistics._fields)
            )
            for row in rows
        }
        return cls(tuple(stats_by_feature[feature] for feature in features))

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in the model's input order."""
        return tuple(statistics.feature for statistics in self.statistics)

    def standardised(self) -> list[str]:
        """Return a z-score SQL expression per feature. Nulls become 0, which imputes the training mean."""
        return [
            (
                f"coalesce(({feature} - {double(mean)}) / {double(stddev)}, 0D)"
                if stddev
                else "0D"
            )
            for feature, _, mean, stddev in self.statistics
        ]


def parse_panel_dates(raw_panel: DataFrame) -> DataFrame:
    """Parse the panel file's day-first dates and add a rejection ``reason`` to invalid rows."""
    return raw_panel.selectExpr(
        "*", f"{parse_day_first_date('date_text')} AS obs_date"
    ).selectExpr(
        "*",
        "CASE WHEN coalesce(site, '') = '' THEN 'no_site' WHEN obs_date IS NULL THEN 'bad_date' END AS reason",
    )


def clean_panel(raw_panel: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Keep the first valid row in file order per site and day, replacing non-finite values with null."""
    value_exprs = (
        f"{finite_or_null(column)} AS {column}" for column in (LABEL, *features)
    )
    date_expr = f"{evaluate_once(parse_day_first_date('date_text'))} AS obs_date"
    valid_rows = (
        raw_panel.filter("site != ''")
        .selectExpr("site", date_expr, "row_id", *value_exprs)
        .filter("obs_date IS NOT NULL")
    )
    return first_row_per_key(valid_rows, ["site", "obs_date"], ["row_id"])


def rejected_rows(raw_panel: DataFrame, panel: DataFrame) -> DataFrame:
    """Return the rows that :func:`clean_panel` dropped as invalid or as duplicates of an earlier row."""
    rejected = parse_panel_dates(
        raw_panel.join(panel.select("row_id").hint("merge"), "row_id", "left_anti")
    )
    return rejected.selectExpr(
        *raw_panel.columns, "coalesce(reason, 'superseded') AS reason"
    )


def _validate_holdout_sites(holdout: DataFrame) -> DataFrame:
    """Return one row per holdout site, with its ``listed_split`` and any validation error in ``fault``."""
    error_expr = """CASE WHEN count(*) > 1 THEN 'listed_twice'
        WHEN (max(split) IN ('validation', 'test')) IS NOT TRUE THEN 'bad_split' END"""
    return (
        holdout.filter("site IS NOT NULL")
        .groupBy("site")
        .agg(*named_columns(listed_split="max(split)", fault=error_expr))
    )


def split_sites(panel: DataFrame, holdout: DataFrame) -> DataFrame:
    """Assign each site a split. Unlisted sites go to train; invalid holdout entries are rejected with a reason."""
    panel_sites = panel.selectExpr("site", "true AS known").distinct()
    reason_expr = "IF(known, fault, 'unknown_site')"
    return panel_sites.join(
        _validate_holdout_sites(holdout), "site", "full"
    ).selectExpr(
        "site",
        f"IF({reason_expr} IS NULL, coalesce(listed_split, 'train'), 'rejected') AS split",
        f"{reason_expr} AS reason",
    )


def with_splits(panel: DataFrame, holdout: DataFrame) -> DataFrame:
    """Add a ``split`` column as in :func:`split_sites`, and drop rejected sites."""
    accepted = panel.join(_validate_holdout_sites(holdout), "site", "left").filter(
        "fault IS NULL"
    )
    return accepted.selectExpr(
        *panel.columns, "coalesce(listed_split, 'train') AS split"
    )


def with_random_splits(
    panel: DataFrame, keys: Sequence[str], holdout_fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add a ``split`` column that assigns about ``holdout_fraction`` of the sites to each of validation and test.

    The assignment uses a hash of the site key, so it needs no join. The three labelled sites with the lowest
    hashes are pinned to one split each, so that no split is empty in a small network.
    """
    hash_expr = f"xxhash64({', '.join(keys)}, {seed})"
    lowest_hashes = (
        panel.filter(IS_LABELLED)
        .selectExpr(f"{hash_expr} AS draw")
        .distinct()
        .orderBy("draw")
        .limit(len(SPLITS))
    )
    pinned_cases = " ".join(
        f"WHEN {hash_expr} = {row.draw}L THEN '{split}'"
        for row, split in zip(lowest_hashes.collect(), SPLITS)
    )
    uniform_expr = f"pmod({hash_expr}, 10000) / 10000"
    return panel.selectExpr(
        "*",
        f"""CASE {pinned_cases} WHEN {uniform_expr} < {double(holdout_fraction)} THEN 'validation'
            WHEN {uniform_expr} < {double(2 * holdout_fraction)} THEN 'test' ELSE 'train' END AS split""",
    )


def filter_training_rows(
    panel: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return the labelled training rows within the calendar. Only these rows may be used to fit a model."""
    return panel.filter(f"split = 'train' AND {IS_LABELLED} AND {calendar.covers}")


def scaler_statistics(
    df: DataFrame, features: Sequence[str] = FEATURES, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's count, mean and sample standard deviation, ignoring nulls."""
    stats_structs = ", ".join(
        f"struct('{f}' AS feature, count({f}) AS value_count, avg({f}) AS mean_value, "
        f"IF(count({f}) > 1 AND min({f}) = max({f}), 0D, stddev_samp({f})) AS std_value)"
        for f in features
    )
    return (
        df.groupBy(*group_by)
        .agg(*named_columns(statistics=f"array({stats_structs})"))
        .selectExpr(*group_by, "inline(statistics)")
    )


def fit_scaler(
    panel: DataFrame,
    calendar: Calendar = Calendar(),
    features: Sequence[str] = FEATURES,
) -> Scaler:
    """Fit a scaler on the rows that :func:`filter_training_rows` selects from a panel with a ``split`` column."""
    return Scaler.from_rows(
        scaler_statistics(filter_training_rows(panel, calendar), features).collect(),
        features,
    )


def pack_sequences(
    panel: DataFrame,
    keys: Sequence[str],
    input_exprs: Sequence[str],
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Pack each site's labelled days into a sequence on the shared calendar. See :func:`pack_date_range`."""
    start = date_literal(calendar.start)
    end = date_literal(calendar.end)
    return pack_date_range(
        panel,
        keys,
        input_exprs,
        start,
        end,
        keep=f"{IS_LABELLED} AND {calendar.covers}",
    ).drop("days")


def pack_date_range(
    panel: DataFrame,
    keys: Sequence[str],
    input_exprs: Sequence[str],
    start: str,
    end: str,
    keep: str = "true",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per site, with daily ``features``, ``targets`` and ``observed`` arrays from ``start_date``.

    Args:
        panel: Input with the label column and at most one row per site and day.
        keys: Grouping columns, which must be constant per site.
        input_exprs: SQL expressions for each day's feature vector.
        start: A site's first date, as a SQL literal or aggregate expression.
        end: A site's last date, in the same form.
        keep: SQL predicate for the rows to use, which must all fall within the date range. Other days are
            zero-padded, even if the site has no matching rows.
        carry: Extra columns to retain in ``days``, the array of matching rows.
    """
    # Field name -> (expression for a matching row, expression for a padded day).
    fields = {
        "obs_date": ("obs_date", "other_day"),
        "inputs": (
            f"array({', '.join(input_exprs)})",
            f"array_repeat(0D, {len(input_exprs)})",
        ),
        "target": (f"coalesce({LABEL}, 0D)", "0D"),
        "observed": (IS_LABELLED, "false"),
    } | {column: (column, "NULL") for column in carry}
    row_fields, padding_fields = (
        ", ".join(f"{exprs[i]} AS {name}" for name, exprs in fields.items())
        for i in (0, 1)
    )

    # Pad after aggregating so that only matching rows are shuffled.
    days_expr = f"collect_list(struct({row_fields})) FILTER (WHERE {keep})"
    padding_expr = f"transform(array_except(sequence(start_date, end_date), days.obs_date), other_day -> struct({padding_fields}))"
    return (
        panel.groupBy(*keys)
        .agg(*named_columns(days=days_expr, start_date=start, end_date=end))
        .selectExpr("*", f"sort_array(concat(days, {padding_expr})) AS steps")
        .selectExpr(
            "*", "steps.inputs AS features", "steps.target AS targets", "steps.observed"
        )
        .drop("end_date", "steps")
    )


def unpack_sequences(
    sequences: DataFrame, keys: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Explode the output of :func:`pack_sequences` into one row per site and day, with a 1-based ``step_no``."""
    steps = sequences.selectExpr(
        "*", "posexplode(arrays_zip(features, targets, observed)) AS (at, day)"
    )
    return steps.selectExpr(
        *keys,
        "date_add(start_date, at) AS obs_date",
        "at + 1 AS step_no",
        *(f"day.features[{i}] AS {feature}" for i, feature in enumerate(features)),
        "day.targets AS target",
        "day.observed",
    )


def panel_stats(
    panel: DataFrame,
    calendar: Calendar = Calendar(),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Summarise the sequence dimensions and padding of each split without building the sequences."""
    label_counts = panel.groupBy("split", "site").agg(
        *named_columns(labels=f"count_if({IS_LABELLED} AND {calendar.covers})")
    )
    return label_counts.groupBy("split").agg(
        *named_columns(
            samples=f"count(*) * {calendar.days}",
            timesteps=str(calendar.days),
            features=str(len(features)),
            sites="count(*)",
            observed_samples="sum(labels)",
            empty_sites="count_if(labels = 0)",
        )
    )


def lagged_correlation(
    panel: DataFrame, features: Sequence[str] = FEATURES, max_lag: int = 14
) -> DataFrame:
    """Correlate each feature with soil moisture 0 to ``max_lag`` calendar days later, pooled over sites."""
    lookahead_window = f"OVER (PARTITION BY site ORDER BY unix_date(obs_date) RANGE BETWEEN CURRENT ROW AND {max_lag} FOLLOWING)"
    labels_expr = f"collect_list(IF({IS_LABELLED}, struct(obs_date AS label_date, {LABEL} AS label), NULL)) {lookahead_window} AS labels"
    correlations = (
        panel.selectExpr("obs_date", *features, labels_expr)
        .selectExpr("*", "inline(labels)")
        .selectExpr("*", f"posexplode(array({', '.join(features)})) AS (at, value)")
        .filter("value IS NOT NULL")
        .groupBy("at", *named_columns(lag_days="datediff(label_date, obs_date)"))
        .agg(
            *named_columns(pairs="count(*)", correlation=correlation("value", "label"))
        )
    )
    feature_literals = ", ".join(f"'{feature}'" for feature in features)
    feature_lags = panel.sparkSession.range(max_lag + 1, numPartitions=1).selectExpr(
        "int(id) AS lag_days", f"posexplode(array({feature_literals})) AS (at, feature)"
    )
    return feature_lags.join(correlations, ["at", "lag_days"], "left").selectExpr(
        "feature", "lag_days", "coalesce(pairs, 0) AS pairs", "correlation"
    )
