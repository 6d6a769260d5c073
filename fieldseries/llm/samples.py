"""Reproducible samples of bounded size, for fitting classifiers and indexes."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldseries.operators.placement import materialise

MAX_CLASSES = 1000


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def collect_sample(
    df: DataFrame, key_col: str, sample_size: int, total_rows: int
) -> pa.Table:
    """Collect about ``sample_size`` rows, never more, independently of partitioning. ``key_col`` must be unique."""
    return (
        df.where(uniform(key_col) * total_rows < sample_size)
        .orderBy(uniform(key_col), key_col)
        .limit(sample_size)
        .toArrow()
    )


def build_training_sample(
    texts: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Join texts ``id, text`` to labels ``id, label``, keeping at most ``max_per_class`` documents per label.

    The result is materialised as ``id, label, draw, text`` and contains the rows with the lowest ``draw`` per label.
    Only ids are shuffled to select the sample. Null ids and labels are dropped, and duplicate ids are deduplicated by
    taking the maximum label and text.
    """
    labeled_ids = (
        labels.dropna()
        .join(texts, "id", "left_semi")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    labeled_ids = materialise(labeled_ids.withColumn("draw", uniform("id")))
    grouped_sample = texts.join(
        F.broadcast(sample_per_class(labeled_ids, max_per_class)), "id"
    ).groupBy("id", "label", "draw")
    return materialise(
        grouped_sample.agg(F.max("text").alias("text")), release_shuffles=True
    )


def sample_per_class(df: DataFrame, max_per_class: int) -> DataFrame:
    """Return up to ``max_per_class`` rows per ``label``, those with the lowest ``draw``. Scans ``df`` three times.

    Draws are uniformly distributed, so each class's threshold can be estimated from its size. Only about twice the
    requested number of rows is collected to find the exact threshold, and no class is shuffled into a single task.
    """
    class_stats = (
        df.groupBy("label")
        .agg(F.count("*"), F.max("draw"))
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_stats) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} classes")
    if all(class_size <= max_per_class for _, class_size, _ in class_stats):
        return df

    def filter_by_thresholds(thresholds: dict) -> DataFrame:
        threshold_map = F.create_map(
            *(F.lit(value) for entry in thresholds.items() for value in entry)
        )
        return df.where(F.col("draw") <= threshold_map[F.col("label")])

    candidates_df = filter_by_thresholds(
        {
            label: max_draw * (2 * max_per_class + 50) / class_size
            for label, class_size, max_draw in class_stats
        }
    )
    draws_by_label = (
        candidates_df.select("label", "draw")
        .toArrow()
        .to_pandas()
        .groupby("label")
        .draw
    )
    return filter_by_thresholds(
        {label: draws.nsmallest(max_per_class).max() for label, draws in draws_by_label}
    )
