"""Streaming jobs for point samples that may arrive duplicated and out of order."""

from pyspark.sql import DataFrame

from fieldseries.functions import named_columns
from fieldseries.operators.incremental import near_values_of
from fieldseries.operators.placement import materialise
from fieldseries.plans.points import (
    SERIES_KEY,
    SAMPLE_ORDER,
    first_sample_per_day,
    parse_samples,
)
from fieldseries.sources.outputs import KeyedTable, Table
from fieldseries.streaming import Stream

# The date columns of a point's summary, and the aggregates that merge partial summaries.
_DATE_AGGS = {
    "first_date": "min(first_date)",
    "last_date": "max(last_date)",
    "last_rain_date": "max(last_rain_date)",
}


def first_sample_stream(responses_df: DataFrame, folder: str) -> Stream:
    """Build a stream that upserts each point's earliest sample per product and day, however late it arrives.

    The state store holds one sample per point, product and day, so use the RocksDB provider at scale.
    """
    first_samples_df = first_sample_per_day(parse_samples(responses_df))
    table = KeyedTable.like(
        first_samples_df, f"{folder}/first_samples", keys=(*SERIES_KEY, "obs_date")
    )

    def process_batch(changes_df: DataFrame, label: str) -> None:
        if label in table.labels():
            # The state store only advances when a batch is evaluated, so run it even though it is already committed.
            changes_df.write.format("noop").mode("append").save()
        else:
            table.merge(changes_df, label)

    return Stream(first_samples_df, folder, table, process_batch, output_mode="update")


def dry_day_stream(responses_df: DataFrame, folder: str) -> Stream:
    """Build a stream of each point's days since rain, as of its latest reanalysis sample.

    A late sample can become a day's earliest and change it from rainy to dry, so every daily rain flag is stored. A
    point's full history is re-read only when a batch includes its last rain date; otherwise its summary is reused.
    """
    rain_flags_df = parse_samples(
        responses_df.filter("product = 'reanalysis'")
    ).selectExpr(
        *SERIES_KEY, "obs_date", *SAMPLE_ORDER, "total_precipitation > 0 AS rainy"
    )
    history_table = Table.like(
        rain_flags_df, f"{folder}/days", cluster_by=("obs_date", "site")
    )
    schema = (
        "site string, first_date date, last_date date, last_rain_date date, dd double"
    )
    summary_table = KeyedTable(
        responses_df.sparkSession, f"{folder}/current", schema, keys=("site",)
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        affected_keys_df = history_table.append(
            first_sample_per_day(batch_df), label
        ).select("site", "obs_date")
        summaries_df = materialise(
            affected_keys_df.join(summary_table.read(), "site")
            .groupBy("site", *_DATE_AGGS)
            .agg(*named_columns(reopened="bool_or(obs_date <=> last_rain_date)"))
        )
        daily_df = near_values_of(history_table.read(), affected_keys_df).join(
            affected_keys_df, affected_keys_df.columns, "left_semi"
        )
        if not (stale_sites_df := summaries_df.filter("reopened")).isEmpty():
            daily_df = daily_df.unionByName(
                history_table.read().join(stale_sites_df, "site", "left_semi")
            )
        summary_table.merge(
            _days_since_rain(
                first_sample_per_day(daily_df), summaries_df.filter("NOT reopened")
            ),
            label,
        )

    return Stream(rain_flags_df, folder, summary_table, process_batch)


def _days_since_rain(daily_df: DataFrame, summaries_df: DataFrame) -> DataFrame:
    """Merge daily rain flags with existing summaries and compute the days since rain for each point."""
    daily_summaries_df = daily_df.selectExpr(
        "site", "obs_date", "obs_date", "IF(rainy, obs_date, NULL)"
    )
    merged_df = (
        summaries_df.select("site", *_DATE_AGGS)
        .union(daily_summaries_df)
        .groupBy("site")
        .agg(*named_columns(**_DATE_AGGS))
    )
    return merged_df.selectExpr(
        "*",
        "double(datediff(last_date, coalesce(last_rain_date, date_sub(first_date, 1)))) AS dd",
    )
