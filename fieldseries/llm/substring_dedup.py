"""Exact substring deduplication: remove passages that occur earlier in the corpus, using super-k-mer partitioning."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldseries.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    range_mask,
    list_sizes,
    to_list_array,
    factorize,
    row_sums,
    find_runs,
    to_struct_array,
)
from fieldseries.llm.frames import (
    chunked_arrow_udf,
    quoted_col,
    with_derived_columns,
    document_key,
    struct_fields,
    split_batches,
    join_lookup,
    text_of,
)
from fieldseries.llm.samples import uniform
from fieldseries.llm.super_kmers import (
    RUN_SCHEMA,
    ESCAPE_CODE,
    Windows,
    split_into_runs,
    find_repeats,
    repeated_windows,
)
from fieldseries.llm.words import Words, slice_bytes
from fieldseries.operators.placement import (
    materialise,
    allow_skew_join,
    default_task_count,
)

# A bucket is hot if it exceeds this share of a task's input and has enough sampled windows for a reliable estimate.
_HOT_BUCKET_SHARE = 0.25
_HOT_BUCKET_MIN_SAMPLES = 200

_REMOVAL_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>, kept_text string"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    minimiser_words: int = 4,
    sample_fraction: float = 0.03,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start position. Words are compared exactly, and windows are
    matched against the original input. Adds ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word indices,
    end exclusive) and ``kept_text``, which preserves the whitespace around each removed span.

    A null text has no words and stays null. Null ids sort last. Duplicate rows count as one document and all get
    the same result. Different texts with the same id are ordered by their hash.

    A ``sample_fraction`` of the documents is scanned first to build a codebook of common words and detect hot
    buckets. Neither ``sample_fraction`` nor ``minimiser_words`` affects the result.

    Each text is loaded in full by a single task, using about 70 times its size in memory.
    """
    if window < 1 or minimiser_words < 1:
        raise ValueError("window and minimiser_words must be positive")
    key = document_key(id_col, text_col)
    text = text_of(text_col)
    documents = docs.select(
        key.id.alias("id"), key.version.alias("version"), text.alias("text")
    )
    duplicate_runs = _find_repeated_runs(
        documents, window, min(minimiser_words, window), sample_fraction
    )
    span = F.struct(
        "start", (F.col("start") + F.col("windows") + (window - 1)).alias("end")
    )
    spans = duplicate_runs.groupBy(F.struct("id", "version").alias("key")).agg(
        F.collect_set(span).alias("spans")
    )
    docs_with_spans = join_lookup(
        docs, key, allow_skew_join(spans), lambda match: {"removed_spans": match.spans}
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        stats = struct_fields("n_words", "n_removed", "removed_spans")(result)
        return {
            **stats,
            "kept_text": F.when(result.n_removed > 0, result.kept_text).otherwise(
                quoted_col(text_col)
            ),
        }

    return with_derived_columns(
        docs_with_spans,
        chunked_arrow_udf(_remove_spans, _REMOVAL_SCHEMA)(text, "removed_spans"),
        build_output_columns,
    )


def _find_repeated_runs(
    documents: DataFrame, window_size: int, minimiser_words: int, sample_fraction: float
) -> DataFrame:
    """Return ``id, version, start, windows`` for each run of windows that occur earlier in the corpus."""
    sample = documents.filter(uniform("id") < sample_fraction)
    codebook = _collect_common_words(sample)
    hot_buckets = _find_hot_buckets(sample, window_size, minimiser_words)

    def generate_runs(batches):
        for chunk in split_batches(batches, "text"):
            yield split_into_runs(
                chunk, window_size, minimiser_words, codebook, hot_buckets
            )

    # A task's shuffle output depends on which documents share a chunk, so sort to keep retries deterministic.
    runs = documents.sortWithinPartitions("id", "version").mapInArrow(
        generate_runs, f"{RUN_SCHEMA}, bucket int"
    )
    bucketed = runs.repartition("bucket").sortWithinPartitions("bucket")
    results = materialise(
        bucketed.mapInArrow(
            lambda batches: find_repeats(batches, window_size), RUN_SCHEMA
        ),
        release_shuffles=True,
    )
    duplicates = results.filter("packed IS NULL").drop("packed")
    return (
        duplicates.unionByName(
            _find_duplicate_windows(results.filter("packed IS NOT NULL"))
        )
        if len(hot_buckets)
        else duplicates
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Find duplicates among hot-bucket windows using a partial aggregate and a join, both of which handle skew."""
    position = F.struct("id", "version", "start")
    position_ranges = windows.groupBy("packed").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    occurrences = windows.join(
        allow_skew_join(position_ranges.filter("first < last")), "packed"
    )
    return occurrences.filter(position > F.col("first")).select(
        "id", "version", "start", "windows"
    )


def _collect_common_words(sample: DataFrame) -> pa.Array:
    def count_words(batches):
        for chunk in split_batches(batches, "text"):
            word_ids, vocabulary = factorize(Words.of(chunk["text"]).binaries())
            yield pa.record_batch({"word": vocabulary, "n": np.bincount(word_ids)})

    counts = (
        sample.select("text")
        .mapInArrow(count_words, "word binary, n bigint")
        .groupBy("word")
        .sum("n")
    )
    top_words = counts.orderBy(F.desc(F.col("sum(n)")), F.length("word"), "word").limit(
        ESCAPE_CODE
    )
    return top_words.toArrow()["word"].combine_chunks().cast(pa.binary())


def _find_hot_buckets(
    sample: DataFrame, window_size: int, minimiser_words: int
) -> np.ndarray:
    """Return the buckets large enough to cause skew. There are at most ``1 / _HOT_BUCKET_SHARE`` per task."""
    total_key = -1

    def count_windows(batches):
        for chunk in split_batches(batches, "text"):
            windows = Windows.of(chunk["text"], window_size, minimiser_words)
            window_buckets = windows.buckets[
                ~repeated_windows(windows.word_ids, windows.starts, window_size)
            ]
            buckets, counts = np.unique(window_buckets, return_counts=True)
            yield pa.record_batch(
                {
                    "bucket": np.append(buckets, total_key),
                    "n": np.append(counts, len(window_buckets)),
                }
            )

    max_hot_buckets = int(default_task_count(sample.sparkSession) / _HOT_BUCKET_SHARE)
    counts = (
        sample.select("text")
        .mapInArrow(count_windows, "bucket bigint, n bigint")
        .groupBy("bucket")
        .sum("n")
    )
    top_buckets = dict(
        counts.filter(F.col("sum(n)") >= _HOT_BUCKET_MIN_SAMPLES)
        .orderBy(F.desc("sum(n)"))
        .limit(max_hot_buckets + 1)
        .collect()
    )
    total_windows = top_buckets.pop(total_key, 0)
    return np.array(
        [
            bucket
            for bucket, size in top_buckets.items()
            if size * max_hot_buckets > total_windows
        ],
        np.int32,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Merge each text's overlapping word spans and remove them from the text."""
    words = Words.of(texts)
    flat_spans = spans.flatten()
    text_offsets = np.repeat(words.bounds[:-1], list_sizes(spans))
    is_removed = range_mask(
        len(words.starts),
        *(
            text_offsets + flat_spans.field(name).to_numpy()
            for name in ("start", "end")
        ),
    )
    run_starts, run_lengths = find_runs(words.texts(), is_removed)
    run_starts, run_lengths = (
        run_starts[is_removed[run_starts]],
        run_lengths[is_removed[run_starts]],
    )
    span_bounds = np.searchsorted(run_starts, words.bounds)
    span_starts = run_starts - np.repeat(words.bounds[:-1], np.diff(span_bounds))

    data = words.text.values
    gap_starts = words.starts[run_starts]
    gap_ends = words.ends[run_starts + run_lengths - 1]
    kept_bytes = Ragged.of_bytes(
        slice_bytes(data, np.append(0, gap_ends), np.append(gap_starts, len(data)))
    ).values
    kept_bounds = sizes_to_offsets(
        words.text.sizes - row_sums(gap_ends - gap_starts, span_bounds)
    )
    merged_spans = to_struct_array(
        start=span_starts.astype(np.int32),
        end=(span_starts + run_lengths).astype(np.int32),
    )
    return to_struct_array(
        n_words=words.counts,
        n_removed=row_sums(run_lengths, span_bounds),
        removed_spans=to_list_array(merged_spans, span_bounds),
        kept_text=slice_bytes(kept_bytes, kept_bounds[:-1], kept_bounds[1:] - 1).view(
            pa.string()
        ),
    )
