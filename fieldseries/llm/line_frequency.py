"""Boilerplate removal: drop lines repeated across a host's documents, and flag documents with too little text left."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldseries.llm.arrays import to_list_array, to_struct_array
from fieldseries.llm.frames import (
    chunked_arrow_udf,
    quoted_col,
    document_key,
    join_lookup,
    text_of,
)
from fieldseries.llm.hashing import xxh64
from fieldseries.llm.words import Words
from fieldseries.operators.placement import materialise, allow_skew_join


@dataclass(frozen=True)
class LineLimits:
    """A line is boilerplate if it appears in more than ``max_documents`` of a host's documents, regardless of host size.

    A positive ``max_share`` exempts lines found in at most that fraction of them, raising the threshold for large
    hosts. A document with removed lines is rejected if fewer than ``min_words`` or ``min_share`` of its words remain.
    """

    max_documents: int = 4
    max_share: float = 0.0
    min_words: int = 25
    min_share: float = 0.5


def remove_frequent_lines(
    docs: DataFrame,
    limits: LineLimits = LineLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Add ``clean_text``, ``removed_lines`` (0-based), ``n_removed_words`` and ``kept`` (false if too few words remain).

    Lines are compared by 64-bit hash after lowercasing, normalising digits and collapsing whitespace. Lines without
    words are never removed, so null or empty text is kept unchanged. Null and empty hosts are treated as one host.
    Duplicate rows count as one document and get the same result. Text is shuffled only if a text column is selected.

    Each text is processed in full by a single task, using up to 50 times its size in memory.
    """
    hash_lines_udf = chunked_arrow_udf(
        _hash_lines,
        "array<struct<line_no: int, line: bigint, words: int, all_words: int>>",
    )
    doc_key = document_key(id_col, text_col, host_col)
    host_hash = F.xxhash64(text_of(host_col))
    hashed_df = docs.select(
        doc_key.alias("key"),
        host_hash.alias("host"),
        hash_lines_udf(text_of(text_col)).alias("lines"),
    )
    hashed_df = materialise(hashed_df)
    lines_df = hashed_df.select("key", "host", F.inline("lines"))
    removals_df = (
        lines_df.join(
            allow_skew_join(_find_frequent_lines(hashed_df, limits)),
            ["host", "line"],
            "left_semi",
        )
        .groupBy("key", "all_words")
        .agg(F.sort_array(F.collect_set(F.struct("line_no", "words"))).alias("lost"))
        .selectExpr(
            "key",
            "all_words",
            "lost.line_no AS lines",
            "aggregate(lost.words, 0L, (a, b) -> a + b) AS words",
        )
    )

    def build_outputs(removal: Column) -> dict[str, Column]:
        remaining_words = removal.all_words - removal.words
        return {
            "clean_text": F.when(removal.isNull(), quoted_col(text_col)).otherwise(
                _drop_lines(text_of(text_col), removal.lines)
            ),
            "removed_lines": F.coalesce(removal.lines, F.array()),
            "n_removed_words": F.coalesce(removal.words, F.lit(0)),
            "kept": removal.isNull()
            | (
                remaining_words
                >= F.greatest(
                    F.lit(limits.min_words), limits.min_share * removal.all_words
                )
            ),
        }

    return join_lookup(docs, doc_key, removals_df, build_outputs)


def _find_frequent_lines(hashed_df: DataFrame, limits: LineLimits) -> DataFrame:
    """Return boilerplate ``(host, line)`` pairs. Lines are deduplicated per document, so a plain count is exact."""
    doc_lines_df = hashed_df.selectExpr(
        "key", "host", "array_distinct(lines.line) AS lines"
    ).distinct()
    line_counts_df = (
        doc_lines_df.select("host", F.explode("lines").alias("line"))
        .groupBy("host", "line")
        .count()
    )
    frequent_df = line_counts_df.filter(F.col("count") > limits.max_documents)
    if limits.max_share > 0:
        host_counts_df = hashed_df.groupBy("host").agg(
            F.count_distinct("key").alias("documents")
        )
        frequent_df = frequent_df.join(allow_skew_join(host_counts_df), "host").filter(
            F.col("count") > limits.max_share * F.col("documents")
        )
    return frequent_df.select("host", "line")


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    # Binding the lines to a lambda argument splits the text once instead of once per line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]


def _hash_lines(texts: pa.Array) -> pa.Array:
    """For each text, list the lines that contain words: line number, hash, word count and the text's total word count."""
    words = Words.of(pc.utf8_lower(texts))
    line_bounds = words.line_bounds()
    normalised = words.spaced()
    normalised.values[
        (normalised.values >= ord("0")) & (normalised.values <= ord("9"))
    ] = ord("0")
    word_offsets = np.searchsorted(words.starts, line_bounds)
    nonempty_lines = np.flatnonzero(np.diff(word_offsets))
    starts = normalised.bounds[word_offsets[nonempty_lines]]
    ends = normalised.bounds[word_offsets[nonempty_lines + 1]]
    line_offsets = np.searchsorted(line_bounds, words.text.bounds)
    text_indices = np.searchsorted(line_offsets, nonempty_lines, "right") - 1
    line_structs = to_struct_array(
        line_no=(nonempty_lines - line_offsets[text_indices]).astype(np.int32),
        line=xxh64(normalised.values, starts, ends - starts).view(np.int64),
        words=np.diff(word_offsets)[nonempty_lines].astype(np.int32),
        all_words=words.counts[text_indices].astype(np.int32),
    )
    return to_list_array(line_structs, np.searchsorted(nonempty_lines, line_offsets))
