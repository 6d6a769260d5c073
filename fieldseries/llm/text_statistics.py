"""Per-document word, symbol and repetition counts for heuristic quality filters."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fieldseries.llm.arrays import (
    Ragged,
    range_mask,
    factorize,
    row_sums,
    sorted_distinct,
    to_struct_array,
)
from fieldseries.llm.frames import (
    chunked_arrow_udf,
    with_derived_columns,
    struct_fields,
    text_of,
)
from fieldseries.llm.words import Words

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the following count columns, all of which are 0 for a null or empty text.

    - ``n_words`` and ``word_chars``: words, and the total code points in them.
    - ``n_symbols``: characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs at least twice, including its first occurrence.
    """
    statistics_udf = chunked_arrow_udf(
        _compute_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
    )
    return with_derived_columns(
        docs, statistics_udf(text_of(text_col)), struct_fields(*STATISTICS)
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    whitespace_counts = (
        words.text.sizes - 1 - row_sums(words.ends - words.starts, words.bounds)
    )
    symbol_mask = words.text.values.tobytes().translate(
        bytes(byte in SYMBOLS for byte in range(256))
    )
    return to_struct_array(
        n_words=words.counts,
        word_chars=pc.utf8_length(texts).to_numpy() - whitespace_counts,
        n_symbols=np.diff(
            np.searchsorted(
                np.flatnonzero(np.frombuffer(symbol_mask, bool)), words.text.bounds
            )
        ),
        n_dup_lines=_count_duplicate_lines(words),
        n_repeat_words=_count_repeated_words(words),
    )


def _count_duplicate_lines(words: Words) -> np.ndarray:
    bounds = words.line_bounds()
    non_blank_lines = np.flatnonzero(np.diff(np.searchsorted(words.starts, bounds)))
    line_ids, distinct_lines = factorize(Ragged(words.text.values, bounds).binaries())
    text_indices = (
        np.searchsorted(words.text.bounds, bounds[non_blank_lines], "right") - 1
    )
    deduped_text_indices = sorted_distinct(
        text_indices * len(distinct_lines) + line_ids[non_blank_lines]
    ) // len(distinct_lines)
    return np.bincount(text_indices, minlength=len(words.counts)) - np.bincount(
        deduped_text_indices, minlength=len(words.counts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    word_ids, vocabulary = factorize(words.binaries())
    text_indices = words.texts()
    radix = len(vocabulary)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    bigram_ids, _ = factorize(
        (text_indices[starts] * radix + word_ids[starts]) * radix + word_ids[starts + 1]
    )
    is_repeated = np.bincount(bigram_ids)[bigram_ids] > 1
    starts = starts[is_repeated]
    trigram_ids, _ = factorize(bigram_ids[is_repeated] * radix + word_ids[starts + 2])
    starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    return row_sums(range_mask(len(word_ids), starts, starts + 3), words.bounds)
