"""Sparse bag-of-words vectors of words and stems, for a linear classifier."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldseries.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    factorize,
    parent_indices,
    find_runs,
    spans,
)
from fieldseries.llm.hashing import xxh64
from fieldseries.llm.words import Words, letter_or_digit

VECTOR_SCHEMA = "columns array<int>, values array<double>"

# Every word prefix with a byte length in this range is a candidate stem.
_SHORTEST_STEM, _LONGEST_STEM = 3, 9
# Non-ASCII punctuation that can be attached to a word.
_UNICODE_PUNCTUATION = "“”„‘’«»¿¡…–—"


class WordVectors(NamedTuple):
    """A sparse COO matrix sorted by row. Column ``i`` is the word or stem whose 64-bit hash is ``features[i]``.

    Text ``t`` spans rows ``bounds[t]`` to ``bounds[t + 1]`` (exclusive) and always has at least one row.
    """

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    features: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, features: pa.Array | None = None, window: int = 2**31
    ) -> "WordVectors":
        """Vectorise texts as case-insensitive ``log2(1 + count)`` of ``features`` (default: all that occur).

        A text longer than ``window`` words is split into the fewest equal windows that fit, with one row each.
        """
        words = Words.of(texts, letter_or_digit)
        n_windows = np.maximum(-(-words.counts // window), 1)
        word_ids, vocabulary = factorize(words.binaries())
        hashes = _word_features(vocabulary)
        if features is None:
            columns, features = factorize(hashes.values)
        else:
            columns = pc.fill_null(pc.index_in(hashes.values, features), -1).to_numpy()
        columns_by_word = Ragged(
            columns[columns >= 0], sizes_to_offsets(columns >= 0)[hashes.bounds]
        )

        matched_words = np.flatnonzero((columns_by_word.sizes > 0)[word_ids])
        matched_columns = columns_by_word.take(word_ids[matched_words])
        text_ids = words.texts()[matched_words]
        bounds = sizes_to_offsets(n_windows)
        rows = (
            bounds[text_ids]
            + (matched_words - words.bounds[text_ids])
            * n_windows[text_ids]
            // words.counts[text_ids]
        )
        keys = np.sort(
            np.repeat(rows << 32, matched_columns.sizes) | matched_columns.values
        )
        run_starts, counts = find_runs(keys)
        return cls(
            keys[run_starts] >> 32,
            keys[run_starts] & 0xFFFFFFFF,
            np.log2(1 + counts),
            features,
            bounds,
        )

    def minus(self, other: "WordVectors") -> "WordVectors":
        keys = np.concatenate(
            [operand.rows << 32 | operand.columns for operand in (self, other)]
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        values = np.bincount(
            inverse, np.concatenate([self.values, -other.values])
        ).astype(np.float64)
        keys = keys[values != 0]
        values = values[values != 0]
        return WordVectors(
            keys >> 32, keys & 0xFFFFFFFF, values, self.features, self.bounds
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.bounds[-1]
        )

    def as_rows(self) -> pa.RecordBatch:
        """Return the rows as a record batch matching ``VECTOR_SCHEMA``."""
        bounds = np.searchsorted(self.rows, np.arange(self.bounds[-1] + 1))
        columns, values = (
            Ragged(entries, bounds).lists()
            for entries in (self.columns.astype(np.int32), self.values)
        )
        return pa.record_batch({"columns": columns, "values": values})


def _word_features(vocabulary: pa.Array) -> Ragged:
    """Hash each word's stems, then the whole word with a trailing space to distinguish it from a stem."""
    normalised = pc.utf8_lower(
        pc.utf8_trim(vocabulary.view(pa.string()), _UNICODE_PUNCTUATION)
    )
    words = Ragged.of_bytes(pc.binary_join_element_wise(normalised, "", " "))
    counts = 1 + np.clip(
        words.sizes - _SHORTEST_STEM, 0, _LONGEST_STEM - _SHORTEST_STEM + 1
    )
    bounds = sizes_to_offsets(counts)
    sizes = spans(_SHORTEST_STEM, counts)
    sizes[bounds[1:] - 1] = words.sizes
    return Ragged(
        xxh64(words.values, words.bounds[parent_indices(counts)], sizes).view(np.int64),
        bounds,
    )
