"""Split a batch of texts into words, delimited by spaces and the control characters U+0009 to U+000D."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldseries.llm.arrays import Ragged, parent_indices

SPACE, NEWLINE = ord(" "), ord("\n")


def not_white(data: np.ndarray) -> np.ndarray:
    return (data != SPACE) & ((data < 0x09) | (data > 0x0D))


def letter_or_digit(data: np.ndarray) -> np.ndarray:
    return (data >= 0x80) | ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)


class Words(NamedTuple):
    """Word ``i`` is ``text.values[starts[i]:ends[i]]``, and text ``t`` has words ``bounds[t]`` to ``bounds[t + 1]``.

    A newline is appended to each row of ``text``, so that no word or line crosses into the next text.
    """

    text: Ragged
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_white,
    ) -> "Words":
        """Split texts on the bytes for which ``is_word_byte`` is false. A null text has no words."""
        text = Ragged.of_bytes(
            pc.binary_join_element_wise(
                pc.fill_null(texts.cast(pa.binary()), b""), b"", b"\n"
            )
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte(text.values), prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(text, starts, ends, np.searchsorted(starts, text.bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return parent_indices(self.counts)

    def binaries(self) -> pa.Array:
        return slice_bytes(self.text.values, self.starts, self.ends)

    def spaced(self) -> Ragged:
        """Return each word with one trailing space, so that consecutive words form a contiguous phrase."""
        words = Ragged.of_bytes(
            slice_bytes(self.text.values, self.starts, self.ends + 1)
        )
        data = words.values.copy()
        data[words.bounds[1:] - 1] = SPACE
        return Ragged(data, words.bounds)

    def line_bounds(self) -> np.ndarray:
        """Return the starting byte offset of each line, followed by the end offset of the last line."""
        return np.concatenate([[0], np.flatnonzero(self.text.values == NEWLINE) + 1])


def slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract byte ranges as an Arrow binary array. The ranges must be sorted and non-overlapping."""
    offsets = np.zeros(2 * len(starts) + 1, np.int64)
    offsets[1::2], offsets[2::2] = starts, ends
    return Ragged(data, offsets).binaries().take(np.arange(1, len(offsets) - 1, 2))
