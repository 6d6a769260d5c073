"""Find the phrases in a batch of texts whose counters are open at a given stop (iteration) of a cyclic scan."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldseries.llm.arrays import Ragged
from fieldseries.llm.hashing import mix64, xxh64
from fieldseries.llm.words import NEWLINE, Words

# Phrases never span these characters.
PIECE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

NEVER = 255

_IS_DELIMITER = np.isin(np.arange(256), list(PIECE_DELIMITERS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(PIECE_DELIMITERS + b" \t"))
_WORD_BYTE_PATTERN = b"[^%b \t]" % PIECE_DELIMITERS


class FrequentSince(NamedTuple):
    """A fixed-size hash table of the first stop at which each phrase was known to be frequent.

    Each phrase hashes to two slots, and each slot keeps the first stop that marked it. A lookup result other than
    ``NEVER`` is therefore final, and a hash collision can only make it too early.
    """

    slots: np.ndarray

    @classmethod
    def empty(cls, size: int) -> "FrequentSince":
        return cls(np.full(size, NEVER, np.uint8))

    @staticmethod
    def slots_of(hashes: np.ndarray, size: int) -> np.ndarray:
        return np.stack(
            [(hashes >> 32) * size >> 32, (hashes & 0xFFFFFFFF) * size >> 32]
        ).view(np.int64)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return np.maximum(*self.slots.take(self.slots_of(hashes, len(self.slots))))

    def mark(self, slots: np.ndarray, stop: int) -> bool:
        """Record ``stop`` in any of the given slots that are unmarked, and return whether the table changed."""
        unmarked = slots[self.slots[slots] == NEVER]
        self.slots[unmarked] = stop
        return len(unmarked) > 0


class Pieces(NamedTuple):
    """Tokenised, ASCII-lowercased texts. ``room`` is the number of words from each word to the end of its piece."""

    words: Words
    hashes: np.ndarray
    room: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Pieces":
        words = Words.of(pc.ascii_lower(texts), _IS_WORD_BYTE.take)
        piece_ends = np.searchsorted(
            words.starts, np.flatnonzero(_IS_DELIMITER.take(words.text.values))
        )
        remaining_words = np.repeat(
            piece_ends, np.diff(piece_ends, prepend=0)
        ) - np.arange(len(words.starts))
        return cls(
            words,
            xxh64(words.text.values, words.starts, words.ends - words.starts),
            remaining_words,
        )

    def activated(
        self, frequent_since: FrequentSince, max_words: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each phrase length from 1, yield the first word index, hash and opening stop of every active occurrence.

        Single words are active from the start. A longer phrase becomes active once both its subphrases are frequent.
        """
        starts = np.arange(len(self.room))
        hashes = self.hashes
        opened = np.zeros(len(self.room), np.uint8)
        yield starts, hashes, opened
        for length in range(1, max_words):
            frequent_at = np.maximum(frequent_since.of(hashes), opened)
            both_frequent_at = np.maximum(frequent_at[:-1], frequent_at[1:])
            extendable = np.flatnonzero(
                (both_frequent_at != NEVER) & (np.diff(starts) == 1)
            )
            extendable = extendable[self.room[starts[extendable]] > length]
            starts = starts[extendable]
            opened = both_frequent_at[extendable]
            hashes = _extend_hashes(hashes[extendable], self.hashes[starts + length])
            yield starts, hashes, opened

    def lines(self, word_starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Serialise each phrase as space-separated words terminated by a newline."""
        spaced_words = self.words.spaced()
        byte_starts = spaced_words.bounds[word_starts]
        phrases = Ragged.cut(
            spaced_words.values,
            byte_starts,
            spaced_words.bounds[word_starts + lengths] - byte_starts,
        )
        phrases.values[phrases.bounds[1:] - 1] = NEWLINE
        return phrases.binaries()


def iter_piece_chunks(
    texts: pa.Array, chunk_bytes: int, max_words: int
) -> Iterator[tuple[Pieces, int]]:
    """Tokenise multiple texts as one chunk, or a single text in chunks of about ``chunk_bytes``.

    Yields each chunk's pieces and the number of words it owns. Any further words overlap with the next chunk, so
    that every phrase is fully contained in the chunk that owns its first word.
    """
    if len(texts) > 1:
        pieces = Pieces.of(texts)
        yield pieces, len(pieces.room)
        return
    tail_pattern = re.compile(
        b"(%b*+)(?:[ \t]++%b++){0,%d}"
        % (_WORD_BYTE_PATTERN, _WORD_BYTE_PATTERN, max_words - 1)
    )
    text = memoryview(Ragged.of_bytes(texts).values)
    start = 0
    while start < len(text):
        tail_match = tail_pattern.match(text, min(start + chunk_bytes, len(text)))
        pieces = Pieces.of(
            pa.array([bytes(text[start : tail_match.end()])], pa.string())
        )
        yield pieces, np.searchsorted(pieces.words.starts, tail_match.end(1) - start)
        start = tail_match.end(1)


def extendable_hashes(phrases: pa.Array, max_words: int) -> np.ndarray:
    """Hash the phrases shorter than ``max_words``, using the same scheme as :meth:`Pieces.activated`."""
    pieces = Pieces.of(phrases)
    starts = pieces.words.bounds[:-1]
    lengths = pieces.words.counts
    hashes = pieces.hashes[starts]
    for offset in range(1, max_words - 1):
        has_word = lengths > offset
        hashes[has_word] = _extend_hashes(
            hashes[has_word], pieces.hashes[starts[has_word] + offset]
        )
    return hashes[lengths < max_words]


def _extend_hashes(
    phrase_hashes: np.ndarray, next_word_hashes: np.ndarray
) -> np.ndarray:
    return mix64(phrase_hashes) + next_word_hashes
