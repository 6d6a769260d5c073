"""Executor-side substring deduplication: split texts into super-k-mers and find duplicate windows in each bucket.

A window is ``k`` consecutive words, and its minimiser is the smallest hash of its short n-grams. Equal windows have
equal minimisers, and adjacent windows usually do too, so a run of them can be shuffled as one string that stores
each word once (Li et al., "Memory efficient minimum substring partitioning", 2013).
"""

from collections.abc import Iterable, Iterator
from itertools import count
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
from fieldseries.llm.frames import split_batches
from fieldseries.llm.hashing import mix64, sliding_reduce, window_hashes, xxh64
from fieldseries.llm.words import Words, slice_bytes

# A run of ``windows`` consecutive windows of a document, beginning at word ``start``. Null ``packed`` marks duplicates.
RUN_SCHEMA = "id bigint, version int, start int, windows int, packed binary"

# Words are encoded as 16-bit codes. The highest code means the word is stored as a literal after the codes.
ESCAPE_CODE = 0xFFFF

_MAX_RUN_LENGTH = 1024
_BUCKET_CHUNK_BYTES = 2 << 20


class Windows(NamedTuple):
    """All windows in a batch of texts, each with its text index, word offsets in the text and batch, and bucket."""

    word_ids: np.ndarray
    vocabulary: pa.Array
    texts: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window_size: int, minimiser_words: int) -> "Windows":
        words = Words.of(texts)
        word_ids, vocabulary = factorize(words.binaries())
        vocab_bytes = Ragged.of_bytes(vocabulary)
        ngram_hashes = window_hashes(
            xxh64(vocab_bytes.values, vocab_bytes.bounds[:-1], vocab_bytes.sizes)[
                word_ids
            ],
            minimiser_words,
        )
        minimisers = sliding_reduce(
            ngram_hashes, window_size - minimiser_words + 1, np.minimum
        )
        window_counts = np.maximum(words.counts - window_size + 1, 0)
        starts = spans(words.bounds[:-1], window_counts)
        buckets = (minimisers[starts] & 0x7FFFFFFF).astype(np.int32)
        return cls(
            word_ids,
            vocabulary,
            parent_indices(window_counts),
            spans(0, window_counts),
            starts,
            buckets,
        )


def split_into_runs(
    documents: pa.RecordBatch,
    window_size: int,
    minimiser_words: int,
    codebook: pa.Array,
    hot_buckets: np.ndarray,
) -> pa.RecordBatch:
    """Split ``id, version, text`` documents into ``RUN_SCHEMA`` rows, each with its shuffle ``bucket``.

    Two kinds of run need no co-location and are spread across negative buckets: duplicates found within this batch,
    which are emitted without their words, and windows in ``hot_buckets``, which are emitted one per row.
    """
    ids = documents["id"].to_numpy()
    versions = documents["version"].to_numpy()
    order = np.lexsort((versions, ids))
    order = order[find_runs(ids[order], versions[order])[0]]
    windows = Windows.of(documents["text"].take(order), window_size, minimiser_words)
    is_duplicate = repeated_windows(windows.word_ids, windows.starts, window_size)
    is_hot = np.isin(windows.buckets, hot_buckets) & ~is_duplicate
    segment_ids = np.where(is_hot, windows.places, windows.places // _MAX_RUN_LENGTH)
    run_starts, run_lengths = find_runs(
        windows.texts, np.where(is_duplicate, -1, windows.buckets), segment_ids
    )

    rows = order[windows.texts[run_starts]]
    word_offsets = windows.places[run_starts]
    is_duplicate = is_duplicate[run_starts]
    packed = _pack(
        windows,
        codebook,
        windows.starts[run_starts],
        np.where(is_duplicate, 0, run_lengths + window_size - 1),
    )
    salted_buckets = ~(mix64(ids[rows] + (word_offsets << 40)) >> 33).astype(np.int32)
    return pa.record_batch(
        {
            "id": ids[rows],
            "version": versions[rows],
            "start": word_offsets.astype(np.int32),
            "windows": run_lengths.astype(np.int32),
            "packed": pc.if_else(is_duplicate, None, packed),
            "bucket": np.where(
                is_duplicate | is_hot[run_starts],
                salted_buckets,
                windows.buckets[run_starts],
            ),
        }
    )


def _pack(
    windows: Windows, codebook: pa.Array, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Losslessly encode word ranges as one code per word, then the out-of-codebook words, each ending in a space."""
    codes = (
        pc.fill_null(pc.index_in(windows.vocabulary, codebook), ESCAPE_CODE)
        .to_numpy()
        .astype("<u2")[windows.word_ids]
    )
    is_escaped = codes == ESCAPE_CODE
    literals = Ragged.of_bytes(
        pc.binary_join_element_wise(
            windows.vocabulary.take(windows.word_ids[is_escaped]), b"", b" "
        )
    )
    escape_offsets = sizes_to_offsets(is_escaped)
    literal_starts = literals.bounds[escape_offsets[starts]]
    literal_ends = literals.bounds[escape_offsets[starts + sizes]]
    parts = Ragged.cut(codes, starts, sizes), Ragged.cut(
        literals.values, literal_starts, literal_ends - literal_starts
    )
    return pc.binary_join_element_wise(*(part.binaries() for part in parts), b"")


def _unpack(packed: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Decode packed strings into a flat array of word ids, with one unique id per distinct word."""
    data, bounds = Ragged.of_bytes(packed)
    literal_starts = bounds[:-1] + 2 * sizes
    word_ids = (
        Ragged.of_bytes(slice_bytes(data, bounds[:-1], literal_starts))
        .values.view("<u2")
        .astype(np.uint32)
    )
    word_ids[word_ids == ESCAPE_CODE] = (
        ESCAPE_CODE
        + factorize(Words.of(slice_bytes(data, literal_starts, bounds[1:])).binaries())[
            0
        ]
    )
    return word_ids


def repeated_windows(
    word_ids: np.ndarray, starts: np.ndarray, window_size: int, hash_bits: int = 64
) -> np.ndarray:
    """Return a mask of the windows at ``starts`` that duplicate a window listed earlier.

    Sorting by hash and index places each window after its previous occurrence, and adjacent windows are then compared
    word by word. Hash collisions are resolved by rehashing with a new seed, so the result is exact.
    """
    is_duplicate = np.zeros(len(starts), bool)
    pending = np.arange(len(starts))
    for attempt in count(1):
        if len(pending) < 2:
            return is_duplicate
        index_bits = max(len(pending).bit_length(), 64 - hash_bits)
        hashes = window_hashes(mix64(word_ids + np.int64(attempt << 32)), window_size)[
            starts[pending]
        ]
        keys = np.sort(hashes << index_bits | np.arange(len(pending), dtype=np.uint64))
        order = pending[(keys & (2**index_bits - 1)).view(np.int64)]
        hashes = keys >> index_bits
        candidates = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        current_starts = starts[order[candidates]]
        previous_starts = starts[order[candidates - 1]]
        is_equal = np.ones(len(candidates), bool)
        for offset in range(window_size):
            is_equal &= (
                word_ids[offset:][current_starts] == word_ids[offset:][previous_starts]
            )
        is_duplicate[order[candidates[is_equal]]] = True
        collisions = order[np.isin(hashes, hashes[candidates[~is_equal]])]
        pending = np.sort(collisions[~is_duplicate[collisions]])


def find_repeats(
    batches: Iterable[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate windows as ``RUN_SCHEMA`` rows, given runs sorted by bucket. Negative buckets pass through."""
    buffered: list[pa.RecordBatch] = []
    for chunk in split_batches(batches, "packed", _BUCKET_CHUNK_BYTES):
        buckets = chunk["bucket"].to_numpy()
        chunk = chunk.drop_columns(["bucket"])
        passthrough_end, last_bucket_start = np.searchsorted(
            buckets, [0, max(buckets[-1], 0)]
        ).tolist()
        if passthrough_end:
            yield chunk[:passthrough_end]
        if last_bucket_start > passthrough_end:
            yield _find_batch_repeats(
                pa.concat_batches(
                    [*buffered, chunk[passthrough_end:last_bucket_start]]
                ),
                window_size,
            )
            buffered = []
        if last_bucket_start < len(chunk):
            buffered.append(chunk[last_bucket_start:])
    if buffered:
        yield _find_batch_repeats(pa.concat_batches(buffered), window_size)


def _find_batch_repeats(runs: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    runs = runs.take(
        np.lexsort([runs[name].to_numpy() for name in ("start", "version", "id")])
    )
    ids, versions, word_offsets, window_counts = (
        runs[name].to_numpy() for name in ("id", "version", "start", "windows")
    )
    word_counts = window_counts + (window_size - 1)
    positions = spans(
        (parent_indices(find_runs(ids, versions)[1]) << 32) + word_offsets,
        window_counts,
    )
    # Duplicate input rows emit the same window more than once. Deduplicate by position so it cannot match itself.
    unique_indices = np.argsort(positions, kind="stable")
    unique_indices = unique_indices[find_runs(positions[unique_indices])[0]]
    starts = spans(sizes_to_offsets(word_counts)[:-1], window_counts)[unique_indices]
    duplicates = unique_indices[
        repeated_windows(_unpack(runs["packed"], word_counts), starts, window_size)
    ]

    run_starts, run_lengths = find_runs(
        positions[duplicates] - np.arange(len(duplicates))
    )
    source_rows = (
        np.searchsorted(
            sizes_to_offsets(window_counts), duplicates[run_starts], "right"
        )
        - 1
    )
    return pa.record_batch(
        {
            "id": ids[source_rows],
            "version": versions[source_rows],
            "start": (positions[duplicates[run_starts]] & 0xFFFFFFFF).astype(np.int32),
            "windows": run_lengths.astype(np.int32),
            "packed": pa.nulls(len(run_starts), pa.binary()),
        }
    )
