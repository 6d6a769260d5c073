"""Store a shard's token ids as a wavelet matrix (Claude and Navarro, 2012) in a single compressed file.

Bit plane 0 holds the most significant bit of every id. Each later plane holds the next bit, with the ids stably
partitioned so that those with a 0 in the previous plane come first. Planes are stored in independently compressed
pages, along with the number of ones before each page, so that a rank or select query reads one page.

File layout (little-endian): the header; a Zstandard frame of 64-bit integers (document ids, document lengths, then
the popcount and the compressed size of every page); and the pages' Zstandard frames, plane by plane.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from fieldseries.llm.arrays import Ragged, sizes_to_offsets, find_runs

# Magic bytes, plane count, bits per page, document count, and directory size in bytes.
_HEADER_FORMAT = "<8sIIQQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAGIC = b"WAVELET1"
PAGE_BITS = 1 << 16


def write_shard(
    stream: pa.NativeFile,
    document_ids: np.ndarray,
    tokens: Ragged,
    page_bits: int = PAGE_BITS,
) -> None:
    """Write documents as a shard. At least one document must contain a token."""
    ids = tokens.values.astype(np.min_scalar_type(tokens.values.max()), copy=False)
    n_planes = max(1, int(ids.max()).bit_length())
    compressor = zstandard.ZstdCompressor(1, write_checksum=True)
    pages, popcounts = [], []
    for shift in reversed(range(n_planes)):
        zero_bit_ids, one_bit_ids = [], []
        for start in range(0, len(ids), page_bits):
            page = ids[start : start + page_bits]
            bits = (page & (1 << shift)) != 0
            pages.append(compressor.compress(np.packbits(bits, bitorder="little")))
            zero_bit_ids.append(page.compress(~bits))
            one_bit_ids.append(page.compress(bits))
        popcounts += map(len, one_bit_ids)
        ids = np.concatenate(zero_bit_ids + one_bit_ids)
    metadata = np.concatenate(
        [document_ids, tokens.sizes, popcounts, list(map(len, pages))], dtype="<i8"
    )
    directory = compressor.compress(metadata.tobytes())
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, n_planes, page_bits, len(document_ids), len(directory)
    )
    stream.writelines([header, directory, *pages])


class WaveletMatrix:
    """A shard reader. Document ``i`` has id ``document_ids[i]`` and spans tokens ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, file: pa.NativeFile):
        header = file.read_at(_HEADER_BYTES, 0)
        magic, self._planes, self._page_bits, n_docs, directory_bytes = struct.unpack(
            _HEADER_FORMAT, header
        )
        if magic != _MAGIC:
            raise ValueError("not a wavelet shard")
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        metadata = np.frombuffer(
            self._decompressor.decompress(file.read_at(directory_bytes, _HEADER_BYTES)),
            "<i8",
        )
        self.document_ids = metadata[:n_docs]
        self.bounds = sizes_to_offsets(metadata[n_docs : 2 * n_docs])
        self.size = int(self.bounds[-1])
        popcounts, page_bytes = metadata[2 * n_docs :].reshape(2, self._planes, -1)
        self._pages = popcounts.shape[1]
        self._offsets = (
            _HEADER_BYTES + directory_bytes + sizes_to_offsets(page_bytes.ravel())
        )
        ones_before = np.stack(
            [sizes_to_offsets(plane_counts) for plane_counts in popcounts]
        )
        zeros_before = (
            np.minimum(np.arange(self._pages + 1) * self._page_bits, self.size)
            - ones_before
        )
        # Indexed by [bit, plane, page]: the start offset, in the next plane, of the page's ids with that bit.
        self._landing = np.stack([zeros_before, ones_before + zeros_before[:, -1:]])

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in range(self._planes):
            bits, positions = self._descend(plane, positions)
            ids = ids << 1 | bits
        return ids

    def rank(self, token: int, end: int) -> int:
        """Count the occurrences of ``token`` before position ``end``."""
        return len(self._sorted_range(token, end))

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order, mapped back from its range after the last plane."""
        token_range = self._sorted_range(token, self.size)
        positions = np.arange(token_range.start, token_range.stop)
        for plane in reversed(range(self._planes)):
            positions = self._select(plane, self._bit_of(token, plane), positions)
        return positions

    def tokens(self) -> Ragged:
        """Decode all ids by document. Inverting the permutation page by page is much cheaper than ``access``."""
        ids = np.zeros(self.size, np.min_scalar_type(2**self._planes - 1))
        for plane in reversed(range(self._planes)):
            next_ids, ids = ids, np.empty_like(ids)
            next_ids[self._landing[1, plane, 0] :] |= 1 << (self._planes - 1 - plane)
            for page in range(self._pages):
                bits = self._bits(plane, page)
                target = ids[page * self._page_bits :]
                for mask, next_offsets in zip((~bits, bits), self._landing[:, plane]):
                    target[np.flatnonzero(mask)] = next_ids[
                        next_offsets[page] : next_offsets[page + 1]
                    ]
        return Ragged(ids, self.bounds)

    def _bit_of(self, token: int, plane: int) -> int:
        return token >> (self._planes - 1 - plane) & 1

    def _sorted_range(self, token: int, end: int) -> range:
        if not 0 <= token < 2**self._planes:
            return range(0)
        endpoints = np.array([0, min(max(end, 0), self.size)])
        for plane in range(self._planes):
            _, endpoints = self._descend(plane, endpoints, self._bit_of(token, plane))
        return range(*endpoints)

    def _descend(
        self, plane: int, positions: np.ndarray, bit: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rank step: return the bits and next-plane positions, following ``bit`` or else each position's stored bit."""
        bits = np.empty_like(positions)
        next_positions = np.empty_like(positions)
        for page, rows in _group_by_page(
            np.minimum(positions // self._page_bits, self._pages - 1)
        ):
            packed = np.append(self._packed(plane, page), np.uint8(0))
            offsets = positions[rows] - page * self._page_bits
            byte = packed[offsets >> 3]
            ones = sizes_to_offsets(np.bitwise_count(packed))[
                offsets >> 3
            ] + np.bitwise_count(byte & ((1 << (offsets & 7)) - 1))
            bits[rows] = byte >> (offsets & 7) & 1 if bit is None else bit
            next_positions[rows] = self._landing[bits[rows], plane, page] + np.where(
                bits[rows], ones, offsets - ones
            )
        return bits, next_positions

    def _select(self, plane: int, bit: int, next_positions: np.ndarray) -> np.ndarray:
        """Select step: return the positions in this plane that ``bit`` maps to ``next_positions``."""
        next_offsets = self._landing[bit, plane]
        positions = np.empty_like(next_positions)
        for page, rows in _group_by_page(
            np.searchsorted(next_offsets, next_positions, "right") - 1
        ):
            matches = np.flatnonzero(self._bits(plane, page) == bit)
            positions[rows] = (
                page * self._page_bits
                + matches[next_positions[rows] - next_offsets[page]]
            )
        return positions

    def _packed(self, plane: int, page: int) -> np.ndarray:
        start, end = self._offsets[plane * self._pages + page :][:2].tolist()
        return np.frombuffer(
            self._decompressor.decompress(self._file.read_at(end - start, start)),
            np.uint8,
        )

    def _bits(self, plane: int, page: int) -> np.ndarray:
        count = min(self._page_bits, self.size - page * self._page_bits)
        return np.unpackbits(
            self._packed(plane, page), count=count, bitorder="little"
        ).view(bool)


def _group_by_page(pages: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(pages, kind="stable")
    for start, size in zip(*find_runs(pages[order])):
        yield int(pages[order[start]]), order[start : start + size]
