"""Exact sampling from the lattice of all segmentations of a text under a SentencePiece vocabulary.

A path's probability is proportional to the product of its pieces' probabilities to the power ``alpha``. Forward
filtering sums over the paths that reach each byte, and backward sampling then draws the pieces from last to first
(Kudo, "Subword regularization", 2018).

No piece can span two bytes that are never adjacent in the vocabulary, so the lattice splits into small independent
chunks, mostly words. The forward pass runs once per distinct chunk in a batch, and each occurrence is sampled
independently. A long chunk, such as a run of ``=`` or a gene sequence, is split into blocks that are filtered together.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from fieldseries.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    list_sizes,
    factorize,
    parent_indices,
    find_runs,
    spans,
)
from fieldseries.llm.hashing import mix64
from fieldseries.llm.words import SPACE, slice_bytes

_SPACE_MARK = "▁"
_REPLACEMENT = "�".encode()
# Low enough that byte fallback is used only where no regular piece can encode the byte.
_BYTE_LOG_WEIGHT = -1000.0
_DRAW_BITS = 30

BLOCK_BYTES = 512


class _SuffixTrie:
    """A trie for vectorised lookup of the pieces ending at many positions.

    Each node's children are stored as a 256-bit bitmap and numbered consecutively.
    """

    def __init__(self, piece_to_id: dict[bytes, int]):
        suffixes = {
            piece[::-1][:size]
            for piece in piece_to_id
            for size in range(len(piece) + 1)
        }
        node_ids = {
            path: node
            for node, path in enumerate(
                sorted(suffixes, key=lambda path: (len(path), path))
            )
        }
        children = np.zeros((len(node_ids), 256), bool)
        for path in suffixes - {b""}:
            children[node_ids[path[:-1]], path[-1]] = True
        self._children = (
            np.packbits(children, axis=1, bitorder="little").view("<u8").ravel()
        )
        self._before = sizes_to_offsets(np.bitwise_count(self._children)).astype(
            np.int32
        )
        self.piece_ids = np.array(
            [piece_to_id.get(path[::-1], -1) for path in node_ids], np.int32
        )

    def step(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each node by one byte, returning the indices of the nodes that match and their child nodes."""
        word_idx = 4 * nodes.astype(np.int64) + (next_bytes >> 6)
        prefix_bits = self._children[word_idx] << (~next_bytes & 63)
        matched = np.flatnonzero(prefix_bits.view(np.int64) < 0)
        return matched, self._before[word_idx[matched]] + np.bitwise_count(
            prefix_bits[matched]
        )


class _Lattice(NamedTuple):
    """The lattices of the chunks in ``stretches``, longest first.

    Node ``layers[p] + s`` is the position after ``p`` bytes of chunk ``s``. The incoming edges of node ``n`` are
    ``edges[n]`` to ``edges[n + 1]``, each with a source node, piece id and length. The block size ``block`` is at
    least twice the byte length of the longest piece.
    """

    stretches: Ragged
    block: int
    layers: np.ndarray
    edges: np.ndarray
    sources: np.ndarray
    piece_ids: np.ndarray
    lengths: np.ndarray

    def later_blocks(self, min_remaining: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset (ascending) and chunk index of each block after a chunk's first.

        Only blocks that start at least ``min_remaining`` bytes before the end of their chunk are included.
        """
        starts = np.arange(self.block, len(self.layers) - 1 - min_remaining, self.block)
        counts = (
            self.layers[starts + min_remaining + 1]
            - self.layers[starts + min_remaining]
        )
        return np.repeat(starts, counts), spans(0, counts)


class PieceVocabulary:
    """A SentencePiece model with byte fallback. Texts are not normalised, so decoding is lossless.

    Unigram model scores are log probabilities. BPE model scores are only merge ranks, so BPE piece probabilities
    are derived from the ranks using Zipf's law.
    """

    def __init__(self, model: bytes, block_bytes: int = BLOCK_BYTES):
        processor = SentencePieceProcessor(model_proto=model)
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(processor.is_byte, self._byte_ids.tolist())):
            raise ValueError(
                "the model needs byte fallback, or some texts could not be restored"
            )
        self._adds_space = processor.encode("a", out_type=str)[0].startswith(
            _SPACE_MARK
        )

        ids = range(processor.get_piece_size())
        piece_bytes = [
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            for piece_id in ids
        ]
        special_pieces = {
            piece_id: b""
            for piece_id in ids
            if processor.is_control(piece_id) or processor.is_unused(piece_id)
        }
        special_pieces |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_ids.tolist())
        }
        special_pieces[processor.unk_id()] = _REPLACEMENT
        self._unknown_id = processor.unk_id()
        self._spellings = pa.array(
            [special_pieces.get(piece_id, piece_bytes[piece_id]) for piece_id in ids]
        )
        piece_to_id = {
            piece_bytes[piece_id]: piece_id
            for piece_id in ids
            if piece_id not in special_pieces
        }
        self._trie = _SuffixTrie(piece_to_id)
        self._block = max(block_bytes, 2 * max(map(len, piece_to_id)))
        self._apart = np.ones(1 << 16, bool)
        self._apart[
            [
                left << 8 | right
                for piece in piece_to_id
                for left, right in zip(piece, piece[1:])
            ]
        ] = False

        self.log_probabilities = np.array(
            [processor.get_score(piece_id) for piece_id in ids]
        )
        if (self.log_probabilities == self.log_probabilities.round()).all():
            zipf = 1 / np.arange(1, len(ids) + 1)
            self.log_probabilities = np.log(
                zipf / zipf[list(piece_to_id.values())].sum()
            )

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> Ragged:
        """Sample one segmentation per text, as piece ids. It depends only on the text, its seed and ``alpha``."""
        texts = texts.cast(pa.binary())
        if self._adds_space:
            texts = pc.if_else(
                pc.equal(texts, b""),
                texts,
                pc.binary_join_element_wise(b"", texts, b" "),
            )
        data, text_offsets = Ragged.of_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._apart.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)

        chunk_ids, unique_chunks = factorize(Ragged(data, chunk_offsets).binaries())
        longest_first = np.argsort(-pc.binary_length(unique_chunks).to_numpy())
        lattice = self._lattice(Ragged.of_bytes(unique_chunks.take(longest_first)))
        log_weights = alpha * self.log_probabilities
        log_weights[self._byte_ids] = _BYTE_LOG_WEIGHT

        end_nodes = (
            lattice.layers[np.diff(chunk_offsets)]
            + np.argsort(longest_first)[chunk_ids]
        )
        rng_counters = np.repeat(
            seeds - text_offsets[:-1],
            np.diff(np.searchsorted(chunk_offsets, text_offsets)),
        )
        ids_by_end = _sample_backward(
            lattice,
            _filter_forward(lattice, log_weights),
            end_nodes,
            chunk_offsets,
            rng_counters,
        )
        ends = np.flatnonzero(ids_by_end >= 0)
        return Ragged(ids_by_end[ends], np.searchsorted(ends, text_offsets, "right"))

    def spell(self, piece_ids: pa.Array) -> pa.Array:
        """Decode lists of piece ids to bytes. Control ids produce no output; null or unknown ids produce U+FFFD."""
        ids = pc.fill_null(piece_ids.flatten(), -1).to_numpy()
        ids = np.where((ids < 0) | (ids >= len(self._spellings)), self._unknown_id, ids)
        data, piece_offsets = Ragged.of_bytes(self._spellings.take(ids))
        text_offsets = piece_offsets[sizes_to_offsets(list_sizes(piece_ids))]
        starts = text_offsets[:-1].copy()
        ends = text_offsets[1:]
        if self._adds_space:
            starts[starts < ends] += data[starts[starts < ends]] == SPACE
        return slice_bytes(data, starts, ends)

    def _lattice(self, chunks: Ragged) -> _Lattice:
        layer_sizes = np.cumsum(np.bincount(chunks.sizes, minlength=1)[::-1])[::-1]
        layers = sizes_to_offsets(layer_sizes)
        depths = parent_indices(layer_sizes)
        chunk_ids = spans(0, layer_sizes)
        ends = chunks.bounds[chunk_ids] + depths

        # Walk the trie backwards from every node. The first step always adds an edge, using byte fallback if needed.
        nodes = np.arange(layers[1], layers[-1])
        matches = [(nodes, self._byte_ids[chunks.values[ends[nodes] - 1]])]
        states, length = np.zeros(len(nodes), np.int32), 1
        while len(nodes):
            active, states = self._trie.step(
                states, chunks.values[ends[nodes] - length]
            )
            nodes, ids = nodes[active], self._trie.piece_ids[states]
            terminal = np.flatnonzero(ids >= 0)
            if length == 1:
                matches[0][1][active[terminal]] = ids[terminal]
            else:
                matches.append((nodes[terminal], ids[terminal]))
            extendable = np.flatnonzero(depths[nodes] > length)
            nodes, states, length = nodes[extendable], states[extendable], length + 1

        edge_offsets = sizes_to_offsets(
            np.bincount(
                np.concatenate([nodes for nodes, _ in matches]), minlength=layers[-1]
            )
        )
        edge_buffers = (
            np.empty(edge_offsets[-1], dtype)
            for dtype in (np.int64, np.int32, np.int16)
        )
        lattice = _Lattice(chunks, self._block, layers, edge_offsets, *edge_buffers)
        next_slot = edge_offsets[:-1].copy()
        for length, (nodes, ids) in reversed(list(enumerate(matches, 1))):
            slots = next_slot[nodes]
            next_slot[nodes] = slots + 1
            lattice.sources[slots] = layers[depths[nodes] - length] + chunk_ids[nodes]
            lattice.piece_ids[slots], lattice.lengths[slots] = ids, length
        return lattice


def _filter_forward(lattice: _Lattice, log_weights: np.ndarray) -> np.ndarray:
    """Run the forward pass and return the cumulative distribution (CDF) over each node's incoming edges.

    Probabilities are integers scaled by ``2 ** _DRAW_BITS``, so their sums do not depend on the rest of the batch.
    """
    log_forward, edge_weights = (
        np.zeros(lattice.layers[-1]),
        log_weights[lattice.piece_ids],
    )
    in_degrees = np.diff(lattice.edges)

    def forward_step(nodes: slice | np.ndarray, edges: slice | np.ndarray) -> None:
        targets = parent_indices(in_degrees[nodes])
        scores = edge_weights[edges] + log_forward[lattice.sources[edges]]
        max_scores = np.full(targets[-1] + 1, -np.inf)
        np.maximum.at(max_scores, targets, scores)
        weights = np.exp(scores - max_scores[targets])
        totals = np.bincount(targets, weights)
        log_forward[nodes], edge_weights[edges] = (
            max_scores + np.log(totals),
            weights / totals[targets],
        )

    for start, end in pairwise(lattice.layers[1 : lattice.block + 2].tolist()):
        forward_step(slice(start, end), slice(lattice.edges[start], lattice.edges[end]))
    _forward_block_boundaries(lattice, edge_weights, log_forward)
    for step in range(
        1, min(lattice.block + 1, len(lattice.layers) - 1 - lattice.block)
    ):
        starts, chunk_ids = lattice.later_blocks(step)
        nodes = lattice.layers[starts + step] + chunk_ids
        forward_step(nodes, spans(lattice.edges[nodes], in_degrees[nodes]))

    # The cumulative sum may overflow, but wraparound does not affect the differences within a node.
    edge_weights *= 2**_DRAW_BITS
    cdf = np.zeros(len(edge_weights) + 1, np.uint32)
    np.cumsum(np.ceil(edge_weights, out=edge_weights).astype(np.uint32), out=cdf[1:])
    cdf[1:] -= np.repeat(cdf[lattice.edges[:-1]], in_degrees)
    return cdf[1:].view(np.int32)


def _forward_block_boundaries(
    lattice: _Lattice, log_weights: np.ndarray, log_forward: np.ndarray
) -> None:
    """Propagate ``log_forward`` in place from each chunk's first block to the last nodes of every non-final block.

    A path enters a block through one of a few nodes and exits through one of equally many. The total path weights
    between them form a transfer matrix that depends only on the bytes, so a prefix scan needs one product per block.
    """
    block_size, layers, (data, offsets) = (
        lattice.block,
        lattice.layers,
        lattice.stretches,
    )
    starts, chunk_ids = lattice.later_blocks(block_size + 1)
    if not len(starts):
        return
    width = int(lattice.lengths[lattice.edges[layers[block_size + 1]] :].max())
    contents = Ragged.cut(
        data,
        offsets[chunk_ids] + starts - width,
        np.full(len(starts), width + block_size),
    )
    content_ids, _ = factorize(contents.binaries())
    unique_idx = np.unique(content_ids, return_index=True)[1]
    lags = np.arange(width)

    # Ring buffer per distinct block: log weights from the node ``lags[i]`` bytes before it to each of the latest nodes.
    ring_buffer = np.full((len(unique_idx), width, width), -np.inf)
    ring_buffer[:, -lags, lags] = 0
    for step in range(1, block_size + 1):
        nodes = layers[starts[unique_idx] + step] + chunk_ids[unique_idx]
        in_degrees = lattice.edges[nodes + 1] - lattice.edges[nodes]
        edges = spans(lattice.edges[nodes], in_degrees)
        scores = (
            ring_buffer[
                parent_indices(in_degrees),
                (step - lattice.lengths[edges].astype(int)) % width,
            ]
            + log_weights[edges, None]
        )
        ring_buffer[:, step % width] = np.logaddexp.reduceat(
            scores, sizes_to_offsets(in_degrees)[:-1]
        )

    transfers = ring_buffer[:, (block_size - lags) % width]
    for run_start, count in zip(*find_runs(starts)):
        entry_depths = starts[run_start] - lags
        run_chunks = np.arange(count)[:, None]
        scores = (
            transfers[content_ids[run_start : run_start + count]]
            + log_forward[layers[entry_depths] + run_chunks][:, None]
        )
        log_forward[layers[entry_depths + block_size] + run_chunks] = (
            np.logaddexp.reduce(scores, axis=2)
        )


def _sample_backward(
    lattice: _Lattice,
    edge_cdf: np.ndarray,
    nodes: np.ndarray,
    chunk_offsets: np.ndarray,
    rng_counters: np.ndarray,
) -> np.ndarray:
    """Return the id of the sampled piece ending at each byte boundary, or -1. Chunk ``i`` ends at ``nodes[i]``.

    Each draw hashes the chunk's counter plus the byte position, which equals the text's seed plus the offset within
    the text. Draws do not depend on earlier ones, so a long chunk samples all its nodes at once and then backtracks.
    """
    ids_by_end = np.full(chunk_offsets[-1] + 1, -1, np.int32)
    ends = chunk_offsets[1:]
    sizes = np.diff(chunk_offsets)
    if (is_long := sizes > lattice.block).any():
        long_idx = np.repeat(np.flatnonzero(is_long), sizes[is_long])
        depths = spans(1, sizes[is_long])
        positions = chunk_offsets[long_idx] + depths
        chunk_ids = nodes[long_idx] - lattice.layers[sizes[long_idx]]
        edges = _sample_edges(
            lattice,
            edge_cdf,
            lattice.layers[depths] + chunk_ids,
            rng_counters[long_idx] + positions,
        )
        path = _backtrack_path(lattice.lengths[edges])
        ids_by_end[positions[path]] = lattice.piece_ids[edges[path]]
        nodes = nodes[~is_long]
        ends = ends[~is_long]
        rng_counters = rng_counters[~is_long]
    while len(nodes):
        edges = _sample_edges(lattice, edge_cdf, nodes, rng_counters + ends)
        ids_by_end[ends] = lattice.piece_ids[edges]
        nodes = lattice.sources[edges]
        active = np.flatnonzero(nodes >= lattice.layers[1])
        nodes = nodes[active]
        ends = (ends - lattice.lengths[edges])[active]
        rng_counters = rng_counters[active]
    return ids_by_end


def _sample_edges(
    lattice: _Lattice, edge_cdf: np.ndarray, nodes: np.ndarray, rng_counters: np.ndarray
) -> np.ndarray:
    draws = (mix64(rng_counters) >> (64 - _DRAW_BITS)).astype(np.int32)
    edges = lattice.edges[nodes]
    pending = np.flatnonzero(edge_cdf[edges] <= draws)
    while len(pending):
        edges[pending] = next_edges = edges[pending] + 1
        pending = pending.compress(edge_cdf[next_edges] <= draws[pending])
    return edges


def _backtrack_path(lengths: np.ndarray) -> np.ndarray:
    """Return the indices visited by stepping from ``i`` to ``i - lengths[i]``, starting at the last index.

    Uses pointer jumping, so each pass doubles the length of the path.
    """
    predecessors = np.append(np.arange(len(lengths)) - lengths, -1)
    path = np.array([len(lengths) - 1])
    while path[-1] >= 0:
        path = np.concatenate([path, predecessors[path]])
        predecessors = predecessors[predecessors]
    return path[path >= 0]
