"""Batch text encoding with a byte-level ``tokenizers`` tokenizer, encoding each distinct word only once."""

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fieldseries.llm.arrays import Ragged, sizes_to_offsets, factorize
from fieldseries.llm.words import NEWLINE, SPACE

# The word cache is probed once per chunk, so encoding uses larger chunks than other steps.
ENCODING_CHUNK_BYTES = 4 << 20

_CACHE_BYTES = 8 << 20
_WORDS_PER_CALL = 256
# Every Unicode whitespace character starts with one of these bytes in UTF-8.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


class ByteBpe:
    """A caching encoder that returns the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, much faster.

    The byte-level pre-tokenizer always splits before a space or newline that is followed by a visible character,
    and between a letter and punctuation, so the segments between these splits can be encoded independently. Each
    instance caches the first few megabytes of segments it sees, so reuse one per worker.
    """

    def __init__(self, tokenizer_json: bytes, special_as_text: bool = False):
        """Load the tokenizer. With ``special_as_text``, special tokens in the input are encoded as ordinary text."""
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        consumes_whitespace = any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
        if (
            not is_byte_level
            or consumes_whitespace
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(
                "the tokenizer must be byte-level, and leave the text and its white space unchanged"
            )
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text

        byte_lengths = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        byte_lengths |= {
            token["id"]: len(token["content"].encode()) for token in added_tokens
        }
        self._token_bytes = np.zeros(max(byte_lengths) + 1, np.int64)
        self._token_bytes[list(byte_lengths)] = list(byte_lengths.values())
        self._visible = np.ones(256, bool)
        self._visible[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(token["content"].encode()[0] for token in added_tokens),
            ]
        ] = False
        punctuation = set(string.punctuation).difference(
            *(token["content"] for token in added_tokens)
        )
        self._mark = np.isin(range(256), list(map(ord, punctuation)))
        self._letter = np.isin(range(256), list(map(ord, string.ascii_letters)))
        self._known = pa.array([], pa.binary())
        self._known_ids = Ragged(np.zeros(0, np.int32), np.zeros(1, np.int64))

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Return the token ids of each text followed by ``end_id``. Null texts are treated as empty."""
        data, text_offsets = Ragged.of_bytes(texts)
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[text_offsets] = True
        candidates = np.flatnonzero(data[:-1] < ord("A"))
        is_split = is_text_start.copy()
        is_split[
            candidates[
                self._opens_word(data, candidates) & ~is_text_start[candidates + 1]
            ]
        ] = True
        is_split[
            candidates[
                self._mark[data[candidates]] & self._letter[data[candidates - 1]]
            ]
        ] = True
        segment_offsets = np.flatnonzero(is_split)

        codes, distinct = factorize(Ragged(data, segment_offsets).binaries())
        # Use the cache as the probe side, so the hash table only holds this batch's segments and stays small.
        matches = pc.fill_null(pc.index_in(self._known, distinct), -1).to_numpy()
        lookup_rows = np.full(len(distinct), -1)
        cache_hits = np.flatnonzero(matches >= 0)
        lookup_rows[matches[cache_hits]] = cache_hits
        uncached = distinct.filter(lookup_rows < 0)
        lookup_rows[lookup_rows < 0] = len(self._known) + np.arange(len(uncached))
        new_ids = self._encode_each(uncached)
        lookup = Ragged(
            np.concatenate([self._known_ids.values, new_ids.values]),
            np.concatenate(
                [
                    self._known_ids.bounds[:-1],
                    new_ids.bounds + self._known_ids.bounds[-1],
                ]
            ),
        )
        ids = lookup.take(lookup_rows).take(codes)
        if self._known.nbytes + uncached.nbytes <= _CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                lookup,
            )

        id_offsets = ids.bounds[np.searchsorted(segment_offsets, text_offsets)]
        return Ragged(
            np.insert(ids.values, id_offsets[1:], end_id),
            id_offsets + np.arange(len(id_offsets)),
        )

    def _opens_word(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        lead_bytes = data[positions]
        return ((lead_bytes == SPACE) | (lead_bytes == NEWLINE)) & self._visible[
            data[positions + 1]
        ]

    def _encode_each(self, segments: pa.Array) -> Ragged:
        """Encode many segments per call by concatenating them, then split the ids using the tokens' byte lengths."""
        data, offsets = Ragged.of_bytes(segments)
        multibyte_rows = np.flatnonzero(np.diff(offsets) > 1)
        joins_previous = np.zeros(len(offsets), bool)
        joins_previous[multibyte_rows] = self._opens_word(data, offsets[multibyte_rows])
        joins_previous[::_WORDS_PER_CALL] = False
        ids = []
        for joined in (
            Ragged(data, offsets[~joins_previous])
            .binaries()
            .view(pa.string())
            .to_pylist()
        ):
            # Only the batch API can skip offset tracking. A batch of one keeps the work on this task's core.
            ids += self._tokenizer.encode_batch_fast(
                [joined], add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.int32)
        return Ragged(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )
