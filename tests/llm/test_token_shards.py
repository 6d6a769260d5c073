"""Tests for byte-level BPE encoding, the wavelet matrix and token shard files."""

import json
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldseries.llm.arrays import Ragged
from fieldseries.llm.byte_bpe import ByteBpe
from fieldseries.llm.token_shards import TokenShards
from fieldseries.llm.wavelet_matrix import WaveletMatrix, write_shard
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    documents,
    generate_text,
    collect_rows,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85  　<.a7é漢",
    "  ",
    " ",
    "\n\n",
    "'",
    "'s",
    ",",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("special_as_text", [False, True])
def test_chunked_encoding_matches_reference_tokenizer(tokenizer, special_as_text):
    reference_tokenizer = Tokenizer.from_buffer(tokenizer)
    encoder = ByteBpe(tokenizer, special_as_text)
    reference_tokenizer.encode_special_tokens = special_as_text

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def check(texts):
        expected = [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
            for text in texts
        ]
        assert encoder.encode(pa.array(texts), 2).lists().to_pylist() == expected

    check()


def test_rejects_tokenizer_with_normalizer(tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(
            json.dumps(
                json.loads(tokenizer) | {"normalizer": {"type": "Lowercase"}}
            ).encode()
        )


@pytest.mark.parametrize(
    ("size", "alphabet"),
    [(1, [0]), (128, [0, 1]), (500, [0, 3, 255]), (777, [2, 9, 70_000, 65_536])],
)
def test_access_rank_and_select_match_original_sequence(size, alphabet):
    ids = np.random.default_rng(size).choice(alphabet, size)
    sink = pa.BufferOutputStream()
    write_shard(sink, np.array([7]), Ragged(ids, np.array([0, size])), page_bits=64)
    shard = WaveletMatrix(pa.BufferReader(sink.getvalue()))
    assert (
        shard.tokens().values.tolist()
        == shard.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    for token in *alphabet, 4, -1, 10**7:
        assert (
            shard.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        for end in 0, 1, 63, 64, 65, size, size + 5:
            assert shard.rank(token, end) == (ids[:end] == token).sum()


def test_corpus_round_trips_and_is_searchable_across_shards(spark, tokenizer, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        VERY_LONG_TEXT,
        *(generate_text(seed, 40) for seed in range(30)),
    ]
    rows = [*enumerate(texts, -3), (100, "twice"), (100, "twice"), (None, "no id")]
    reference_tokenizer = Tokenizer.from_buffer(tokenizer)
    encoded = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    starts = [0, *accumulate(map(len, encoded))]
    all_tokens = np.concatenate(encoded)

    shards_dir = str(tmp_path / "token shards")
    TokenShards.write(
        documents(spark, rows[::-1]), shards_dir, tokenizer, end_id=2, shard_tokens=1000
    )
    (tmp_path / "token shards" / "left-by-a-lost-task.wavelet").write_bytes(b"partial")
    shards = TokenShards(spark, shards_dir)
    assert shards.manifest.count() > 3
    actual = sorted(collect_rows(shards.documents()), key=lambda row: row["start"])
    expected = [
        (row[0], start, len(ids), ids) for row, start, ids in zip(rows, starts, encoded)
    ]
    assert [tuple(row.values()) for row in actual] == expected

    eos_occurrences = [
        (start + len(ids) - 1, row[0], len(ids) - 1)
        for row, start, ids in zip(rows, starts, encoded)
    ]
    assert sorted(map(tuple, shards.occurrences(2).collect())) == eos_occurrences
    common_token = int(all_tokens[5000])
    tokens_in_range = all_tokens[10:-50]
    counts = dict(
        shards.count([2, common_token, 60_000], 10, len(all_tokens) - 50).collect()
    )
    assert counts == {
        2: (tokens_in_range == 2).sum(),
        common_token: (tokens_in_range == common_token).sum(),
    }
    tokens_by_position = dict(
        shards.tokens_at(spark.range(-997, len(all_tokens) + 2000, 997), "id").collect()
    )
    assert tokens_by_position == {
        position: all_tokens[position] for position in range(0, len(all_tokens), 997)
    }
    with pytest.raises(FileExistsError):
        TokenShards.write(documents(spark, rows[:1]), shards_dir, tokenizer, end_id=2)
