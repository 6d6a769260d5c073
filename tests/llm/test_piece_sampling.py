"""Tests for the distribution, reproducibility and decoding of sampled subword segmentations."""

import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fieldseries.llm.piece_lattice import PieceVocabulary
from fieldseries.llm.piece_sampling import decode_pieces, sample_pieces
from fieldseries.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    assert_extra_columns_unchanged,
    documents,
    generate_text,
    collect_rows,
)


@pytest.fixture(scope="module")
def library(piece_model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=piece_model)


def enumerate_segmentations(
    processor: SentencePieceProcessor, text: str
) -> list[tuple[int, ...]]:
    prefixes = (
        (end, processor.piece_to_id(text[:end])) for end in range(1, len(text) + 1)
    )
    known_prefixes = (
        (end, piece_id) for end, piece_id in prefixes if piece_id != processor.unk_id()
    )
    return (
        [
            (piece_id, *rest)
            for end, piece_id in known_prefixes
            for rest in enumerate_segmentations(processor, text[end:])
        ]
        if text
        else [()]
    )


@pytest.mark.parametrize(
    ("text", "alpha"), [("there", 0.0), ("été, so", 0.1), ("nation", 0.5)]
)
def test_segmentations_are_sampled_in_proportion_to_weight(
    vocabulary, library, text, alpha
):
    paths = enumerate_segmentations(library, "▁" + text.replace(" ", "▁"))
    num_samples = 40_000
    weights = np.exp(
        [alpha * vocabulary.log_probabilities[list(path)].sum() for path in paths]
    )
    sampled = vocabulary.sample(
        pa.array([text] * num_samples), np.arange(num_samples) << 20, alpha
    )
    counts = Counter(map(tuple, sampled.lists().to_pylist()))
    assert set(counts) <= set(paths) and len(paths) > 10
    expected = num_samples * weights / weights.sum()
    assert (
        np.abs([counts[path] for path in paths] - expected) < 5 * np.sqrt(expected) + 2
    ).all()


def test_any_text_round_trips_with_vocabulary_and_sentencepiece(vocabulary, library):
    @settings(deadline=None, database=None)
    @given(
        st.lists(st.text() | st.text(" \n▁ab<s>0x"), min_size=1),
        st.sampled_from([0.0, 1.0, 20.0]),
    )
    def check(texts, alpha):
        ids = vocabulary.sample(pa.array(texts), np.arange(len(texts)), alpha).lists()
        assert vocabulary.spell(ids).to_pylist() == [text.encode() for text in texts]
        assert [library.decode(row) for row in ids.to_pylist()] == texts

    check()


@pytest.mark.parametrize("alpha", [0.0, 0.5, 20.0])
def test_blockwise_sampling_matches_bytewise_forward_filtering(piece_model, alpha):
    rng = np.random.default_rng(0)
    texts = [
        unit * size
        for unit in ("=", " ", "ab", "ня")
        for size in (127, 128, 129, 255, 256, 257, 384, 385, 1500)
    ]
    texts += [
        "".join(rng.choice(list(letters), 3000))
        for letters in ("acgt", "=-", "tion ", "аео")
    ]
    texts += [f"{'-' * 700}\nshort words\n{'-' * 700}\n{'*' * 900}", ""]
    seeds = np.arange(len(texts)) << 20
    blockwise_vocab = PieceVocabulary(piece_model, 128)
    bytewise_vocab = PieceVocabulary(piece_model, 10_000)
    expected = bytewise_vocab.sample(pa.array(texts), seeds, alpha).lists().to_pylist()
    assert (
        blockwise_vocab.sample(pa.array(texts), seeds, alpha).lists().to_pylist()
        == expected
    )
    unbatched = (
        blockwise_vocab.sample(pa.array([text]), seeds[[i]], alpha)
        for i, text in enumerate(texts)
    )
    assert [ids.values.tolist() for ids in unbatched] == expected


def test_long_single_character_run_is_sampled_within_time_limit(vocabulary):
    texts = pa.array(["=" * 2_000_000])
    start_time = time.process_time()
    ids = vocabulary.sample(texts, np.array([7]), 0.5).lists()
    assert time.process_time() - start_time < 15
    assert vocabulary.spell(ids).equals(texts.cast(pa.binary()))


def test_edge_cases_round_trip_and_samples_depend_only_on_key_text_and_seed(
    spark, vocabulary
):
    text = generate_text(0, 200)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        *enumerate([*EDGE_CASE_TEXTS, VERY_LONG_TEXT], 10),
    ]
    actual = collect_rows(
        decode_pieces(sample_pieces(documents(spark, rows), vocabulary), vocabulary)
    )
    assert [row["decoded_text"] for row in actual] == [text for _, text in rows]
    assert_extra_columns_unchanged(actual)

    first, duplicate, other_key, _, null, empty, *_ = ids = [
        row["piece_ids"] for row in actual
    ]
    assert first == duplicate != other_key and null is None and empty == []

    def sample_with_seed(seed):
        reordered_df = documents(spark, rows[9::-1], 1)
        return [
            row["piece_ids"]
            for row in collect_rows(sample_pieces(reordered_df, vocabulary, seed=seed))
        ]

    assert sample_with_seed(0) == ids[9::-1] != sample_with_seed(1)


def test_control_and_invalid_ids_decode_without_error(spark, vocabulary, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    df = create_small_dataframe(
        spark,
        [([1, word_id, 2],), ([None, -5, 10**6],), ([lead_byte_id],)],
        "piece_ids array<int>",
    )
    assert [
        row["decoded_text"] for row in collect_rows(decode_pieces(df, vocabulary))
    ] == ["the", "���", "�"]
