"""Fixtures for the public tokenizers used in tests."""

import os
from pathlib import Path

import pytest

from fieldseries.llm.piece_lattice import PieceVocabulary
from fieldseries.llm.vocabularies import BYTE_BPE_FILE, PIECE_MODEL_FILE


@pytest.fixture(scope="session")
def tokenizer() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE).read_bytes()


@pytest.fixture(scope="session")
def piece_model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE).read_bytes()


@pytest.fixture(scope="session")
def vocabulary(piece_model) -> PieceVocabulary:
    return PieceVocabulary(piece_model)
