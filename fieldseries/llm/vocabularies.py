"""Locate and read the vocabulary files of public tokenizers."""

import os

from pyspark.sql import SparkSession

from fieldseries.sources.files import read_bytes

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_vocabulary(
    spark: SparkSession, filename: str, directory: str | None = None
) -> bytes:
    """Read a tokenizer file. Its bytes are serialised with the tasks, so executors do not need a local copy.

    ``directory`` can be on any file system Spark supports. It defaults to the local path in ``TOKENIZER_DIR``.
    """
    return read_bytes(
        spark,
        f"{directory or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}",
    )
