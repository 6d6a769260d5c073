"""Reproducible sampling and lossless decoding of SentencePiece segmentations, for subword regularisation."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldseries.llm.frames import (
    chunked_arrow_udf,
    quoted_col,
    with_derived_columns,
    text_of,
)
from fieldseries.llm.piece_lattice import PieceVocabulary

MAX_ALPHA = 20


def sample_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    alpha: float = 0.5,
    seed: int = 0,
    verify: bool = False,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``piece_ids``, sampled from all segmentations of the full text, and ``n_pieces``.

    An ``alpha`` of 0 samples uniformly, and larger values favour likely pieces. The sample depends only on the text,
    the row key and ``seed``, never on partitioning or retries; use a different seed for each training epoch. Null keys
    are treated like any other key, so duplicate rows get the same result. Empty text yields no pieces, and null text
    yields null ids.

    With ``verify``, the ids are decoded immediately in the same task, which fails if any text does not round-trip.

    Each text, however long, is processed by one task, using up to 50 times its size in memory. A long run with no
    forced piece boundary, such as repeated ``=``, takes a few seconds and up to 500 MB per megabyte of text.
    """
    if not 0 <= alpha <= MAX_ALPHA:
        raise ValueError(f"alpha must be from 0 to {MAX_ALPHA}")

    def encode(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        ids = vocabulary.sample(texts, seeds.to_numpy(), float(alpha)).lists()
        if verify and not vocabulary.spell(ids).equals(texts.cast(pa.binary())):
            raise ValueError(
                "decoding with this vocabulary does not restore every text"
            )
        return ids

    def build_columns(ids: Column) -> dict[str, Column]:
        return {
            "piece_ids": F.when(quoted_col(text_col).isNotNull(), ids),
            "n_pieces": F.size(ids).cast("bigint"),
        }

    row_seed = F.xxhash64(quoted_col(key_col), F.lit(f"pieces {seed}"))
    return with_derived_columns(
        docs,
        chunked_arrow_udf(encode, "array<int>")(text_of(text_col), row_seed),
        build_columns,
    )


def decode_pieces(
    df: DataFrame, vocabulary: PieceVocabulary, ids_col: str = "piece_ids"
) -> DataFrame:
    """Add ``decoded_text``, which exactly matches the original text for ids produced by :func:`sample_pieces`.

    Null input yields null. Control ids produce no output, while unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    ids = quoted_col(ids_col)
    decoded_bytes = chunked_arrow_udf(vocabulary.spell, "binary")(ids)
    return with_derived_columns(
        df,
        decoded_bytes,
        lambda text: {
            "decoded_text": F.when(
                ids.isNotNull(), F.make_valid_utf8(text.cast("string"))
            )
        },
    )
