"""Language identification by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two texts share,
normalised so that self-similarity is 1. The Nyström method (Williams and Seeger, 2001) restricts the solution
to linear combinations of a few landmark texts, which reduces training to a single pass and a small linear system.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldseries.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    list_sizes,
    parent_indices,
    sorted_distinct,
    to_struct_array,
)
from fieldseries.llm.frames import (
    chunked_arrow_udf,
    quoted_col,
    with_derived_columns,
    struct_fields,
    split_batches,
    text_of,
)
from fieldseries.llm.samples import sample_per_class, build_training_sample

UNDETERMINED = "und"

# N-grams are hashed to 22 bits, which leaves 10 bits of a 32-bit sort key for the text's index within its batch.
_GRAM_BITS = 22
_BATCH_TEXTS = 1 << (32 - _GRAM_BITS)
_GRAM_MULTIPLIER = 0x9E3779B1
# Limits the number of elements in any dense matrix within a task.
_MATRIX_CELLS = 1 << 22
_TRAINING_TASKS = 16


def compute_spectra(texts: pa.Array, max_ngram: int) -> Ragged:
    """Return the distinct n-gram hashes of each lowercased, space-padded text, for up to ``_BATCH_TEXTS`` texts."""
    padding = " " * (max_ngram - 1)
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), padding, ""
    )
    code_points = np.frombuffer(
        Ragged.of_bytes(padded).values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(padded).to_numpy()
    text_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _GRAM_BITS, lengths
    )
    ends = sizes_to_offsets(lengths)[1:-1]
    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = []
    for offset in range(max_ngram):
        hashes = (
            hashes[:-1] * _GRAM_MULTIPLIER + code_points[offset:]
        ) * _GRAM_MULTIPLIER
        ngram_keys = hashes >> (32 - _GRAM_BITS) | text_prefixes[: len(hashes)]
        # Replace n-grams that cross into the next text with the last valid one, so that deduplication drops them.
        for distance_from_end in range(1, offset + 1):
            ngram_keys[ends - distance_from_end] = ngram_keys[ends - offset - 1]
        keys.append(ngram_keys)
    distinct_keys = sorted_distinct(np.concatenate(keys))
    return Ragged(
        distinct_keys & (2**_GRAM_BITS - 1),
        np.searchsorted(distinct_keys >> _GRAM_BITS, np.arange(len(texts) + 1)),
    )


def compute_spectrum_lists(texts: pa.Array, max_ngram: int) -> pa.Array:
    """Run :func:`compute_spectra` in batches over any number of texts and return the results as integer lists."""
    batches = (
        texts[start : start + _BATCH_TEXTS]
        for start in range(0, len(texts), _BATCH_TEXTS)
    )
    return pa.concat_arrays(
        [compute_spectra(batch, max_ngram).lists() for batch in batches]
    ).cast(pa.list_(pa.int32()))


def _spectra_from_lists(lists: pa.Array) -> Ragged:
    return Ragged(
        lists.flatten().to_numpy().view(np.uint32), sizes_to_offsets(list_sizes(lists))
    )


@dataclass(frozen=True)
class SpectrumSpace:
    """The feature space of the landmarks' n-grams, which are the only ones two texts can match on in the kernel."""

    max_ngram: int
    grams: pa.Array

    def vectors(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the texts' presence vectors in batches, as matrices whose row dot products are kernel values."""
        return (
            self.matrix(compute_spectra(batch, self.max_ngram))
            for batch in self.batches(texts)
        )

    def batches(self, rows: pa.Array) -> Iterator[pa.Array]:
        """Split ``rows`` into batches that each fit in one dense matrix."""
        batch_size = min(_BATCH_TEXTS, ceil(_MATRIX_CELLS / len(self.grams)))
        return (
            rows[start : start + batch_size]
            for start in range(0, len(rows), batch_size)
        )

    def matrix(self, spectra: Ragged) -> np.ndarray:
        """Build the matrix of presence vectors for one batch of spectra."""
        rows = parent_indices(spectra.sizes)
        columns = pc.fill_null(pc.index_in(spectra.values, self.grams), -1).to_numpy()
        matrix = np.zeros((len(spectra.sizes), len(self.grams) + 1), np.float32)
        matrix[rows, columns] = np.repeat(spectra.sizes**-0.5, spectra.sizes)
        return matrix[:, :-1]


class Landmarks:
    """The landmarks' presence vectors, stored bit-packed and unpacked one block at a time."""

    def __init__(self, landmarks: pa.Array, max_ngram: int):
        """Accept ``landmarks`` as either texts or the output of :func:`compute_spectrum_lists`."""
        lists = (
            landmarks
            if pa.types.is_list(landmarks.type)
            else compute_spectrum_lists(landmarks, max_ngram)
        )
        self.space = SpectrumSpace(
            max_ngram, pa.array(sorted_distinct(_spectra_from_lists(lists).values))
        )
        blocks = (
            self.space.matrix(_spectra_from_lists(batch))
            for batch in self.space.batches(lists)
        )
        self._blocks = [
            (np.packbits(block > 0, axis=1), block.max(axis=1)) for block in blocks
        ]

    def _vectors(self) -> Iterator[np.ndarray]:
        for bits, scales in self._blocks:
            yield np.unpackbits(bits, axis=1, count=len(self.space.grams)) * scales[
                :, None
            ]

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix with one row per text and one column per landmark."""
        return self._similarities(self.space.vectors(texts))

    def own_kernel(self) -> np.ndarray:
        """Compute the pairwise kernel matrix of the landmarks."""
        return self._similarities(self._vectors())

    def _similarities(self, batches: Iterator[np.ndarray]) -> np.ndarray:
        return np.block(
            [[batch @ block.T for block in self._vectors()] for batch in batches]
        ).astype(np.float64)

    def combined(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute the primal weights ``W`` such that ``vectors @ W`` equals ``kernel @ coefficients``."""
        coef_blocks = np.split(
            coefficients, np.cumsum([len(scales) for _, scales in self._blocks])
        )
        return sum(
            block.T @ coef_block
            for block, coef_block in zip(self._vectors(), coef_blocks)
        ).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """A one-vs-rest language classifier. ``weights`` has one row per n-gram and one column per language."""

    languages: tuple[str, ...]
    space: SpectrumSpace | None = None
    weights: np.ndarray | None = None

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score``, the predicted language's share of the positive decision values.

        Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model had no training
        data. Ties resolve to the language that sorts first.

        Each text is processed in full by a single task, using about 60 times its size in memory.
        """
        predict_udf = chunked_arrow_udf(self._predict, "lang_pred string, score double")
        return with_derived_columns(
            docs, predict_udf(text_of(text_col)), struct_fields("lang_pred", "score")
        )

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = _has_letter(texts)
        if self.languages and has_letter.any():
            decision_values = np.concatenate(
                [
                    batch @ self.weights
                    for batch in self.space.vectors(texts.filter(has_letter))
                ]
            )
            clipped = np.maximum(decision_values.astype(np.float64), 1e-9)
            lang_indices[has_letter], scores[has_letter] = decision_values.argmax(
                axis=1
            ), clipped.max(axis=1) / clipped.sum(axis=1)
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(lang_indices),
            score=scores,
        )


def fit_language_model(
    labelled_df: DataFrame,
    max_ngram: int = 3,
    landmarks: int = 256,
    ridge: float = 0.01,
    documents_per_language: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train a classifier on the full text of at most ``documents_per_language`` documents per language.

    About ``landmarks`` of them, split evenly across languages, are used as landmarks. Their full texts are hashed on
    the executors, and only the distinct hashes are collected. Rows with a null id, a null label or no letters are
    ignored, and each id is counted once. More than 1,000 languages raises an error.
    """
    ids = quoted_col(id_col).alias("id")
    labels_df = labelled_df.select(
        ids, quoted_col(label_col).cast("string").alias("label")
    )
    sample_df = build_training_sample(
        labelled_df.select(ids, text_of(text_col).alias("text")),
        labels_df,
        documents_per_language,
    )
    sample_df = sample_df.filter(F.col("text").rlike(r"\p{L}")).coalesce(
        _TRAINING_TASKS
    )
    languages = tuple(
        sorted(label for (label,) in sample_df.select("label").distinct().collect())
    )
    if not languages:
        return LanguageModel(())

    landmarks_df = sample_per_class(sample_df, ceil(landmarks / len(languages)))
    hash_ngrams_udf = chunked_arrow_udf(
        lambda texts: compute_spectrum_lists(texts, max_ngram), "array<int>"
    )
    spectra = landmarks_df.select(
        "draw", "id", hash_ngrams_udf("text").alias("grams")
    ).toArrow()
    spectra = spectra.sort_by([("draw", "ascending"), ("id", "ascending")])[
        "grams"
    ].combine_chunks()
    basis = Landmarks(spectra, max_ngram)

    gram_matrix, moments = np.hsplit(
        _normal_equations(sample_df, basis, languages, len(spectra)), [len(spectra)]
    )
    # Diagonal jitter keeps the system non-singular when two landmarks are duplicates.
    coefficients = np.linalg.solve(
        gram_matrix + ridge * basis.own_kernel() + 1e-6 * np.eye(len(gram_matrix)),
        moments,
    )
    return LanguageModel(languages, basis.space, basis.combined(coefficients))


def _normal_equations(
    sample_df: DataFrame, basis: Landmarks, languages: tuple[str, ...], n_landmarks: int
) -> np.ndarray:
    """Compute the augmented matrix ``[K'K | K'Y]`` from the sample's kernel matrix ``K`` and one-hot labels ``Y``."""

    def aggregate_partition(batches):
        total = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for chunk in split_batches(batches, "text"):
            kernel = basis.kernel(chunk["text"])
            targets = np.eye(len(languages))[
                pc.index_in(chunk["label"], pa.array(languages)).to_numpy()
            ]
            total += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"total": [total.tobytes()]})

    partition_totals = (
        sample_df.select("text", "label")
        .mapInArrow(aggregate_partition, "total binary")
        .collect()
    )
    return sum(
        np.frombuffer(total).reshape(n_landmarks, -1) for (total,) in partition_totals
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
