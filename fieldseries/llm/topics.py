"""Topic clustering for unlabelled documents, using spherical k-means on hashed TF-IDF vectors.

Each vector is centred on the mean of its language, since the clusters would otherwise just separate the languages.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldseries.llm.arrays import factorize, find_runs
from fieldseries.llm.frames import (
    chunked_arrow_udf,
    with_derived_columns,
    document_key,
    split_batches,
    text_of,
)
from fieldseries.llm.hashing import xxh64
from fieldseries.llm.samples import uniform
from fieldseries.llm.words import Words, letter_or_digit
from fieldseries.operators.placement import materialise

_NUM_RESTARTS = 5
_GROUPS_PER_TOPIC = 8
# Vectors are summed as integer multiples of this step, so the result does not depend on summation order.
_QUANTISATION_STEP = 2.0**-24

# Sparse vectors in coordinate (COO) format: row indices, term indices and values, sorted by row.
SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class TopicModel:
    """Per-term ``idf`` weights, topic centroids, and the similarity of each language's mean to each centroid."""

    idf: np.ndarray
    centres: np.ndarray
    baselines: Mapping[str, np.ndarray]

    def annotate(
        self, docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
    ) -> DataFrame:
        """Add a ``topic`` column with the index of the nearest centroid. Ties go to the lowest index.

        Null texts are treated as empty and are also assigned a topic. Each text is loaded in full by a single task,
        using about 20 times its size in memory.
        """
        nearest_topic = chunked_arrow_udf(self.nearest, "bigint")(
            text_of(text_col), text_of(lang_col)
        )
        return with_derived_columns(docs, nearest_topic, lambda topic: {"topic": topic})

    def nearest(self, texts: pa.Array, languages: pa.Array) -> pa.Array:
        """Return the nearest topic for each text in a batch."""
        vectors = _tfidf_vectors(_term_counts(texts, len(self.idf)), self.idf)
        similarities = _centroid_similarities(vectors, len(texts), self.centres)
        lang_ids, lang_names = factorize(languages)
        baselines = np.array(
            [
                self.baselines.get(name, np.zeros(len(self.centres)))
                for name in lang_names.to_pylist()
            ]
        )
        return pa.array(np.argmax(similarities - baselines[lang_ids], axis=1))


def fit_topics(
    docs: DataFrame,
    topics: int = 8,
    num_features: int = 4096,
    sample_documents: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    tolerance: float = 0.001,
) -> TopicModel:
    """Cluster all documents by their terms, hashed into ``num_features`` dimensions.

    The texts are read once and their term counts materialised. IDF weights, language means and every centroid update
    are aggregated over all documents. Iteration stops when the relative gain in total similarity is at most
    ``tolerance``. Centroids are initialised from a coarse grouping of all documents or, if ``sample_documents`` is
    set, from a sample of at most that many.

    The result does not depend on partitioning. Null is treated as its own language, and duplicate rows all count.
    """

    def extract_term_counts(batches):
        for chunk in split_batches(batches, "text"):
            yield chunk.drop_columns("text").append_column(
                "bag", _encode_term_counts(chunk["text"], num_features)
            )

    def count_doc_frequencies(chunk):
        yield "", np.append(
            np.bincount(
                _decode_term_counts(chunk["bag"], num_features)[1],
                minlength=num_features,
            ),
            len(chunk),
        )

    def sum_by_language(chunk):
        lang_ids, lang_names = factorize(chunk["lang"])
        sums = _sum_by_group(
            _tfidf_vectors(_decode_term_counts(chunk["bag"], num_features), idf),
            lang_ids,
            len(lang_names),
            num_features,
        )
        return zip(
            lang_names.to_pylist(), np.column_stack([sums, np.bincount(lang_ids)])
        )

    sample_key = uniform(document_key(id_col, text_col, lang_col))
    texts = docs.select(
        sample_key.alias("draw"),
        text_of(lang_col).alias("lang"),
        text_of(text_col).alias("text"),
    )
    term_counts = materialise(
        texts.mapInArrow(extract_term_counts, "draw double, lang string, bag binary")
    )
    *doc_frequencies, num_docs = _totals(
        term_counts, count_doc_frequencies, num_features + 1
    )[""]
    idf = np.log((1 + num_docs) / (1 + np.array(doc_frequencies)))
    if not num_docs:
        return TopicModel(idf, np.zeros((1, num_features)), {})
    lang_names, lang_sums = zip(
        *sorted(_totals(term_counts, sum_by_language, num_features + 1).items())
    )
    languages = pa.array(lang_names)
    lang_means = np.array(
        [row[:-1] * _QUANTISATION_STEP / row[-1] for row in lang_sums]
    )

    def compute_centred_sums(
        axes: np.ndarray, assign_fn: Callable[[np.ndarray], np.ndarray], num_groups: int
    ) -> np.ndarray:
        aggregate_fn = partial(
            _aggregate_by_group,
            idf,
            axes,
            languages,
            lang_means @ axes.T,
            assign_fn,
            num_groups,
        )
        totals = _totals(term_counts, aggregate_fn, num_features + len(lang_names))
        sums, lang_counts = np.split(
            np.array([totals[str(group)] for group in range(num_groups)]),
            [num_features],
            axis=1,
        )
        return sums * _QUANTISATION_STEP - lang_counts @ lang_means

    if sample_documents is None:
        # Random-hyperplane LSH: documents in the same bucket are similar, so their sum can represent them.
        hyperplanes = np.random.default_rng(0).normal(
            size=((_GROUPS_PER_TOPIC * topics - 1).bit_length(), num_features)
        )
        init_vectors = compute_centred_sums(hyperplanes, _sides, 2 ** len(hyperplanes))
    else:
        # Oversample by more than 2x before sorting, so the sample is very unlikely to be too small.
        candidates = term_counts.where(
            F.col("draw") * float(num_docs) < 2 * sample_documents + 50
        )
        init_vectors = _centre_by_language(
            candidates.orderBy("draw").limit(sample_documents).toArrow(),
            idf,
            languages,
            lang_means,
        )
    centroids = max(
        (
            _spherical_kmeans(init_vectors, topics, seed)
            for seed in range(_NUM_RESTARTS)
        ),
        key=lambda fit: fit[0],
    )[1].astype(float)
    previous_score = -np.inf
    while True:
        cluster_sums = compute_centred_sums(
            centroids, partial(np.argmax, axis=1), topics
        )
        norms = np.linalg.norm(cluster_sums, axis=1, keepdims=True)
        centroids = cluster_sums / np.where(norms > _QUANTISATION_STEP, norms, np.inf)
        if norms.sum() - previous_score <= tolerance * norms.sum():
            return TopicModel(
                idf, centroids, dict(zip(lang_names, lang_means @ centroids.T))
            )
        previous_score = norms.sum()


def _totals(
    term_counts: DataFrame,
    aggregate_fn: Callable[[pa.RecordBatch], Iterable[tuple[str, np.ndarray]]],
    size: int,
) -> Mapping[str, np.ndarray]:
    """Sum by key the arrays of ``size`` integers that ``aggregate_fn`` yields per chunk. Missing keys map to zeros."""

    def aggregate_partition(batches):
        sums = defaultdict(int)
        for chunk in split_batches(batches, "bag"):
            for key, values in aggregate_fn(chunk):
                sums[key] += values
        for key, values in sums.items():
            indices = np.flatnonzero(values)
            yield pa.record_batch(
                {
                    "key": pa.repeat(key, len(indices)),
                    "at": indices,
                    "value": values[indices],
                }
            )

    aggregated = (
        term_counts.mapInArrow(
            aggregate_partition, "key string, at bigint, value bigint"
        )
        .groupBy("key", "at")
        .sum("value")
    )
    totals = defaultdict(partial(np.zeros, size, np.int64))
    for key, group in aggregated.toArrow().to_pandas().groupby("key"):
        totals[key][group["at"]] = group["sum(value)"]
    return totals


def _aggregate_by_group(
    idf: np.ndarray,
    axes: np.ndarray,
    languages: pa.Array,
    baselines: np.ndarray,
    assign_fn: Callable[[np.ndarray], np.ndarray],
    num_groups: int,
    chunk: pa.RecordBatch,
) -> Iterable[tuple[str, np.ndarray]]:
    """Return each group's vector sum, concatenated with its document count per language.

    ``assign_fn`` assigns vectors to groups based on their similarities to ``axes``.
    """
    vectors = _tfidf_vectors(_decode_term_counts(chunk["bag"], len(idf)), idf)
    lang_ids = pc.index_in(chunk["lang"], languages).to_numpy()
    group_ids = assign_fn(
        _centroid_similarities(vectors, len(chunk), axes) - baselines[lang_ids]
    )
    lang_counts = np.bincount(
        group_ids * len(languages) + lang_ids, minlength=num_groups * len(languages)
    ).reshape(num_groups, -1)
    return zip(
        map(str, range(num_groups)),
        np.hstack(
            [_sum_by_group(vectors, group_ids, num_groups, len(idf)), lang_counts]
        ),
    )


def _sides(projections: np.ndarray) -> np.ndarray:
    """Return each vector's LSH bucket, with one bit per hyperplane that is set if the projection is positive."""
    return (projections > 0) @ (1 << np.arange(projections.shape[1]))


def _centre_by_language(
    sample: pa.Table, idf: np.ndarray, languages: pa.Array, lang_means: np.ndarray
) -> np.ndarray:
    """Return dense TF-IDF vectors for a small sample, each centred on its language's mean."""
    rows, terms, values = _tfidf_vectors(
        _decode_term_counts(sample["bag"], len(idf)), idf
    )
    centred = (-lang_means).astype(np.float32)[
        pc.index_in(sample["lang"], languages).to_numpy()
    ]
    centred[rows, terms] += values
    return centred


def _spherical_kmeans(
    vectors: np.ndarray, num_clusters: int, seed: int
) -> tuple[float, np.ndarray]:
    """Iterate until the total similarity stops increasing, and return it with the unit-length centroids."""
    labels = np.random.default_rng(seed).integers(num_clusters, size=len(vectors))
    previous_score = -np.inf
    while True:
        sums = np.eye(num_clusters, dtype=np.float32)[labels].T @ vectors
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), 1e-12
        )
        similarities = vectors @ centroids.T
        if (score := similarities.max(axis=1).sum()) <= previous_score:
            return score, centroids
        labels = similarities.argmax(axis=1)
        previous_score = score


def _term_counts(texts: pa.Array, num_features: int) -> SparseEntries:
    words = Words.of(pc.ascii_lower(texts), letter_or_digit)
    terms = (
        xxh64(words.text.values, words.starts, words.ends - words.starts) % num_features
    )
    keys = np.sort(words.texts() * num_features + terms.view(np.int64))
    run_starts, counts = find_runs(keys)
    return *np.divmod(keys[run_starts], num_features), counts


def _entry_type(num_features: int) -> np.dtype:
    return np.dtype(
        [("term", np.min_scalar_type(num_features - 1)), ("count", np.uint32)]
    )


def _encode_term_counts(texts: pa.Array, num_features: int) -> pa.Array:
    """Serialise each text's :func:`_term_counts` as one binary value."""
    rows, terms, counts = _term_counts(texts, num_features)
    entries = np.empty(len(rows), _entry_type(num_features))
    entries["term"], entries["count"] = terms, counts
    offsets = (
        np.searchsorted(rows, np.arange(len(texts) + 1)) * entries.itemsize
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


def _decode_term_counts(encoded: pa.Array, num_features: int) -> SparseEntries:
    """Deserialise the output of :func:`_encode_term_counts`."""
    entries = np.frombuffer(b"".join(encoded.to_pylist()), _entry_type(num_features))
    rows = np.repeat(
        np.arange(len(encoded)),
        pc.binary_length(encoded).to_numpy() // entries.itemsize,
    )
    return rows, entries["term"].astype(np.int64), entries["count"].astype(float)


def _tfidf_vectors(term_counts: SparseEntries, idf: np.ndarray) -> SparseEntries:
    rows, terms, counts = term_counts
    values = np.log1p(counts) * idf[terms]
    return (
        rows,
        terms,
        values / np.maximum(np.sqrt(np.bincount(rows, values**2)), 1e-12)[rows],
    )


def _centroid_similarities(
    vectors: SparseEntries, num_vectors: int, centroids: np.ndarray
) -> np.ndarray:
    """Return the dot product of each vector with each centroid."""
    rows, terms, values = vectors
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    similarities = np.zeros((num_vectors, len(centroids)))
    for i, centroid in enumerate(centroids):
        similarities[rows[row_starts], i] = np.add.reduceat(
            values * centroid.take(terms), row_starts
        )
    return similarities


def _sum_by_group(
    vectors: SparseEntries, group_ids: np.ndarray, num_groups: int, num_features: int
) -> np.ndarray:
    """Sum the vectors in each group, in integer multiples of ``_QUANTISATION_STEP``."""
    rows, terms, values = vectors
    sums = np.bincount(
        (group_ids.astype(np.int64) * num_features)[rows] + terms,
        np.rint(values / _QUANTISATION_STEP),
        num_groups * num_features,
    )
    return sums.astype(np.int64).reshape(num_groups, num_features)
