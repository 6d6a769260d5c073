"""A toxicity classifier trained to be invariant to the identity group a sentence mentions.

Identity terms are common in abusive text, so a naive classifier learns to flag neutral mentions of them too. Each
labelled sentence with such a term is paired with counterfactuals that mention other groups, and differences between
their scores are penalised (counterfactual logit pairing; Garg et al., 2019).

The model is a logistic regression on log counts of words and word prefixes, which approximate stems. It scores a
text in windows and takes the maximum, so that weak signals do not accumulate over a long text. The maximum grows
with the number of windows by chance alone; this length bias is estimated on clean windows and corrected for.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldseries.llm.arrays import list_sizes, parent_indices
from fieldseries.llm.frames import (
    chunked_arrow_udf,
    quoted_col,
    with_derived_columns,
    split_batches,
    text_of,
)
from fieldseries.llm.identity_terms import IDENTITY_TERMS, TermSwapper
from fieldseries.llm.paired_logistic import SparseRows, fit_paired_logistic, sigmoid
from fieldseries.llm.samples import build_training_sample
from fieldseries.llm.word_vectors import VECTOR_SCHEMA, WordVectors

THRESHOLD = 0.5

_PAIRS_PER_BATCH = 256
_TAIL_FRACTION = 0.01


@dataclass(frozen=True)
class ToxicityConfig:
    """Training settings. The first two fields cap the number of labelled examples, which bounds memory use.

    A feature is a candidate if it occurs at least ``min_lift`` times as often in toxic documents as in clean ones;
    the ``l1`` penalty selects among the candidates. ``window`` is the maximum number of words per window.
    ``toxic_weight`` is the cost of a false negative relative to a false positive. ``pairing`` is the weight of the
    counterfactual penalty; 0 disables it.
    """

    documents_per_class: int = 20_000
    max_distinct_pairs: int = 100_000
    window: int = 400
    min_lift: float = 3.0
    toxic_weight: float = 2.5
    pairing: float = 1.0
    l1: float = 1.0
    l2: float = 0.3
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. A text's logit is the maximum over its ``m`` windows, minus ``allowance * log(m)``."""

    features: pa.Array
    weights: np.ndarray
    bias: float
    window: int
    allowance: float = 0.0

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``THRESHOLD``). Texts are not truncated.

        A null or empty text gets a low score, like any short text with no learned features. Each text, regardless
        of length, is processed by a single task and needs about twenty times its size in memory.
        """
        scores = chunked_arrow_udf(self._scores, "double")(text_of(text_col))
        return with_derived_columns(
            docs,
            scores,
            lambda score: {
                "score": score,
                "predicted": (score >= THRESHOLD).cast("int"),
            },
        )

    def drop_toxic(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return the rows that score below ``THRESHOLD``, unchanged."""
        return docs.filter(
            chunked_arrow_udf(self._scores, "double")(text_of(text_col)) < THRESHOLD
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        vectors = WordVectors.of(texts, self.features, self.window)
        max_logits = np.maximum.reduceat(
            vectors.times(self.weights), vectors.bounds[:-1]
        )
        return pa.array(
            sigmoid(
                max_logits
                + self.bias
                - self.allowance * np.log(np.diff(vectors.bounds))
            )
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityConfig = ToxicityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels``, using up to ``config.documents_per_class`` of each.

    Every window of a clean document is a training example; a toxic document contributes only its window with the
    highest total log lift. Other labels and null ids are ignored, and a document with both labels counts as toxic.
    If either class is missing or no feature separates the classes, the model flags nothing.
    """
    doc_id = quoted_col(id_col).alias("id")
    valid_labels = labels.select(
        doc_id, quoted_col(label_col).try_cast("int").alias("label")
    ).filter("label IN (0, 1)")
    sample = build_training_sample(
        docs.select(doc_id, text_of(text_col).alias("text")),
        valid_labels,
        config.documents_per_class,
    )
    sample = sample.select("text", "label")
    features, log_lifts = _select_features(sample, config)
    if not len(features):
        return ToxicityModel(features, np.zeros(0), -np.inf, config.window)

    def build_examples(batches):
        for batch in split_batches(batches, "text"):
            vectors = WordVectors.of(batch["text"], features, config.window)
            doc_indices = parent_indices(np.diff(vectors.bounds))
            is_selected = batch["label"].to_numpy()[doc_indices] == 0
            is_selected[
                np.lexsort((-vectors.times(log_lifts), doc_indices))[
                    vectors.bounds[:-1]
                ]
            ] = True
            yield vectors.as_rows().append_column(
                "label", batch["label"].take(doc_indices)
            ).filter(is_selected)

    examples = (
        sample.mapInArrow(build_examples, f"{VECTOR_SCHEMA}, label int")
        .groupBy("columns", "values", "label")
        .count()
    )
    class_weight = F.when(F.col("label") == 1, config.toxic_weight).otherwise(1.0)
    examples = examples.withColumn("count", class_weight * F.col("count")).toArrow()
    pair_diffs = _counterfactual_gaps(sample, features, config)
    weights, bias = fit_paired_logistic(
        _to_sparse_rows(examples),
        examples["label"].to_numpy(),
        _to_sparse_rows(pair_diffs),
        width=len(features),
        pairing=config.pairing,
        l1=config.l1,
        l2=config.l2,
    )
    length_penalty = _tail_scale(
        _to_sparse_rows(examples.filter(examples["label"].to_numpy() == 0)), weights
    )
    return ToxicityModel(
        features.filter(weights > 0),
        weights[weights > 0],
        bias,
        config.window,
        length_penalty,
    )


def _tail_scale(clean_windows: SparseRows, weights: np.ndarray) -> float:
    """Return the mean excess of the top 1% of clean window logits over the 99th percentile.

    Assuming an exponential tail, this is how much the maximum over ``m`` windows grows per unit of ``log(m)``.
    """
    logits = clean_windows.times(weights)
    cutoff = np.quantile(
        logits, 1 - _TAIL_FRACTION, weights=clean_windows.counts, method="inverted_cdf"
    )
    return float(
        np.average(np.maximum(logits - cutoff, 0), weights=clean_windows.counts)
        / _TAIL_FRACTION
    )


def _select_features(
    sample: DataFrame, config: ToxicityConfig
) -> tuple[pa.Array, np.ndarray]:
    """Return all candidate features and their log lift, the log ratio of toxic to clean document frequency."""

    def count_features(batches):
        for batch in split_batches(batches, "text"):
            vectors = WordVectors.of(batch["text"])
            is_toxic = batch["label"].to_numpy()[vectors.rows] == 1
            counts = (
                np.bincount(vectors.columns[mask], minlength=len(vectors.features))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                [vectors.features, *counts], ["feature", "toxic", "clean"]
            )

    [(n_toxic, n_clean)] = sample.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).collect()
    if not n_toxic or not n_clean:
        return pa.array([], pa.int64()), np.zeros(0)
    counts = sample.mapInArrow(
        count_features, "feature bigint, toxic bigint, clean bigint"
    ).groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    toxic_rate = F.col("toxic") / n_toxic
    clean_rate = (F.col("clean") + 0.5) / (n_clean + 0.5)
    is_candidate = (F.col("toxic") > 1) & (toxic_rate >= config.min_lift * clean_rate)
    candidates = (
        counts.filter(is_candidate)
        .select("feature", F.log(toxic_rate / clean_rate))
        .toArrow()
        .sort_by("feature")
    )
    return candidates[0].combine_chunks(), candidates[1].to_numpy()


def _counterfactual_gaps(
    sample: DataFrame, features: pa.Array, config: ToxicityConfig
) -> pa.Table:
    """Return the most frequent feature vector differences caused by swapping identity terms, with their counts."""
    swapper = TermSwapper(config.identity_terms)

    def compute_diffs(batches):
        for batch in split_batches(batches, "text"):
            for pairs in batched(swapper.pairs(batch["text"]), _PAIRS_PER_BATCH):
                original, swapped = (
                    WordVectors.of(pa.array(sentences), features)
                    for sentences in zip(*pairs)
                )
                yield original.minus(swapped).as_rows()

    diffs = sample.mapInArrow(compute_diffs, VECTOR_SCHEMA).filter("size(columns) > 0")
    diff_counts = (
        diffs.groupBy("columns", "values")
        .count()
        .orderBy(F.desc("count"), "columns", "values")
    )
    return diff_counts.limit(config.max_distinct_pairs).toArrow()


def _to_sparse_rows(table: pa.Table) -> SparseRows:
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    entries = (list_array.flatten().to_numpy() for list_array in (columns, values))
    return SparseRows(
        parent_indices(list_sizes(columns)), *entries, table["count"].to_numpy()
    )
