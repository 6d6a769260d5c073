"""PII detection without labelled examples, using weak supervision (Ratner et al., 2017).

Patterns extract candidate spans, and labelers (labelling functions) vote on them. Expectation-maximisation over the
votes of the whole corpus estimates each labeler's reliability for each kind of span, which converts the votes into
soft labels. A logistic classifier is trained on those labels. Besides the votes, its features include a span's shape,
words and context words, so it also learns signals that no labeler covers.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseries.llm.arrays import (
    sizes_to_offsets,
    list_sizes,
    to_list_array,
    parent_indices,
)
from fieldseries.llm.descent import minimise
from fieldseries.llm.frames import (
    chunked_arrow_udf,
    quoted_col,
    with_derived_columns,
    text_of,
)
from fieldseries.llm.label_model import LabelModel
from fieldseries.llm.paired_logistic import SparseRows, sigmoid
from fieldseries.llm.pii_candidates import (
    CANDIDATES_TYPE,
    HIGH_CONFIDENCE_PATTERNS,
    KINDS,
    find_candidates,
)
from fieldseries.llm.pii_labelers import Labeler, default_labelers, votes_sql
from fieldseries.llm.samples import sample_per_class, uniform
from fieldseries.operators.placement import materialise
from fieldseries.sources.tables import create_small_dataframe

THRESHOLD = 0.5
# Bounds the number of vote patterns per kind, and hence the data collected to the driver to estimate reliabilities.
MAX_LABELERS_PER_KIND = 16

# Default logit for a span with no learned features.
_UNKNOWN_SCORE = -2.0

_SPAN_SHAPE_SQL = (
    r"regexp_replace(regexp_replace(span.text, r'\p{L}+', 'a'), '[0-9]', '0')"
)
_WORDS_SQL = r"regexp_extract_all(lower({}), r'\p{{L}}+', 0)".format


@dataclass(frozen=True, eq=False)
class PiiModel:
    """A fitted PII model: labelers, a label model per kind, and the span classifier's sorted features and weights."""

    labelers: Sequence[Labeler]
    label_models: Mapping[str, LabelModel]
    features: np.ndarray
    weights: np.ndarray

    def annotate(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``spans``: the ``kind, start, end, certain, score`` of each PII span, ordered by start and then kind.

        Offsets are zero-based code point positions with an exclusive end. Email addresses, IPv4 addresses, card numbers
        and international phone numbers are ``certain`` and kept regardless of score; other spans must score at least
        ``THRESHOLD``. Spans may overlap. Null or empty text has no spans. Each text, however long, is processed by one
        task, using a few times its size in memory plus a kilobyte per candidate.
        """
        votes_expr = f"transform(spans, span -> {votes_sql(self.labelers)})"
        features = F.expr(
            f"zip_with(spans, {votes_expr}, (span, votes) -> {_features_sql(len(self.labelers))})"
        )
        candidates_df = with_derived_columns(
            docs,
            _extract_candidates(text_col),
            lambda candidates: {"spans": candidates},
        )
        features_df = with_derived_columns(
            candidates_df,
            features,
            lambda col: {"spans": F.struct("spans", col.alias("features"))},
        )
        scores = chunked_arrow_udf(self._scores, "array<double>")("spans.features")
        return with_derived_columns(
            features_df,
            scores,
            lambda col: {"spans": _filter_accepted_spans(F.col("spans.spans"), col)},
        )

    def reliabilities(self, spark: SparkSession) -> DataFrame:
        """Return the estimated probability of a correct vote for each ``kind`` and each ``labeler`` that votes on it."""
        rows = [
            (kind, self.labelers[i].name, float(reliability))
            for kind, model in self.label_models.items()
            for i, reliability in zip(
                _labeler_indices(kind, self.labelers), model.reliabilities
            )
        ]
        return create_small_dataframe(
            spark, rows, "kind string, labeler string, reliability double"
        )

    def _scores(self, doc_features: pa.Array) -> pa.Array:
        spans = doc_features.flatten()
        features = spans.flatten().to_numpy()
        indices = np.searchsorted(self.features, features)
        matched = np.flatnonzero(indices < len(self.features))
        matched = matched[self.features[indices[matched]] == features[matched]]
        logits = _UNKNOWN_SCORE + np.bincount(
            parent_indices(list_sizes(spans))[matched],
            self.weights[indices[matched]],
            len(spans),
        )
        return to_list_array(
            pa.array(sigmoid(logits)), sizes_to_offsets(list_sizes(doc_features))
        )


def fit_pii_model(
    docs: DataFrame,
    labelers: Sequence[Labeler] = default_labelers(),
    examples_per_class: int = 5000,
    l2: float = 0.1,
    text_col: str = "text",
) -> PiiModel:
    """Estimate labeler reliabilities from every candidate in the corpus, and train the span classifier.

    The classifier trains on a stratified sample of deduplicated examples: up to ``examples_per_class`` likely positives
    and as many likely negatives per kind, weighted to represent all examples. Duplicate rows all count towards the
    reliabilities. A corpus with no candidates, such as an empty one, yields a model that detects only ``certain`` spans.
    """
    if any(
        len(_labeler_indices(kind, labelers)) > MAX_LABELERS_PER_KIND for kind in KINDS
    ):
        raise ValueError(
            f"at most {MAX_LABELERS_PER_KIND} labelers can vote on one kind"
        )
    spans_df = docs.select(_extract_candidates(text_col).alias("found")).selectExpr(
        "explode_outer(found) AS span"
    )
    votes_df = spans_df.where("span IS NOT NULL").selectExpr(
        "span", f"{votes_sql(labelers)} AS votes"
    )
    features_df = votes_df.selectExpr(
        "span.kind", "votes", f"{_features_sql(len(labelers))} AS features"
    )
    examples_df = materialise(features_df.groupBy(*features_df.columns).count())

    vote_patterns = examples_df.groupBy("kind", "votes").agg(
        F.sum("count").alias("cases"), F.count("*").alias("examples")
    )
    vote_patterns = (
        vote_patterns.toArrow()
        .to_pandas()
        .sort_values(["kind", "votes"])
        .assign(target=0.0)
    )
    label_models = {}
    for kind, group in vote_patterns.groupby("kind"):
        labeler_idx = _labeler_indices(kind, labelers)
        vote_matrix = group.votes.to_numpy()[:, None] >> labeler_idx & 1
        is_positive = np.array([labelers[i].personal for i in labeler_idx], int)
        label_models[kind] = LabelModel.fit(
            vote_matrix, group.cases.to_numpy(), is_positive
        )
        # Cap spans with no positive vote at the default probability, however high the class prior for their kind is.
        max_prob = np.where(vote_matrix @ is_positive > 0, 1.0, sigmoid(_UNKNOWN_SCORE))
        vote_patterns.loc[group.index, "target"] = np.minimum(
            label_models[kind].posterior(vote_matrix), max_prob
        )

    vote_patterns["label"] = 2 * vote_patterns.kind.map(KINDS.index) + (
        vote_patterns.target >= THRESHOLD
    )
    soft_labels = list(
        vote_patterns[["kind", "votes", "target", "label"]].itertuples(index=False)
    )
    soft_labels = create_small_dataframe(
        docs.sparkSession,
        soft_labels,
        "kind string, votes bigint, target double, label bigint",
    )
    labelled_df = examples_df.join(
        F.broadcast(soft_labels), ["kind", "votes"]
    ).withColumn("draw", uniform("features"))
    sample = sample_per_class(labelled_df, examples_per_class).toArrow().sort_by("draw")
    classes = sample["label"].to_numpy()
    sample_weights = (
        vote_patterns.groupby("label").examples.sum().loc[classes].to_numpy(float)
        / np.bincount(classes)[classes]
    )
    return PiiModel(
        labelers, label_models, *_fit_classifier(sample, sample_weights, l2)
    )


def redact(
    docs: DataFrame, text_col: str = "text", spans_col: str = "spans"
) -> DataFrame:
    """Add ``redacted_text``, replacing each span or run of overlapping spans with ``<KIND>``. Nulls are preserved."""
    redacted = chunked_arrow_udf(_redact_texts, "string")(
        text_of(text_col), quoted_col(spans_col)
    )
    return docs.withColumn(
        "redacted_text", F.when(quoted_col(text_col).isNotNull(), redacted)
    )


def _redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def redact_text(text: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in text_spans:
            if span["start"] >= cursor:
                parts += text[cursor : span["start"]], f"<{span['kind'].upper()}>"
            cursor = max(cursor, span["end"])
        return "".join(parts) + text[cursor:]

    has_spans = pa.array(list_sizes(spans) > 0)
    redacted = map(
        redact_text,
        texts.filter(has_spans).to_pylist(),
        spans.filter(has_spans).to_pylist(),
    )
    return pc.replace_with_mask(texts, has_spans, pa.array(redacted, texts.type))


def _extract_candidates(text_col: str) -> Column:
    return chunked_arrow_udf(find_candidates, CANDIDATES_TYPE)(text_of(text_col))


def _filter_accepted_spans(candidates: Column, scores: Column) -> Column:
    def build_scored_span(span: Column, score: Column) -> Column:
        span_fields = (span[field].alias(field) for field in ("kind", "start", "end"))
        return F.struct(
            *span_fields,
            span["kind"].isin(*HIGH_CONFIDENCE_PATTERNS).alias("certain"),
            score.alias("score"),
        )

    return F.filter(
        F.zip_with(candidates, scores, build_scored_span),
        lambda span: span["certain"] | (span["score"] >= THRESHOLD),
    )


def _labeler_indices(kind: str, labelers: Sequence[Labeler]) -> np.ndarray:
    return np.flatnonzero([kind in labeler.rules for labeler in labelers])


def _features_sql(num_labelers: int) -> str:
    """Build the SQL expression for the hashed features of a ``span`` and its ``votes``, namespaced by kind."""
    feature_groups = {
        "kind": "array(0)",
        "vote": f"filter(sequence(0, {num_labelers}), at -> getbit(votes, at) = 1)",
        "form": f"array({_SPAN_SHAPE_SQL})",
        "word": f"slice({_WORDS_SQL('span.text')}, 1, 6)",
        "before": f"slice(reverse({_WORDS_SQL('span.before')}), 1, 2)",
        "after": f"slice({_WORDS_SQL('span.after')}, 1, 1)",
    }
    hash_exprs = (
        f"transform({expr}, value -> xxhash64(span.kind, '{name}', value))"
        for name, expr in feature_groups.items()
    )
    return f"concat({', '.join(hash_exprs)})"


def _fit_classifier(
    sample: pa.Table, sample_weights: np.ndarray, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features and the weights that minimise regularised cross-entropy against the soft labels."""
    feature_lists = sample["features"].combine_chunks()
    targets = sample["target"].to_numpy()
    features, columns = np.unique(
        feature_lists.flatten().to_numpy(), return_inverse=True
    )
    matrix = SparseRows(
        parent_indices(list_sizes(feature_lists)),
        columns,
        np.ones(len(columns)),
        sample_weights,
    )
    # Scale each feature's L2 penalty by its mean sample weight, so it is regularised as if its examples were unweighted.
    penalty = (
        l2 * matrix.back(np.ones(len(targets)), len(features)) / np.bincount(columns)
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = _UNKNOWN_SCORE + matrix.times(weights)
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + penalty @ weights**2 / 2
        )
        return (
            loss,
            matrix.back(sigmoid(logits) - targets, len(features)) + penalty * weights,
        )

    return features, minimise(
        objective, matrix.curvature(len(features)) / 20 + penalty, tolerance=1e-3
    )
