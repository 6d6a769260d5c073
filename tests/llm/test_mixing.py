"""Tests for raking to target margins and sampling from the fitted mixture."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from fieldseries.llm import mixing
from fieldseries.llm.mixing import fit_mixture, with_tokens_and_topic
from fieldseries.llm.raking import TemperedTarget, rake
from fieldseries.llm.topics import fit_topics
from fieldseries.operators import placement
from tests.llm.corpora import (
    VERY_LONG_TEXT,
    assert_extra_columns_unchanged,
    documents,
    collect_rows,
)


@pytest.fixture(scope="module")
def corpus(spark):
    """A corpus with skewed sources, language correlated with source, and varied document lengths."""
    return spark.range(0, 60_000, 1, 3).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
        "IF(id % 7 < IF(id % 10 < 6, 5, 3), 'en', 'de') AS lang",
        "int(id % 3) AS topic",
        "1 + id % 101 AS n_tokens",
    )


def collect_cell_probabilities(mixture) -> dict[tuple, float]:
    return {tuple(key): probability for key, probability in mixture.cells.collect()}


def test_raking_matches_margins_and_preserves_odds_ratio():
    available_tokens = np.array([400.0, 100, 200, 300])
    margins = [
        (np.array([0, 0, 1, 1]), np.array([60.0, 40])),
        (np.array([0, 1, 0, 1]), np.array([30.0, 70])),
    ]
    probabilities, margin_error = rake(available_tokens, margins)
    a, b, c, d = available_tokens * probabilities
    assert margin_error < 1e-6 and [a + b, a + c, a * d / (b * c)] == pytest.approx(
        [60, 30, 6]
    )


def test_raking_redistributes_shortfall_of_saturated_cell():
    margins = [
        (np.array([0, 0, 1, 1]), np.array([100.0, 100])),
        (np.array([0, 1, 0, 1]), np.array([100.0, 100])),
    ]
    probabilities, margin_error = rake(np.array([10.0, 200, 200, 2000]), margins)
    assert margin_error < 1e-4 and probabilities.max() == probabilities[0] == 1


def test_sample_matches_target_shares_regardless_of_partitioning(corpus):
    targets = {
        "source": {"web": 4, "books": 4, None: 2},
        "lang": {"en": 1, "de": 1},
        "topic": {"0": 3, "1": 2},
    }
    mixture = fit_mixture(corpus, targets, 0.2)
    result_pdf = (
        mixture.draw(corpus).toArrow().to_pandas().astype({"topic": str}).fillna("none")
    )
    budget = 0.2 * result_pdf.n_tokens.sum()
    for name, weights in targets.items():
        for value, weight in weights.items():
            stratum = result_pdf[result_pdf[name] == (value or "none")]
            share = weight / sum(weights.values())
            assert (
                stratum.n_tokens * stratum.probability
            ).sum() / budget == pytest.approx(share, abs=1e-6)
            assert (stratum.n_tokens * stratum.sampled).sum() / budget == pytest.approx(
                share, abs=0.02
            )
    assert not result_pdf[result_pdf.topic == "2"].sampled.any()

    def collect_sampled_ids(df, seed):
        return set(
            mixture.draw(df, seed).where("sampled").toArrow()["doc_id"].to_pylist()
        )

    assert (
        collect_sampled_ids(corpus.repartition(5), 0)
        == set(result_pdf.doc_id[result_pdf.sampled])
        != collect_sampled_ids(corpus, 1)
    )


def test_tempered_targets_are_capped_at_available_tokens(corpus):
    mixture = fit_mixture(corpus, {"source": TemperedTarget(0)}, 0.6)
    assert collect_cell_probabilities(mixture) == pytest.approx(
        {(None,): 1, ("books",): 0.25 / 0.3, ("web",): 0.25 / 0.6}, abs=1e-3
    )


def test_warns_on_infeasible_targets(corpus):
    with pytest.warns(UserWarning, match="out of reach"):
        assert collect_cell_probabilities(
            fit_mixture(corpus, {"source": {"books": 1}}, 0.6)
        ) == {(None,): 0, ("books",): 1, ("web",): 0}


@pytest.mark.parametrize(
    ("targets", "token_fraction"),
    [
        ({"source": TemperedTarget(0.5), "topic": {"0": 3, "1": 2}}, 0.2),
        ({"source": TemperedTarget(0)}, 0.6),
    ],
)
def test_sample_is_unchanged_when_cells_exceed_collect_and_broadcast_limits(
    corpus, monkeypatch, targets, token_fraction
):
    def fit_and_sample():
        mixture = fit_mixture(corpus, targets, token_fraction)
        return collect_cell_probabilities(mixture), set(
            mixture.draw(corpus).where("sampled").toArrow()["doc_id"].to_pylist()
        )

    probabilities, sampled_ids = fit_and_sample()
    monkeypatch.setattr(mixing, "IN_MEMORY_BYTES", 0)
    monkeypatch.setattr(placement, "MAX_BROADCAST_BYTES", 0)
    assert fit_and_sample() == (pytest.approx(probabilities, abs=1e-9), sampled_ids)


def test_probabilities_match_reference_raking(corpus):
    targets = {
        "source": {"web": 0.4, "books": 0.4, None: 0.2},
        "lang": {"en": 0.5, "de": 0.5},
    }
    available_tokens = {
        row[:2]: row[2] for row in corpus.groupBy(*targets).sum("n_tokens").collect()
    }
    tokens, budget = dict(available_tokens), 0.1 * sum(available_tokens.values())
    for _ in range(200):
        for axis, shares in enumerate(targets.values()):
            marginal_totals = {
                value: sum(
                    count for cell, count in tokens.items() if cell[axis] == value
                )
                for value in shares
            }
            tokens = {
                cell: count * budget * shares[cell[axis]] / marginal_totals[cell[axis]]
                for cell, count in tokens.items()
            }
    expected = {
        cell: tokens[cell] / available_tokens[cell] for cell in available_tokens
    }
    assert collect_cell_probabilities(
        fit_mixture(corpus, targets, 0.1)
    ) == pytest.approx(expected)


def test_edge_case_rows_get_token_count_topic_and_probability(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b"),
        *[(3, "LICENSE and token")] * 2,
        (4, f"{VERY_LONG_TEXT} password"),
    ]
    docs = documents(spark, rows)
    reference_tokenizer = Tokenizer.from_buffer(tokenizer)
    annotated_df = with_tokens_and_topic(docs, tokenizer, fit_topics(docs))
    result_rows = collect_rows(
        fit_mixture(
            annotated_df, {"source": TemperedTarget(1), "lang": TemperedTarget(1)}, 0.5
        ).draw(annotated_df)
    )
    assert [row["n_tokens"] for row in result_rows] == [
        len(reference_tokenizer.encode(text or "").ids) for _, text in rows
    ]
    assert (
        result_rows[0]["topic"] == result_rows[1]["topic"]
        and len({row["topic"] for row in result_rows}) > 2
    )
    assert (
        all(row["probability"] == pytest.approx(0.5) for row in result_rows)
        and result_rows[3] == result_rows[4]
    )
    assert_extra_columns_unchanged(result_rows)


def test_source_name_with_invalid_utf8_is_sampled_normally(spark):
    # The malformed source name is synthetic.
    docs = spark.range(10).selectExpr(
        "id AS doc_id", "IF(id < 5, string(X'77FF'), 'web') AS source", "3 AS n_tokens"
    )
    result_df = (
        fit_mixture(docs, {"source": TemperedTarget(1)}, 0.5)
        .draw(docs)
        .select("probability")
    )
    assert [probability for (probability,) in result_df.collect()] == pytest.approx(
        [0.5] * 10
    )
