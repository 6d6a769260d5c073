"""Tests for the string kernel, kernel ridge regression and held-out language ID accuracy."""

from dataclasses import replace

import numpy as np
import pyarrow as pa

from fieldseries.llm.language_id import (
    Landmarks,
    fit_language_model,
    compute_spectrum_lists,
)
from fieldseries.llm.queries import kernel_language_id, read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    assert_extra_columns_unchanged,
    documents,
    generate_text,
    collect_rows,
)

OTHER_SYLLABLES = {
    "xx": ("zup", "qa", "wy", "dhe", "bo"),
    "yy": ("да", "но", "жи", "ту", "рек"),
}


def reference_kernel(left: str, right: str) -> float:
    padded = (f" {text.lower()}  " for text in (left, right))
    left_ngrams, right_ngrams = (
        {text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)}
        for text in padded
    )
    return (
        len(left_ngrams & right_ngrams) / (len(left_ngrams) * len(right_ngrams)) ** 0.5
    )


def test_kernel_counts_shared_ngrams_and_scores_match_kernel_expansion():
    landmarks = ["Hello world", "漢字 and é", "a"]
    texts = ["hello, hello WORLD", "", "字 a", "aaaa", "Hello world"]
    basis = Landmarks(pa.array(landmarks), 3)
    coefficients = np.random.default_rng(0).normal(size=(3, 2))
    expected = np.array(
        [[reference_kernel(text, landmark) for landmark in landmarks] for text in texts]
    )
    np.testing.assert_allclose(basis.kernel(pa.array(texts)), expected, atol=1e-6)
    [vectors] = basis.space.vectors(pa.array(texts))
    np.testing.assert_allclose(
        vectors @ basis.combined(coefficients), expected @ coefficients, atol=1e-5
    )


def test_hashed_landmarks_match_full_text_kernel():
    texts = ["la " * 1000 + "Hello world", "la " * 1000 + "漢字 and é", "hello"]
    basis = Landmarks(compute_spectrum_lists(pa.array(texts * 400), 3), 3)
    expected = np.array(
        [[reference_kernel(left, right) for right in texts] for left in texts]
    )
    np.testing.assert_allclose(
        basis.own_kernel(), np.tile(expected, (400, 400)), atol=1e-6
    )


def test_unseen_and_edge_case_texts_get_valid_predictions(spark):
    labelled = [(i, generate_text(i, 30), "kl") for i in range(10)]
    labelled += [
        (10 * len(labelled) + i, generate_text(i, 30, OTHER_SYLLABLES["xx"]), "xx")
        for i in range(10)
    ]
    labelled += [
        (20 * len(labelled) + i, generate_text(0, 30, OTHER_SYLLABLES["yy"]), "yy")
        for i in range(10)
    ]
    ignored_rows = [
        (900, None, "aa"),
        (901, "123", "bb"),
        (902, "text", None),
        (None, "text", "cc"),
        *labelled[:3],
    ]
    model = fit_language_model(documents(spark, labelled + ignored_rows), landmarks=12)
    assert model.languages == ("kl", "xx", "yy")

    prefixed_text = "1234 " * 2000 + generate_text(72, 40, OTHER_SYLLABLES["yy"])
    expected = {
        generate_text(70, 5): "kl",
        generate_text(71, 5, OTHER_SYLLABLES["xx"]): "xx",
        prefixed_text: "yy",
        VERY_LONG_TEXT: "kl",
    }
    rows = collect_rows(
        model.identify(documents(spark, list(enumerate([*expected, *EDGE_CASE_TEXTS]))))
    )
    for row in rows:
        assert (
            (row["lang_pred"] == "und")
            == (row["score"] == 0)
            == (not any(map(str.isalpha, row["text"] or "")))
        )
        assert (
            row["lang_pred"] == expected.get(row["text"], row["lang_pred"])
            and 0 <= row["score"] <= 1
        )
    assert_extra_columns_unchanged(rows)


def test_learns_languages_from_text_after_long_shared_prefix(spark):
    prefix = "1234 " * 2000
    labels = [*OTHER_SYLLABLES] * 5
    labelled = [
        (i, prefix + generate_text(i, 40, OTHER_SYLLABLES[label]), label)
        for i, label in enumerate(labels)
    ]
    model = fit_language_model(documents(spark, labelled), landmarks=6)
    unseen = [
        (i, generate_text(70 + i, 20, OTHER_SYLLABLES[label]), label)
        for i, label in enumerate(labels)
    ]
    rows = collect_rows(model.identify(documents(spark, unseen)))
    assert [row["lang_pred"] for row in rows] == [row["lang"] for row in rows]
    assert min(row["score"] for row in rows) > 0.9


def test_fit_matches_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    labels = [*OTHER_SYLLABLES] * 4
    texts = [
        generate_text(i, 6, OTHER_SYLLABLES[label]) for i, label in enumerate(labels)
    ]
    unseen = [
        f"{generate_text(i, i, OTHER_SYLLABLES['xx'])} {generate_text(i, 9 - i, OTHER_SYLLABLES['yy'])}"
        for i in range(10)
    ]
    train_kernel, test_kernel = (
        np.array([[reference_kernel(left, right) for right in texts] for left in split])
        for split in (texts, unseen)
    )
    responses = np.maximum(
        test_kernel
        @ np.linalg.solve(train_kernel + 0.01 * np.eye(8), np.tile(np.eye(2), (4, 1))),
        0,
    )

    model = fit_language_model(documents(spark, list(zip(range(8), texts, labels))))
    rows = collect_rows(
        model.identify(documents(spark, list(enumerate(unseen)), partitions=1))
    )
    assert [row["lang_pred"] for row in rows] == [
        labels[best_index] for best_index in responses.argmax(axis=1)
    ]
    np.testing.assert_allclose(
        [row["score"] for row in rows],
        responses.max(axis=1) / responses.sum(axis=1),
        atol=1e-3,
    )
    tied_model = replace(model, weights=np.ones_like(model.weights))
    assert (
        collect_rows(tied_model.identify(documents(spark, [(1, texts[1])])))[0][
            "lang_pred"
        ]
        == "xx"
    )


def test_empty_training_set_predicts_undetermined(spark):
    [row] = collect_rows(
        fit_language_model(documents(spark, [])).identify(
            documents(spark, [(1, "some text")])
        )
    )
    assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_held_out_accuracy(spark, small_tables):
    held_out = kernel_language_id(spark, small_tables).filter("held_out")
    rows = collect_rows(
        held_out.join(
            read_corpus_table(spark, small_tables).select("doc_id", "lang"), "doc_id"
        )
    )
    assert (
        len(rows) > 200
        and np.mean([row["lang"] == row["lang_pred"] for row in rows]) > 0.98
    )
