"""Tests for unsupervised topic clustering."""

from collections import Counter

import numpy as np

from fieldseries.llm.topics import fit_topics
from tests.llm.corpora import documents, generate_text, collect_rows

LANGUAGE_SYLLABLES = {"one": ("ka", "lo", "mi"), "two": ("ren", "tu", "vor")}
TOPIC_SYLLABLES = (("zip", "zap"), ("qua", "quo"), ("fee", "fum"))


def test_clusters_by_topic_not_language_regardless_of_partitioning(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 80, LANGUAGE_SYLLABLES[lang])} {generate_text(-doc_id, 12, TOPIC_SYLLABLES[doc_id % 3])}",
            lang,
        )
        for doc_id in range(300)
        for lang in [list(LANGUAGE_SYLLABLES)[doc_id % 5 == 0]]
    ]
    assignments = []
    for docs in documents(spark, rows), documents(spark, rows[::-1]).repartition(5):
        annotated_df = fit_topics(docs, topics=3, sample_documents=150).annotate(docs)
        assignments.append(
            {row["doc_id"]: row["topic"] for row in collect_rows(annotated_df)}
        )
    top_matches = Counter(
        (doc_id % 3, topic) for doc_id, topic in assignments[0].items()
    ).most_common(3)
    assert (
        assignments[0] == assignments[1]
        and len({topic for (_, topic), _ in top_matches}) == 3
    )
    assert sum(count for _, count in top_matches) > 0.97 * len(rows)


def test_centroids_fit_all_documents_regardless_of_initial_sample(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 80, LANGUAGE_SYLLABLES['one'])} {generate_text(-doc_id, 40, TOPIC_SYLLABLES[doc_id % 3])}",
            "one",
        )
        for doc_id in range(300)
    ]
    sample_centroids, full_centroids = (
        fit_topics(documents(spark, rows), topics=3, sample_documents=size).centres
        for size in (60, 300)
    )
    np.testing.assert_allclose(
        (sample_centroids @ full_centroids.T).max(axis=1), 1, rtol=0, atol=1e-9
    )


def test_every_language_gets_a_baseline_even_if_rare(spark):
    rows = [
        (doc_id, generate_text(doc_id, 30, LANGUAGE_SYLLABLES["one"]), "one")
        for doc_id in range(200)
    ]
    rows += [
        (200, generate_text(0, 30, LANGUAGE_SYLLABLES["two"]), "two"),
        (201, None, None),
    ]
    assert set(
        fit_topics(documents(spark, rows), topics=2, sample_documents=5).baselines
    ) == {"", "one", "two"}


def test_default_fit_is_independent_of_document_ids(spark):
    texts = [
        f"{generate_text(i, 12, LANGUAGE_SYLLABLES['one'])} {generate_text(-i, 12, TOPIC_SYLLABLES[i % 3])}"
        for i in range(2400)
    ]
    docs, reindexed_docs = (
        documents(
            spark,
            [(doc_id, text, "one") for doc_id, text in enumerate(texts, first_id)],
        )
        for first_id in (0, 9000)
    )
    np.testing.assert_array_equal(
        fit_topics(docs).centres, fit_topics(reindexed_docs).centres
    )
    confusion_counts = Counter(
        (row["doc_id"] % 3, row["topic"])
        for row in collect_rows(fit_topics(docs, topics=3).annotate(docs))
    )
    assert len({topic for (_, topic), _ in confusion_counts.most_common(3)}) == 3
    assert sum(count for _, count in confusion_counts.most_common(3)) > 0.97 * len(
        texts
    )
