"""Tests comparing substring deduplication with a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fieldseries.llm.substring_dedup import remove_repeated_passages
from fieldseries.llm.super_kmers import split_into_runs, find_repeats, repeated_windows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    assert_extra_columns_unchanged,
    documents,
    generate_text,
    collect_rows,
    split_words,
)


def reference_repeat_offsets(
    rows: list[tuple], width: int
) -> dict[int | None, list[int]]:
    """Return, per document, the start offsets of windows that duplicate an earlier window."""
    seen, repeats = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, repeats[doc_id] = split_words(text), []
        for start in range(len(words) - width + 1):
            window = " ".join(words[start : start + width])
            repeats[doc_id] += [start] * (window in seen)
            seen.add(window)
    return repeats


def generate_overlapping_documents(num_documents: int) -> list[tuple]:
    """Generate documents with shuffled ids that mix random words, overlapping excerpts of one source and a fixed phrase."""
    rng = random.Random(0)
    source = generate_text(0, 300).split()
    texts = []
    for i in range(1, num_documents + 1):
        start = rng.randrange(280)
        excerpt = rng.choice(" \n\t").join(source[start : start + rng.randint(15, 45)])
        texts.append(
            f"{generate_text(i, 25)} {excerpt} {generate_text(-i * 1000, 20)} as we all know well {generate_text(i * 7919, 20)}"
        )
    return list(zip(rng.sample(range(num_documents), num_documents), texts))


@pytest.mark.parametrize(
    ("width", "minimiser_words", "survey_fraction", "long_text"),
    [
        (20, 4, 0.0, f"{VERY_LONG_TEXT} {generate_text(0, 60)}"),
        (20, 1, 1.0, ""),
        (3, 4, 0.5, ""),
    ],
    ids=["without codebook", "with hot buckets", "short windows"],
)
def test_removal_matches_brute_force(
    spark, width, minimiser_words, survey_fraction, long_text
):
    rows = generate_overlapping_documents(150)
    rows += [
        *enumerate([*EDGE_CASE_TEXTS, long_text, *[generate_text(5, 80)] * 60], 200),
        (None, generate_text(0, 40)),
        *rows[:9],
    ]
    repeats = reference_repeat_offsets(rows, width)
    actual = collect_rows(
        remove_repeated_passages(
            documents(spark, rows), width, minimiser_words, survey_fraction
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        words, removed = split_words(row["text"]), {
            start + offset
            for start in repeats[row["doc_id"]]
            for offset in range(width)
        }
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert [
            i for span in row["removed_spans"] for i in range(*span.values())
        ] == sorted(removed)
        assert split_words(row["kept_text"]) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert removed or row["kept_text"] == row["text"]
    assert_extra_columns_unchanged(actual)


def test_preserves_whitespace_and_distinguishes_texts_with_same_id(spark):
    rows = [(1, "a b c"), (2, "x\n\na  b c\ty A b c"), (2, "p q r s t")]
    actual = collect_rows(remove_repeated_passages(documents(spark, rows), window=3))
    assert sorted(row["kept_text"] for row in actual) == [
        "a b c",
        "p q r s t",
        "x\n\n\ty A b c",
    ]


def test_hash_collisions_are_resolved_by_exact_comparison():
    ids = np.random.default_rng(0).integers(0, 3, 400)
    seen = set()
    expected = []
    for start in range(396):
        expected.append(ids[start : start + 5].tobytes() in seen)
        seen.add(ids[start : start + 5].tobytes())
    assert repeated_windows(ids, np.arange(396), 5, hash_bits=7).tolist() == expected


def test_windows_are_grouped_into_runs_and_buckets_can_span_batches():
    rows = generate_overlapping_documents(40)
    codebook = pa.array([b"ka", b"lo", b"as"])
    batches = [
        pa.record_batch(
            {"id": [doc_id], "version": np.zeros(1, np.int32), "text": [text]}
        )
        for doc_id, text in rows
    ]
    runs = pa.concat_batches(
        [split_into_runs(batch, 20, 4, codebook, np.zeros(0)) for batch in batches]
    ).sort_by("bucket")
    assert (
        sum(runs["windows"].to_pylist())
        == sum(len(split_words(text)) - 19 for _, text in rows)
        > 6 * len(runs)
    )

    repeated_runs = pa.concat_batches(
        list(find_repeats((runs[i : i + 3] for i in range(0, len(runs), 3)), 20))
    )
    actual = [
        (run["id"], run["start"] + offset)
        for run in repeated_runs.to_pylist()
        for offset in range(run["windows"])
    ]
    assert sorted(actual) == [
        (doc_id, start)
        for doc_id, starts in reference_repeat_offsets(rows, 20).items()
        for start in starts
    ]
