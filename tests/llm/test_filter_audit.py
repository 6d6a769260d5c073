"""Tests for the filter order audit against applying the filters sequentially."""

from collections import Counter
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldseries.llm.decision_diagram import DecisionDiagram, adjacent_swaps
from fieldseries.llm.filter_audit import (
    PROFILE_COLUMNS,
    audit_filters,
    flag_duplicates,
    with_text_profile,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    assert_extra_columns_unchanged,
    documents,
    collect_rows,
    split_words,
)


@pytest.mark.parametrize("count", range(1, 7))
def test_adjacent_swaps_visit_every_permutation_once(count):
    order = list(range(count))
    seen = [tuple(order)]
    for i in adjacent_swaps(count):
        order[i : i + 2] = order[i + 1], order[i]
        seen.append(tuple(order))
    assert sorted(seen) == list(permutations(range(count)))


@given(
    st.dictionaries(st.integers(0, 31), st.tuples(st.integers(1, 2)), min_size=1),
    st.lists(st.integers(0, 3)),
)
def test_swapped_diagram_matches_diagram_rebuilt_in_same_order(counts_by_mask, swaps):
    swapped = DecisionDiagram(counts_by_mask, 5)
    for level in swaps:
        swapped.swap(level)
    renumbered = {
        sum(
            (mask >> variable & 1) << i for i, variable in enumerate(swapped.order)
        ): counts
        for mask, counts in counts_by_mask.items()
    }
    assert len(swapped) == len(DecisionDiagram(renumbered, 5))
    remaining = dict(counts_by_mask)
    for variable, (kept,), (removed,) in swapped.all_pass_path():
        assert removed == sum(
            remaining.pop(mask)[0] for mask in list(remaining) if mask >> variable & 1
        )
        assert kept == sum(count for (count,) in remaining.values())


def test_diagram_shares_equal_subdiagrams_and_omits_filters_that_never_fail():
    assert len(DecisionDiagram(dict.fromkeys(range(32), (1,)), 5)) == 5
    assert len(DecisionDiagram({0: (7,), 4: (1,)}, 5)) == 1


def test_audit_steps_match_sequential_filtering(spark):
    rows = [
        (
            doc_id,
            None,
            [None, "en", "de"][doc_id % 3],
            ["hot", "hot", None, "", "b"][doc_id % 5],
        )
        for doc_id in range(90)
    ]
    rows += [rows[0], (None, None, "en", "only")]
    divisors = {"two": 2, "three": 3, "seven": 7, "never": 1000}
    filters = {
        name: F.col("doc_id") % divisor == 1000 % (divisor + 1)
        for name, divisor in divisors.items()
    }
    audit = audit_filters(
        documents(spark, rows), filters, {"count": F.col("lang") == "en"}, separator=" "
    )

    expected = []
    for source_key in {row[3] or "" for row in rows}:
        source_docs = [
            (
                {
                    name
                    for name, divisor in divisors.items()
                    if doc_id is not None and doc_id % divisor == 1000 % (divisor + 1)
                },
                lang == "en",
            )
            for doc_id, _, lang, source in rows
            if (source or "") == source_key
        ]
        steps, shapley = [], Counter()
        for order in permutations(divisors):
            remaining = source_docs
            for step, name in enumerate(order, start=1):
                removed, remaining = [doc for doc in remaining if name in doc[0]], [
                    doc for doc in remaining if name not in doc[0]
                ]
                failure_sets = [
                    failed_filters
                    for failed_filters, _ in source_docs
                    if name in failed_filters
                ]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failure_sets) - len(removed),
                    failure_sets.count({name}),
                )
                steps.append(
                    (
                        name,
                        (
                            source_key,
                            " ".join(order),
                            step,
                            *counts,
                            sum(is_english for _, is_english in removed),
                        ),
                    )
                )
                shapley[name] += len(removed)
        expected += [(*step, shapley[name]) for name, step in steps]
    assert audit.columns[3:] == [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "count_lost",
        "shapley",
    ]
    assert sorted(map(tuple, audit.collect())) == sorted(expected)


def test_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="filters"):
        audit_filters(documents(spark, []), {str(i): F.lit(True) for i in range(9)})


def test_text_profile_handles_edge_cases_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, VERY_LONG_TEXT, "A a A É %|"]
    rows = collect_rows(
        with_text_profile(
            documents(spark, list(enumerate(texts))).withColumn("n_words", F.lit("old"))
        )
    )
    assert_extra_columns_unchanged(rows)
    for row, text in zip(rows, (text or "" for text in texts), strict=True):
        words, char_counts = split_words(text), Counter(text)
        num_uppercase, num_symbols = (
            sum(char_counts[c] for c in char_counts if predicate(c))
            for predicate in (_is_uppercase, "#$%&*|".count)
        )
        assert [row[name] for name in PROFILE_COLUMNS] == [
            len(words),
            len(set(words)),
            num_uppercase,
            len(text),
            num_symbols,
        ]


def _is_uppercase(character: str) -> bool:
    return "A" <= character <= "Z"


def test_flags_duplicate_only_if_same_text_has_smaller_id(spark):
    rows = [
        (2, "a"),
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (3, "a "),
        (4, None),
        (5, ""),
        (None, "alone"),
    ]
    result_rows = collect_rows(
        flag_duplicates(with_text_profile(documents(spark, rows)))
    )
    assert len(result_rows) == len(rows)
    assert {
        (row["doc_id"], row["text"]) for row in result_rows if row["later_copy"]
    } == {(2, "a"), (None, "a"), (5, "")}
    assert_extra_columns_unchanged(result_rows)
