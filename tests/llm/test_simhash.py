"""Tests comparing SimHash fingerprints, vantage-point trees and near-duplicate groups with brute-force results."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from fieldseries.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_pairs,
)
from fieldseries.llm.vantage_trees import ShardTree, find_close_pairs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    assert_extra_columns_unchanged,
    documents,
    generate_text,
    collect_rows,
    split_words,
)
from tests.llm.graphs import find_component_min_ids
from tests.sessions import configured


def reference_fingerprint(text: str | None) -> int:
    words = split_words((text or "").encode().lower().decode())
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_pairs(fingerprints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    return list(
        map(
            tuple,
            np.argwhere(
                np.triu(
                    np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius, 1
                )
            ).tolist(),
        )
    )


@pytest.fixture(scope="module")
def prints() -> np.ndarray:
    """Return random fingerprints, neighbours at a small Hamming distance, and a cluster too dense to split."""
    rng = np.random.default_rng(0)
    random_fingerprints = rng.integers(0, 2**64, 1200, np.uint64)
    bit_flips = np.uint64(1) << rng.integers(0, 64, (3, 1200), np.uint64)
    neighbours = (
        np.bitwise_xor.accumulate(bit_flips)[rng.integers(0, 3, 1200), np.arange(1200)]
        ^ random_fingerprints
    )
    cluster = [
        sum(1 << bit for bit in bits)
        for size in (1, 2)
        for bits in combinations(range(45), size)
    ]
    return rng.permutation(
        np.unique(
            np.concatenate(
                [random_fingerprints, neighbours, np.array(cluster, np.uint64)]
            )
        )
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_tree_finds_each_close_pair_exactly_once(prints, radius):
    actual = [
        pair
        for left, right in find_close_pairs(prints, radius)
        for pair in zip(left.tolist(), right.tolist())
    ]
    assert sorted(actual) == reference_pairs(prints, radius)


def test_sharding_colocates_close_pairs_and_limits_skew(prints):
    rows, shards = ShardTree(prints[:600], 2).route(prints)
    shards_by_row = [set() for _ in prints]
    for row, shard in zip(rows, shards):
        shards_by_row[row].add(shard)
    assert all(
        shards_by_row[left] & shards_by_row[right]
        for left, right in reference_pairs(prints, 2)
    )
    assert np.bincount(shards).max() < len(prints) / 6


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    near_duplicates = [
        f"{generate_text(i % 4, 700)} {generate_text(i, i % 7)}" for i in range(120)
    ]
    texts = [
        *near_duplicates,
        *EDGE_CASE_TEXTS,
        VERY_LONG_TEXT,
        "ONE",
        "two\nWORDS",
        "É",
        "é",
        *["a hot copy of itself"] * 80,
    ]
    ids = np.random.default_rng(1).permutation(len(texts)).tolist()
    return [
        *zip(ids, texts),
        (500, "a repeated row"),
        (500, "a repeated row"),
        (500, "same id"),
        (None, "one"),
    ]


def expected_groups(corpus: list[tuple]) -> list[tuple]:
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in corpus], np.uint64
    )
    group_ids = find_component_min_ids(
        [10**6 if doc_id is None else doc_id for doc_id, _ in corpus],
        reference_pairs(fingerprints, 2),
    )
    return list(
        zip(
            (doc_id for doc_id, _ in corpus),
            fingerprints.view(np.int64).tolist(),
            group_ids,
        )
    )


def test_groups_match_brute_force(spark, corpus):
    expected = expected_groups(corpus)
    assert len({group for *_, group in expected}) + 20 < len(
        {fingerprint for _, fingerprint, _ in expected}
    )
    assert Counter(
        map(tuple, near_duplicate_groups(documents(spark, corpus)).collect())
    ) == Counter(expected)


def test_pairs_use_min_doc_id_per_fingerprint(spark, corpus):
    min_doc_ids = {
        reference_fingerprint(text): doc_id
        for doc_id, text in sorted(corpus[:120], reverse=True)
    }
    pairs = (
        (*sorted([min_doc_ids[a], min_doc_ids[b]]), (a ^ b).bit_count())
        for a, b in combinations(min_doc_ids, 2)
    )
    actual = near_duplicate_pairs(documents(spark, corpus[:120])).collect()
    assert sorted(map(tuple, actual)) == sorted(pair for pair in pairs if pair[2] <= 2)


def test_deduplication_keeps_one_row_per_group_and_shuffles_texts_once(
    spark, corpus, capsys
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(documents(spark, corpus))
        deduplicated_df.explain()
        rows = collect_rows(deduplicated_df)
    assert "Exchange" not in capsys.readouterr().out.partition("SortMergeJoin")[0]
    assert sorted(row["doc_id"] for row in rows) == [
        *sorted({group for *_, group in expected_groups(corpus)}),
        500,
    ]
    assert_extra_columns_unchanged(rows)
