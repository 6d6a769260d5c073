"""Tests for the epsilon grid order join against a brute-force reference."""

from collections import Counter

import numpy as np
import pytest

from fieldseries.llm.embedding_dedup import (
    find_candidate_block_pairs,
    find_embedding_duplicates,
    group_pairs_by_tile,
)
from fieldseries.llm.grid_order import Grid
from fieldseries.sources.tables import create_small_dataframe
from tests.llm.corpora import collect_rows
from tests.llm.graphs import find_component_min_ids


def reference_duplicates(rows: list[tuple], min_cosine: float) -> list[tuple]:
    unit_vectors = np.zeros((len(rows), 6))
    for unit_vector, (_, vector, label) in zip(unit_vectors, rows):
        values = np.array(vector or [0], float)
        if label is not None and np.isfinite(values).all() and values.any():
            values /= np.abs(values).max()
            unit_vector[: len(values)] = values / np.linalg.norm(values)
    group_keys = np.array(
        [hash((label, len(vector or []))) for _, vector, label in rows]
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= min_cosine)
        & (group_keys[:, None] == group_keys)
        & ~np.eye(len(rows), dtype=bool)
    )
    ids = [vec_id for vec_id, *_ in rows]
    min_ids = find_component_min_ids(
        [10**6 if vec_id is None else vec_id for vec_id in ids],
        np.argwhere(adjacency).tolist(),
    )
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(ids, adjacency.sum(axis=1).tolist(), min_ids)
    ]


@pytest.mark.parametrize(("min_cosine", "block_size"), [(0.93, 2048), (0.99, 16)])
def test_link_counts_and_components_match_brute_force(spark, min_cosine, block_size):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(600, 6)) * [1, 1, 1, 0.6, 0.5, 0.4]
    vectors = [
        *base_vectors,
        *(base_vectors[0] + 0.05 * rng.normal(size=(150, 6))),
        *[base_vectors[1]] * 150,
    ]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), vec_id % 5 // 4)
        for vec_id, vector in zip(ids, vectors)
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
    ]
    rows += [(1000 + i, vector, 0) for i, vector in enumerate(edge_cases * 2)]
    rows += [
        (2000, [1.0, 1.0], None),
        (2001, [1.0, 1.0], None),
        (None, [2.0, 2.0], 0),
        *rows[:5],
    ]

    df = create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )
    conflicting_df = df.selectExpr(
        "*", "'key' AS key", "'group' AS group", "'kept' AS kept", "'w' AS working_0"
    )
    result_rows = collect_rows(
        find_embedding_duplicates(
            conflicting_df,
            min_cosine,
            dimensions=3,
            block_size=block_size,
            axes_sample=200,
        )
    )
    actual = Counter(
        (row["vec_id"], row["n_links"], row["component_id"], row["kept"])
        for row in result_rows
    )
    assert actual == Counter(reference_duplicates(rows, min_cosine))
    assert {(row["key"], row["group"], row["working_0"]) for row in result_rows} == {
        ("key", "group", "w")
    }


def test_pairs_only_adjacent_blocks_in_same_group(spark):
    grid = Grid(0.98, np.eye(1))
    blocks = spark.range(100).selectExpr(
        "string(id div 70) AS group",
        "id AS block",
        "array(id * 0.15D) AS low",
        "array(id * 0.15D + 0.05D) AS high",
    )
    expected = [
        (block, block + offset)
        for block in range(100)
        for offset in (0, 1)
        if block + offset not in (70, 100) or not offset
    ]
    assert (
        sorted(map(tuple, find_candidate_block_pairs(blocks, 100, grid).collect()))
        == expected
    )


def test_tiling_preserves_pairs_and_lists_each_block_once_per_tile(spark):
    pairs = [(left, right) for right in range(16) for left in range(right + 1)]
    tiled = group_pairs_by_tile(
        create_small_dataframe(spark, pairs, "left bigint, right bigint"), tile_blocks=8
    ).collect()
    assert sorted(
        (row.block, partner) for row in tiled for partner in row.partners
    ) == sorted(pairs)
    assert Counter(tuple(row.tile) for row in tiled) == {
        (0, 0): 8,
        (0, 1): 16,
        (1, 1): 8,
    }


@pytest.mark.parametrize("margin", [1e-12, -1e-12])
def test_cosines_near_threshold_use_double_precision(margin):
    rng = np.random.default_rng(0)
    cosine = 0.93 + margin
    grid = Grid(0.93, np.eye(64)[:, :8])
    for _ in range(200):
        direction, orthogonal = np.linalg.qr(rng.normal(size=(64, 2))).Q.T
        unit_vectors = np.stack(
            [direction, cosine * direction + np.sqrt(1 - cosine**2) * orthogonal]
        )
        assert len(list(grid.join(unit_vectors, [(slice(0, 1), slice(1, 2))]))) == (
            margin > 0
        )
