"""Tests for hashing, word splitting, chunking, union-find, prefix scans and sampling."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldseries.llm.arrays import chunk_slices
from fieldseries.llm.frames import with_prefix_scan
from fieldseries.llm.hashing import sliding_reduce, window_hashes, xxh64
from fieldseries.llm.links import UnionFind
from fieldseries.llm.samples import build_training_sample
from fieldseries.llm.words import Words
from fieldseries.sources.tables import create_small_dataframe
from tests.llm.corpora import collect_rows, split_words


def test_xxh64_matches_xxhash_library_across_input_lengths():
    data = np.random.default_rng(0).integers(0, 256, 100, np.uint8)
    sizes = np.tile(np.arange(70), 2)
    starts = np.concatenate([np.arange(70) % 9, 100 - np.arange(70)])
    expected = [
        xxhash.xxh64_intdigest(data[start : start + size].tobytes(), 42)
        for start, size in zip(starts, sizes)
    ]
    assert xxh64(data, starts, sizes).tolist() == expected


def test_sliding_reductions_cover_exact_window():
    values = np.random.default_rng(1).integers(0, 2, 3000).astype(np.uint64) + 7
    for width in 1, 2, 3, 7, 8:
        windows = np.lib.stride_tricks.sliding_window_view(values, width)
        assert (sliding_reduce(values, width, np.minimum) == windows.min(axis=1)).all()
        hashes = window_hashes(values, width)
        assert (
            len(set(hashes))
            == len(set(map(bytes, windows)))
            == len(set(zip(hashes, map(bytes, windows))))
        )


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text(" \t\n\x0b\r\x0e\x1fa é漢"), min_size=2))
def test_word_splitting_matches_regex(texts):
    words = Words.of(pa.array(texts, pa.string())[1:])
    expected = [split_words(text) for text in texts[1:]]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.binaries().to_pylist() == [
        word.encode() for text in expected for word in text
    ]
    assert words.spaced().values.tobytes().decode() == "".join(
        f"{word} " for text in expected for word in text
    )


def test_oversized_row_gets_its_own_chunk():
    assert list(chunk_slices(np.array([2, 3, 9, 1, 4, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_union_find_merges_edges_across_batches():
    union_find = UnionFind(7)
    union_find.link(np.array([5, 3]), np.array([4, 2]))
    union_find.edges()
    union_find.link(np.array([5]), np.array([3]))
    assert dict(zip(*union_find.edges())) == {3: 2, 4: 2, 5: 2}


def test_prefix_scan_carries_across_partitions(spark):
    values = [3, 0, 9, 2, 7, 1]
    df = create_small_dataframe(
        spark,
        list(zip([0, 0, 2, 5, 5, 5], range(6), values))[::-1],
        "part int, at int, value bigint",
    )
    df = with_prefix_scan(
        with_prefix_scan(df, ["at"], "sum", total=F.col("value")),
        ["at"],
        "max",
        most=F.col("value"),
    )
    rows = collect_rows(df.orderBy("at"))
    assert [row["total"] for row in rows] == [0, *accumulate(values[:-1])]
    assert [row["most"] for row in rows] == [0, *accumulate(values[:-1], max)]


def test_training_sample_caps_large_classes_and_keeps_small_classes(spark):
    texts = spark.range(1000).selectExpr("id div 2 AS id", "'text' AS text")
    label_expr = (
        "CASE WHEN id < 7 OR id >= 500 THEN 'rare' WHEN id > 9 THEN 'big' END AS label"
    )
    labels = spark.range(600).selectExpr("id", label_expr)
    assert dict(
        build_training_sample(texts, labels, 20).groupBy("label").count().collect()
    ) == {"rare": 7, "big": 20}
