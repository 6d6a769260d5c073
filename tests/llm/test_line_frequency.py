"""Tests for text statistics and boilerplate removal."""

import random
import re
from collections import Counter

from fieldseries.llm.line_frequency import LineLimits, remove_frequent_lines
from fieldseries.llm.text_statistics import STATISTICS, with_text_statistics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    assert_extra_columns_unchanged,
    documents,
    generate_text,
    collect_rows,
    split_words,
)
from tests.sessions import LARGE_DATA_CONF, configured

LIMITS = LineLimits(max_documents=2, max_share=0.0, min_words=5, min_share=0.5)


def plain_statistics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        VERY_LONG_TEXT,
        "a b\na b\na b \n\n\n \n \na b",
        "a b",
        "c a b c",
        "a b c d a b c",
        "a a a a",
    ]
    rows = collect_rows(with_text_statistics(documents(spark, list(enumerate(texts)))))
    assert [tuple(row[name] for name in STATISTICS) for row in rows] == list(
        map(plain_statistics, texts)
    )
    assert_extra_columns_unchanged(rows)


def test_removes_only_lines_above_per_host_document_frequency(spark):
    bodies = [generate_text(seed, 12) for seed in range(9)]
    cases = [
        (
            1,
            f"Page 12 of  34\n{bodies[0]}\n\npage 12 of 34",
            "a",
            f"{bodies[0]}\n",
            True,
        ),
        (2, f"{bodies[1]}\n PAGE 56 of 78\r", "a", bodies[1], True),
        (3, "page 00 of 00\nfew words", "a", "few words", False),
        (3, bodies[2], "a", bodies[2], True),
        (None, "page 11 of 11", "a", "", False),
        (4, f"page 12 of 34\n{bodies[3]}", "b", f"page 12 of 34\n{bodies[3]}", True),
        *[(5, "twice\ntwice\ntwice", "b", "twice\ntwice\ntwice", True)] * 4,
        *[
            (10 + i, f"no host\n{bodies[4 + i]}", host, bodies[4 + i], True)
            for i, host in enumerate([None, None, ""])
        ],
        *[
            (20 + i, text, "a", text, True)
            for i, text in enumerate([*EDGE_CASE_TEXTS, VERY_LONG_TEXT])
        ],
    ]
    docs = documents(
        spark, [(doc_id, text, None, host) for doc_id, text, host, *_ in cases]
    )
    rows = collect_rows(
        remove_frequent_lines(docs.withColumn("kept", docs.lang), LIMITS)
    )
    assert Counter(
        (r["doc_id"], r["text"], r["source"], r["clean_text"], r["kept"]) for r in rows
    ) == Counter(cases)
    [first_doc] = (row for row in rows if row["doc_id"] == 1)
    assert (first_doc["removed_lines"], first_doc["n_removed_words"]) == ([0, 3], 8)
    assert_extra_columns_unchanged(rows)


def test_default_threshold_is_independent_of_host_size(spark):
    text = "CASE WHEN id < 50 THEN 'fifty' WHEN id < 55 THEN 'five' WHEN id < 59 THEN 'four' END AS text"
    small_df, large_df = (
        spark.range(size).selectExpr("id AS doc_id", text, f"'{host}' AS source")
        for host, size in (("small", 100), ("large", 30_000))
    )
    result_df = remove_frequent_lines(small_df.union(large_df)).filter(
        "text IS NOT NULL"
    )
    assert Counter(
        (row["source"], row["text"], row["clean_text"], row["kept"])
        for row in collect_rows(result_df)
    ) == {
        (host, *expected_values): count
        for host in ("small", "large")
        for *expected_values, count in (
            ("fifty", "", False, 50),
            ("five", "", False, 5),
            ("four", "four", True, 4),
        )
    }


def test_max_share_raises_threshold_for_large_hosts(spark):
    texts = ["common"] * 30 + ["rare"] * 10 + [None] * 60
    docs = documents(spark, [(i, text, None, "a") for i, text in enumerate(texts)])
    rows = collect_rows(
        remove_frequent_lines(docs, LineLimits(max_documents=2, max_share=0.1))
    )
    assert {(row["text"], row["kept"]) for row in rows} == {
        ("common", False),
        ("rare", True),
        (None, True),
    }


def test_text_is_not_shuffled_when_only_kept_flag_is_selected(spark, tiny_tables):
    flags_df = remove_frequent_lines(
        spark.read.parquet(f"{tiny_tables}/documents.parquet")
    ).select("doc_id", "kept")
    join = flags_df._jdf.queryExecution().optimizedPlan().child()
    assert join.nodeName() == "Join" and "text" not in list(join.schema().fieldNames())


def test_line_in_every_document_triggers_skew_join(spark):
    text = r"concat('all rights reserved\n', translate(id, '0123456789', 'abcdefghij')) AS text"
    docs = spark.range(20_000, numPartitions=8).selectExpr(
        "id AS doc_id", text, "'host' AS source"
    )
    with configured(spark, LARGE_DATA_CONF):
        removed_counts_df = remove_frequent_lines(docs).select("n_removed_words")
        assert set(removed_counts_df.toArrow()[0].to_pylist()) == {3}
        assert (
            "skew=true"
            in removed_counts_df._jdf.queryExecution().executedPlan().toString()
        )


def test_line_removal_matches_brute_force(spark):
    def normalise_line(line: str) -> str:
        return re.sub("[0-9]", "0", " ".join(split_words(line)).lower())

    rng = random.Random(0)
    line_pool = [
        *(generate_text(seed, 1 + seed % 4) for seed in range(60)),
        "",
        " \t",
        "Page 12",
        "page  34\r",
        "page 5",
    ]
    rows = [
        (
            doc_id,
            "\n".join(rng.choices(line_pool, k=doc_id % 7)),
            None,
            [None, "", "a", "b"][doc_id % 4],
        )
        for doc_id in range(100)
    ]
    counts = Counter(
        (host or "", line)
        for _, text, _, host in rows
        for line in set(map(normalise_line, text.split("\n")))
    )
    actual_by_id = {
        row["doc_id"]: row
        for row in collect_rows(
            remove_frequent_lines(documents(spark, rows + rows[:9]), LIMITS)
        )
    }
    for doc_id, text, _, host in rows:
        lines = text.split("\n")
        removed_lines = [
            i
            for i, line in enumerate(lines)
            if normalise_line(line) and counts[host or "", normalise_line(line)] > 2
        ]
        clean_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_lines
        )
        is_kept = not removed_lines or len(split_words(clean_text)) >= max(
            5, len(split_words(text)) / 2
        )
        assert [
            actual_by_id[doc_id][name]
            for name in ("removed_lines", "clean_text", "kept")
        ] == [removed_lines, clean_text, is_kept]
