"""Tests for the predefined corpus queries and the corpus pipeline."""

import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fieldseries.llm import plain_sql, queries
from fieldseries.llm.piece_sampling import decode_pieces
from fieldseries.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    assert_extra_columns_unchanged,
    documents,
    generate_text,
    collect_rows,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, toxic int, quality int"


def write_tables(spark, directory, rows, labels=()) -> str:
    documents(spark, rows).write.parquet(f"{directory}/documents.parquet")
    create_small_dataframe(
        spark, [(*label, None)[:3] for label in labels], LABELS_SCHEMA
    ).write.parquet(f"{directory}/labels.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    tables_dir = write_tables(spark, tmp_path_factory.mktemp("empty"), [])
    embeddings = create_small_dataframe(
        spark, [], "vec_id bigint, embedding array<float>, label int"
    )
    embeddings.write.parquet(f"{tables_dir}/embeddings.parquet")
    return tables_dir


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.line_frequency_quality, plain_sql.LINE_FREQUENCY_QUALITY),
        (queries.repeated_passages, plain_sql.REPEATED_PASSAGES),
        (queries.phrase_collocations, plain_sql.PHRASE_COLLOCATIONS),
        (queries.filter_interactions, plain_sql.FILTER_INTERACTIONS),
    ],
    ids=["line frequency", "repeated passages", "collocations", "filter interactions"],
)
def test_query_matches_reference_sql(spark, small_tables, query, statement):
    with duckdb.connect() as connection:
        for name in "documents", "labels":
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{small_tables}/{name}.parquet'"
            )
        assert_same_rows(
            query(spark, small_tables), connection.sql(statement).to_arrow_table()
        )


def test_query_and_reference_sql_remove_rare_footer_from_large_host(spark, tmp_path):
    rows = [
        (
            doc_id,
            (
                f"{generate_text(doc_id, 60)}\nall rights reserved"
                if doc_id < 50
                else None
            ),
            None,
            "a",
        )
        for doc_id in range(30_000)
    ]
    actual = queries.line_frequency_quality(
        spark, write_tables(spark, tmp_path, rows)
    ).toArrow()
    assert sum(actual["n_removed_lines"].to_pylist()) == 50
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{tmp_path}/documents.parquet/*.parquet'"
        )
        assert_same_rows(
            actual, connection.sql(plain_sql.LINE_FREQUENCY_QUALITY).to_arrow_table()
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.line_frequency_quality,
        queries.kernel_language_id,
        queries.counterfactual_toxicity,
        queries.wavelet_token_shards,
        queries.simhash_groups,
        queries.repeated_passages,
        queries.raked_mixture,
        queries.embedding_groups,
        queries.sampled_pieces,
        queries.phrase_collocations,
        queries.personal_data_spans,
        queries.filter_interactions,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


def test_shard_checksums_match_reference_tokenizer(spark, tiny_tables, tokenizer):
    reference_tokenizer = Tokenizer.from_buffer(tokenizer)
    start = 0
    expected = []
    for doc_id, text in sorted(
        queries.read_corpus_table(spark, tiny_tables).select("doc_id", "text").collect()
    ):
        ids = np.array(
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.wavelet_token_shards(spark, tiny_tables).collect()))
        == expected
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path, vocabulary):
    passage = generate_text(1000, 60)
    clean_texts = [generate_text(seed, 80) for seed in range(100)]
    texts = {
        **dict(enumerate(clean_texts)),
        **{
            doc_id: f"{generate_text(doc_id, 50)} blorgish {generate_text(-doc_id * 9, 9)}"
            for doc_id in range(100, 130)
        },
        200: clean_texts[0],
        201: clean_texts[1].replace("k", "K").replace(" ", "\n"),
        202: f"{generate_text(202, 80)} {passage}",
        203: f"{passage}\n{generate_text(203, 80)}",
        204: " ".join(clean_texts[2].split()[10:40]),
        **dict(enumerate([*EDGE_CASE_TEXTS, VERY_LONG_TEXT[1000:]], 300)),
    }
    rows = [
        (doc_id, text, [None, "en", "de"][doc_id % 3], ["a", None][doc_id % 2])
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(20, 125)]
    tables_dir = write_tables(spark, tmp_path / "tables", rows + rows[:5], labels)
    decoded = collect_rows(
        decode_pieces(
            corpus_pipeline.run(spark, tables_dir, f"{tmp_path}/work"), vocabulary
        )
    )

    stage_outputs = [
        collect_rows(spark.read.parquet(f"{tmp_path}/work/{name}"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for output in stage_outputs:
        assert list(output[0]) == documents(spark, []).columns
        assert_extra_columns_unchanged(output)
    non_toxic, deduplicated, trimmed, sampled = (
        {row["doc_id"]: row for row in output} for output in stage_outputs
    )
    assert set(texts) - set(non_toxic) == set(range(100, 130))
    assert set(non_toxic) - set(deduplicated) == {200, 201, 301, 302} and len(
        stage_outputs[1]
    ) == len(deduplicated)
    assert [
        doc_id
        for doc_id in deduplicated
        if deduplicated[doc_id] != trimmed.get(doc_id) and doc_id not in (203, 204, 308)
    ] == []
    assert 204 not in trimmed and split_words(trimmed[308]["text"]) == ["la"]
    assert (trimmed[203]["text"], trimmed[203]["n_chars"]) == (
        f"\n{generate_text(203, 80)}",
        1 + len(generate_text(203, 80)),
    )
    assert 0 < len(sampled) < len(trimmed) and all(
        trimmed[doc_id] == row for doc_id, row in sampled.items()
    )
    assert {row["doc_id"]: row["decoded_text"] for row in decoded} == {
        doc_id: row["text"] for doc_id, row in sampled.items()
    }


def test_pipeline_resumes_after_failure_and_restarts_on_new_input(
    spark, tmp_path, monkeypatch
):
    tables_dir = write_tables(spark, tmp_path / "tables", [(1, "a")])
    work_dir = tmp_path / "work"
    calls = []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        return docs.selectExpr("int(text) AS number") if len(calls) == 2 else docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        corpus_pipeline.run(spark, tables_dir, str(work_dir))
    assert [
        corpus_pipeline.run(spark, tables_dir, str(work_dir)).count() for _ in range(2)
    ] == [1, 1]
    assert calls == ["first", "second", "second"]
    documents(spark, [(2, "b")]).write.mode("append").parquet(
        f"{tables_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, tables_dir, str(work_dir)).count() == 2


def test_removes_repeated_passages_when_length_column_is_missing(spark):
    docs = documents(
        spark, [(1, generate_text(1, 30)), (2, f"{generate_text(1, 30)} more")]
    ).select("doc_id", "text")
    actual = collect_rows(corpus_pipeline.cut_repeated_passages(spark, docs, ""))
    assert {row["doc_id"]: split_words(row["text"]) for row in actual} == {
        1: split_words(generate_text(1, 30)),
        2: ["more"],
    }
