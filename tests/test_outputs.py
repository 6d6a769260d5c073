"""Tests for versioned output tables, the shared folder and the broadcast size check."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fieldseries.operators import placement
from fieldseries.sources import files
from fieldseries.sources.outputs import KeyedTable, Table
from fieldseries.sources.tables import create_small_dataframe
from tests.building import collect_sorted

SCHEMA = "name string, value double"


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_edge_case_strings_and_numbers_round_trip(spark, tmp_path, file_format):
    names = [
        'a, "b"',
        " padded ",
        "",
        None,
        "Süd/Ø",
        "two\nlines",
        "back\\slash\\",
        "#1",
        "null",
        '"',
    ]
    df = create_small_dataframe(
        spark,
        [(name, 1 / 3 * 10**i) for i, name in enumerate(names)] + [("x", None)],
        SCHEMA,
    )
    assert collect_sorted(
        Table(spark, str(tmp_path / "t"), SCHEMA, file_format).replace(df)
    ) == collect_sorted(df)


def test_replace_overwrites_rows_and_preserves_them_on_failure(spark, tmp_path):
    output_table = Table(spark, str(tmp_path / "t"), "id bigint")
    assert collect_sorted(output_table.read()) == []
    output_table.replace(spark.range(5))
    output_table.replace(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError)):
        output_table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('lost'), id) AS id")
        )
    assert collect_sorted(output_table.read()) == [(0,), (1,)]
    output_table.replace(spark.range(1))
    assert collect_sorted(output_table.read()) == [(0,)]


def test_write_without_commit_marker_is_ignored(spark, tmp_path, monkeypatch):
    output_table = Table(spark, str(tmp_path / "t"), "id bigint")
    with monkeypatch.context() as patch:
        patch.setattr(files, "write_bytes", lambda *args: None)
        output_table.append(spark.range(3), "load")
    assert output_table.labels() == [] and collect_sorted(output_table.read()) == []
    output_table.append(spark.range(3), "load")
    assert output_table.read().count() == 3


def test_append_is_idempotent_per_label(spark, tmp_path):
    output_table = Table(
        spark, str(tmp_path / "t"), "id bigint, part bigint", partition_by=("part",)
    )
    for label in ("2019-01-01 10:00/a*", "other", "2019-01-01 10:00/a*"):
        assert (
            output_table.append(
                spark.range(2).selectExpr("id", "id AS part"), label
            ).count()
            == 2
        )
    assert output_table.labels() == ["2019-01-01 10:00/a*", "other"]
    assert collect_sorted(output_table.read()) == [(0, 0), (0, 0), (1, 1), (1, 1)]


def test_compaction_bounds_file_count_across_appends(spark, tmp_path):
    output_table = Table(
        spark, str(tmp_path / "t"), "id bigint", cluster_by=("id",), max_folders=3
    )
    file_counts = []
    for batch in [*range(10), 2]:
        assert collect_sorted(
            output_table.append(
                spark.range(batch, batch + 1, numPartitions=1), f"batch{batch}"
            )
        ) == [(batch,)]
        file_counts.append(len(output_table.read().inputFiles()))
    assert max(file_counts) == 3 and output_table.labels() == [
        f"batch{batch}" for batch in range(10)
    ]
    assert collect_sorted(output_table.read()) == [(batch,) for batch in range(10)]


def test_merge_upserts_deletes_and_compacts(spark, tmp_path):
    output_table = KeyedTable(
        spark, str(tmp_path / "t"), SCHEMA, keys=("name",), max_folders=2
    )
    changes_schema = f"{SCHEMA}, deleted boolean"
    output_table.merge(
        create_small_dataframe(spark, [("a", 1), ("b", 1), ("c", 1)], SCHEMA), "first"
    )
    output_table.merge(
        create_small_dataframe(
            spark, [("a", None, False), ("b", 1, True)], changes_schema
        ),
        "second",
    )
    output_table.merge(create_small_dataframe(spark, [("a", 9)], SCHEMA), "first")
    assert collect_sorted(output_table.read()) == [("a", None), ("c", 1)]
    output_table.merge(
        create_small_dataframe(
            spark, [("b", 3, False), ("c", 1, True)], changes_schema
        ),
        "third",
    )
    assert len(output_table.folders()) == 1
    assert collect_sorted(output_table.read()) == [("a", None), ("b", 3)]


def test_write_bytes_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "nested" / "file")
    files.write_bytes(spark, path, b"\x00\xffone")
    with pytest.raises(FileExistsError):
        files.write_bytes(spark, path, b"two")
    assert files.read_bytes(spark, path) == b"\x00\xffone"


def test_scratch_folder_is_created_under_shared_folder(spark):
    folder = files.create_scratch_folder(spark, "trial")
    assert (
        folder.startswith(files.get_shared_folder(spark))
        and Path(folder.removeprefix("file:")).is_dir()
    )


def test_shared_folder_must_be_configured_on_a_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_folder(cluster_session)


@pytest.mark.parametrize(
    ("max_bytes", "strategy"),
    [(1 << 20, "BroadcastHashJoin"), (1 << 10, "SortMergeJoin")],
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, capsys, monkeypatch, max_bytes, strategy
):
    monkeypatch.setattr(placement, "MAX_BROADCAST_BYTES", max_bytes)
    lookup_df = spark.range(1).selectExpr("explode(sequence(0L, 999L)) AS id")
    joined_df = spark.range(5000).join(placement.broadcast_if_small(lookup_df), "id")
    joined_df.explain()
    assert strategy in capsys.readouterr().out
    assert joined_df.count() == 1000
