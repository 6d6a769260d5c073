"""Tests for ingesting tower downloads. All files are synthetic, including the malformed lines."""

import pytest

from fieldseries.plans import towers
from fieldseries.sources.downloads import list_download
from fieldseries.sources.lines import TextFiles
from tests.building import (
    values_by_date,
    day,
    download,
    table,
    make_tower_attributes,
    collect_sorted,
    write_files,
)
from tests.scans import recorded_plans
from tests.sessions import configured

FILE_PATH = "a/T_A_METEO_01.csv"


def days(spark, csv_text: str, **options):
    return towers.tower_days(
        download(spark, {FILE_PATH: csv_text}).readings(), **options
    )


def test_each_file_gets_first_matching_status(spark):
    valid_csv = "TIMESTAMP_START,P\n201901010000,1\n"
    contents = {
        FILE_PATH: valid_csv,
        "a/T_A_VARINFO_METEO_01.csv": valid_csv,
        "a_b/notes.txt": valid_csv,
        "b/T_B_METEO_01.csv": valid_csv,
        "c/T_C_METEO_01.csv": "TIMESTAMP_END,TA",
        "d/T_A_METEO_01.csv": "TIMESTAMP_START, P",
    }
    assert [row[1:] for row in collect_sorted(download(spark, contents).intake())] == [
        ("A", "accepted", 2),
        ("A", "ignored", 2),
        (None, "ignored", 2),
        ("B", "no_site", 2),
        ("C", "no_timestamp", 0),
        ("A", "no_precipitation", 0),
    ]


def test_reads_only_probe_columns_and_keeps_first_duplicate_column(spark):
    csv_text = "TA,TA_1,SWC_1,SWC_10,SWC_1_SD,TS_2,RH,swc_4,TA,TIMESTAMP_START,P\n1,-9999.0, 3 ,4,5,x,7,8,9,201901010000,"
    readings = collect_sorted(
        download(spark, {FILE_PATH: csv_text}).readings(), "column_name", "obs_value"
    )
    assert dict(readings) == {
        "TA": 1,
        "TA_1": None,
        "SWC_1": 3,
        "TS_2": None,
        "P": None,
    }


def test_each_line_is_parsed_or_rejected(spark):
    csv_text = "TIMESTAMP_START,P\n201901010000,1\n\nTIMESTAMP_START,P\n201901012400,1\n201901010000,1,2\n201901010000,1"
    files = download(spark, {FILE_PATH: csv_text})
    assert files.readings().count() == 2
    assert collect_sorted(
        files.rejected_lines(), "line_no", "reason", "field_count"
    ) == [
        (3, "field_count", 1),
        (4, "bad_timestamp", 2),
        (5, "bad_timestamp", 2),
        (6, "field_count", 3),
    ]


def test_averages_per_probe_excluding_sentinel_values(spark):
    lines = [
        "TIMESTAMP_START,P,SWC_1,SWC_2",
        "201901010000,0,10,40",
        "201901010100,0,20,-9999",
        "201901012359,0,30,",
    ]
    assert values_by_date(days(spark, "\n".join(lines)), "swc") == [30]


def test_missing_daily_precipitation_defaults_to_zero(spark):
    csv_text = "TIMESTAMP_START,P\n201901010000,1\n201901010100,2\n201901030000,-9999"
    assert values_by_date(days(spark, csv_text), "p") == [3, 0, 0]


@pytest.mark.parametrize(
    ("drop_frozen", "kept"), [(True, [0, 3, None]), (False, [-0.5, 0, 3, None])]
)
def test_drop_frozen_filters_days_below_freezing(spark, drop_frozen, kept):
    csv_text = "TIMESTAMP_START,P,TS_1\n201901010000,0,-0.5\n201901020000,0,0\n201901030000,0,3\n201901040000,0,"
    assert values_by_date(days(spark, csv_text, drop_frozen=drop_frozen), "ts") == kept


def test_aggregates_across_files_without_filling_date_gaps_between_them(spark):
    contents = {
        FILE_PATH: "TIMESTAMP_START,P,SWC_1\n201901010000,1,10\n201901020000,0,10",
        "a/again/N_A_METEO_01.csv": "SWC_1,P,TIMESTAMP_START\n20,2,201901010600",
        "a/later/N_A_METEO_01.csv": "P,SWC_1,TIMESTAMP_START\n0,40,201901050000",
    }
    daily_df = towers.tower_days(download(spark, contents).readings())
    assert collect_sorted(daily_df, "obs_date", "swc", "p") == [
        (day(1), 15, 3),
        (day(2), 10, 0),
        (day(5), 40, 0),
    ]
    assert [
        row[2:] for row in collect_sorted(towers.moisture_since_rain(daily_df))
    ] == [
        (15, False, 3, 0),
        (10, False, 0, 1),
        (20, True, None, 2),
        (30, True, None, 3),
        (40, False, 0, 4),
    ]


def test_keeps_first_attribute_row_even_if_invalid(spark):
    later_rows = [
        {**row, "line_no": row["line_no"] + 10} for row in make_tower_attributes("A")
    ]
    rows = (
        make_tower_attributes("A", name=None, latitude=" 1e1 ")
        + later_rows
        + make_tower_attributes("B", name=" B ")
    )
    sites = towers.pivot_site_attributes(table(spark, "site_attributes", rows))
    assert collect_sorted(sites) == [
        ("A", None, 10, 0.01, False),
        ("B", " B ", 0.01, 0.01, True),
    ]


@pytest.mark.parametrize(("split_bytes", "length"), [(1, 12), (1000, 3000)])
def test_lines_are_numbered_across_splits_for_any_file_name(
    spark, tmp_path, split_bytes, length
):
    contents = {
        "deep/er/large.csv": "".join(f"{n}\n" for n in range(1, length + 1)),
        "a+b ø%20/windows.csv": "1\r\n2\r\n3",
        "key=value/_small:[1].gz": "1\n",
        "_2018/.old/.mac.csv": "\ufeff1\r2\r\r4\r",
        "empty.csv": "",
        "odd:{a,b}*/[1]?.csv": "1\n\n",
        "odd{a,b}*/[1]?\\.csv": "1\n2",
        "at 10:00/plain.csv": "1",
    }
    download_dir = write_files(tmp_path / "down load", contents)
    text_files = TextFiles.read(
        list_download(spark, download_dir), download_dir, split_bytes=split_bytes
    )
    lines_by_path = {
        path: content.lstrip("\ufeff").splitlines()
        for path, content in sorted(contents.items())
    }
    assert collect_sorted(text_files.files) == [
        (path, next(iter(lines), None), len(lines[1:]))
        for path, lines in lines_by_path.items()
    ]
    expected_lines = [
        (path, *line)
        for path, lines in lines_by_path.items()
        for line in enumerate(lines, start=1)
    ]
    assert collect_sorted(text_files.lines) == expected_lines


def test_line_numbers_are_stable_when_partition_size_changes_between_passes(
    spark, tmp_path
):
    download_dir = write_files(
        tmp_path, {"_2018/a.csv": "".join(f"{n}\n" for n in range(1, 3001))}
    )
    text_files = TextFiles.read(
        list_download(spark, download_dir), download_dir, split_bytes=4000
    )
    with configured(
        spark, {"spark.sql.files.maxPartitionBytes": "999"}
    ), recorded_plans(spark) as plans:
        assert collect_sorted(text_files.lines, "line_no", "line_text") == [
            (n, str(n)) for n in range(1, 3001)
        ]
    assert (
        "FileScan text" in plans[0]
        and "InArrow" not in plans[0]
        and "Exchange hash" not in plans[0]
    )


def test_download_is_listed_once_on_executors(spark, tmp_path):
    contents = {f"_{i}/.old/a b%20/{i}.csv": "x" * i for i in range(12)} | {
        "top.csv": "x"
    }
    (tmp_path / "no files").mkdir()
    listing = list_download(spark, write_files(tmp_path, contents))
    write_files(tmp_path, {"_0/late.csv": "x"})
    expected = [
        (path, len(text), (tmp_path / path).stat().st_mtime_ns)
        for path, text in contents.items()
    ]
    assert collect_sorted(listing) == sorted(expected)
    assert "LocalRelation" not in listing._jdf.queryExecution().analyzed().toString()


def test_empty_download_lists_no_files_and_missing_download_raises(spark, tmp_path):
    assert list_download(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        list_download(spark, str(tmp_path / "missing"))
