"""Tests for counting tokens per document in flat binary token files."""

import numpy as np
import pytest

from fieldseries.llm.separator_scan import count_document_tokens


def reference_scan(ids: list[int], separator: int) -> list[tuple]:
    rows, start = [], 0
    for end, token in enumerate(ids, 1):
        if token == separator or end == len(ids):
            rows.append((len(rows), start, end - start, token == separator))
            start = end
    return rows


@pytest.mark.parametrize(
    ("dtype", "block_tokens", "tail"),
    [("<u2", 7, [5] * 30), (">u4", 64, [2]), ("<u2", 1000, [5])],
)
def test_counts_documents_spanning_blocks_and_files(
    spark, tmp_path, dtype, block_tokens, tail
):
    # 512 (0x0200) contains the separator's byte value in a different byte position.
    ids = [
        2,
        2,
        *np.random.default_rng(0).choice([2, 512, 0, 9, 77], 300).tolist(),
        *[8] * 200,
        2,
        2,
        *tail,
    ]
    (tmp_path / "a b%20+").mkdir()
    for i, part in enumerate(np.split(np.array(ids, dtype), [70, 70, 141, 400])):
        part.tofile(tmp_path / "a b%20+" / f"part{i}.bin")
    (tmp_path / "notes.txt").write_text("odd")
    counts = count_document_tokens(
        spark, str(tmp_path), 2, dtype, block_tokens=block_tokens
    )
    assert sorted(map(tuple, counts.collect())) == reference_scan(ids, 2)


def test_includes_hidden_files_and_directories(spark, tmp_path):
    parts = {
        ".old/a.bin": [7, 2, 7],
        "_2024/_b.bin": [2, 2],
        "c/.d.bin": [7, 7],
        "e.bin": [2],
    }
    for name, ids in parts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        np.array(ids, "<u2").tofile(tmp_path / name)
    counts = count_document_tokens(spark, str(tmp_path), 2)
    assert sorted(map(tuple, counts.collect())) == reference_scan(
        sum(parts.values(), []), 2
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_document_tokens(spark, str(tmp_path), 2).collect() == []


def test_truncated_file_raises_error(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(b"\x02\x00\x01")
    with pytest.raises(ValueError, match="torn.bin"):
        count_document_tokens(spark, str(tmp_path), 2)
