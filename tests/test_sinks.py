"""Tests for store commits and exact round trips through workbooks."""

from __future__ import annotations

import zipfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from countyloom.sinks.store import COMPACTION_THRESHOLD, DELETED, Store
from countyloom.sinks.workbooks import MAX_CELL_CHARS, write_workbooks
from tests.support import assert_same_rows, read_workbook, collect_rows


def test_commit_is_atomic_across_tables(spark, tmp_path):
    with Store(spark, tmp_path).commit(step=1) as commit:
        commit.replace("a", spark.range(1))
        commit.append("b", spark.range(1))
    with pytest.raises(KeyboardInterrupt), Store(spark, tmp_path).commit(
        step=2
    ) as commit:
        commit.replace("a", spark.range(5))
        commit.append("b", spark.range(5))
        raise KeyboardInterrupt

    store = Store(spark, tmp_path)
    assert (store.read("a").count(), store.read("b").count(), store.progress) == (
        1,
        1,
        {"step": 1},
    )


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    snapshot_df = Store(spark, tmp_path).replace("a", spark.range(1))
    Store(spark, tmp_path).replace("a", spark.range(5))
    assert (snapshot_df.count(), Store(spark, tmp_path).read("a").count()) == (1, 5)


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.replace("a", spark.range(1))
    with pytest.raises(RuntimeError, match="another job"):
        second_writer.replace("a", spark.range(5))
    assert Store(spark, tmp_path).read("a").count() == 1


def test_upserts_survive_compaction(spark, tmp_path):
    expected = {}
    for step in range(COMPACTION_THRESHOLD + 3):
        changes = [
            (step, step % 4, False),
            (step, (step + 2) % 4, True),
            (step, 10 + step, None),
        ]
        for value, key, deleted in changes:
            expected[key] = None if deleted else value
        df = spark.createDataFrame(
            changes, f"value int, key int, {DELETED} boolean"
        ).coalesce(1)
        with Store(spark, tmp_path).commit() as commit:
            commit.upsert("table", df, ["key"])
        expected_rows = [
            (value, key) for key, value in expected.items() if value is not None
        ]
        assert_same_rows(Store(spark, tmp_path).read("table"), expected_rows)
    assert len(Store(spark, tmp_path).folders("table")) < COMPACTION_THRESHOLD


def test_appends_use_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("countyloom.sinks.store.MERGE_AT", 3)
    folder_counts = []
    for step in range(10):
        with Store(spark, tmp_path).commit() as commit:
            assert (
                commit.append(
                    "log", spark.range(step, step + 1, numPartitions=1)
                ).count()
                == 1
            )
        folder_counts.append(len(Store(spark, tmp_path).folders("log")))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert_same_rows(
        Store(spark, tmp_path).read("log"), [(step,) for step in range(10)]
    )


def test_workbook_cell_values_are_preserved_or_sanitised(spark, tmp_path):
    preserved_texts = [
        "02134",
        "=1+1",
        " <b>&amp;</b> ",
        "one\r\ntwo\t",
        "]]>",
        "",
        None,
    ]
    expected_by_input = {text: text for text in preserved_texts} | {
        "bell\x07\x00\ufffe": "bell",
        "\x01" + "🔋" * (MAX_CELL_CHARS + 1): "🔋" * MAX_CELL_CHARS,
        "_x0041_": "_x005F_x0041_",
    }
    rows = [
        (n, text, 1e10 / n if text else None)
        for n, text in enumerate(expected_by_input, 1)
    ]
    df = spark.createDataFrame(rows, "n long, text string, amount double")
    headers = {"n": "No", "text": "R&D", "amount": "Amount"}
    (workbook,) = write_workbooks(
        df, f"{tmp_path}/new folder", "A & B", headers, "n"
    ).collect()
    expected_rows = [(n, expected_by_input[text], amount) for n, text, amount in rows]
    assert read_workbook(workbook.file_path) == (
        "A & B",
        [tuple(headers.values()), *expected_rows],
    )


def test_workbook_rolls_over_at_row_limit(spark, tmp_path):
    df = spark.range(14).selectExpr(
        "id", "IF(id < 10, -1, 7) AS kind", "id % 10 + 1 AS place"
    )
    summary = {"first": ("min", "id")}
    manifest = write_workbooks(
        df, str(tmp_path), "S", {"id": "ID"}, "place", ["kind"], summary, 4
    )
    actual = manifest.select("kind", "book_no", "data_rows", "first")
    assert_same_rows(
        actual, [(-1, 1, 4, 0), (-1, 2, 4, 4), (-1, 3, 2, 8), (7, 1, 4, 10)]
    )
    for path, first_id, count in collect_rows(
        manifest.select("file_path", "first", "data_rows")
    ):
        assert read_workbook(path)[1][1:] == [
            (n,) for n in range(first_id, first_id + count)
        ]


def test_sheet_too_large_to_buffer_is_streamed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("countyloom.sinks.workbooks._PLAIN_ZIP_BYTES", 1_000)
    manifest = write_workbooks(
        spark.range(1, 5_001), str(tmp_path), "S", {"id": "ID"}, "id"
    )
    assert read_workbook(manifest.first().file_path)[1][1:] == [
        (n,) for n in range(1, 5_001)
    ]


@pytest.mark.parametrize(("character", "is_plain"), [("x", True), ("&", False)])
def test_zip64_is_used_only_above_size_limit(
    spark, tmp_path, monkeypatch, character, is_plain
):
    monkeypatch.setattr("countyloom.sinks.workbooks._PLAIN_ZIP_BYTES", 200_000)
    df = spark.range(1, 101).selectExpr("id", f"repeat('{character}', 1000) AS text")
    manifest = write_workbooks(df, str(tmp_path), "S", {"text": "Text"}, "id")
    with zipfile.ZipFile(manifest.first().file_path) as archive:
        sheet_info = archive.getinfo("xl/worksheets/sheet1.xml")
    assert (sheet_info.file_size < 200_000) == is_plain
    assert (sheet_info.extract_version < zipfile.ZIP64_VERSION) == is_plain


def test_100k_wide_rows_do_not_require_zip64(spark, tmp_path):
    def add_text_column(df):
        return df.selectExpr("*", "repeat('x', 2500) AS text")

    df = spark.range(1, 100_001)
    manifest = write_workbooks(
        df, str(tmp_path), "S", {"text": "Text"}, "id", widen=add_text_column
    )
    with zipfile.ZipFile(manifest.first().file_path) as archive:
        assert all(
            entry.extract_version < zipfile.ZIP64_VERSION
            for entry in archive.infolist()
        )


def test_failed_workbook_write_leaves_no_files(spark, tmp_path):
    (tmp_path / "S-0001.xlsx" / "in the way").mkdir(parents=True)
    with pytest.raises((PySparkException, Py4JJavaError)):
        write_workbooks(spark.range(1, 9), str(tmp_path), "S", {"id": "ID"}, "id")
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]
