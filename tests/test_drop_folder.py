"""The sales table from raw workbooks, loaded at once and kept in step.

Workbooks and their contents are made up for the test; one is broken on purpose.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from brandcast.plans import catalog, refresh
from brandcast.sources import tables
from brandcast.sources.workbooks import SALES_HEADERS, decode_workbook, decode_workbooks
from brandcast.streaming import drop_folder, snapshots
from test_workbooks import workbook

VERSIONS = "version_id long, path string, changed_at timestamp, content binary"


def sheet(*quantities):
    cell = lambda text: f'<c t="inlineStr"><is><t>{text}</t></is></c>'
    rows = [list(SALES_HEADERS), *[["1", "Made Up", "2", "Soap", "2020-01-02", q] for q in quantities]]
    return workbook("".join(f"<row>{''.join(map(cell, row))}</row>" for row in rows))


def version(number, name, content, minute=None):
    return number, f"drop/{name}.xlsx", dt.datetime(2020, 1, 1, 0, number if minute is None else minute), content


def quantities(df):
    return sorted(r.quantity for r in df.collect())


@pytest.mark.parametrize("batches_to_fold", [16, 1])
def test_stream_follows_the_folder(spark, tmp_path, monkeypatch, batches_to_fold):
    monkeypatch.setattr(snapshots, "BATCHES_TO_FOLD", batches_to_fold)
    root, arrived = str(tmp_path / "state"), []
    steps = [
        ([version(1, "a", sheet("1", "2", "x")), version(2, "b", sheet("2", "3"))], [1, 2, 3], ["x"]),
        ([version(4, "a", sheet("4"))], [2, 3, 4], []),
        # An older version of a arrives late, and version 2 once more.
        ([version(3, "a", sheet("9")), version(2, "b", sheet("2", "3"))], [2, 3, 4], []),
        ([version(5, "b", b"no workbook"), version(6, "other/c", sheet("7"))], [4], [None]),
        ([version(7, "b", sheet("y", "5")), version(8, "a", None)], [5], ["y"]),
    ]
    for n, (rows, expected, rejected) in enumerate(steps):
        arrived += rows
        spark.createDataFrame(rows, VERSIONS).write.mode("append").parquet(f"{tmp_path}/in/workbook_versions.parquet")
        assert quantities(drop_folder.run(spark, f"{tmp_path}/in", root)) == expected, n
        aside = drop_folder.quarantined(spark, root).collect()
        assert [r.quantity for r in aside] == rejected, n
        loaded = refresh.refresh_drop_folder(
            spark.createDataFrame(arrived, VERSIONS).distinct(), "folder_test", root=str(tmp_path / "tables"))
        assert quantities(spark.read.parquet(loaded.location)) == expected, n
        assert [(r.source_file, r.reasons) for r in loaded.rejects.collect()] == [
            (r.source_file, r.reasons) for r in aside]

    with pytest.raises(refresh.NoWorkbooks):
        refresh.refresh_drop_folder(spark.createDataFrame([version(1, "a", None)], VERSIONS), "folder_test",
                                    root=str(tmp_path / "tables"))
    assert quantities(catalog.read_table(spark, "folder_test", "sales")) == [5]
    assert catalog.read_table(spark, "folder_test", "sales_by_month").first().units == 5


def test_whole_folder_against_plain_python(spark, sf001, tmp_path):
    latest = {}
    for r in tables.workbook_versions(spark, sf001).collect():
        if re.fullmatch(r"drop/[^/]*\.xlsx", r.path):
            latest[r.path] = max(latest.get(r.path, ()), (r.changed_at, r.version_id, r.content))
    expected = set()
    whole = lambda text: int(text.split(".")[0]) if re.fullmatch(r"-?[0-9]+(\.0+)?", text) else None
    for *_, content in latest.values():
        try:
            rows = [cells for *_, cells in decode_workbook(bytes(content or b""))]
        except Exception:
            continue
        for cells in rows:
            brand_id, brand, line_id, line, day, quantity = (cells.get(h) or "" for h in SALES_HEADERS)
            try:
                row = whole(brand_id), brand, whole(line_id), line, dt.datetime.strptime(day, "%Y-%m-%d").date(), whole(quantity)
            except ValueError:
                continue
            if None not in row and brand.strip() and line.strip():
                expected.add(row)
    loaded = refresh.refresh_drop_folder(tables.workbook_versions(spark, sf001), "whole_folder", root=str(tmp_path))
    got = Counter(map(tuple, spark.read.parquet(loaded.location).collect()))
    assert expected and got == Counter(expected)
    streamed = drop_folder.run(spark, sf001, str(tmp_path / "stream"))
    assert Counter(map(tuple, streamed.collect())) == got


def test_broken_file_fails_with_its_path(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "good.xlsx").write_bytes(sheet("1"))
    assert [r.source_file for r in decode_workbooks(spark, str(tmp_path)).collect()] == ["drop/good.xlsx"]
    (tmp_path / "drop" / "bad.xlsx").write_bytes(b"no workbook")
    with pytest.raises(Exception, match="cannot decode workbook drop/bad.xlsx"):
        decode_workbooks(spark, str(tmp_path)).select("row_num").collect()
