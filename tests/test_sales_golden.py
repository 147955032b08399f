"""Sales jobs on a small drop folder built by the test.

The listing and sheet rows are made up for the test. They include a copied
workbook, a repeated row, a reordered-header workbook, an upper-case suffix,
a subfolder, a lock file, a CSV export, `12.0` quantities, and bad cells.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brandcast.operators import identity, reports, sales
from brandcast.plans import refresh
from brandcast.sources import csv_stage

T = dt.datetime(2020, 1, 1)

FILES = [("drop/a.xlsx", 1, T, 1), ("drop/a_copy.xlsx", 1, T, 1), ("drop/b.xlsx", 1, T, 2),
         ("drop/notes.csv", 1, T, None), ("drop/C.XLSX", 1, T, 1), ("drop/sub/d.xlsx", 1, T, 1),
         ("drop/~$a.xlsx", 1, T, None)]

A_ROWS = [("1", "Alfa", "1", "CABELO", "2017-01-15", "10"),
          ("1", "Alfa", "1", "CABELO", "2017-01-15", "10"),
          ("1", "Alfa", "1", "CABELO", "2017-01-15", "5"),
          ("2", "Beta", "2", "PELE", "2017-12-31", "7")]
B_ROWS = [("1", "Alfa", "2", "PELE", "2019-01-01", "3.0"),
          ("2", "Beta", "2", "PELE", "2019-01-20", "4")]


def _rows():
    out = []
    for path, cells in (("drop/a.xlsx", A_ROWS), ("drop/a_copy.xlsx", A_ROWS),
                        ("drop/b.xlsx", B_ROWS), ("drop/C.XLSX", A_ROWS),
                        ("drop/sub/d.xlsx", A_ROWS)):
        for i, c in enumerate(cells):
            out.append((path, "Plan1", 0, i + 2, *c))
    out.append(("drop/b.xlsx", "Resumo", 1, 2, None, "TOTAL", None, None, None, "999"))
    return out


ROW_SCHEMA = ("source_file string, sheet string, sheet_index long, row_num long, "
              "brand_id string, brand string, line_id string, line string, "
              "sale_date string, quantity string")
FILE_SCHEMA = "path string, size_bytes long, modified_at timestamp, sheet_count long"


@pytest.fixture()
def drop(spark):
    files = spark.createDataFrame(FILES, FILE_SCHEMA)
    rows = spark.createDataFrame(_rows(), ROW_SCHEMA)
    return files, rows


def test_discovery_and_reports(drop):
    files, rows = drop
    assert sorted(r.path for r in sales.file_discovery(files).collect()) == [
        "drop/a.xlsx", "drop/a_copy.xlsx", "drop/b.xlsx", "drop/~$a.xlsx"]
    read = sales.first_sheet_rows(files, rows)
    assert read.count() == 10
    table = sales.sales_table(read)
    assert table.count() == 5
    assert [tuple(r) for r in reports.sales_by_month(table).collect()] == [
        (1, 2017, 15), (12, 2017, 7), (1, 2019, 7)]
    assert [tuple(r) for r in reports.sales_by_brand_line(table).collect()] == [
        ("Alfa", "CABELO", 15), ("Alfa", "PELE", 3), ("Beta", "PELE", 11)]
    assert [tuple(r) for r in reports.sales_by_brand_month(table).collect()] == [
        ("Alfa", 1, 2017, 15), ("Alfa", 1, 2019, 3), ("Beta", 12, 2017, 7), ("Beta", 1, 2019, 4)]
    assert [tuple(r) for r in reports.sales_by_line_month(table).collect()] == [
        ("CABELO", 1, 2017, 15), ("PELE", 12, 2017, 7), ("PELE", 1, 2019, 7)]
    pairs = {(r.file_a, r.file_b, r.rows) for r in sales.duplicate_workbooks(read).collect()}
    assert pairs == {("drop/a.xlsx", "drop/a_copy.xlsx", 4)}


@pytest.mark.parametrize("colliding", [False, True])
def test_duplicate_workbooks_compare_rows_not_only_digests(spark, monkeypatch, colliding):
    if colliding:
        monkeypatch.setattr(sales, "_row_digest", lambda seed: F.lit(1).cast("decimal(20,0)"))
    x, y, z = ("1", "A", "1", "L", "2020-01-01", "1"), ("1", "A", "1", "L", None, "1"), (None,) * 6
    books = {"a": [x, x, y], "b": [x, y, y], "c": [y, x, x], "d": [x, y, y], "e": [y, y, x], "f": [x, y, z],
             "g": [z, x, y], "h": [x, y], "i": [x, x, x], "j": [x, x]}
    rows = [(name, n, *cells) for name, book in books.items() for n, cells in enumerate(book)]
    got = sales.duplicate_workbooks(spark.createDataFrame(
        rows, "source_file string, row_num long, " + ", ".join(f"{c} string" for c in sales.SALES_COLUMNS)))
    assert sorted(map(tuple, got.collect())) == [
        (a, b, len(books[a])) for a in books for b in books if a < b and Counter(books[a]) == Counter(books[b])]


def test_quarantine_reasons(spark):
    # Bad cells made up for the test.
    bad = [("1", "", "1", "X", "2020-02-30", "3.7"), (None, "TOTAL GERAL", None, None, None, "9"),
           ("1", "A", "1", "X", "2020-01-01", "1")]
    rows = spark.createDataFrame([("drop/x.xlsx", i + 2, *c) for i, c in enumerate(bad)],
                                 "source_file string, row_num long, brand_id string, brand string, "
                                 "line_id string, line string, sale_date string, quantity string")
    got = {r.row_num: r.reasons for r in sales.quarantine(rows).collect()}
    assert got == {2: ["brand", "sale_date", "quantity"],
                   3: ["brand_id", "line_id", "line", "sale_date"]}


def test_strict_refresh_keeps_previous_table(spark, tmp_path):
    folder = str(tmp_path / "in")
    good = spark.createDataFrame(FILES[:3], FILE_SCHEMA)
    good.write.parquet(f"{folder}/sheet_files.parquet")
    rows = spark.createDataFrame([r for r in _rows() if r[0] in ("drop/a.xlsx", "drop/b.xlsx")],
                                 ROW_SCHEMA)
    rows.write.parquet(f"{folder}/sheet_rows.parquet")
    root = str(tmp_path / "wh")
    result = refresh.refresh_sales(spark, folder, database="golden", root=root)
    assert result.loaded
    assert spark.table("golden.sales").count() == 5
    assert spark.table("golden.sales_by_month").count() == 3

    broken = str(tmp_path / "broken")
    good.write.parquet(f"{broken}/sheet_files.parquet")
    spark.createDataFrame(_rows()[:1] + [("drop/a.xlsx", "Plan1", 0, 99, "1", "Alfa", "1",
                                          "CABELO", "2020-02-30", "1")], ROW_SCHEMA) \
        .write.parquet(f"{broken}/sheet_rows.parquet")
    with pytest.raises(refresh.RefreshRejected):
        refresh.refresh_sales(spark, broken, database="golden", root=root)
    assert spark.table("golden.sales").count() == 5

    empty = str(tmp_path / "empty")
    spark.createDataFrame([], FILE_SCHEMA).write.parquet(f"{empty}/sheet_files.parquet")
    spark.createDataFrame([], ROW_SCHEMA).write.parquet(f"{empty}/sheet_rows.parquet")
    with pytest.raises(refresh.NoWorkbooks):
        refresh.refresh_sales(spark, empty, database="golden", root=root)
    assert spark.table("golden.sales_by_brand_line").count() == 3


def test_csv_round_trip_is_exact(spark):
    # Texts made up for the test: quotes, commas, newlines, backslashes, spaces.
    rows = [("1", 'a "quoted", text', True), ("2", "line\nbreak \\N \\", False),
            ("3", "", None), ("4", None, True), ("5", "  padded  ", False), ("6", "ação", True),
            ("7", "\\N", False)]
    df = spark.createDataFrame(rows, "id string, d string, flag boolean")
    target = tempfile.mkdtemp(prefix="run-csv-")
    back = csv_stage.round_trip(df, os.path.join(target, "stage"))
    assert Counter(map(tuple, back.collect())) == Counter(rows)
    with pytest.raises(Exception):
        csv_stage.read_csv(spark, os.path.join(target, "stage"),
                           df.select("d", "id", "flag").schema).collect()


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for i, n in pairs:
        parent[find(("id", i))] = find(("name", n))
    groups = {}
    for i, n in pairs:
        groups.setdefault(find(("id", i)), set()).add(i)
    return groups


def test_brand_identity_clusters_against_union_find(spark):
    pairs = [(1, "A"), (2, "A"), (2, "B"), (3, "B"), (4, "C"), (5, "D"), (5, "C "), (6, "E"),
             (7, "F"), (8, "F"), (9, "G"), (8, "G"), (10, "A")]
    sales_rows = [(i, n, 1, "L", dt.date(2020, 1, 1), 1) for i, n in pairs]
    df = spark.createDataFrame(sales_rows, "brand_id long, brand string, line_id long, "
                                           "line string, sale_date date, quantity long")
    got = {r.brand_id: (r.cluster_id, r.ids) for r in
           identity.brand_identity_clusters(df).collect()}
    for members in _components(pairs).values():
        for i in members:
            assert got[i] == (min(members), sorted(members))


def test_brand_name_variants(spark):
    rows = [(1, "Floricário", 5), (2, "FLORICÁRIO", 3), (3, "Floricário ", 2), (4, "Lótus", 1),
            (5, "Lotus", 1)]
    df = spark.createDataFrame([(i, b, 1, "L", dt.date(2020, 1, 1), q) for i, b, q in rows],
                               "brand_id long, brand string, line_id long, line string, "
                               "sale_date date, quantity long")
    got = [tuple(r) for r in identity.brand_name_variants(df).collect()]
    assert got == [("floricário", ["FLORICÁRIO", "Floricário", "Floricário "], 10)]


def test_quarantine_refresh_counts_and_reruns(spark, tmp_path):
    from brandcast.plans import catalog

    folder = str(tmp_path / "in")
    spark.createDataFrame(FILES, FILE_SCHEMA).write.parquet(f"{folder}/sheet_files.parquet")
    bad_row = ("drop/b.xlsx", "Plan1", 0, 50, "2", "Beta", "2", "PELE", "31/12/2018", "1")
    spark.createDataFrame(_rows() + [bad_row], ROW_SCHEMA).write.parquet(
        f"{folder}/sheet_rows.parquet")
    root = str(tmp_path / "wh")
    first = refresh.refresh_sales_quarantine(spark, folder, database="golden_q", root=root)
    assert first.rows_loaded == {"sales_quarantine": 2, "sales": 5}
    reasons = sorted(tuple(r.reasons) for r in first.rejects.collect())
    assert reasons == [("(file)",), ("sale_date",)]
    before = sorted(map(tuple, catalog.read_table(spark, "golden_q", "sales").collect()))
    refresh.refresh_sales_quarantine(spark, folder, database="golden_q", root=root)
    after = sorted(map(tuple, catalog.read_table(spark, "golden_q", "sales").collect()))
    assert before == after


def test_union_by_name_fills_missing_columns(spark):
    a = spark.createDataFrame([("1", "x")], "brand_id string, brand string")
    b = spark.createDataFrame([("y", "2")], "brand string, line_id string")
    out = sales.union_by_name([a, b])
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [("1", "x", None), (None, "y", "2")], key=str)
    with pytest.raises(ValueError):
        sales.union_by_name([])


def test_csv_marker_clash_is_rewritten(spark):
    # A value equal to the first marker, made up for the test.
    rows = [("1", "\u0001empty0\u0001"), ("2", ""), ("3", None)]
    df = spark.createDataFrame(rows, "id string, d string")
    target = os.path.join(tempfile.mkdtemp(prefix="run-csv-"), "stage")
    back = csv_stage.round_trip(df, target)
    assert Counter(map(tuple, back.collect())) == Counter(rows)
