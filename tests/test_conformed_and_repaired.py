"""Conformed names, repaired rows and replayed forecasts against plain Python.

All brands, lines and cells are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from brandcast.operators import identity, reports, sales
from brandcast.plans import catalog, refresh, sales_jobs
from rows_of_sales import SALES, sale


def conformed(rows):
    """The same by repeated merging of groups."""
    found = {}
    for at in (0, 2):
        groups = []
        for row in rows:
            ids, names = {row[at]}, Counter([row[at + 1]])
            for group in [g for g in groups if row[at] in g[0] or row[at + 1] in g[1]]:
                groups.remove(group)
                ids |= group[0]
                names += group[1]
            groups.append((ids, names))
        for ids, names in groups:
            name = min(names, key=lambda n: (-names[n], n))
            found.update({(at, i): (min(ids), name) for i in ids})
    return {(*found[0, r[0]], *found[2, r[2]], *r[4:]) for r in rows}


def test_conformed_sales(spark):
    rows = {sale(brand_id=b, brand=n, line_id=k, line=m, day=d, quantity=q) for b, n, k, m, d, q in [
        (7, "A", 1, "X", 1, 5), (3, "A", 1, "Y", 1, 5), (3, "B", 2, "Y", 2, 5), (9, "B", 2, "Y", 3, 5),
        (4, "C", 1, "X", 1, 5), (4, "D", 5, "Z", 1, 5), (8, "É", 5, "Z", 1, 1), (8, "É", 5, "Z", 1, 2)]}
    got = identity.conformed_sales(spark.createDataFrame(list(rows), SALES)).collect()
    assert Counter(map(tuple, got)) == Counter(conformed(rows))
    assert identity.conformed_sales(spark.createDataFrame([], SALES)).collect() == []


def test_conforming_deals_sales_out_by_all_columns(spark, capsys):
    """A few lines must not decide how many tasks drop the repeats."""
    rows = [sale(line_id=k % 2, line=f"L{k % 2}", quantity=k) for k in range(20)]
    identity.conformed_sales(spark.createDataFrame(rows, SALES)).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "SortMergeJoin" not in plan


def test_conformed_table_over_the_input(spark, sf001, tmp_path):
    table = sales_jobs.sales_table(spark, sf001)
    loaded = refresh.refresh_conformed_sales(table, "conformed_test", root=str(tmp_path))
    got = spark.read.parquet(loaded.location)
    assert Counter(map(tuple, got.collect())) == Counter(conformed([tuple(r) for r in table.collect()]))
    assert catalog.read_table(spark, "conformed_test", "sales_by_brand_month").count() >= got.select("brand").distinct().count()


GOOD = ("1", "Alfa", "1", "Soap", "2020-01-02", "3")
# Cells that break the contract, and what they become; None stays in quarantine.
REPAIRS = [
    ({"brand_id": " 1 ", "quantity": "4 "}, {"quantity": 4}),
    ({"sale_date": "2/1/2020"}, {}), ({"sale_date": " 02/01/2020 00:00:00"}, {}), ({"sale_date": "2020-1-2"}, {}),
    ({"sale_date": "2020-01-02 00:00:00"}, {}), ({"sale_date": "43832"}, {}),
    ({"sale_date": "31/02/2020"}, None), ({"sale_date": "2/1/20"}, None), ({"sale_date": "2020-01-02 10:00:00"}, None),
    ({"brand": None}, {}), ({"brand": "", "brand_id": "1.0"}, {}), ({"brand": None, "brand_id": "99"}, None),
    ({"brand_id": None}, {}), ({"brand_id": "  "}, {}), ({"brand_id": "", "brand": "Twice"}, None),
    ({"brand_id": None, "brand": None}, None), ({"line": "", "brand": None}, {}), ({"line_id": ""}, {}),
    ({"line_id": None, "line": "soap"}, None), ({"quantity": "3.7"}, None), ({"quantity": None, "brand": None}, None),
]


def test_repaired_rows(spark, tmp_path):
    valid = [GOOD, ("1", "Alfa", "1", "Soap", "2020-01-03", "3"), ("1", "Aalfa", "1", "Soap", "2020-01-03", "3"),
             ("5", "Twice", "1", "Soap", "2020-01-02", "3"), ("6", "Twice", "1", "Soap", "2020-01-02", "3")]
    bad = [tuple({**dict(zip(sales.SALES_COLUMNS, GOOD)), **cells}.values()) for cells, _ in REPAIRS]
    rows = spark.createDataFrame([("f", n, *cells) for n, cells in enumerate(bad + valid)],
                                 "source_file string, row_num long, " + ", ".join(f"{c} string" for c in sales.SALES_COLUMNS))
    got = {r.row_num: r for r in refresh.repair_quarantine(rows, "repair_test", root=str(tmp_path)).collect()}
    typed = dict(zip(sales.SALES_COLUMNS, (1, "Alfa", 1, "Soap", dt.date(2020, 1, 2), 3)))
    assert set(got) == {n for n, (_, fixed) in enumerate(REPAIRS) if fixed is not None}
    for n, row in got.items():
        assert {c: row[c] for c in typed} == typed | REPAIRS[n][1], n
        assert set(row.repaired) <= set(REPAIRS[n][0]) and row.repaired
    left = catalog.read_table(spark, "repair_test", "sales_quarantine").collect()
    assert {r.row_num for r in left} == {n for n, (_, fixed) in enumerate(REPAIRS) if fixed is None}
    assert catalog.read_table(spark, "repair_test", "sales").count() == len(valid) + 1
    assert catalog.read_table(spark, "repair_test", "sales_by_month").first().units == 3 * 5 + 4


def test_replayed_forecasts(spark):
    rows = [sale(brand="steady", day=d, quantity=10, month=m, year=y) for y in (2018, 2019, 2020) for m in range(1, 13)
            for d in (1, 2)]
    rows += [sale(brand="season", day=1, month=m, year=y, quantity=100 if m == 12 else 10)
             for y in (2018, 2019, 2020) for m in range(1, 13)]
    rows += [sale(brand="new", day=1, month=8, year=2020, quantity=7), sale(brand="new", day=1, month=9, year=2020, quantity=9)]
    table = spark.createDataFrame(rows, SALES)
    units = defaultdict(int)
    for r in rows:
        units[r[1], r[4].year * 12 + r[4].month - 1] += r[5]
    got = reports.forecast_backtest(table).collect()
    keys = {(r.brand, r.cutoff, r.sale_year, r.sale_month) for r in got}
    last, expected = 2020 * 12 + 11, set()
    for brand in ("steady", "season", "new"):
        first = min(t for b, t in units if b == brand)
        for cutoff in range(last - 11, last + 1):
            expected |= {(brand, dt.date(cutoff // 12, cutoff % 12 + 1, 1), t // 12, t % 12 + 1)
                         for t in range(cutoff, min(cutoff + 6, last + 1)) if first < cutoff}
    assert keys == expected and len(got) == len(keys)
    for r in got:
        t = r.sale_year * 12 + r.sale_month - 1
        assert (r.actual_units, r.last_year_units) == (units[r.brand, t], units[r.brand, t - 12])
        if r.brand == "steady":
            assert r.forecast_units == pytest.approx(20)
    new = {r.forecast_units for r in got if r.brand == "new" and r.cutoff == dt.date(2020, 10, 1)}
    assert new == {8.0}
    december = [r.forecast_units for r in got if r.brand == "season" and r.sale_month == 12]
    assert min(december) > 80

    # What is sold from a cutoff on does not change its forecast.
    later = reports.forecast_backtest(table.selectExpr(
        "brand_id", "brand", "line_id", "line", "sale_date",
        "IF(sale_date >= '2020-06-01', quantity * 3, quantity) AS quantity")).collect()
    early = lambda found: {tuple(r)[:5] for r in found if r.cutoff <= dt.date(2020, 6, 1)}
    assert early(later) == early(got)
