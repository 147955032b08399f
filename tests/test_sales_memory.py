"""Repeated sales are dropped where all rows of a tuple meet, not while reading."""

from __future__ import annotations

import pytest

from brandcast.operators import sales
from brandcast.streaming import sales_files, snapshots
from rows_of_sales import SALES, sale

CELLS = "source_file string, row_num bigint, brand_id string, brand string, line_id string, line string, " \
        "sale_date string, quantity string"
# Made-up rows.
READ = [(f, n, "1", "Alfa", "1", "Soap", "2020-01-02", q) for f, n, q in [
    ("drop/a.xlsx", 2, "3"), ("drop/a.xlsx", 3, "3.0"), ("drop/b.xlsx", 2, "3"), ("drop/b.xlsx", 3, None), ("drop/c.xlsx", 2, None)]]


def aggregates_before_moving(df, capsys) -> bool:
    """Whether the plan holds an aggregate below its lowest exchange."""
    df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" in plan
    return "Aggregate" in plan[plan.rindex("Exchange"):]


@pytest.mark.parametrize("job, rows", [(sales.distinct_raw_rows, 3), (sales.sales_table, 1), (sales.duplicate_sales_rows, 1)])
def test_repeats_are_dropped_after_dealing_out(spark, capsys, job, rows):
    got = job(spark.createDataFrame(READ, CELLS))
    assert not aggregates_before_moving(got, capsys)
    assert got.count() == rows


def test_counts_of_repeated_sales(spark):
    (row,) = sales.duplicate_sales_rows(spark.createDataFrame(READ, CELLS)).collect()
    assert (row.occurrences, row.workbooks) == (3, 2)


def test_streamed_table(spark, capsys, tmp_path):
    rows = spark.createDataFrame([sale(quantity=1), sale(quantity=1), sale(quantity=2)], SALES)
    for batch in (0, 1):
        snapshots.write_batch_log(rows, f"{tmp_path}/table", batch)
    got = sales_files.current_table(spark, str(tmp_path))
    assert not aggregates_before_moving(got, capsys)
    assert got.count() == 2
