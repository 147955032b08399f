"""Repair quarantined sales rows whose meaning is clear.

Only cells that break the contract change: spaces around numbers and dates go,
dates in other common forms are rewritten, and a missing id or name is taken
from the sales table, where the other one of the two says which it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandcast.functions import cells
from brandcast.operators import sales

#: Dates as people and spreadsheets write them. Midnight may follow.
DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: 00:00:00)?\z"
YEAR_FIRST = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?: 00:00:00)?\z"
SERIAL = r"^[0-9]{5}\z"
#: Day 0 of spreadsheet dates.
SERIAL_START = "1899-12-30"


def _iso_date(text: Column) -> Column:
    """The date in ``text`` as yyyy-MM-dd; ``text`` itself when it is in no known form."""
    def joined(pattern: str, year: int, month: int, day: int) -> Column:
        part = lambda group, width: F.lpad(F.regexp_extract(text, pattern, group), width, "0")
        return F.when(text.rlike(pattern), F.concat_ws("-", part(year, 4), part(month, 2), part(day, 2)))

    serial = F.when(text.rlike(SERIAL), F.date_add(F.lit(SERIAL_START).cast("date"), text.try_cast("int")).cast("string"))
    return F.coalesce(joined(DAY_FIRST, 3, 2, 1), joined(YEAR_FIRST, 1, 2, 3), serial, text)


def repair_sales(quarantine: DataFrame, table: DataFrame) -> DataFrame:
    """The rows of ``quarantine`` that meet the contract after repair.

    ``table`` is the sales table. One typed row for each repaired row, with
    source_file, row_num and, as ``repaired``, the columns that had failed.
    A missing name becomes the one that most sales with its id have, ties going
    to the first in code-point order; a missing id only one that is the only id
    of its name.
    """
    failing = lambda column: F.array_contains("reasons", column)
    rows = quarantine.where("row_num IS NOT NULL")
    for column in (*sales.INTEGER_COLUMNS, *sales.DATE_COLUMNS):
        rows = rows.withColumn(column, F.when(failing(column), F.trim(column)).otherwise(F.col(column)))
    rows = rows.withColumn("sale_date", F.when(failing("sale_date"), _iso_date(F.col("sale_date")))
                           .otherwise(F.col("sale_date")))
    for id_column, name_column in (("brand_id", "brand"), ("line_id", "line")):
        pairs = table.groupBy(id_column, name_column).agg(F.count("*").alias("n"))
        names = pairs.groupBy(F.col(id_column).alias("_id")).agg(
            F.min(F.struct((-F.col("n")).alias("n"), name_column))[name_column].alias("_name"))
        ids = (pairs.groupBy(F.col(name_column).alias("_named")).agg(
            F.min(id_column).alias("_only"), F.count("*").alias("_ids")).where("_ids = 1").drop("_ids"))
        filled = lambda column, value: F.when(cells.is_missing(F.col(column)), value).otherwise(F.col(column))
        rows = (rows.join(names, cells.parse_integer(F.col(id_column)) == F.col("_id"), "left")
                .join(ids, F.col(name_column) == F.col("_named"), "left")
                .withColumns({name_column: filled(name_column, F.col("_name")),
                              id_column: filled(id_column, F.col("_only").cast("string"))})
                .drop("_id", "_name", "_named", "_only"))
    return sales.valid_typed_rows(rows, keep=("source_file", "row_num", "reasons")).select(
        "source_file", "row_num", *sales.SALES_COLUMNS, F.col("reasons").alias("repaired"))
