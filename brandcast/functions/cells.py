"""Column expressions for the typed load contract.

Workbook cells arrive as text. A cell is *missing* when it is NULL or empty, and
*invalid* when it is present but breaks its rule. Every rule is a built-in
expression, so checks run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers, optionally written with a zero fraction such as ``12.0``.
# ``\z`` is the very end; ``$`` would also match before a final line break.
WHOLE_PART = r"^(-?[0-9]+)(?:\.0+)?\z"
# Calendar dates written exactly as year-month-day.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_missing(cell: Column) -> Column:
    """NULL or the empty string."""
    return cell.isNull() | (cell == F.lit(""))


def parse_integer(cell: Column) -> Column:
    """The 64-bit value of an integer cell, NULL when it is not one.

    The extract yields the whole part of a matching cell and the empty
    string otherwise, which casts to NULL: one regex pass per cell.
    """
    whole = F.regexp_extract(cell, WHOLE_PART, 1)
    return whole.try_cast("bigint")


def parse_date(cell: Column) -> Column:
    """The date of an exact ``yyyy-MM-dd`` cell naming a real day, else NULL."""
    return F.when(cell.rlike(DATE_TEXT), cell.try_cast("date"))


def integer_invalid(cell: Column) -> Column:
    return ~is_missing(cell) & parse_integer(cell).isNull()


def date_invalid(cell: Column) -> Column:
    return ~is_missing(cell) & parse_date(cell).isNull()


def text_invalid(cell: Column) -> Column:
    """Text cells only need to be present."""
    return F.lit(False)


def present_but_not_date(cell: Column) -> Column:
    """A present value (the empty string included) that is not a real
    ``yyyy-MM-dd`` date."""
    return cell.isNotNull() & parse_date(cell).isNull()
