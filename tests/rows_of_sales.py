"""Typed sales rows, made up for the tests."""

from __future__ import annotations

import datetime as dt

SALES = "brand_id long, brand string, line_id long, line string, sale_date date, quantity long"


def sale(brand_id=1, brand="A", line_id=1, line="X", day=1, quantity=1, month=1, year=2020):
    return brand_id, brand, line_id, line, dt.date(year, month, day), quantity
