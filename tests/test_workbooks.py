"""Workbooks written by hand, as other programs write them."""

from __future__ import annotations

import io
import tracemalloc
import zipfile

import pytest

from brandcast.sources import workbooks
from brandcast.sources.workbooks import decode_contents, decode_workbook

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def workbook(rows, strings="", date1904=""):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/'
                    f'relationships"><workbookPr {date1904}/><sheets><sheet name="S" r:id="a"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                    'relationships"><Relationship Id="a" Target="worksheets/s.xml"/></Relationships>')
        zf.writestr("xl/styles.xml", f'<styleSheet {MAIN}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        zf.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{strings}</sst>")
        zf.writestr("xl/worksheets/s.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


def test_rows_without_references_phonetic_hints_and_long_numbers():
    strings = '<si><t>A</t></si><si><r><t>A</t></r><r><t>B</t></r><rPh sb="0" eb="1"><t>xx</t></rPh></si>'
    rows = ('<row><c t="s"><v>0</v></c><c t="inlineStr"><is><t>N</t></is></c></row>'
            '<row><c t="s"><v>1</v></c><c><v>12345678901234567</v></c></row>'
            '<row><c r="B3"><v>1.50</v></c></row><row><c t="str"><f>1+1</f><v>2</v></c><c s="1"><v>1</v></c></row>')
    got = [(n, cells) for _, _, n, cells in decode_workbook(workbook(rows, strings, 'date1904="1"'))]
    assert got == [(2, {"A": "AB", "N": "12345678901234567"}), (3, {"N": "1.5"}), (4, {"A": "2", "N": "1904-01-02"})]


def cells_of(rows, strings=""):
    return [cells for *_, cells in decode_workbook(workbook(rows, strings))]


def test_iso_dates_and_escaped_characters():
    # The last text spells out an escape, which must stay as it is.
    strings = ("<si><t>A</t></si><si><t>a_x000D_b_x000a_</t></si><si><t>_xD83D__xDE00__x005F_x000D_</t></si>"
               "<si><r><t>no_x00</t></r><r><t>G0_</t></r></si>")
    rows = ('<row><c t="s"><v>0</v></c></row>'
            '<row><c t="d"><v>2020-02-29</v></c></row><row><c t="d" s="1"><v>2020-03-01T00:00:00.000</v></c></row>'
            + "".join(f'<row><c t="s"><v>{i}</v></c></row>' for i in (1, 2, 3))
            + '<row><c t="str"><v>f_x0009_</v></c></row><row><c t="inlineStr"><is><t>i_x0009_</t></is></c></row>'
            '<row><c t="e"><v>#N/A</v></c></row><row><c t="d"/></row><row><c t="b"><v>1</v></c></row>')
    assert [c.get("A") for c in cells_of(rows, strings)] == [
        "2020-02-29", "2020-03-01", "a\rb\n", "\U0001F600_x000D_", "no_x00G0_", "f\t", "i\t", None, None, "True"]


def long_sheet(rows, end=""):
    return workbook('<row><c t="inlineStr"><is><t>ID_MARCA</t></is></c></row>'
                    + "".join(f"<row><c><v>{i}</v></c></row>" for i in range(rows)) + end)


def test_memory_does_not_grow_with_the_rows():
    peaks = []
    for rows in (2_000, 60_000):
        content = long_sheet(rows)
        tracemalloc.start()
        assert sum(1 for _ in decode_workbook(content)) == rows
        peaks.append(tracemalloc.get_traced_memory()[1] - len(content))
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]


def test_a_workbook_is_read_once_unless_it_is_long(monkeypatch):
    reads, decode = [], workbooks.decode_workbook
    monkeypatch.setattr(workbooks, "decode_workbook", lambda *a: reads.append(1) or decode(*a))
    for rows, times in ((9, 1), (10, 2), (25, 2)):
        reads.clear()
        parts = list(workbooks._checked_parts(long_sheet(rows), False, 4, 10))
        assert [row[2] for part in parts for row in part] == list(range(2, rows + 2))
        assert max(map(len, parts)) <= 4 and len(reads) == times


@pytest.mark.parametrize("end", ["", "<row><c><v>no number</v></c></row>"])
def test_workbooks_of_several_parts(spark, end):
    rows = 2 * workbooks.ROWS_AT_ONCE + 3
    files = spark.createDataFrame([("long", long_sheet(rows, end)), ("short", long_sheet(2))],
                                  "path string, content binary")
    got = decode_contents(files).groupBy("source_file").agg({"row_num": "count", "brand_id": "max", "error": "count"})
    found = {r[0]: tuple(r)[1:] for r in got.select(
        "source_file", "count(row_num)", "count(error)").collect()}
    assert found == {"long": (0, 1) if end else (rows, 0), "short": (2, 0)}
