"""Decode ``.xlsx`` workbooks into sheet rows on executors.

The drop folder is listed with the ``binaryFile`` source (top-level files
whose name ends in ``.xlsx``, case-sensitive); each task decodes its files
with ``zipfile`` and an XML parser inside ``mapInArrow`` and yields one row
per spreadsheet row, cells as text. A sheet is read row by row, so memory holds
the packed file, its shared strings and some thousand rows, however long it is:

* sheets in workbook order; by default only the first one;
* shared strings, inline strings, formula results, booleans and numbers;
  whole numbers without a fraction (``12``, not ``12.0``);
* cells with a date format become ``yyyy-MM-dd`` (1900 and 1904 systems), and
  so do dates stored as ISO text;
* ``_x000D_`` and the like in strings stand for the character with that code;
* columns are bound by the header text of row 1, through a rename map;
  an empty cell, or a column the workbook lacks, is NULL.

A file that cannot be decoded fails the job with its path.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from decimal import Decimal
from functools import lru_cache
from itertools import islice
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brandcast.session import ship_package

# Header text of the sales workbooks and the column each one fills.
SALES_HEADERS = {"ID_MARCA": "brand_id", "MARCA": "brand", "ID_LINHA": "line_id",
                 "LINHA": "line", "DATA_VENDA": "sale_date", "QTD_VENDA": "quantity"}

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
REL_ID = "{%s}id" % NS["r"]

# Built-in number formats that show dates (ECMA-376, part 1, 18.8.30).
BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}

CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
# A character that XML cannot hold, written by its UTF-16 code (ST_Xstring).
ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")

#: Rows of a sheet that a task hands on at once.
ROWS_AT_ONCE = 5_000
#: Rows of a workbook that a task keeps until it has read the workbook to its end.
ROWS_HELD = 20_000


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _is_date_code(code: str) -> bool:
    cleaned = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return any(ch in cleaned for ch in "dmy")


def _unescaped(text: str) -> str:
    if "_x" not in text:
        return text
    plain = ESCAPED.sub(lambda code: chr(int(code[1], 16)), text)
    # Characters beyond 16 bits are written as two codes.
    return plain.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _text_of(node) -> str:
    """The text of a string item: plain, or in formatted runs. Phonetic hints
    (``rPh``) are no part of it."""
    return _unescaped("".join(t.text or "" for t in node.findall("m:t", NS) + node.findall("m:r/m:t", NS)))


def _number_text(raw: str) -> str:
    """A number with every stored digit; whole ones without a fraction."""
    if raw.isdecimal() and raw.isascii() and raw[0] != "0":
        return raw
    value = Decimal(raw)
    return str(int(value)) if value == value.to_integral_value() else f"{value.normalize():f}"


@lru_cache(1_000)
def _serial_date(raw: str, date1904: bool) -> str:
    days = int(float(raw))
    if date1904:
        return (dt.date(1904, 1, 1) + dt.timedelta(days)).isoformat()
    # The 1900 system counts a 29 February 1900 that never was.
    return (dt.date(1899, 12, 30 + (days < 60)) + dt.timedelta(days)).isoformat()


def _sheet_paths(zf: zipfile.ZipFile) -> tuple[list[tuple[str, str]], bool]:
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = workbook.find("m:workbookPr", NS)
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", NS)}
    sheets = []
    for sheet in workbook.find("m:sheets", NS).findall("m:sheet", NS):
        target = targets[sheet.get(REL_ID)].lstrip("/")
        sheets.append((sheet.get("name"), target if target.startswith("xl/") else "xl/" + target))
    return sheets, date1904


def _styles(zf: zipfile.ZipFile) -> list[bool]:
    """For each cell style index, whether it shows a date."""
    if "xl/styles.xml" not in zf.namelist():
        return []
    styles = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {}
    formats = styles.find("m:numFmts", NS)
    if formats is not None:
        for fmt in formats.findall("m:numFmt", NS):
            custom[int(fmt.get("numFmtId"))] = fmt.get("formatCode") or ""
    out = []
    xfs = styles.find("m:cellXfs", NS)
    for xf in (xfs.findall("m:xf", NS) if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        out.append(fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_code(custom[fid])))
    return out


def _elements(zf: zipfile.ZipFile, path: str, tag: str) -> Iterator[ET.Element]:
    """The elements ``tag`` of an XML file, one by one; each is emptied and let
    go when the next one is asked for."""
    name, parents = f"{{{NS['m']}}}{tag}", []
    with zf.open(path) as stream:
        for event, element in ET.iterparse(stream, ("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == name:
                yield element
                parents[-1].remove(element)


def _value_text(kind: str, raw: str, is_date: bool, shared: list[str], date1904: bool) -> str | None:
    """The text of a cell with the stored value ``raw``."""
    if kind == "s":
        return shared[int(raw)]
    if kind == "e":
        return None
    if kind == "str":
        return _unescaped(raw)
    if kind == "b":
        return "True" if raw == "1" else "False"
    if kind == "d":
        return raw.strip().split("T")[0]
    return _serial_date(raw, date1904) if is_date else _number_text(raw)


def _sheet_cells(zf: zipfile.ZipFile, path: str, shared: list[str], date_styles: list[bool],
                 date1904: bool) -> Iterator[tuple[int, dict[int, str]]]:
    """The number and the cells of every row of a sheet, by column.

    Cells are taken from the parser's events: building an element for each
    would take most of the time.
    """
    row_tag, cell_tag, value_tag, inline_tag, text_tag, hint_tag = (
        f"{NS['m']} {tag}" for tag in ("row", "c", "v", "is", "t", "rPh"))
    dates = {str(i) for i, is_date in enumerate(date_styles) if is_date}
    columns: dict[str, int] = {}
    done: list[tuple[int, dict[int, str]]] = []
    row_num, column, values, cell, value, inline, hints = 0, -1, {}, {}, None, None, 0
    text: list[str] = []
    parser = expat.ParserCreate(namespace_separator=" ")
    parser.buffer_text = True

    def start(tag: str, attributes: dict[str, str]) -> None:
        nonlocal row_num, column, values, cell, value, inline, hints
        if tag == cell_tag:
            cell, value, inline = attributes, None, None
            # Without a reference, a row or cell follows the one before it.
            ref = attributes.get("r")
            if ref:
                letters = ref.rstrip("0123456789")
                if letters not in columns:
                    columns[letters] = _column_index(CELL_REF.match(ref).group(1))
                column = columns[letters]
            else:
                column += 1
        elif tag == value_tag or tag == text_tag and inline is not None and not hints:
            text.clear()
        elif tag == row_tag:
            row_num, column, values = int(attributes.get("r") or row_num + 1), -1, {}
        elif tag == inline_tag:
            inline = []
        elif tag == hint_tag:
            hints += 1

    def end(tag: str) -> None:
        nonlocal value, hints
        if tag == value_tag:
            value = "".join(text)
        elif tag == cell_tag:
            kind, found = cell.get("t", "n"), None
            if kind == "inlineStr" and inline is not None:
                found = _unescaped("".join(inline))
            elif value and kind != "inlineStr":
                found = _value_text(kind, value, cell.get("s", "0") in dates, shared, date1904)
            if found is not None:
                values[column] = found
        elif tag == row_tag:
            done.append((row_num, values))
        elif tag == text_tag and inline is not None and not hints:
            inline.extend(text)
        elif tag == hint_tag:
            hints -= 1

    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, text.append
    with zf.open(path) as stream:
        more = True
        while more:
            data = stream.read(1 << 16)
            more = bool(data)
            parser.Parse(data, not more)
            yield from done
            done.clear()


def decode_workbook(content: bytes, all_sheets: bool = False) -> Iterator[tuple]:
    """Yield (sheet, sheet_index, row_num, {header: text}) for every data row."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    sheets, date1904 = _sheet_paths(zf)
    shared = []
    if "xl/sharedStrings.xml" in zf.namelist():
        shared = [_text_of(item) for item in _elements(zf, "xl/sharedStrings.xml", "si")]
    date_styles = _styles(zf)
    for index, (name, path) in enumerate(sheets if all_sheets else sheets[:1]):
        headers: dict[int, str] = {}
        first = None
        for row_num, values in _sheet_cells(zf, path, shared, date_styles, date1904):
            first = first or row_num
            if row_num == first:
                headers = values
                continue
            yield name, index, row_num, {headers[c]: t for c, t in values.items() if c in headers}


def _checked_parts(content: bytes, all_sheets: bool, rows_at_once: int,
                   rows_held: int = ROWS_HELD) -> Iterator[list[tuple]]:
    """The rows of a workbook in parts. It is read to its end first, so that one
    broken further down gives no rows; only rows beyond ``rows_held`` are read again."""
    rows = decode_workbook(content, all_sheets)
    held = list(islice(rows, rows_held))
    if len(held) == rows_held:
        for _ in rows:
            pass
        rows = islice(decode_workbook(content, all_sheets), rows_held, None)
    for at in range(0, len(held), rows_at_once):
        yield held[at:at + rows_at_once]
    while part := list(islice(rows, rows_at_once)):
        yield part


def decode_contents(files: DataFrame, headers: dict[str, str] | None = None,
                    all_sheets: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sheet rows of workbooks given as rows (path, content, and ``keep``).

    A workbook that cannot be decoded gives one row with only ``source_file``,
    ``keep`` and ``error``, which is NULL in all other rows. Each workbook file
    must fit in one task.
    """
    ship_package(files.sparkSession)
    headers = headers or SALES_HEADERS
    files = files.select(F.col("path").alias("source_file"), *keep, "content")
    cells = StructType.fromDDL(", ".join(["sheet string", "sheet_index bigint", "row_num bigint",
                                          *[f"{c} string" for c in headers.values()], "error string"]))
    types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * (len(headers) + 1)]

    def rows_of(content: bytes) -> Iterator[list[tuple]]:
        try:
            for part in _checked_parts(content, all_sheets, ROWS_AT_ONCE):
                yield [(sheet, index, row_num, *[found.get(h) for h in headers], None)
                       for sheet, index, row_num, found in part]
        except Exception as exc:
            yield [(*[None] * (len(types) - 1), f"{type(exc).__name__}: {exc}")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, content in enumerate(batch.column("content")):
                for rows in rows_of(content.as_py()):
                    same = [c.take(pa.array([i] * len(rows))) for c in batch.columns[:-1]]
                    yield pa.RecordBatch.from_arrays(
                        same + [pa.array(x, t) for x, t in zip(zip(*rows), types)],
                        [*batch.schema.names[:-1], *cells.names])

    return files.mapInArrow(decode, StructType(files.schema.fields[:-1] + cells.fields))


def list_workbooks(spark: SparkSession, folder: str, suffix: str = ".xlsx") -> DataFrame:
    """Top-level files of ``folder`` ending in ``suffix`` (case-sensitive)."""
    return (spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*{suffix}")
            .where(F.col("path").endswith(suffix)))


def decode_workbooks(spark: SparkSession, root: str, folder: str = "drop",
                     headers: dict[str, str] | None = None,
                     all_sheets: bool = False) -> DataFrame:
    """Sheet rows of every workbook directly in ``root/folder``.

    ``source_file`` is the path relative to ``root`` (``drop/NAME.xlsx``).
    Files are spread one per task slot; a workbook must fit in one task.
    """
    files = list_workbooks(spark, f"{root.rstrip('/')}/{folder}")
    start = len(_qualified(spark, root).rstrip("/")) + 2
    rows = decode_contents(files.select(F.substring("path", start, 1 << 30).alias("path"), "content"),
                           headers, all_sheets)
    failed = F.raise_error(F.concat(F.lit("cannot decode workbook "), "source_file", F.lit(": "), "error"))
    return rows.where(F.when(F.col("error").isNull(), True).otherwise(failed.cast("boolean"))).drop("error")


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toString())
