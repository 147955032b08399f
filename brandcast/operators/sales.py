"""The sales source: discovery, first-sheet rows, the load contract and the
sales table.

Workbooks are dropped in one folder; a listing (``sheet_files``) names them and
the decoded cells (``sheet_rows``) hold every sheet of every workbook that
opens. The sales table is every distinct, valid, typed six-tuple of the first
sheets of the discovered workbooks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandcast.functions import cells
from brandcast.functions.clock import utc_date

SALES_COLUMNS = ["brand_id", "brand", "line_id", "line", "sale_date", "quantity"]

# How each contract column is checked and typed.
INTEGER_COLUMNS = ("brand_id", "line_id", "quantity")
TEXT_COLUMNS = ("brand", "line")
DATE_COLUMNS = ("sale_date",)

DROP_FOLDER = "drop"
WORKBOOK_SUFFIX = ".xlsx"


def discovery_rule(path: Column, folder: str = DROP_FOLDER,
                   suffix: str = WORKBOOK_SUFFIX) -> Column:
    """Paths directly inside ``folder`` whose name ends in ``suffix``.

    The suffix test is case-sensitive and files in subfolders are not listed,
    like a plain directory listing filtered by extension.
    """
    prefix = folder.rstrip("/") + "/"
    name = F.substring(path, len(prefix) + 1, 1 << 30)
    return path.startswith(prefix) & ~name.contains("/") & path.endswith(suffix)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack tables, aligning columns by name and filling missing ones with NULL.

    Raises on an empty list: stacking nothing must not load an empty table.
    """
    if not frames:
        raise ValueError("no tables to stack")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def file_discovery(files: DataFrame, folder: str = DROP_FOLDER,
                   suffix: str = WORKBOOK_SUFFIX) -> DataFrame:
    """Workbooks the sales job reads: one row per discovered listing entry."""
    return (files.where(discovery_rule(F.col("path"), folder, suffix))
            .select("path",
                    F.substring_index("path", "/", -1).alias("file_name"),
                    "size_bytes", "modified_at", "sheet_count"))


def current_workbooks(versions: DataFrame) -> DataFrame:
    """(path, version_id) of the workbooks in the drop folder now.

    ``versions`` has a row (path, changed_at, version_id, deleted) for each
    upload or deletion, in any order; the latest one of each path counts.
    """
    latest = F.max(F.struct("changed_at", "version_id", "deleted")).alias("v")
    return (versions.where(discovery_rule(F.col("path"))).groupBy("path").agg(latest)
            .where("NOT v.deleted").select("path", "v.version_id"))


def sale_changes(versions: DataFrame, held: DataFrame) -> DataFrame:
    """Every sale that enters or leaves the sales table, with the version that does it.

    ``versions`` (path, changed_at, version_id) has each upload or deletion once.
    ``held`` has the distinct typed sales of each version_id. A version takes
    back what the one before it on the same path held. A sale is in the table
    while at least one current workbook holds it.
    """
    order = ["changed_at", "version_id"]
    follows = F.lead(F.struct(*order)).over(Window.partitionBy("path").orderBy(*order))
    spans = versions.where(discovery_rule(F.col("path"))).select(*order, follows.alias("end"))
    enters = F.struct(*order, F.lit(1).alias("copies"))
    leaves = F.struct("end.changed_at", "end.version_id", F.lit(-1).alias("copies"))
    steps = (held.join(spans, "version_id")
             .select(*SALES_COLUMNS, F.explode(F.array(enters, F.when(F.col("end").isNotNull(), leaves))).alias("step"))
             .where("step IS NOT NULL").select(*SALES_COLUMNS, "step.*")
             .groupBy(*SALES_COLUMNS, *order).agg(F.sum("copies").alias("copies")))
    after = F.sum("copies").over(Window.partitionBy(*SALES_COLUMNS).orderBy(*order))
    return (steps.withColumn("after", after).withColumn("before", F.col("after") - F.col("copies"))
            .where("(before > 0) <> (after > 0)")
            .select("version_id", "changed_at", F.when(F.col("after") > 0, "added").otherwise("removed").alias("change"),
                    *SALES_COLUMNS))


def first_sheet_rows(files: DataFrame, rows: DataFrame, folder: str = DROP_FOLDER,
                     suffix: str = WORKBOOK_SUFFIX) -> DataFrame:
    """Rows of the first sheet of every discovered workbook, cells as read.

    The path rule is applied to both sides so it reaches both Parquet scans;
    the semi join keeps only workbooks present in the listing. The listing is
    one row per file, so adaptive execution broadcasts it when it is small.
    """
    discovered = file_discovery(files, folder, suffix).select(
        F.col("path").alias("source_file"))
    return (rows.where((F.col("sheet_index") == 0)
                       & discovery_rule(F.col("source_file"), folder, suffix))
            .join(discovered, "source_file", "left_semi")
            .select("source_file", "row_num", *SALES_COLUMNS))


def _invalid(column: str) -> Column:
    cell = F.col(column)
    if column in INTEGER_COLUMNS:
        return cells.integer_invalid(cell)
    if column in DATE_COLUMNS:
        return cells.date_invalid(cell)
    return cells.text_invalid(cell)


def with_contract_flags(read_rows: DataFrame) -> DataFrame:
    """Add ``<column>_missing`` and ``<column>_invalid`` flags per contract column."""
    flags = []
    for column in SALES_COLUMNS:
        flags.append(cells.is_missing(F.col(column)).alias(f"{column}_missing"))
        flags.append(_invalid(column).alias(f"{column}_invalid"))
    return read_rows.select("*", *flags)


def row_is_valid(flagged: DataFrame) -> Column:
    bad = [F.col(f"{c}_missing") | F.col(f"{c}_invalid") for c in SALES_COLUMNS]
    ok = ~bad[0]
    for cond in bad[1:]:
        ok = ok & ~cond
    return ok


def typed_cells() -> list[Column]:
    """The six contract columns cast to their table types."""
    out = []
    for column in SALES_COLUMNS:
        cell = F.col(column)
        if column in INTEGER_COLUMNS:
            out.append(cells.parse_integer(cell).alias(column))
        elif column in DATE_COLUMNS:
            out.append(cells.parse_date(cell).alias(column))
        else:
            out.append(cell.alias(column))
    return out


def valid_typed_rows(read_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Read rows passing every cell rule, typed; repeats are kept."""
    flagged = with_contract_flags(read_rows)
    return flagged.where(row_is_valid(flagged)).select(*keep, *typed_cells())


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Every different row once.

    Rows are dealt out by all their columns before repeats are dropped. Sales
    compress so well that a task reads millions of them; dropping repeats while
    reading would hold them all in its memory and find few.
    """
    return rows.repartition(*rows.columns).distinct()


def sales_table(read_rows: DataFrame) -> DataFrame:
    """One row per distinct valid typed six-tuple (the sales table).

    ``12`` and ``12.0`` type to the same value, so deduplication runs after
    typing. One hash exchange on all six columns; a hot brand spreads because
    the whole tuple is the key.
    """
    return distinct_rows(valid_typed_rows(read_rows))


def quarantine(read_rows: DataFrame) -> DataFrame:
    """Read rows breaking the contract, with the failing columns in order."""
    flagged = with_contract_flags(read_rows)
    reasons = F.filter(
        F.array(*[F.when(F.col(f"{c}_missing") | F.col(f"{c}_invalid"), F.lit(c))
                  for c in SALES_COLUMNS]),
        lambda x: x.isNotNull())
    return (flagged.select("source_file", "row_num", *SALES_COLUMNS,
                           reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def quarantine_summary(read_rows: DataFrame) -> DataFrame:
    """Quarantined rows per workbook and failing column, with the row range
    they span: a worklist for fixing source files."""
    return (quarantine(read_rows)
            .select("source_file", "row_num", F.explode("reasons").alias("reason"))
            .groupBy("source_file", "reason")
            .agg(F.count("*").alias("rows"), F.min("row_num").alias("first_row"),
                 F.max("row_num").alias("last_row")))


def contract_counts(read_rows: DataFrame, files: DataFrame,
                    folder: str = DROP_FOLDER, suffix: str = WORKBOOK_SUFFIX) -> DataFrame:
    """Missing and invalid counts per contract column, plus a ``(file)`` row
    counting discovered workbooks that cannot be opened.

    One aggregate over all columns, so no check is pruned away.
    """
    flagged = with_contract_flags(read_rows)
    sums = []
    for column in SALES_COLUMNS:
        sums.append(F.sum(F.col(f"{column}_missing").cast("bigint")).alias(f"{column}_missing"))
        sums.append(F.sum(F.col(f"{column}_invalid").cast("bigint")).alias(f"{column}_invalid"))
    totals = flagged.agg(*sums)
    per_column = totals.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 F.coalesce(F.col(f"{c}_missing"), F.lit(0)).alias("missing"),
                 F.coalesce(F.col(f"{c}_invalid"), F.lit(0)).alias("invalid"))
        for c in SALES_COLUMNS])))
    unreadable = (file_discovery(files, folder, suffix)
                  .agg(F.count_if(F.col("sheet_count").isNull()).alias("missing"))
                  .select(F.lit("(file)").alias("column"), "missing",
                          F.lit(0).cast("bigint").alias("invalid")))
    return per_column.unionByName(unreadable)


def contract_violations_by_file(read_rows: DataFrame) -> DataFrame:
    """Per workbook and contract column, missing and invalid counts above zero."""
    flagged = with_contract_flags(read_rows)
    sums = []
    for column in SALES_COLUMNS:
        sums.append(F.count_if(F.col(f"{column}_missing")).alias(f"{column}_missing"))
        sums.append(F.count_if(F.col(f"{column}_invalid")).alias(f"{column}_invalid"))
    per_file = flagged.groupBy("source_file").agg(*sums)
    unpivot = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}_missing").alias("missing"),
                 F.col(f"{c}_invalid").alias("invalid"))
        for c in SALES_COLUMNS]))
    return (per_file.select("source_file", unpivot)
            .where((F.col("missing") > 0) | (F.col("invalid") > 0)))


def distinct_raw_rows(read_rows: DataFrame) -> DataFrame:
    """Distinct six-cell combinations before typing; NULL equals NULL."""
    return distinct_rows(read_rows.select(*SALES_COLUMNS))


def row_counts(files: DataFrame, read_rows: DataFrame, folder: str = DROP_FOLDER,
               suffix: str = WORKBOOK_SUFFIX) -> DataFrame:
    """The counts the load logs: files, undecodable files, rows read, valid and loaded."""
    found = file_discovery(files, folder, suffix).agg(
        F.count("*").alias("workbooks"),
        F.count_if(F.col("sheet_count").isNull()).alias("undecodable"))
    flagged = with_contract_flags(read_rows)
    # One-row aggregates over the rows, attached as scalar subqueries.
    read = flagged.agg(F.struct(F.count("*").alias("rows_read"),
                                F.count_if(row_is_valid(flagged)).alias("rows_valid"))).scalar()
    loaded = sales_table(read_rows).agg(F.count("*")).scalar()
    return found.select("workbooks", "undecodable",
                        read.getField("rows_read").alias("rows_read"),
                        read.getField("rows_valid").alias("rows_valid"),
                        loaded.alias("rows_loaded"))


def workbook_row_counts(files: DataFrame, read_rows: DataFrame,
                        folder: str = DROP_FOLDER, suffix: str = WORKBOOK_SUFFIX) -> DataFrame:
    """Per discovered workbook: rows read, valid rows and units, dates covered."""
    flagged = with_contract_flags(read_rows)
    valid = row_is_valid(flagged)
    typed = flagged.select("source_file", valid.alias("valid"), *typed_cells())
    per_file = typed.groupBy("source_file").agg(
        F.count("*").alias("rows_read"),
        F.count_if("valid").alias("rows_valid"),
        F.sum(F.when(F.col("valid"), F.col("quantity"))).alias("units_valid"),
        F.min(F.when(F.col("valid"), F.col("sale_date"))).alias("first_sale"),
        F.max(F.when(F.col("valid"), F.col("sale_date"))).alias("last_sale"))
    return (file_discovery(files, folder, suffix).select("path")
            .join(per_file.withColumnRenamed("source_file", "path"), "path", "left")
            .select("path",
                    F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
                    F.coalesce("rows_valid", F.lit(0)).cast("bigint").alias("rows_valid"),
                    F.coalesce("units_valid", F.lit(0)).cast("bigint").alias("units_valid"),
                    "first_sale", "last_sale"))


def late_workbooks(files: DataFrame, read_rows: DataFrame, grace_days: int = 31,
                   folder: str = DROP_FOLDER, suffix: str = WORKBOOK_SUFFIX) -> DataFrame:
    """Workbooks that arrived more than ``grace_days`` after the end of the
    month of their latest valid sale."""
    latest = (valid_typed_rows(read_rows, keep=("source_file",))
              .groupBy("source_file").agg(F.max("sale_date").alias("last_sale")))
    listed = file_discovery(files, folder, suffix).select(
        F.col("path").alias("source_file"), "modified_at")
    return (latest.join(listed, "source_file")
            .select(F.col("source_file").alias("path"),
                    F.trunc("last_sale", "month").alias("last_sale_month"),
                    "modified_at",
                    F.datediff(utc_date(F.col("modified_at")), F.last_day("last_sale"))
                    .cast("bigint").alias("days_late"))
            .where(F.col("days_late") > grace_days))


def duplicate_sales_rows(read_rows: DataFrame) -> DataFrame:
    """Typed six-tuples occurring in two or more valid read rows.

    Rows are dealt out by the tuple first, as in ``distinct_rows``.
    """
    return (valid_typed_rows(read_rows, keep=("source_file",))
            .repartition(*SALES_COLUMNS).groupBy(*SALES_COLUMNS)
            .agg(F.count("*").alias("occurrences"),
                 F.count_distinct("source_file").alias("workbooks"))
            .where(F.col("occurrences") >= 2))


def _row_digest(seed: str) -> Column:
    """A 64-bit digest of the six raw cells; NULL flags keep positions apart."""
    parts = [F.lit(seed)]
    for column in SALES_COLUMNS:
        parts += [F.col(column), F.col(column).isNull()]
    return F.xxhash64(*parts).cast("decimal(20,0)")


def _differing(pairs: DataFrame, read_rows: DataFrame) -> DataFrame:
    """The ``pairs`` (file_a, file_b) in which some row occurs more often in one
    workbook than in the other."""
    end = lambda name, sign: F.struct(F.col(name).alias("source_file"), F.lit(sign).alias("more"))
    ends = pairs.select("file_a", "file_b", F.inline(F.array(end("file_a", 1), end("file_b", -1))))
    return (read_rows.join(ends, "source_file").groupBy("file_a", "file_b", *SALES_COLUMNS)
            .agg(F.sum("more").alias("more")).where("more <> 0").select("file_a", "file_b").distinct())


def duplicate_workbooks(read_rows: DataFrame) -> DataFrame:
    """Pairs of workbooks whose rows are equal as multisets of the six cells.

    Candidates share an order-free fingerprint: the row count and two sums of
    64-bit row digests. Each is compared with the first candidate of its
    fingerprint by the counts of every distinct row. Those equal to it are
    equal to each other. The rest, which only colliding digests leave over, is
    compared pair by pair. No workbook's rows are ever gathered in one place.
    """
    prints = (read_rows.groupBy("source_file")
              .agg(F.count("*").alias("rows"),
                   F.sum(_row_digest("a")).alias("digest_a"),
                   F.sum(_row_digest("b")).alias("digest_b")))
    same_print = ["rows", "digest_a", "digest_b"]
    first = prints.groupBy(*same_print).agg(F.min("source_file").alias("first"), F.count("*").alias("files"))
    files = prints.join(first.where("files > 1"), same_print).select("source_file", "first", "rows")
    differing = _differing(files.where("source_file <> first").select(
        F.col("first").alias("file_a"), F.col("source_file").alias("file_b")), read_rows).select(
            F.col("file_b").alias("source_file"))

    def pairs(of: DataFrame) -> DataFrame:
        left, right = (of.select("first", "rows", F.col("source_file").alias(name)) for name in ("file_a", "file_b"))
        return left.join(right, ["first", "rows"]).where("file_a < file_b").select(
            "file_a", "file_b", F.col("rows").cast("bigint").alias("rows"))

    left_over = pairs(files.join(differing, "source_file", "left_semi"))
    return pairs(files.join(differing, "source_file", "left_anti")).unionByName(
        left_over.join(_differing(left_over, read_rows), ["file_a", "file_b"], "left_anti"))
