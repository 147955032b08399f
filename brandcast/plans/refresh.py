"""Refresh pipelines: check, load and publish.

* ``refresh_sales``: discover workbooks, read first sheets, check the
  contract and, only when every count is zero, replace the sales table and
  publish the four report views.
* ``refresh_sales_quarantine``: load every valid distinct row, set the rest
  aside with their reasons, replace the table and publish the views.
* ``refresh_drop_folder``: the same from raw workbooks, uploaded and deleted.
* ``refresh_shows`` / ``refresh_episodes``: check the final response of every
  request strictly and replace the table only if all pass; the episode
  refresh also publishes the mention view.
* ``refresh_episodes_lenient``: skip failed responses, keep what parsed.

Checks are one aggregate each; the decision to load reads a handful of
counts on the driver, never data rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandcast.functions import cells
from brandcast.functions.responses import EPISODES, SEARCH, Endpoint
from brandcast.operators import identity, mentions, repair, sales
from brandcast.operators.episodes import latest_version
from brandcast.operators.responses import final_rows, item_rows
from brandcast.plans import catalog
from brandcast.sources import csv_stage, tables, workbooks
from brandcast.session import shared_path, staged

SALES_DATABASE = "sales"
SALES_TABLE = "sales"
PODCAST_DATABASE = "podcasts"
SHOWS_TABLE = "shows"
EPISODES_TABLE = "episodes"
MENTION_VIEW = "brand_mentions_main"
MERGED_EPISODES_VIEW = "merged_episodes"


class RefreshRejected(RuntimeError):
    """A strict refresh found contract violations and wrote nothing."""

    def __init__(self, message: str, checks: DataFrame):
        super().__init__(message)
        self.checks = checks


class NoWorkbooks(RuntimeError):
    """No workbook was discovered; loading would wipe the table."""


@dataclass
class RefreshResult:
    checks: DataFrame | None
    loaded: bool
    location: str | None = None
    rejects: DataFrame | None = None
    rows_loaded: dict | None = None


# Report views over the sales table, as stored in the catalog.
SALES_VIEWS = {
    "sales_by_month": (
        "SELECT CAST(month(sale_date) AS BIGINT) AS sale_month, "
        "CAST(year(sale_date) AS BIGINT) AS sale_year, CAST(SUM(quantity) AS BIGINT) AS units "
        "FROM {table} GROUP BY year(sale_date), month(sale_date) "
        "ORDER BY sale_year, sale_month"),
    "sales_by_brand_line": (
        "SELECT brand, line, CAST(SUM(quantity) AS BIGINT) AS units FROM {table} "
        "GROUP BY brand, line ORDER BY brand, line"),
    "sales_by_brand_month": (
        "SELECT brand, CAST(month(sale_date) AS BIGINT) AS sale_month, "
        "CAST(year(sale_date) AS BIGINT) AS sale_year, CAST(SUM(quantity) AS BIGINT) AS units "
        "FROM {table} GROUP BY brand, year(sale_date), month(sale_date) "
        "ORDER BY brand, sale_year, sale_month"),
    "sales_by_line_month": (
        "SELECT line, CAST(month(sale_date) AS BIGINT) AS sale_month, "
        "CAST(year(sale_date) AS BIGINT) AS sale_year, CAST(SUM(quantity) AS BIGINT) AS units "
        "FROM {table} GROUP BY line, year(sale_date), month(sale_date) "
        "ORDER BY line, sale_year, sale_month"),
}


def mention_view_sql(table: str, pattern: str = mentions.MAIN_PATTERN,
                     ignore_case: bool = True) -> str:
    regex = ("(?iu)" + pattern) if ignore_case else pattern
    return f"SELECT * FROM {table} WHERE description RLIKE {catalog.sql_string(regex)}"


def _qualified(database: str, table: str) -> str:
    return f"{catalog.quote_name(database)}.{catalog.quote_name(table)}"


def publish_sales_views(spark: SparkSession, database: str = SALES_DATABASE,
                        table: str = SALES_TABLE) -> None:
    for view, sql in SALES_VIEWS.items():
        catalog.publish_view(spark, database, view, sql.format(table=_qualified(database, table)))


def _restore_sales(spark: SparkSession, database: str, table: str, root: str | None) -> None:
    """In a session that does not know the table yet, bring back its newest
    version and the views, so that a rejected run leaves them readable."""
    if catalog.attach_latest(spark, database, table, root):
        publish_sales_views(spark, database, table)


def publish_mentions(spark: SparkSession, database: str, table: str) -> None:
    catalog.publish_view(spark, database, MENTION_VIEW, mention_view_sql(_qualified(database, table)))


def refresh_conformed_sales(table: DataFrame, database: str = "conformed_sales", name: str = SALES_TABLE,
                            root: str | None = None) -> RefreshResult:
    """Load ``table``, a sales table, with one id and name for each brand and
    line, and publish the report views over it."""
    spark = table.sparkSession
    _restore_sales(spark, database, name, root)
    with staged(table, "sales") as rows:
        location = catalog.replace_table(identity.conformed_sales(rows), database, name, root)
    publish_sales_views(spark, database, name)
    return RefreshResult(None, loaded=True, location=location)


def repair_quarantine(read_rows: DataFrame, database: str = "repaired_sales", table: str = SALES_TABLE,
                      root: str | None = None) -> DataFrame:
    """Load the sales table together with the quarantined rows that can be repaired.

    The other rows stay in quarantine with their reasons. Returns the repaired
    rows, which are also stored. All tables are written before any is switched.
    """
    spark = read_rows.sparkSession
    _restore_sales(spark, database, table, root)
    with staged(sales.sales_table(read_rows), "sales") as valid, staged(sales.quarantine(read_rows), "rejects") as held:
        written = {f"{table}_repaired": catalog.write_version(
            repair.repair_sales(held, valid), database, f"{table}_repaired", root)}
        repaired = spark.read.parquet(written[f"{table}_repaired"])
        written[f"{table}_quarantine"] = catalog.write_version(
            held.join(repaired, ["source_file", "row_num"], "left_anti"), database, f"{table}_quarantine", root)
        written[table] = catalog.write_version(
            valid.unionByName(repaired.select(*sales.SALES_COLUMNS)).distinct(), database, table, root)
    for name, location in written.items():
        catalog.point_table(spark, database, name, location)
    publish_sales_views(spark, database, table)
    return repaired


def merged_episodes_sql(table: str) -> str:
    """The episode table's columns of a stored table of episode versions."""
    is_date = f"release_date RLIKE {catalog.sql_string(cells.DATE_TEXT)}"
    return (f"SELECT id, name, description, CASE WHEN {is_date} THEN try_cast(release_date AS DATE) END "
            "AS release_date, duration_ms, language, explicit, type, "
            f"show_id, requested_at AS fetched_at FROM {table}")


def publish_merged_episodes(spark: SparkSession, database: str, versions: str,
                            view: str = MERGED_EPISODES_VIEW) -> None:
    """Publish the episode table over its stored versions, and the mention view over that."""
    catalog.publish_view(spark, database, view, merged_episodes_sql(_qualified(database, versions)))
    publish_mentions(spark, database, view)


def restore_episodes(spark: SparkSession, database: str, table: str, root: str | None) -> None:
    if catalog.attach_latest(spark, database, table, root):
        publish_mentions(spark, database, table)


def _materialised_counts(checks: DataFrame) -> DataFrame:
    """Collect a small check table once so the decision and the report agree."""
    rows = checks.collect()
    return checks.sparkSession.createDataFrame(rows, checks.schema)


def _all_zero(checks: DataFrame, columns: list[str]) -> bool:
    total = None
    for c in columns:
        total = F.col(c) if total is None else total + F.col(c)
    return checks.where(total > 0).isEmpty()


def refresh_sales(spark: SparkSession, folder: str, database: str = SALES_DATABASE,
                  table: str = SALES_TABLE, root: str | None = None,
                  raise_on_violation: bool = True) -> RefreshResult:
    """Strict hourly refresh: load only when no contract check fails."""
    _restore_sales(spark, database, table, root)
    files = tables.sheet_files(spark, folder)
    if sales.file_discovery(files).isEmpty():
        raise NoWorkbooks(f"no workbook discovered under {folder}")
    read_rows = sales.first_sheet_rows(files, tables.sheet_rows(spark, folder))
    checks = _materialised_counts(sales.contract_counts(read_rows, files))
    if not _all_zero(checks, ["missing", "invalid"]):
        if raise_on_violation:
            raise RefreshRejected("sales contract violated; table left unchanged", checks)
        return RefreshResult(checks, loaded=False)
    counts: dict = {}
    location = catalog.replace_table(sales.sales_table(read_rows), database, table, root, counts)
    publish_sales_views(spark, database, table)
    return RefreshResult(checks, loaded=True, location=location, rows_loaded=counts)


def refresh_sales_quarantine(spark: SparkSession, folder: str,
                             database: str = SALES_DATABASE, table: str = SALES_TABLE,
                             root: str | None = None) -> RefreshResult:
    """Load every valid distinct row, quarantine the rest, publish the views.

    Undecodable workbooks are reported as quarantine rows with reason
    ``(file)``. Both tables are written before either is switched, so a run
    that fails while loading leaves the previous ones in place.
    """
    _restore_sales(spark, database, table, root)
    files = tables.sheet_files(spark, folder)
    discovered = sales.file_discovery(files)
    if discovered.isEmpty():
        raise NoWorkbooks(f"no workbook discovered under {folder}")
    read_rows = sales.first_sheet_rows(files, tables.sheet_rows(spark, folder))
    undecodable = discovered.where(F.col("sheet_count").isNull()).select(F.col("path").alias("source_file"))
    return load_valid_sales(read_rows, undecodable, database, table, root)


def undecodable_rejects(files: DataFrame) -> DataFrame:
    """Quarantine rows for workbooks (source_file) that could not be decoded."""
    return files.select(
        "source_file", F.lit(None).cast("bigint").alias("row_num"),
        *[F.lit(None).cast("string").alias(c) for c in sales.SALES_COLUMNS],
        F.array(F.lit("(file)")).alias("reasons"))


def load_valid_sales(read_rows: DataFrame, undecodable: DataFrame, database: str, table: str,
                     root: str | None) -> RefreshResult:
    """Write the quarantine and the sales table, switch to both, publish the views."""
    spark = read_rows.sparkSession
    rejects = sales.quarantine(read_rows).unionByName(undecodable_rejects(undecodable))
    counts: dict = {}
    set_aside = catalog.write_version(rejects, database, f"{table}_quarantine", root, counts)
    location = catalog.write_version(sales.sales_table(read_rows), database, table, root, counts)
    catalog.point_table(spark, database, f"{table}_quarantine", set_aside)
    catalog.point_table(spark, database, table, location)
    publish_sales_views(spark, database, table)
    return RefreshResult(None, loaded=True, location=location, rows_loaded=counts,
                         rejects=catalog.read_table(spark, database, f"{table}_quarantine"))


def refresh_drop_folder(versions: DataFrame, database: str = SALES_DATABASE, table: str = SALES_TABLE,
                        root: str | None = None) -> RefreshResult:
    """Load the sales table from the raw workbooks of a drop folder.

    ``versions`` has a row (version_id, path, changed_at, content) for each
    upload, and one without content for each deletion. The latest version of
    each path counts. Workbooks are decoded once, into a staged table.
    """
    spark = versions.sparkSession
    _restore_sales(spark, database, table, root)
    current = sales.current_workbooks(versions.withColumn("deleted", F.col("content").isNull()))
    if current.isEmpty():
        raise NoWorkbooks("no workbook discovered in the drop folder")
    staged = shared_path(spark, "stage", "workbooks", uuid.uuid4().hex)
    contents = versions.join(current, ["path", "version_id"], "left_semi")
    workbooks.decode_contents(contents).write.parquet(staged)
    rows = spark.read.parquet(staged)
    return load_valid_sales(rows.where("error IS NULL"), rows.where("error IS NOT NULL"), database, table, root)


def _typed_episode_items(items: DataFrame) -> DataFrame:
    return items.select(
        "id", "name", "description", cells.parse_date(F.col("release_date")).alias("release_date"),
        "duration_ms", "language", "explicit", "type")


def strict_checks(endpoint: Endpoint, final: DataFrame, invalid: dict | None = None) -> DataFrame:
    """One row per check: failed statuses, missing fields, invalid fields.

    ``final`` has the item rows of all final responses; all counts are one aggregate.
    """
    response, item = F.coalesce("item_index", F.lit(0)) == 0, F.col("item_index").isNotNull()
    bad = {s: response & (F.col("status") == s) for s in ("transport_error", "api_error", "malformed", "empty")}
    bad |= {f"missing:{f}": item & F.col(f).isNull() for f in endpoint.field_names}
    bad |= {f"invalid:{f}": item & rule for f, rule in (invalid or {}).items()}
    return final.agg(F.array(*[F.struct(F.lit(name).alias("check"), F.count_if(rule).alias("count"))
                               for name, rule in bad.items()]).alias("c")).select(F.inline("c"))


def _refresh_strictly(endpoint: Endpoint, responses: DataFrame, load: Callable[[DataFrame], DataFrame],
                      database: str, table: str, root: str | None, raise_on_violation: bool,
                      invalid: dict | None = None) -> RefreshResult:
    """Replace the table with what ``load`` makes of the final responses' items,
    or change nothing when any check fails."""
    with staged(item_rows(endpoint, responses, ("request_id", "attempt")), table) as rows:
        final = final_rows(rows, ["request_id"], ["attempt"])
        checks = _materialised_counts(strict_checks(endpoint, final, invalid))
        if _all_zero(checks, ["count"]):
            items = final.where("item_index IS NOT NULL")
            return RefreshResult(checks, loaded=True,
                                 location=catalog.replace_table(load(items), database, table, root))
    if raise_on_violation:
        raise RefreshRejected(f"{endpoint.name} responses failed the checks; table left unchanged", checks)
    return RefreshResult(checks, loaded=False)


def refresh_shows(spark: SparkSession, folder: str, database: str = PODCAST_DATABASE,
                  table: str = SHOWS_TABLE, root: str | None = None,
                  raise_on_violation: bool = True) -> RefreshResult:
    """Strict show refresh over the final attempt of every search request."""
    catalog.attach_latest(spark, database, table, root)
    return _refresh_strictly(SEARCH, tables.search_responses(spark, folder),
                             lambda items: items.select(*SEARCH.field_names),
                             database, table, root, raise_on_violation)


def refresh_episodes(spark: SparkSession, folder: str, database: str = PODCAST_DATABASE,
                     table: str = EPISODES_TABLE, root: str | None = None,
                     raise_on_violation: bool = True) -> RefreshResult:
    """Strict episode refresh; publishes the mention view after a load."""
    restore_episodes(spark, database, table, root)
    result = _refresh_strictly(EPISODES, tables.episode_responses(spark, folder), _typed_episode_items,
                               database, table, root, raise_on_violation,
                               {"release_date": cells.present_but_not_date(F.col("release_date"))})
    if result.loaded:
        publish_mentions(spark, database, table)
    return result


PAGE_KEYS, PAGE_ORDER = ["show_id", "page_offset"], ["requested_at", "attempt", "request_id"]


def latest_page_items(final: DataFrame) -> DataFrame:
    """The latest version of each episode in ``final``, the item rows of the
    final response of every page."""
    fields = [f for f in EPISODES.field_names if f != "id"]
    return _typed_episode_items(latest_version(final, "id", fields))


def refresh_episodes_lenient(spark: SparkSession, folder: str,
                             database: str = PODCAST_DATABASE, table: str = EPISODES_TABLE,
                             root: str | None = None) -> RefreshResult:
    """Load what parsed. Final responses that failed contribute nothing and
    replace the table of rejected responses. When no response has an episode, as
    in an outage, the previous table stays and RefreshRejected carries them."""
    restore_episodes(spark, database, table, root)
    counts: dict = {}
    rejects = f"{table}_rejects"
    with staged(item_rows(EPISODES, tables.episode_responses(spark, folder), (*PAGE_KEYS, *PAGE_ORDER)), table) as rows:
        final = final_rows(rows, PAGE_KEYS, PAGE_ORDER)
        failed = final.where(F.col("status").isin("transport_error", "api_error", "malformed"))
        catalog.replace_table(failed.select(F.lit("episodes").alias("source"), "request_id", "attempt",
                                            "requested_at", "status", "message"), database, rejects, root)
        location = catalog.write_version(latest_page_items(final), database, table, root, counts)
    set_aside = catalog.read_table(spark, database, rejects)
    if not counts[table]:
        raise RefreshRejected("no episode in any response; table left unchanged", set_aside)
    catalog.point_table(spark, database, table, location)
    publish_mentions(spark, database, table)
    return RefreshResult(None, loaded=True, location=location, rows_loaded=counts, rejects=set_aside)


def stage_csv(df: DataFrame, target: str) -> DataFrame:
    """Stage ``df`` as headed CSV at ``target`` and read it back typed."""
    return csv_stage.round_trip(df, target)


def default_stage_target(spark: SparkSession, name: str) -> str:
    return shared_path(spark, "stage", name)
