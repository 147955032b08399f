"""Episode and show tables that take in new responses without a full reload.

A stored table holds the latest version of each row, with the columns that say
how late it is. New responses are merged into it by key: later versions
replace earlier ones, so neither the order of arrival nor a repeated response
matters, and a run that brings nothing new writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandcast.operators import episodes as ep
from brandcast.plans import catalog
from brandcast.session import staged


def merge_latest(new: DataFrame, database: str, table: str, key: list[str], order: list[str],
                 root: str | None = None) -> bool:
    """Merge ``new`` into the stored table by ``key``; whether anything changed.

    The row with the greatest ``order`` stays; without ``order``, rows are only
    added. ``new`` has one row for each key and the stored table's columns. Rows
    that change something are worked out once, then checked and merged.
    """
    spark = new.sparkSession
    if not catalog.attach_latest(spark, database, table, root):
        catalog.replace_table(new, database, table, root)
        return True
    stored = catalog.read_table(spark, database, table)
    known = stored.select(*key, F.struct(F.lit(0), *order).alias("_known"))
    changes = new.join(known, key, "left").where(
        F.col("_known").isNull() | (F.struct(F.lit(0), *order) > F.col("_known"))).drop("_known")
    with staged(changes, "changes") as later:
        if later.isEmpty():
            return False
        kept = stored.join(later.select(*key), key, "left_anti")
        catalog.replace_table(kept.unionByName(later), database, table, root)
    return True


def merge_episodes(responses: DataFrame, database: str, table: str = "episode_versions",
                   root: str | None = None) -> bool:
    """Merge the episodes of all ok ``responses``; whether anything changed."""
    return merge_latest(ep.episode_versions(responses), database, table, ["id"], ep.VERSION_ORDER, root)


def merged_episodes(spark: SparkSession, database: str, table: str = "episode_versions") -> DataFrame:
    """The stored episode table."""
    return ep.episode_columns(catalog.read_table(spark, database, table))


def merge_shows(responses: DataFrame, database: str, table: str = "show_versions",
                root: str | None = None) -> bool:
    """Merge the shows of all ok ``responses``, and which terms found them."""
    items = ep.show_items(responses)
    found = items.where("id IS NOT NULL AND term_id IS NOT NULL").select("id", "term_id").distinct()
    terms = merge_latest(found, database, f"{table}_terms", ["id", "term_id"], [], root)
    return merge_latest(ep.show_versions(items), database, table, ["id"], ep.VERSION_ORDER, root) or terms


def merged_shows(spark: SparkSession, database: str, table: str = "show_versions") -> DataFrame:
    """The stored show table with the number of terms that found each show."""
    return ep.show_columns(catalog.read_table(spark, database, table),
                           catalog.read_table(spark, database, f"{table}_terms"))
