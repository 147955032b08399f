"""A stored feed of every sale that enters or leaves the sales table.

Copies of the table elsewhere follow it by applying new changes only. Each run
decodes the workbooks that it has not seen, and appends the changes that they
bring. When a version turns up that is older than changes already given, later
changes may no longer hold; the feed is then written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandcast.operators import sales
from brandcast.session import staged
from brandcast.sources.workbooks import decode_contents
from brandcast.streaming import snapshots

VERSIONS = "path string, changed_at timestamp, version_id bigint"
TYPED = "brand_id bigint, brand string, line_id bigint, line string, sale_date date, quantity bigint"
HELD = f"version_id bigint, {TYPED}"
FEED = f"version_id bigint, changed_at timestamp, change string, {TYPED}"


def _take_in(versions: DataFrame, root: str) -> None:
    """Store the sales of all versions not seen before, then the versions."""
    spark = versions.sparkSession
    seen = snapshots.read_log(spark, f"{root}/versions", VERSIONS)
    new = (versions.where(sales.discovery_rule(F.col("path"))).dropDuplicates(["version_id"])
           .join(seen, "version_id", "left_anti"))
    listed = new.select("path", "changed_at", "version_id")
    if listed.isEmpty():
        return
    number = snapshots.next_batch(spark, f"{root}/versions")
    rows = decode_contents(new.where("content IS NOT NULL"), keep=("version_id",)).where("error IS NULL")
    snapshots.write_batch_log(sales.valid_typed_rows(rows, keep=("version_id",)).distinct(), f"{root}/held", number)
    snapshots.write_batch_log(listed, f"{root}/versions", number)


def follow_changes(versions: DataFrame, root: str) -> DataFrame:
    """Bring the feed under ``root`` up to date with ``versions`` and return it.

    ``versions`` has a row (version_id, path, changed_at, content) for each
    upload and one without content for each deletion, in any order, old ones
    included. Nothing is written when there is no new one.
    """
    spark = versions.sparkSession
    _take_in(versions, root)
    feed = sales.sale_changes(snapshots.read_log(spark, f"{root}/versions", VERSIONS),
                              snapshots.read_log(spark, f"{root}/held", HELD))
    given = snapshots.read_log(spark, f"{root}/feed", FEED)
    number = snapshots.next_batch(spark, f"{root}/feed")
    with staged(feed, "feed") as current:
        if not given.exceptAll(current).isEmpty():
            snapshots.write_base(current, f"{root}/feed", number)
        else:
            with staged(current.exceptAll(given), "changes") as new:
                if not new.isEmpty():
                    snapshots.write_batch_log(new, f"{root}/feed", number)
    return snapshots.read_log(spark, f"{root}/feed", FEED)
