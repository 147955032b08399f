"""Id and name consistency of brands and product lines.

Reports group by name, so an id carrying several names splits a brand and a
name carrying several ids merges brands. These jobs surface both, group names
that differ only in case or surrounding space, and join ids linked through
shared names into brand identities (connected components).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandcast.functions.text import fold_case_and_space
from brandcast.operators.graph import connected_components
from brandcast.operators.sales import distinct_rows
from brandcast.session import written_once


def id_name_conflicts(sales: DataFrame, id_column: str, name_column: str) -> DataFrame:
    """Ids with two or more names (kind ``id``) and names with two or more ids
    (kind ``name``); counterparts sorted by code point without repeats."""
    pairs = sales.select(F.col(id_column).alias("the_id"),
                         F.col(name_column).alias("the_name")).distinct()
    by_id = (pairs.groupBy("the_id")
             .agg(F.array_sort(F.collect_set("the_name")).alias("counterparts"))
             .where(F.size("counterparts") >= 2)
             .select(F.lit("id").alias("kind"), F.col("the_id").cast("string").alias("value"),
                     "counterparts"))
    by_name = (pairs.groupBy("the_name")
               .agg(F.array_sort(F.collect_set(F.col("the_id").cast("string")))
                    .alias("counterparts"))
               .where(F.size("counterparts") >= 2)
               .select(F.lit("name").alias("kind"), F.col("the_name").alias("value"),
                       "counterparts"))
    return by_id.unionByName(by_name)


def brand_name_variants(sales: DataFrame) -> DataFrame:
    """Brand spellings that fold to one text, with the units they carry."""
    return (sales.groupBy(fold_case_and_space(F.col("brand")).alias("folded"))
            .agg(F.array_sort(F.collect_set("brand")).alias("names"),
                 F.sum("quantity").cast("bigint").alias("units"))
            .where(F.size("names") >= 2))


def labelled_pairs(pairs: DataFrame) -> DataFrame:
    """``pairs`` (the_id, the_name) with the smallest id that each is linked to.

    Ids are linked through the names they share, directly or over other ids.
    Every id hangs on the smallest one of each of its names, so links stay as
    few as the pairs of id and name.
    """
    first = pairs.groupBy("the_name").agg(F.min("the_id").alias("first_id"))
    roots = connected_components(pairs.join(first, "the_name"), "the_id", "first_id")
    return pairs.join(roots, pairs.the_id == roots.node, "left").select(
        *pairs.columns, F.coalesce("component", "the_id").alias("label"))


def _one_name_each(sales: DataFrame, id_column: str, name_column: str) -> DataFrame:
    """For each id, the id and the name that stand for all it is linked to: the
    smallest id, and the name of most rows (the first one in code-point order
    where several have as many). Both tables are written, so that sales are
    counted once and a short list of names is joined without moving them."""
    pairs = written_once(sales.groupBy(F.col(id_column).alias("the_id"), F.col(name_column).alias("the_name")).agg(
        F.count("*").alias("rows")), "name-pairs")
    labelled = labelled_pairs(pairs)
    names = (labelled.groupBy("label", "the_name").agg(F.sum("rows").alias("rows"))
             .groupBy("label").agg(F.min(F.struct((-F.col("rows")).alias("rows"), "the_name")).alias("most")))
    return written_once(labelled.select(F.col("the_id").alias(id_column), "label").distinct().join(names, "label").select(
        id_column, F.col("label").alias(f"_{id_column}"), F.col("most.the_name").alias(f"_{name_column}")), "names")


def conformed_sales(sales: DataFrame) -> DataFrame:
    """The sales table with one id and one name for each brand and product line.

    Brands and lines are looked at independently. Sales that become equal count once.
    """
    columns, out = sales.columns, sales
    for id_column, name_column in (("brand_id", "brand"), ("line_id", "line")):
        out = (out.join(_one_name_each(sales, id_column, name_column), id_column).drop(id_column, name_column)
               .withColumnsRenamed({f"_{id_column}": id_column, f"_{name_column}": name_column}))
    return distinct_rows(out.select(columns))


def brand_identity_clusters(sales: DataFrame) -> DataFrame:
    """One row per brand id: its component's smallest id, all ids and all names.

    Ids are linked through the names they share, directly or over other ids.
    """
    labelled = labelled_pairs(
        sales.select(F.col("brand_id").alias("the_id"), F.col("brand").alias("the_name")).distinct())
    members = (labelled.groupBy("label")
               .agg(F.array_sort(F.collect_set("the_id")).alias("ids"),
                    F.array_sort(F.collect_set("the_name")).alias("names")))
    return members.select(F.explode("ids").alias("brand_id"), F.col("label").alias("cluster_id"),
                          "ids", "names")
