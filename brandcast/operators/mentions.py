"""Brand mentions in episode descriptions.

A pattern is a regular expression matched anywhere in a description. With
``ignore_case`` it ignores case under Unicode case folding (``FLORICÁRIO``
matches ``floricário``) but never strips accents or normalises, so
``Floricàrio`` and a decomposed accent do not match.

Active patterns are a small configuration table. They are read once and
compiled into the plan as literal expressions: each regex is compiled once
per task, and episodes are scanned once for all patterns, instead of pairing
every episode with every pattern row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandcast.functions.spelling import WORD, fold, near_spellings
from brandcast.functions.text import contains_match
from brandcast.session import ship_package

# The project's main brand pattern, matched ignoring case.
MAIN_PATTERN = "(floricário|floricario)"


def active_patterns(patterns: DataFrame) -> list[tuple[int, str, str, bool]]:
    """(pattern_id, brand, pattern, ignore_case) of every active pattern."""
    rows = (patterns.where(F.col("active"))
            .select("pattern_id", "brand", "pattern", "ignore_case")
            .orderBy("pattern_id").collect())
    return [(r.pattern_id, r.brand, r.pattern, bool(r.ignore_case)) for r in rows]


def match_patterns(episodes: DataFrame, patterns: list[tuple[int, str, str, bool]],
                   text_column: str = "description",
                   keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per (episode row, matching pattern): ``keep`` columns,
    pattern_id and brand."""
    none = F.array().cast("array<struct<pattern_id:bigint,brand:string>>")
    hits = F.array(*[
        F.when(contains_match(F.col(text_column), pattern, ignore_case),
               F.struct(F.lit(pid).cast("bigint").alias("pattern_id"), F.lit(brand).alias("brand")))
        for pid, brand, pattern, ignore_case in patterns]) if patterns else none
    return (episodes.select(*keep, F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("hit"))
            .select(*keep, "hit.pattern_id", "hit.brand"))


def brand_mentions(episodes: DataFrame, patterns: DataFrame) -> DataFrame:
    return match_patterns(episodes, active_patterns(patterns))


def mention_view(episodes: DataFrame, pattern: str = MAIN_PATTERN,
                 ignore_case: bool = True) -> DataFrame:
    """Every column of the episodes whose description matches ``pattern``."""
    return episodes.where(contains_match(F.col("description"), pattern, ignore_case))


def exact_mentions(episodes: DataFrame, text: str = "Floricário",
                   regex: bool = False) -> DataFrame:
    """Episodes whose description contains ``text`` exactly (code points,
    case and accents included); with ``regex`` the text is a case-sensitive
    regular expression instead."""
    found = F.col("description").rlike(text) if regex else F.col("description").contains(text)
    return (episodes.where(F.coalesce(found, F.lit(False)))
            .select("id", "name", "description"))


def mentions_by_brand(episodes: DataFrame, patterns: DataFrame) -> DataFrame:
    """Per active pattern: distinct matching episodes and their shows."""
    active = active_patterns(patterns)
    hits = match_patterns(episodes, active, keep=("id", "show_id"))
    counts = hits.groupBy("pattern_id").agg(
        F.count_distinct("id").alias("episodes"),
        F.count_distinct("show_id").alias("shows"))
    listed = (patterns.where(F.col("active")).select("pattern_id", "brand"))
    return (listed.join(counts, "pattern_id", "left")
            .select("pattern_id", "brand",
                    F.coalesce("episodes", F.lit(0)).cast("bigint").alias("episodes"),
                    F.coalesce("shows", F.lit(0)).cast("bigint").alias("shows")))


def mentions_by_brand_month(episodes: DataFrame, patterns: DataFrame) -> DataFrame:
    """Per brand and release month, episodes matching any of its patterns."""
    hits = match_patterns(episodes.where(F.col("release_date").isNotNull()),
                          active_patterns(patterns), keep=("id", "release_date"))
    return (hits.groupBy("brand",
                         F.year("release_date").cast("bigint").alias("release_year"),
                         F.month("release_date").cast("bigint").alias("release_month"))
            .agg(F.count_distinct("id").alias("episodes")))


def brand_mentions_vs_sales(mentions_monthly: DataFrame, sales_monthly: DataFrame,
                            brands: DataFrame) -> DataFrame:
    """Monthly mentions beside monthly units for each pattern brand.

    ``mentions_monthly``: brand, release_year, release_month, episodes;
    ``sales_monthly``: brand, sale_year, sale_month, units; ``brands``: brand.
    """
    m = mentions_monthly.select("brand", F.col("release_year").alias("year"),
                                F.col("release_month").alias("month"),
                                F.col("episodes").alias("mentions"))
    s = (sales_monthly.join(brands, "brand", "left_semi")
         .select("brand", F.col("sale_year").alias("year"), F.col("sale_month").alias("month"),
                 "units"))
    return (m.join(s, ["brand", "year", "month"], "full")
            .select("brand", "year", "month",
                    F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units")))


def misspelled_mentions(episodes: DataFrame, patterns: DataFrame) -> DataFrame:
    """Spellings of the patterns' brands that no active pattern of the brand matches.

    A run of words counts when it equals the brand without regard to case and
    accents, up to one inserted, deleted or replaced character. One row for each
    brand and spelling, with the number of episodes that have it.
    """
    ship_package(episodes.sparkSession)
    active = active_patterns(patterns)
    brands = sorted({brand for _, brand, *_ in active if brand})
    names = [[fold(word) for word in WORD.findall(brand)] for brand in brands]

    @F.pandas_udf("array<struct<brand int, spelling string>>")
    def spellings(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"brand": i, "spelling": run} for i, run in sorted(set(near_spellings(text, names)))]
                          for text in texts])

    found = (episodes.select("id", F.explode(spellings(F.coalesce("description", F.lit("")))).alias("found"))
             .select("id", F.element_at(F.array(*map(F.lit, brands)).cast("array<string>"), F.col("found.brand") + 1)
                     .alias("brand"), "found.spelling"))
    known = F.lit(False)
    for _, brand, pattern, ignore_case in active:
        known |= (F.col("brand") == brand) & contains_match(F.col("spelling"), pattern, ignore_case)
    return (found.groupBy("brand", "spelling").agg(F.count_distinct("id").alias("episodes")).where(~known))
