"""The feed of sales changes, replayed against the table after each version.

Workbooks and their contents are made up for the test; one is broken on purpose.
"""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from brandcast.operators import sales
from brandcast.plans import change_feed
from brandcast.sources import storage, tables
from brandcast.sources.workbooks import decode_contents
from test_drop_folder import VERSIONS, sheet, version


def replay(feed, versions, table_after):
    """Apply the changes in order; after each version, the table must be right."""
    changes, table = {}, set()
    for r in feed:
        changes.setdefault(r.version_id, []).append((r.change, tuple(r)[3:], r.changed_at))
    for number, changed_at in versions:
        for change, row, at in changes.pop(number, []):
            assert at == changed_at and (change == "added") == (row not in table)
            table ^= {row}
        assert table == table_after(number), number
    assert not changes


def test_feed_grows_with_new_versions(spark, tmp_path):
    history = [version(1, "a", sheet("1", "2", "x")), version(2, "b", sheet("2", "3")), version(3, "a", sheet("2")),
               version(4, "a", sheet("2")), version(5, "c", b"no workbook"), version(6, "b", None),
               version(7, "other/d", sheet("9")), version(8, "a", b"no workbook"), version(9, "c", sheet("3", "3"), 8)]
    tables_after = {1: {1, 2}, 2: {1, 2, 3}, 3: {2, 3}, 4: {2, 3}, 5: {2, 3}, 6: {2}, 7: {2}, 8: set(), 9: {3}}
    root = str(tmp_path)

    def run(rows):
        rng = random.Random(len(rows))
        shuffled = rng.sample([*rows, rows[0]], len(rows) + 1)
        return change_feed.follow_changes(spark.createDataFrame(shuffled, VERSIONS), root).collect()

    def check(feed, rows):
        held = {n: {r for r in tables_after[n]} for n, *_ in rows}
        replay([r for r in feed], [(n, at) for n, _, at, _ in rows],
               lambda n: {(1, "Made Up", 2, "Soap", feed[0].sale_date, q) for q in held[n]})

    for end in (2, 6, 9):
        feed = run(history[:end])
        check(feed, history[:end])
    parts = storage.list_children(spark, f"{root}/feed")
    assert parts == [f"batch={n:012d}" for n in range(3)]
    assert Counter(run(history)) == Counter(feed) and storage.list_children(spark, f"{root}/feed") == parts

    # A version from before version 3 turns up late: sale 7 was there for a while, sale 1 left earlier.
    late = (10, "drop/a.xlsx", history[1][2], sheet("7"))
    feed = run([*history, late])
    tables_after.update({10: {2, 3, 7}})
    check(feed, [*history[:2], late, *history[2:]])
    assert storage.list_children(spark, f"{root}/feed") == ["base=000000000003", *parts]


def test_whole_folder(spark, sf0001, tmp_path):
    versions = tables.workbook_versions(spark, sf0001)
    feed = change_feed.follow_changes(versions, str(tmp_path)).collect()
    rows = decode_contents(versions.where("content IS NOT NULL"), keep=("version_id",)).where("error IS NULL")
    held = {}
    for number, *row in sales.valid_typed_rows(rows, keep=("version_id",)).distinct().collect():
        held.setdefault(number, set()).add(tuple(row))
    listed = sorted(versions.select("changed_at", "version_id", "path", F.col("content").isNull().alias("gone")).collect())
    after, current = {}, {}
    for _, number, path, gone in listed:
        if re.fullmatch(r"drop/[^/]*\.xlsx", path):
            current[path] = number
        after[number] = set().union(*[held.get(n, set()) for n in current.values()])
    replay(feed, [(number, at) for at, number, *_ in listed], after.get)
    assert {r.change for r in feed} == {"added", "removed"}
