"""Stored podcast tables: merging step by step, and refreshes that load or refuse."""

from __future__ import annotations

from collections import Counter

import pytest

from brandcast.functions.responses import EPISODES
from brandcast.operators import episodes as ep
from brandcast.operators.responses import final_rows, item_rows
from brandcast.plans import catalog, merge, refresh
from brandcast.sources import tables

RESPONSES = ("request_id string, attempt long, requested_at timestamp, http_status long, body string, "
             "transport_error string, show_id string, page_offset long")
GOOD = ('{"items":[{"id":"%s","name":"n","description":"Floricario","release_date":"2020-01-02","duration_ms":5,'
        '"language":"pt","explicit":false,"type":"episode"}]}')


def rows_of(df):
    return Counter(map(str, df.collect()))


@pytest.mark.parametrize("what", ["episodes", "shows"])
def test_merge_in_steps_equals_one_batch(spark, odd, tmp_path, what):
    read, put, get, batch = {
        "episodes": (tables.episode_responses, merge.merge_episodes, merge.merged_episodes, ep.episodes_upsert),
        "shows": (tables.search_responses, merge.merge_shows, merge.merged_shows, ep.shows_upsert)}[what]
    log, store, root = read(spark, odd), f"steps_{what}", str(tmp_path)
    half = log.where("hash(request_id) % 2 = 0")
    table = f"{what}_store"
    assert put(half, store, table, root)
    assert rows_of(get(spark, store, table)) == rows_of(batch(half))
    assert put(log, store, table, root)
    assert rows_of(get(spark, store, table)) == rows_of(batch(log))
    assert not put(log, store, table, root)
    assert rows_of(get(spark, store, table)) == rows_of(batch(log))


def test_bodies_are_parsed_where_they_are_read(spark, odd):
    rows = item_rows(EPISODES, tables.episode_responses(spark, odd), ("request_id", "attempt"))
    assert "body" not in rows.columns and "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()


def test_final_rows_against_plain_python(spark):
    rows = [("a", 1, 0), ("a", 2, None), ("a", 2, None), ("b", 1, 0), ("b", 1, 1), ("b", 1, 0), (None, None, 0)]
    got = final_rows(spark.createDataFrame(rows, "k string, n long, item_index long"), ["k"], ["n"]).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [("a", 2, None), ("b", 1, 0), ("b", 1, 1), (None, None, 0)], key=str)


def write_log(spark, folder, bodies):
    rows = [(f"r{i}", 1, None, 200, b, None, "s", 50 * i) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, RESPONSES).write.parquet(f"{folder}/episode_responses.parquet")
    return str(folder)


def test_episode_refresh_loads_and_keeps_the_table_when_it_refuses(spark, tmp_path):
    good = write_log(spark, tmp_path / "good", [GOOD % "a", GOOD % "b"])
    bad = write_log(spark, tmp_path / "bad", ["<html>", '{"error":{"message":"down"}}'])
    database, root = "refuse", str(tmp_path / "tables")
    assert refresh.refresh_episodes(spark, good, database, root=root).loaded
    for run in (refresh.refresh_episodes, refresh.refresh_episodes_lenient):
        # A new session does not know the table.
        spark.sql(f"DROP VIEW {database}.{refresh.MENTION_VIEW}")
        spark.sql(f"DROP TABLE {database}.episodes")
        with pytest.raises(refresh.RefreshRejected):
            run(spark, bad, database, root=root)
        assert catalog.read_table(spark, database, "episodes").count() == 2
        assert catalog.read_table(spark, database, refresh.MENTION_VIEW).count() == 2
