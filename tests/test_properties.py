"""Properties of the jobs: equal report totals, insensitivity to duplicated
or renamed input files, plans without Python stages, a fetcher that never
re-sends a saved request, and views that keep regex escapes."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from brandcast.operators import reports, sales
from brandcast.plans import catalog, podcast_jobs, refresh, sales_jobs
from brandcast.sources import fetch, tables


def test_four_reports_share_one_total(spark, sf001):
    table = sales_jobs.sales_table(spark, sf001)
    totals = {fn.__name__: fn(table).agg(F.sum("units")).first()[0]
              for fn in (reports.sales_by_month, reports.sales_by_brand_line,
                         reports.sales_by_brand_month, reports.sales_by_line_month)}
    assert len(set(totals.values())) == 1
    assert set(totals.values()) == {table.agg(F.sum("quantity")).first()[0]}


def test_copied_and_reordered_files_change_nothing(spark, sf001):
    files = tables.sheet_files(spark, sf001)
    rows = tables.sheet_rows(spark, sf001)
    copy_files = files.withColumn("path", F.regexp_replace("path", r"^drop/", "drop/copy of "))
    copy_rows = rows.withColumn("source_file",
                                F.regexp_replace("source_file", r"^drop/", "drop/copy of "))
    doubled = sales.sales_table(sales.first_sheet_rows(
        copy_files.unionByName(files), copy_rows.unionByName(rows).orderBy(F.rand(7))))
    once = sales.sales_table(sales.first_sheet_rows(files, rows))
    assert Counter(map(tuple, doubled.collect())) == Counter(map(tuple, once.collect()))


PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInArrow",
                "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("job", [
    sales_jobs.sales_by_month, sales_jobs.sales_quarantine, sales_jobs.brand_share_by_month,
    podcast_jobs.episode_response_status, podcast_jobs.episodes_upsert,
    podcast_jobs.mention_view, podcast_jobs.brand_mentions, podcast_jobs.top_description_words,
    podcast_jobs.episode_change_history, podcast_jobs.retry_outcomes,
], ids=lambda f: f.__name__)
def test_plans_stay_in_the_jvm(spark, sf001, job):
    df = job(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_fetch_saves_each_request_once(spark, tmp_path):
    # Requests and bodies are made up for the test; no network is used.
    requests = spark.createDataFrame([(f"r{i}", f"https://api.test/x?i={i}") for i in range(6)],
                                     "request_id string, url string")

    def stub(url, headers, timeout):
        if url.endswith("=3"):
            raise TimeoutError("read timed out")
        return 200, '{"items": [], "url": "%s", "auth": %s}' % (url, "Authorization" in headers)

    log = str(tmp_path / "log")
    first = fetch.fetch(requests, log, fetch.json_headers("made-up-token"), transport=stub,
                        partitions=3)
    rows = {r.request_id: r for r in first.collect()}
    assert len(rows) == 6
    assert rows["r3"].transport_error == "TimeoutError: read timed out" and rows["r3"].body is None
    assert rows["r0"].http_status == 200 and '"auth": True' in rows["r0"].body
    assert all("made-up-token" not in (r.body or "") for r in rows.values())

    def never(url, headers, timeout):
        raise AssertionError("a saved request was sent again")

    more = requests.unionByName(spark.createDataFrame([("r9", "https://api.test/x?i=9")],
                                                      "request_id string, url string"))
    # Only the new request and the one that met a transport error are sent.
    second = fetch.fetch(more, log, {}, transport=lambda u, h, t: (200, "{}") if u[-2:] in ("=9", "=3")
                         else never(u, h, t))
    assert second.count() == 8
    assert second.where(F.col("transport_error").isNotNull()).count() == 1
    again = {(r.request_id, r.attempt): r.body for r in second.collect()}
    assert again["r3", 1] is None and again["r3", 2] == again["r9", 1] == "{}"


def test_view_sql_keeps_regex_escapes(spark, tmp_path):
    # Descriptions made up for the test.
    rows = [("e1", "episode 42 of Floricário"), ("e2", "Floricário without a number")]
    df = spark.createDataFrame(rows, "id string, description string")
    location = catalog.replace_table(df, "escapes", "episodes", str(tmp_path / "wh"))
    assert location
    sql = refresh.mention_view_sql("escapes.episodes", r"\d+ of floric[aá]rio")
    catalog.publish_view(spark, "escapes", "mentions", sql)
    assert [r.id for r in spark.table("escapes.mentions").collect()] == ["e1"]
    catalog.publish_view(spark, "escapes", "mentions", "SELECT 1 AS x", replace=False)
    assert spark.table("escapes.mentions").columns == ["id", "description"]


def test_new_session_attaches_newest_complete_version(spark, tmp_path):
    root = str(tmp_path / "wh")
    first = spark.createDataFrame([(1,), (2,)], "n long")
    second = spark.createDataFrame([(3,)], "n long")
    catalog.replace_table(first, "attach", "numbers", root)
    catalog.replace_table(second, "attach", "numbers", root)
    spark.sql("DROP TABLE attach.numbers")  # as a new session would start: no table
    assert catalog.attach_latest(spark, "attach", "numbers", root)
    assert [r.n for r in catalog.read_table(spark, "attach", "numbers").collect()] == [3]
    assert not catalog.attach_latest(spark, "attach", "missing", root)
