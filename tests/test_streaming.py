"""Streaming jobs: final results equal the batch jobs, whatever the arrival
order, with late and repeated rows and a restart between arrivals."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from brandcast.operators import episodes as ep
from brandcast.operators import responses
from brandcast.operators.mentions import active_patterns, match_patterns
from brandcast.plans import sales_jobs
from brandcast.sources import tables
from brandcast.streaming import episode_stream, fetch_status, mention_alerts, sales_files, snapshots
from oracle import rows_of_spark


def _same(a, b):
    return Counter(rows_of_spark(a)) == Counter(rows_of_spark(b))


@pytest.fixture()
def arrivals(spark, sf001, tmp_path):
    """Input folder whose response and listing tables arrive in two rounds:
    a hash-chosen half first, then the rest (late rows) plus repeated rows."""
    folder = str(tmp_path / "in")

    def arrive(round_no):
        for name in (tables.EPISODE_RESPONSES, tables.SEARCH_RESPONSES, tables.SHEET_FILES):
            df = tables.read_table(spark, sf001, name)
            ranked = df.withColumn("_h", F.pmod(F.xxhash64(*df.columns), F.lit(2)))
            part = ranked.where(F.col("_h") == (1 - round_no) % 2).drop("_h")
            if round_no == 1:
                part = part.unionByName(df.limit(3))
            part.repartition(3).write.mode("append").parquet(f"{folder}/{name}.parquet")
        if round_no == 0:
            tables.mention_patterns(spark, sf001).write.parquet(
                f"{folder}/{tables.MENTION_PATTERNS}.parquet")
            tables.sheet_rows(spark, sf001).write.parquet(f"{folder}/{tables.SHEET_ROWS}.parquet")
    return folder, arrive


def test_folded_logs_open_the_base_and_newer_batches(spark, tmp_path):
    root, schema = str(tmp_path), "k long, n long"
    largest = lambda log: log.groupBy("k").agg(F.max("n").alias("n"))
    write = lambda n: snapshots.write_batch_log(
        spark.createDataFrame([(n % 3, n), (n % 3, 0)], schema), root, n)
    for n in range(40):
        snapshots.fold_log(spark, root, schema, largest, n)
        write(n)
        names = [path.rpartition("/")[2].partition("=")[0] for path in snapshots.parts(spark, root)[1]]
        assert len(names) <= snapshots.BATCHES_TO_FOLD + 1 and names.count("base") == (n >= 16)
    latest = {(k, max(n for n in range(40) if n % 3 == k)) for k in range(3)}
    read = lambda: snapshots.read_log(spark, root, schema)
    assert {tuple(r) for r in largest(read()).collect()} == latest
    held = read().count()

    # A batch that is repeated, and a base whose writing broke off, change nothing.
    assert not snapshots.fold_log(spark, root, schema, largest, 39)
    write(39)
    (tmp_path / "base=000000000038").mkdir()
    assert read().count() == held
    assert {r.k for r in snapshots.read_log(spark, root, schema, before=2).collect()} == {0, 1}
    assert snapshots.read_log(spark, str(tmp_path / "none"), schema).isEmpty()


def test_streams_match_batch_after_restart(spark, sf001, arrivals, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "BATCHES_TO_FOLD", 2)
    monkeypatch.setattr(snapshots, "FILES_PER_BATCH", 1)
    folder, arrive = arrivals
    root = str(tmp_path / "state")
    arrive(0)
    episode_stream.run(spark, folder, f"{root}/ep")
    sales_files.run(spark, folder, f"{root}/sales")
    mention_alerts.run(spark, folder, f"{root}/alerts")
    fetch_status.run(spark, folder, f"{root}/fs")
    arrive(1)
    got_ep = episode_stream.run(spark, folder, f"{root}/ep")
    got_sales = sales_files.run(spark, folder, f"{root}/sales")
    got_alerts = mention_alerts.run(spark, folder, f"{root}/alerts")
    got_fs = fetch_status.run(spark, folder, f"{root}/fs")

    assert _same(got_ep, ep.episodes_upsert(tables.episode_responses(spark, sf001)))
    assert _same(got_sales, sales_jobs.sales_table(spark, sf001))
    items = (responses.flatten_items(
        responses.EPISODES, responses.classify(responses.EPISODES,
                                               tables.episode_responses(spark, sf001)),
        keep=("requested_at",)).where(F.col("id").isNotNull()))
    want_alerts = (match_patterns(items, active_patterns(tables.mention_patterns(spark, sf001)),
                                  keep=("id", "requested_at"))
                   .groupBy("id", "pattern_id", "brand")
                   .agg(F.min("requested_at").alias("first_seen")))
    assert _same(got_alerts, want_alerts)
    sent = mention_alerts.sent_alerts(spark, f"{root}/alerts")
    assert sent.count() == sent.select("id", "pattern_id").distinct().count()
    tagged = responses.tagged_status(tables.search_responses(spark, sf001),
                                     tables.episode_responses(spark, sf001))
    want_fs = (tagged.groupBy(F.date_trunc("hour", "requested_at").alias("window_start"),
                              "source", "status").agg(F.count("*").alias("responses")))
    assert _same(got_fs, want_fs)
