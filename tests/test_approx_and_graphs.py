"""Approximate aggregates stay inside their stated error, and brand clusters
equal a union-find over the real tables."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from brandcast.plans import podcast_jobs, sales_jobs


def _rank_window_ok(values, chosen, q, slack=0.01):
    """``chosen`` is a value whose rank (1..n, ties spanning) lies within
    q*n +/- slack*n, widened to whole ranks so that small groups have one."""
    import math

    values = sorted(values)
    n = len(values)
    lo = values.index(chosen) + 1
    hi = n - values[::-1].index(chosen)
    return hi >= math.floor(q * n - slack * n) and lo <= math.ceil(q * n + slack * n)


def test_quantity_quantiles_within_one_percent(spark, sf001):
    sales = sales_jobs.sales_table(spark, sf001)
    exact = defaultdict(list)
    for r in sales.select("brand", "quantity").collect():
        exact[r.brand].append(r.quantity)
    for r in sales_jobs.approx_quantity_quantiles_by_brand(spark, sf001).collect():
        assert r.rows == len(exact[r.brand])
        assert _rank_window_ok(exact[r.brand], r.median, 0.5)
        assert _rank_window_ok(exact[r.brand], r.p90, 0.9)


def test_duration_quantiles_within_one_percent(spark, sf001):
    episodes = podcast_jobs.episodes_upsert(spark, sf001).where(F.col("duration_ms").isNotNull())
    exact = defaultdict(list)
    for r in episodes.select("show_id", "duration_ms").collect():
        exact[r.show_id].append(r.duration_ms)
    got = podcast_jobs.approx_duration_quantiles(spark, sf001).collect()
    assert {r.show_id for r in got} == set(exact)
    for r in got:
        assert r.episodes == len(exact[r.show_id])
        assert _rank_window_ok(exact[r.show_id], r.median_ms, 0.5)
        assert _rank_window_ok(exact[r.show_id], r.p90_ms, 0.9)


def _close(estimate, exact):
    return abs(estimate - exact) <= (1 if exact < 50 else 0.02 * exact)


def test_distinct_estimates_within_two_percent(spark, sf001):
    sales = sales_jobs.sales_table(spark, sf001)
    exact = dict(sales.groupBy("brand").agg(F.count_distinct("sale_date")).collect())
    for r in sales_jobs.approx_distinct_sale_days_by_brand(spark, sf001).collect():
        assert _close(r.days, exact[r.brand])
    items = podcast_jobs.flatten_episode_items(spark, sf001).where(F.col("id").isNotNull())
    exact = dict(items.groupBy("show_id").agg(F.count_distinct("id")).collect())
    got = podcast_jobs.approx_distinct_episodes_by_show(spark, sf001).collect()
    assert {r.show_id for r in got} == set(exact)
    for r in got:
        assert _close(r.distinct_episodes, exact[r.show_id])


def test_brand_clusters_equal_union_find(spark, odd):
    pairs = {(r.brand_id, r.brand) for r in
             sales_jobs.sales_table(spark, odd).select("brand_id", "brand").distinct().collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, n in pairs:
        a, b = find(("i", i)), find(("n", n))
        if a != b:
            parent[a] = b
    ids, names = defaultdict(set), defaultdict(set)
    for i, n in pairs:
        ids[find(("i", i))].add(i)
        names[find(("i", i))].add(n)
    got = {r.brand_id: r for r in sales_jobs.brand_identity_clusters(spark, odd).collect()}
    assert set(got) == {i for i, _ in pairs}
    for root, members in ids.items():
        for i in members:
            assert got[i].cluster_id == min(members)
            assert got[i].ids == sorted(members)
            assert got[i].names == sorted(names[root])


def test_units_trend_recovers_a_line(spark):
    import datetime as dt

    rows = [(1, "Alfa", 1, "L", dt.date(2017 + m // 12, m % 12 + 1, 1), 10 + 3 * m)
            for m in range(0, 30, 2)]
    rows += [(2, "Beta", 1, "L", dt.date(2017, 1, 1), 5), (2, "Beta", 1, "L", dt.date(2017, 2, 1), 6)]
    df = spark.createDataFrame(rows, "brand_id long, brand string, line_id long, line string, "
                                     "sale_date date, quantity long")
    from brandcast.operators import reports
    got = {r.brand: r for r in reports.units_trend_by_brand(df).collect()}
    assert set(got) == {"Alfa"}
    assert abs(got["Alfa"].slope - 3.0) < 1e-9 and abs(got["Alfa"].intercept - 10.0) < 1e-9
    forecast = reports.units_forecast(df, horizon=3).collect()
    assert sorted((r.sale_year, r.sale_month) for r in forecast) == [(2019, 6), (2019, 7), (2019, 8)]
    for r in forecast:
        t = (r.sale_year - 2017) * 12 + r.sale_month - 1
        assert abs(r.trend_units - (10 + 3 * t)) < 1e-6
