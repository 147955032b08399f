"""Cell rules, text folding, URL encoding and regex matching on small rows."""

from __future__ import annotations

import urllib.parse

from pyspark.sql import functions as F

from brandcast.functions import cells, text
from brandcast.operators import mentions, requests


def test_integer_cells(spark):
    values = ["12", "12.0", "12.00", "-3", "007", "3.7", "1,5", "dez", " 12", "12 ", "",
              None, "9223372036854775807", "9223372036854775808", "-0", "1e3", "+4", "12."]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = {r.c: (r.v, r.bad) for r in df.select(
        "c", cells.parse_integer(F.col("c")).alias("v"),
        cells.integer_invalid(F.col("c")).alias("bad")).collect()}
    assert got["12"] == (12, False)
    assert got["12.0"] == (12, False) and got["12.00"] == (12, False)
    assert got["-3"] == (-3, False) and got["007"] == (7, False) and got["-0"] == (0, False)
    for bad in ["3.7", "1,5", "dez", " 12", "12 ", "9223372036854775808", "1e3", "+4", "12."]:
        assert got[bad] == (None, True), bad
    assert got["9223372036854775807"] == (9223372036854775807, False)
    assert got[""] == (None, False) and got[None] == (None, False)


def test_date_cells(spark):
    values = ["2020-02-29", "2021-02-29", "2020-02-30", "31/12/2018", "43831", "2019-05",
              "2019", "2020-1-05", " 2020-01-05", "2020-01-05T00:00", "", None]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = {r.c: (r.v, r.bad) for r in df.select(
        "c", cells.parse_date(F.col("c")).alias("v"),
        cells.date_invalid(F.col("c")).alias("bad")).collect()}
    assert str(got["2020-02-29"][0]) == "2020-02-29" and not got["2020-02-29"][1]
    for bad in ["2021-02-29", "2020-02-30", "31/12/2018", "43831", "2019-05", "2019",
                "2020-1-05", " 2020-01-05", "2020-01-05T00:00"]:
        assert got[bad] == (None, True), bad
    assert got[""] == (None, False) and got[None] == (None, False)


def test_fold_and_normal_form(spark):
    rows = [("  Floricário ",), ("FLORICÁRIO",), ("Lótus ",), ("a \t\n b",)]
    df = spark.createDataFrame(rows, "t string")
    out = [r[0] for r in df.select(text.fold_case_and_space(F.col("t"))).collect()]
    assert out[:3] == ["floricário", "floricário", "lótus"]
    normal = [r[0] for r in df.select(text.normal_form(F.col("t"))).collect()]
    assert normal[3] == "a b"


def test_url_encoding_matches_rfc3986(spark):
    terms = ["dados & café", "c++ tech talks 100%", "  espaços  ", "ẞ data+ops",
             "日本語", "a/b#c?d=e", "~tilde_dot.-*", "", "niño'\"<>"]
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(terms)],
                               "term_id long, term string, market string")
    got = {r.term_id: r.url for r in requests.search_request_urls(df).collect()}
    for i, term in enumerate(terms):
        want = (f"{requests.DEFAULT_BASE_URL}/search?q="
                f"{urllib.parse.quote(term, safe='-_.~')}&type=show&market=BR&limit=50")
        assert got[i] == want, term


# Descriptions made up for the test: accents, case, a decomposed accent, NULL.
REGEX_CASES = [
    ("Floricário", True, True), ("FLORICÁRIO", True, False), ("FLORICARIO", True, False),
    ("floricarios", True, False), ("Floricàrio", False, False),
    ("Florica\u0301rio", False, False), (None, False, False),
]


def test_mention_regex_ignores_case_with_unicode_folding(spark):
    df = spark.createDataFrame([(str(i), f"ep {i}", d) for i, (d, _, _) in enumerate(REGEX_CASES)],
                               "id string, name string, description string")
    kept = {r.id for r in mentions.mention_view(df, "(floricário|floricario)").collect()}
    exact = {r.id for r in mentions.exact_mentions(df, "Floricário").collect()}
    for i, (_, in_view, in_exact) in enumerate(REGEX_CASES):
        assert (str(i) in kept) == in_view
        assert (str(i) in exact) == in_exact


def test_match_patterns_many_chunks(spark):
    patterns = [(i, f"brand{i}", f"w{i}\\b", i % 2 == 0) for i in range(150)]
    df = spark.createDataFrame([("e1", "W4 and w5 and w149"), ("e2", None), ("e3", "nothing")],
                               "id string, description string")
    got = {(r.id, r.pattern_id) for r in mentions.match_patterns(df, patterns).collect()}
    assert got == {("e1", 4), ("e1", 5), ("e1", 149)}


def test_search_urls_on_real_terms(spark, sf001):
    from brandcast.sources import tables

    terms = tables.search_terms(spark, sf001)
    got = {r.term_id: r.url for r in requests.search_request_urls(terms).collect()}
    for r in terms.collect():
        market = r.market if r.market is not None else "BR"
        assert got[r.term_id] == (f"{requests.DEFAULT_BASE_URL}/search?q="
                                  f"{urllib.parse.quote(r.term, safe='-_.~')}"
                                  f"&type=show&market={market}&limit=50")


def test_first_page_requests_with_and_without_limit(spark):
    shows = spark.createDataFrame([("abc",), ("x y",)], "show_id string")
    plain = {r.show_id: r.url for r in requests.first_page_requests(shows).collect()}
    paged = {r.show_id: r.url for r in requests.first_page_requests(shows, limit=50).collect()}
    assert plain["abc"] == f"{requests.DEFAULT_BASE_URL}/shows/abc/episodes?market=BR"
    assert paged["abc"] == f"{requests.DEFAULT_BASE_URL}/shows/abc/episodes?market=BR&limit=50"


def test_cells_that_end_in_a_line_break_are_invalid(spark):
    from pyspark.sql import functions as F

    from brandcast.functions import cells
    breaks = ["\n", "\r\n", "\u0085"]
    rows = [("12" + b, "2020-01-01" + b) for b in breaks] + [("12.0", "2020-01-01")]
    got = spark.createDataFrame(rows, "n string, d string").select(
        cells.integer_invalid(F.col("n")), cells.date_invalid(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(True, True)] * 3 + [(False, False)]
