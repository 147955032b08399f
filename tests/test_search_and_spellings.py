"""Episode search and misspelled brands against plain Python.

Episodes, brands and terms are made up for the test.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter

import pytest

from brandcast.functions.spelling import at_most_one_edit
from brandcast.operators import episodes as ep
from brandcast.operators import mentions, search
from brandcast.plans import podcast_jobs
from brandcast.sources import tables


def words(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text or "")]


def ranked(terms, episodes, top):
    docs = {i: Counter(words(name) + words(text)) for i, name, text in episodes}
    docs = {i: c for i, c in docs.items() if c}
    mean = sum(c.total() for c in docs.values()) / len(docs)
    held = Counter(w for c in docs.values() for w in c)
    out = {}
    for term_id, term in terms:
        scores = {}
        for i, c in docs.items():
            asked = set(words(term)) & set(c)
            if asked:
                scores[i] = sum(math.log(1 + (len(docs) - held[w] + 0.5) / (held[w] + 0.5)) * 2.2 * c[w]
                                / (c[w] + 0.3 + 0.9 * c.total() / mean) for w in asked)
        for i, score in scores.items():
            rank = 1 + sum(other > score * (1 + 1e-9) for other in scores.values())
            if rank <= top:
                out[term_id, i] = (rank, pytest.approx(score))
    return out


def test_search(spark):
    episodes = [("a", "Café com dados", "dados, dados e mais dados"), ("b", "Cafe", "sem acento"), ("c", None, "dados"),
                ("d", "x", None), ("e", None, "..."), ("f", "dados", None), ("g", "DADOS café", "e " * 300)]
    terms = [(1, "dados & café"), (2, "Café DADOS dados"), (3, "nothing here"), (4, ""), (5, "e"), (6, "!!")]
    frames = (spark.createDataFrame(terms, "term_id long, term string"),
              spark.createDataFrame(episodes, "id string, name string, description string"))
    for top in (1, 10):
        got = search.search_episodes(*frames, top=top).collect()
        assert {(r.term_id, r.episode_id): (r.rank, r.score) for r in got} == ranked(terms, episodes, top)


def test_search_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "EPISODES_AT_ONCE", 3)
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 2)
    episodes = [(f"e{i}", "dados " * (i % 4), "café " * (i % 3) + "fim " * (i % 2) + "x") for i in range(24)]
    terms = [(1, "dados"), (2, "café dados"), (3, "fim x"), (4, "x"), (5, "nada"), (6, "fim dados café")]
    frames = (spark.createDataFrame(terms, "term_id long, term string"),
              spark.createDataFrame(episodes, "id string, name string, description string"))
    got = search.search_episodes(*frames, top=2).collect()
    assert {(r.term_id, r.episode_id): (r.rank, r.score) for r in got} == ranked(terms, episodes, 2)
    assert search.search_episodes(frames[0], frames[1].where("false")).collect() == []
    assert search.search_episodes(frames[0].where("false"), frames[1]).collect() == []
    # Rows that share an id, or have none, are found as one episode.
    ids = spark.createDataFrame([("a", "x"), ("a", "x y"), (None, "x")], "id string, name string").selectExpr("*", "null description")
    assert {r.episode_id for r in search.search_episodes(frames[0], ids).collect()} == {"a", None}


def test_search_over_the_input(spark, sf0001):
    episodes = ep.episodes_upsert(tables.episode_responses(spark, sf0001)).select("id", "name", "description").collect()
    terms = tables.search_terms(spark, sf0001).select("term_id", "term").collect()
    got = podcast_jobs.episode_search(spark, sf0001).collect()
    assert got and {(r.term_id, r.episode_id): (r.rank, r.score) for r in got} == ranked(terms, episodes, 10)


def test_at_most_one_edit():
    texts = ["", "a", "b", "ab", "ba", "abc", "abd", "aab", "abb", "xabc", "abcx"]
    letters = "abcdx"

    def edited(t):
        return {t} | {t[:i] + t[i + 1:] for i in range(len(t))} | {
            t[:i] + c + t[i + k:] for i in range(len(t) + 1) for k in (0, 1) for c in letters}

    for a in texts:
        for b in texts:
            assert at_most_one_edit(a, b) == (b in edited(a)), (a, b)


def test_misspelled_mentions(spark):
    patterns = [(1, "Floricário", "(floricário|floricario)", True, True), (2, "Lótus & Mel", "Lótus & Mel", False, True),
                (3, "Lótus & Mel", "lotus e mel", True, False), (4, "Água", "água", True, True)]
    texts = {"a": "Floricário, FLORICARIO e Floricàrio", "b": "florcário florcário Floricarios! Floriccaario",
             "c": "Lótus & Mel; LÓTUS & MEL; lotus  mel; lotus-mell; lotu mell; lotus", "d": None,
             "e": unicodedata.normalize("NFD", "Floricário") + " e Florica_rio", "f": "florcário agua aguas guas Á GUA"}
    got = mentions.misspelled_mentions(
        spark.createDataFrame(list(texts.items()), "id string, description string"),
        spark.createDataFrame(patterns, "pattern_id long, brand string, pattern string, ignore_case boolean, active boolean"))
    assert {(r.brand, r.spelling): r.episodes for r in got.collect()} == {
        ("Floricário", "Floricàrio"): 1, ("Floricário", "florcário"): 2,
        ("Floricário", unicodedata.normalize("NFD", "Floricário")): 1,
        ("Lótus & Mel", "LÓTUS & MEL"): 1, ("Lótus & Mel", "lotus  mel"): 1, ("Lótus & Mel", "lotus-mell"): 1,
        ("Água", "agua"): 1, ("Água", "aguas"): 1, ("Água", "GUA"): 1}
