"""Response classification and flattening on bodies built by the test.

The bodies are made up for the test; they imitate the API's shapes and its
failure modes (errors, HTML pages, wrong JSON types, empty pages).
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from brandcast.functions.responses import EPISODES, SEARCH
from brandcast.operators import episodes as ep
from brandcast.operators import responses

T0 = dt.datetime(2022, 5, 1, 10, 0, 0)

EPISODE = {"id": "e1", "name": "Um", "description": "Texto", "release_date": "2020-05-01",
           "duration_ms": 1000, "language": "pt", "explicit": False, "type": "episode",
           "extra": {"nested": [1, 2]}}

EPISODE_CASES = [
    ("valid", json.dumps({"items": [EPISODE], "limit": 50}), None, "ok", None),
    ("api error", json.dumps({"error": {"status": 401, "message": "expired"}}), None,
     "api_error", "expired"),
    ("null error beside items", json.dumps({"error": None, "items": [EPISODE]}), None,
     "api_error", None),
    ("empty items", json.dumps({"items": []}), None, "empty", None),
    ("no items", "{}", None, "empty", None),
    ("null items", json.dumps({"items": None}), None, "empty", None),
    ("html", "<html><body>502</body></html>", None, "malformed", None),
    ("array body", "[1, 2]", None, "malformed", None),
    ("items not array", json.dumps({"items": {"a": 1}}), None, "malformed", None),
    ("text duration", json.dumps({"items": [dict(EPISODE, duration_ms="1000")]}), None,
     "malformed", None),
    ("number id", json.dumps({"items": [dict(EPISODE, id=7)]}), None, "malformed", None),
    ("text explicit", json.dumps({"items": [dict(EPISODE, explicit="false")]}), None,
     "malformed", None),
    ("element not object", json.dumps({"items": [EPISODE, 5]}), None, "malformed", None),
    ("null element", json.dumps({"items": [EPISODE, None]}), None, "ok", None),
    ("missing name", json.dumps({"items": [{k: v for k, v in EPISODE.items() if k != "name"}]}),
     None, "ok", None),
    ("null duration", json.dumps({"items": [dict(EPISODE, duration_ms=None)]}), None, "ok", None),
    ("transport", None, "ReadTimeout: read timed out", "transport_error",
     "ReadTimeout: read timed out"),
    ("transport with body", "{}", "ConnectionError", "transport_error", "ConnectionError"),
]


def _episode_frame(spark, cases):
    rows = [(name, 1, T0, 200, body, err, "show1", 0) for name, body, err, _, _ in cases]
    return spark.createDataFrame(rows, "request_id string, attempt long, requested_at timestamp, "
                                       "http_status long, body string, transport_error string, "
                                       "show_id string, page_offset long")


def test_episode_statuses(spark):
    df = _episode_frame(spark, EPISODE_CASES)
    got = {r.request_id: (r.status, r.message)
           for r in responses.response_status(EPISODES, df).collect()}
    for name, _, _, status, message in EPISODE_CASES:
        assert got[name] == (status, message), name


def test_flatten_keeps_text_and_nulls(spark):
    text = 'Linha 1\nLinha "2", \\ barra, ação 🎧 '
    body = json.dumps({"items": [dict(EPISODE, description=text), None,
                                 {"id": "e3", "release_date": "2019-05"}]})
    df = _episode_frame(spark, [("r1", body, None, "ok", None)])
    rows = sorted(responses.flatten_episode_items(df).collect(), key=lambda r: r.item_index)
    assert [r.item_index for r in rows] == [0, 1, 2]
    assert rows[0].description == text and rows[0].duration_ms == 1000
    assert rows[0].explicit is False
    assert all(getattr(rows[1], f) is None for f in EPISODES.field_names)
    assert rows[2].id == "e3" and rows[2].release_date == "2019-05" and rows[2].name is None


SEARCH_CASES = [
    ("valid", json.dumps({"shows": {"items": [{"id": "s1", "name": "A", "description": "d",
                                                "total_episodes": 3, "x": 1}]}}), "ok"),
    ("shows not object", json.dumps({"shows": [1]}), "malformed"),
    ("shows null", json.dumps({"shows": None}), "malformed"),
    ("text total", json.dumps({"shows": {"items": [{"id": "s1", "total_episodes": "3"}]}}),
     "malformed"),
    ("no shows", "{}", "empty"),
    ("empty", json.dumps({"shows": {"items": []}}), "empty"),
    ("error", json.dumps({"error": {"message": "API rate limit exceeded"}}), "api_error"),
]


def test_search_statuses(spark):
    rows = [(n, 1, T0, 200, b, None, 1, "BR") for n, b, _ in SEARCH_CASES]
    df = spark.createDataFrame(rows, "request_id string, attempt long, requested_at timestamp, "
                                     "http_status long, body string, transport_error string, "
                                     "term_id long, market string")
    got = {r.request_id: r.status for r in responses.response_status(SEARCH, df).collect()}
    assert got == {n: s for n, _, s in SEARCH_CASES}


def _versions_brute_force(rows):
    """Latest version per id and change history, computed in plain Python."""
    items = []
    for request_id, attempt, at, body in rows:
        doc = json.loads(body)
        for index, item in enumerate(doc["items"]):
            if item and item.get("id") is not None:
                items.append(((at, attempt, request_id, index), item))
    latest, history = {}, {}
    for key, item in sorted(set((k, json.dumps(i, sort_keys=True)) for k, i in items)):
        item = json.loads(item)
        latest[item["id"]] = (key, item)
        fields = tuple(item.get(f) for f in EPISODES.field_names if f != "id")
        versions = history.setdefault(item["id"], [])
        if not versions or versions[-1][1] != fields:
            versions.append((key[0], fields))
    return latest, history


@pytest.mark.parametrize("seed", [1, 2])
def test_upsert_and_history_against_brute_force(spark, seed):
    import random

    rnd = random.Random(seed)
    rows = []
    for n in range(40):
        at = T0 + dt.timedelta(minutes=rnd.randint(0, 30))
        items = []
        for _ in range(rnd.randint(1, 4)):
            eid = f"e{rnd.randint(1, 6)}"
            items.append(dict(EPISODE, id=eid, name=rnd.choice(["A", "B"]),
                              description=rnd.choice(["x", "y", None])))
        rows.append((f"r{n:03d}", rnd.randint(1, 2), at, json.dumps({"items": items})))
    rows += rows[:5]  # repeated log rows
    df = spark.createDataFrame(
        [(r, a, t, 200, b, None, "show1", 0) for r, a, t, b in rows],
        "request_id string, attempt long, requested_at timestamp, http_status long, body string, "
        "transport_error string, show_id string, page_offset long")
    latest, history = _versions_brute_force([(r, a, t, b) for r, a, t, b in rows])
    table = {r.id: r for r in ep.episodes_upsert(df).collect()}
    assert set(table) == set(latest)
    for eid, (key, item) in latest.items():
        assert table[eid].fetched_at == key[0]
        assert (table[eid].name, table[eid].description) == (item["name"], item["description"])
    for chunk_seconds in (3600, 60):
        got = {}
        for r in ep.episode_change_history(df, chunk_seconds).collect():
            got.setdefault(r.id, []).append(
                (r.version, r.valid_from, r.valid_to, r.name, r.description))
        for eid, versions in history.items():
            want = [(i + 1, at, versions[i + 1][0] if i + 1 < len(versions) else None,
                     fields[0], fields[1]) for i, (at, fields) in enumerate(versions)]
            assert sorted(got[eid]) == want


def test_history_chunks_do_not_change_versions(spark, sf001):
    from brandcast.sources import tables

    responses_df = tables.episode_responses(spark, sf001)
    hourly = sorted(map(tuple, ep.episode_change_history(responses_df).collect()))
    for seconds in (60, 86400 * 3650):
        assert sorted(map(tuple, ep.episode_change_history(responses_df, seconds).collect())) \
            == hourly


def test_bodies_must_be_one_json_object(spark):
    from brandcast.functions.responses import EPISODES
    from brandcast.operators.responses import classify

    item = '{"items":[{"id":"a","duration_ms":%s}]}'
    bodies = {item % "5": "ok", item % "5" + " \n": "ok", item % "12345678901": "ok", item % "5.0": "malformed",
              item % "5" + item % "5": "malformed", item % "5" + "<html></html>": "malformed",
              "{} ] x": "malformed", '{}, 1] {"a": [': "malformed", "{}, {}": "malformed",
              # These name their own length.
              "{},5]": "malformed", '{"items":[{"id":"a"}]},26]': "malformed", "{}, 6 ": "malformed",
              '{"a":1,"a":2,' + (item % "5")[1:]: "ok", "": "malformed", "[]": "malformed", "{}": "empty"}
    log = spark.createDataFrame([(b, None) for b in bodies], "body string, transport_error string")
    got = classify(EPISODES, log.selectExpr("*", "body AS sent")).select("sent", "status").collect()
    assert {r.sent: r.status for r in got} == bodies
