"""From search terms to the episode table and the mention view, over a stub API.

Terms, shows, episodes and errors are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import time
import urllib.error
import urllib.request
from collections import Counter
from functools import partial

import pytest

from brandcast.functions.responses import SEARCH
from brandcast.operators import mentions
from brandcast.operators.responses import classify
from brandcast.plans import catalog, fetch_refresh
from brandcast.plans.refresh import MENTION_VIEW, RefreshRejected
from brandcast.sources import fetch

HEADERS = fetch.json_headers("made-up-token")


def stub_api():
    """A transport that answers and one that is down; nested, to be sent to workers by value."""
    def show(name, total):
        return {"id": name, "name": name, "description": "d", "total_episodes": total}

    def episode(name):
        day = "2020-01-02" if name == "a-0" else "2020-01"
        return {"id": name, "name": name, "description": "Floricario" if name.endswith("-0") else "other",
                "release_date": day, "duration_ms": 5, "language": "pt", "explicit": False, "type": "episode"}

    def api(url, headers, timeout):
        assert headers["Authorization"] == "Bearer made-up-token" and timeout == 5
        if "/search?" in url:
            if "q=lost" in url:
                raise TimeoutError("read timed out")
            return 200, json.dumps({"shows": {"items": [show("a", 51), show("b", 0)]}})
        name, offset = url.split("/shows/")[1].split("/")[0], url.split("offset=")[1].split("&")[0]
        return 200, json.dumps({"items": [episode(f"{name}-{offset}")]})

    def down(url, headers, timeout):
        return 500, '{"error": {"status": 500, "message": "down"}}'

    return api, down


def rate_limited(folder, wait):
    """A transport that turns each URL away at first, and again when it is called before ``wait`` seconds are over."""
    def api(url, headers, timeout):
        seen = os.path.join(folder, url.rpartition("/")[2])
        if not os.path.exists(seen) or time.time() < os.path.getmtime(seen) + wait:
            open(seen, "w").close()
            return 429, '{"error": {"status": 429, "message": "API rate limit exceeded"}}', wait
        return 200, json.dumps({"shows": {"items": [{"id": "a", "name": "a", "description": "d", "total_episodes": 1}]}})

    return api


@pytest.mark.parametrize("wait, sendings", [
    (3, {1: "api_error", 2: "ok"}), (fetch_refresh.LONGEST_WAIT + 5, {1: "api_error"})])
def test_second_sending_waits_as_long_as_the_answer_asks(spark, tmp_path, wait, sendings):
    requests = spark.createDataFrame([(n, f"http://made.up/{n}") for n in range(20)], "term_id long, url string")
    (tmp_path / "seen").mkdir()
    send = partial(fetch.send_requests, transport=rate_limited(str(tmp_path / "seen"), wait))
    answers = fetch_refresh.fetch_answers(SEARCH, requests, ["term_id"], str(tmp_path / "log"), HEADERS, send)
    got = classify(SEARCH, answers).collect()
    assert Counter((r.term_id, r.attempt, r.status) for r in got) == Counter(
        (n, attempt, status) for n in range(20) for attempt, status in sendings.items())


def test_waiting_times_in_headers(monkeypatch):
    now = dt.datetime(2022, 5, 1, 10, tzinfo=dt.timezone.utc)
    values = {"30": 30, " 0 ": 0, "Sun, 01 May 2022 10:01:30 GMT": 90, "Sun, 01 May 2022 09:00:00 GMT": 0,
              "soon": None, "-5": None, "": None, None: None}
    assert {v: fetch.seconds_to_wait(v, now) for v in values} == values

    def refuse(request, timeout):
        raise urllib.error.HTTPError(request.full_url, 429, "slow down", {"Retry-After": "7"}, io.BytesIO(b"{}"))

    monkeypatch.setattr(urllib.request, "urlopen", refuse)
    assert fetch.http_get("http://made.up/", {}, 5) == (429, "{}", 7)


def test_from_search_terms_to_the_mention_view(spark, tmp_path):
    terms = spark.createDataFrame([(1, "x", None), (2, "y", "BR"), (3, "lost", None)],
                                  "term_id long, term string, market string")
    store = {"database": "fetch_test", "root": str(tmp_path)}
    send, fail = (partial(fetch.send_requests, transport=t) for t in stub_api())
    shows = fetch_refresh.fetch_shows(terms, HEADERS, send, **store)
    assert {(r.id, r.total_episodes, r.found_by) for r in shows.collect()} == {("a", 51, 2), ("b", 0, 2)}
    rejects = catalog.read_table(spark, "fetch_test", "show_versions_rejects")
    assert sorted((r.term_id, r.attempt, r.status) for r in rejects.collect()) == [
        (3, 1, "transport_error"), (3, 2, "transport_error")]

    episodes = fetch_refresh.fetch_episodes(shows, HEADERS, send, **store)
    assert {(r.id, r.show_id) for r in episodes.collect()} == {("a-0", "a"), ("a-50", "a"), ("b-0", "b")}
    view = catalog.read_table(spark, "fetch_test", MENTION_VIEW)
    assert {r.id for r in view.collect()} == {"a-0", "b-0"}
    expected = mentions.mention_view(episodes)
    assert view.schema.simpleString() == expected.schema.simpleString()
    assert sorted(map(tuple, view.collect())) == sorted(map(tuple, expected.collect()))

    with pytest.raises(RefreshRejected):
        fetch_refresh.fetch_episodes(shows, HEADERS, fail, **store)
    assert catalog.read_table(spark, "fetch_test", "episode_versions").count() == 3
    assert catalog.read_table(spark, "fetch_test", MENTION_VIEW).count() == 2
