"""Send API requests from executors and save every response exactly once.

A request table ``(request_id, url)`` is spread over tasks; each task sends
its requests with the given headers and timeout and returns one row per
request: the HTTP status and body, or the transport error. Responses are
appended to a response log; requests already answered there are never sent
again, so a rerun (or a retried job) does not repeat them. The number of
partitions bounds how many requests are in flight at once.

The transport is a plain function ``(url, headers, timeout) -> (status, body)``
that raises on transport failure, so tests and other protocols can inject
their own. A third value, if any, is the number of seconds for which the API
asks not to be called again, as rate limits do. Headers (and any token in them) never enter a column or a log.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from email.utils import parsedate_to_datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brandcast.session import ship_package
from brandcast.streaming import snapshots

Transport = Callable[[str, dict, float], tuple]

RESPONSE_SCHEMA = ("request_id string, attempt bigint, requested_at timestamp, "
                   "http_status bigint, body string, transport_error string, url string")

ANSWER_TYPES = {"requested_at": pa.timestamp("us", tz="UTC"), "http_status": pa.int64(),
                "body": pa.string(), "transport_error": pa.string(), "retry_at": pa.timestamp("us", tz="UTC")}

DEFAULT_TIMEOUT = 5.0
#: Requests that one task has under way at the same time.
REQUESTS_AT_ONCE = 8


def json_headers(token: str | None) -> dict[str, str]:
    """JSON request headers, with a bearer token when one is given."""
    headers = {"Accept": "application/json", "Content-Type": "application/json"}
    if token:
        headers["Authorization"] = f"Bearer {token}"
    return headers


def seconds_to_wait(retry_after: str | None, now: dt.datetime | None = None) -> float | None:
    """The value of a ``Retry-After`` header, a number of seconds or a date, in seconds."""
    text = (retry_after or "").strip()
    if text.isdecimal():
        return float(text)
    try:
        until = parsedate_to_datetime(text)
    except ValueError:
        return None
    until = until if until.tzinfo else until.replace(tzinfo=dt.timezone.utc)
    return max(0.0, (until - (now or dt.datetime.now(dt.timezone.utc))).total_seconds())


def http_get(url: str, headers: dict, timeout: float) -> tuple[int, str, float | None]:
    """GET with the standard library; HTTP error statuses still return their body."""
    request = urllib.request.Request(url, headers=headers, method="GET")
    try:
        with urllib.request.urlopen(request, timeout=timeout) as reply:
            return reply.status, reply.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as error:
        return (error.code, error.read().decode("utf-8", errors="replace"),
                seconds_to_wait(error.headers.get("Retry-After")))


def _send_all(transport: Transport, headers: dict, timeout: float):
    """Add to each request the time it was sent and its answer or transport error.

    A few requests are under way at once, and their answers are handed on
    before the next ones are sent, so that few bodies are held in memory.
    """
    def answer(url: str, not_before: dt.datetime | None) -> tuple:
        now = lambda: dt.datetime.now(dt.timezone.utc)
        if not_before:
            time.sleep(max(0.0, (not_before - now()).total_seconds()))
        sent_at = now()
        try:
            status, body, *wait = transport(url, headers, timeout)
        except Exception as exc:
            return sent_at, None, None, f"{type(exc).__name__}: {exc}", None
        retry_at = now() + dt.timedelta(seconds=wait[0]) if wait and wait[0] is not None else None
        return sent_at, status, body, None, retry_at

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(REQUESTS_AT_ONCE) as pool:
            for batch in batches:
                for at in range(0, batch.num_rows, REQUESTS_AT_ONCE):
                    part = batch.slice(at, REQUESTS_AT_ONCE)
                    due = (part.column("not_before").to_pylist() if "not_before" in part.schema.names
                           else [None] * part.num_rows)
                    answers = zip(*pool.map(answer, part.column("url").to_pylist(), due))
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, *[pa.array(x, t) for x, t in zip(answers, ANSWER_TYPES.values())]],
                        [*part.schema.names, *ANSWER_TYPES])
    return send


def send_requests(requests: DataFrame, headers: dict, timeout: float = DEFAULT_TIMEOUT,
                  transport: Transport | None = None) -> DataFrame:
    """``requests`` (with a ``url``) and what came back: requested_at,
    http_status, body, transport_error, and retry_at when the API asked to wait.

    A request with a ``not_before`` time is held back until then. Nothing is
    sent before the result is read, and everything is sent again when it is read
    again: write it first.
    """
    ship_package(requests.sparkSession)
    schema = StructType(requests.schema.fields + StructType.fromDDL(
        "requested_at timestamp, http_status bigint, body string, transport_error string, "
        "retry_at timestamp").fields)
    return requests.mapInArrow(_send_all(transport or http_get, dict(headers), timeout), schema)


def saved_responses(spark: SparkSession, log: str) -> DataFrame:
    return snapshots.read_log(spark, log, RESPONSE_SCHEMA)


def fetch(requests: DataFrame, log: str, headers: dict | None = None,
          timeout: float = DEFAULT_TIMEOUT, transport: Transport | None = None,
          partitions: int | None = None) -> DataFrame:
    """Send every request of ``requests`` not yet answered in ``log``; return the whole log.

    ``requests`` has ``request_id`` and ``url``. A request that only met
    transport errors so far is sent again, with the next attempt number.
    Responses of this run are written as one new folder of the log before they
    are read back, so each GET happens once per run and its result is stored once.
    """
    spark = requests.sparkSession
    held = saved_responses(spark, log).groupBy("request_id").agg(
        F.max("attempt").alias("tried"), F.count("http_status").alias("answers"))
    todo = (requests.select("request_id", "url").dropDuplicates(["request_id"])
            .join(held, "request_id", "left").where("coalesce(answers, 0) = 0")
            .select("request_id", (F.coalesce("tried", F.lit(0)) + 1).cast("long").alias("attempt"), "url"))
    if partitions:
        todo = todo.repartition(partitions, "request_id")
    run_id = int(time.time() * 1000)
    snapshots.write_batch_log(send_requests(todo, headers or {}, timeout, transport), log, run_id)
    return saved_responses(spark, log)


def with_request_ids(requests: DataFrame, key_columns: list[str]) -> DataFrame:
    """Stable request ids: a hash of the key columns and the URL."""
    return requests.withColumn(
        "request_id", F.sha2(F.to_json(F.struct(*key_columns, "url")), 256))
