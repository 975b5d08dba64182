"""Fetching from the weather API through a replaceable transport.

A transport turns a frame of requests (a ``url`` column plus any request
columns) into responses with ``status``, ``body`` and ``fetched_at``.  The
HTTP transport runs the calls inside Spark tasks over Arrow batches, so the
request rate is set by the number of partitions.  The API key is read on the
executor from an environment variable when each request is sent; it never
appears in a column, a plan or a log.

Fetching is a side effect in a lazy plan: a task retry or a second action
repeats the calls.  Callers should store the responses once (the feed plans
do) before deriving anything from them.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterator
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESPONSE_FIELDS = [
    T.StructField("status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
]


class CallableTransport:
    """Sends each request with ``send(url) -> (status, body)`` inside Spark tasks."""

    def __init__(self, send: Callable[[str], tuple[int | None, str | None]], partitions: int | None = None):
        self.send = send
        self.partitions = partitions

    def fetch(self, requests: DataFrame) -> DataFrame:
        schema = T.StructType(requests.schema.fields + RESPONSE_FIELDS)
        send = self.send

        def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                status, body, fetched = [], [], []
                for url in batch.column("url").to_pylist():
                    code, text = send(url) if url is not None else (None, None)
                    status.append(code)
                    body.append(text)
                    fetched.append(dt.datetime.now(dt.timezone.utc))
                yield pa.RecordBatch.from_arrays(
                    batch.columns + [pa.array(status, pa.int32()), pa.array(body, pa.string()),
                                     pa.array(fetched, pa.timestamp("us", tz="UTC"))],
                    names=batch.schema.names + ["status", "body", "fetched_at"])

        source = requests.repartition(self.partitions or requests.sparkSession.sparkContext.defaultParallelism)
        return source.mapInArrow(call, schema)


def http_sender(key_env: str = "WEATHER_API_KEY", key_param: str = "appid",
                timeout: float = 10.0) -> Callable[[str], tuple[int | None, str | None]]:
    """GET a URL with the API key taken from ``key_env`` on the executor."""

    def send(url: str) -> tuple[int | None, str | None]:
        import http.client
        import urllib.error
        import urllib.request

        key = os.environ.get(key_env, "")
        full = f"{url}&{key_param}={key}" if key else url
        try:
            with urllib.request.urlopen(full, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (OSError, http.client.HTTPException) as err:
            return None, str(err.__class__.__name__)

    return send


class HttpTransport(CallableTransport):
    """The weather API over HTTP."""

    def __init__(self, partitions: int | None = None, key_env: str = "WEATHER_API_KEY", timeout: float = 10.0):
        super().__init__(http_sender(key_env=key_env, timeout=timeout), partitions)


class ReplayTransport:
    """Answers requests from a recorded fetch log instead of the network.

    Every recorded reply of the given feed whose request keys match a request is returned once,
    retries included, however often the request repeats. A request without a recorded reply
    keeps a row without status, body and fetch time, so it can be sent again.
    """

    def __init__(self, replies: DataFrame, feed: str, keys: dict[str, str] | None = None):
        self.replies = replies
        self.feed = feed
        self.keys = keys or {"name": "name"}

    def fetch(self, requests: DataFrame) -> DataFrame:
        log = self.replies.filter(F.col("feed") == self.feed)
        others = [c for c in ("slot", "url") if c in requests.columns and c not in self.keys.values()]
        asked = requests.groupBy(*[F.col(req).alias(f"asked_{rec}") for rec, req in self.keys.items()]).agg(
            F.count("*").alias("times"), *[F.min(c).alias(f"asked_{c}") for c in others])
        same = reduce(and_, [F.col(f"asked_{rec}") == F.col(rec) for rec in self.keys])
        known = {c: F.col(f"asked_{c}") for c in (*self.keys, *others)} | {"feed": F.lit(self.feed)}
        return asked.join(log, same, "left").select(*[F.coalesce(c, known[c]).alias(c) if c in known else F.col(c) for c in self.replies.columns])


def one_per_request(responses: DataFrame, keys: list[str]) -> DataFrame:
    """The latest response to each request, told by `keys`; a request that stayed unanswered keeps its row."""
    rest = [c for c in responses.columns if c not in keys]
    latest = F.max_by(F.struct(*rest), F.struct(F.col("fetched_at").isNotNull(), "fetched_at", "reply_id")).alias("r")
    return responses.groupBy(*keys).agg(latest).select(*[c if c in keys else F.col(f"r.{c}") for c in responses.columns])
