"""Topic audits against plain-Python versions computed from the collected messages."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from meteoflow.operators import avro
from meteoflow.plans import jobs
from meteoflow.sources.tables import Warehouse
from tests.compare import assert_same_rows, spark_rows

UTC = dt.timezone.utc
LOCAL = dt.timezone(dt.timedelta(hours=7))
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$")


def parse(text):
    if text is None or not ISO.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None


@pytest.fixture(scope="module")
def topic(spark, roots):
    root = roots["odd"]
    rows = Warehouse(spark, root).messages().collect()
    out = []
    for r in rows:
        value = bytes(r["value"]) if r["value"] is not None else None
        rec = avro.decode_record(value[5:]) if value is not None and len(value) > 5 else None
        produced = r["timestamp"].replace(tzinfo=UTC)
        out.append((r, value, rec, produced))
    return root, out


def test_schema_id_audit(spark, topic):
    root, msgs = topic
    want = Counter()
    ok = Counter()
    for _, value, rec, _ in msgs:
        short = value is None or len(value) < 5
        key = (None, None) if short else (value[0], int.from_bytes(value[1:5], "big", signed=True))
        want[key] += 1
        ok[key] += rec is not None
    expected = [(m, s, n, ok[(m, s)]) for (m, s), n in want.items()]
    assert_same_rows(spark_rows(jobs.schema_id_audit(spark, root)), expected, "schema ids")


def test_parse_timestamp_texts(spark, topic):
    root, msgs = topic
    texts = {rec[1] for _, _, rec, _ in msgs if rec is not None}
    expected = [(t, parse(t)) for t in texts]
    assert_same_rows(spark_rows(jobs.parse_timestamp(spark, root)), expected, "parsed texts")


def test_arrival_lag_and_late_messages(spark, topic):
    root, msgs = topic
    groups = defaultdict(list)
    late = []
    for r, _, rec, produced in msgs:
        observed = parse(rec[1]) if rec is not None else None
        if observed is None:
            continue
        lag = (produced - observed).total_seconds()
        groups[produced.astimezone(LOCAL).date()].append(lag)
        if lag > 86400:
            late.append((r["topic"], r["partition"], r["offset"], rec[0], observed, produced, lag / 3600))
    expected = [(d, len(v), sum(v) / len(v), max(v), sum(x > 3600 for x in v)) for d, v in groups.items()]
    assert_same_rows(spark_rows(jobs.arrival_lag_stats(spark, root)), expected, "arrival lag")
    assert_same_rows(spark_rows(jobs.late_messages(spark, root)), late, "late messages")


def test_flatten_record(spark, topic):
    root, msgs = topic
    expected = [(r["topic"], r["partition"], r["offset"], *rec) for r, _, rec, _ in msgs if rec is not None]
    assert_same_rows(spark_rows(jobs.flatten_record(spark, root)), expected, "flattened")


def test_arrival_monitor_per_hour(spark, topic):
    root, msgs = topic
    hours = defaultdict(lambda: [0, 0, 0])
    for _, _, rec, produced in msgs:
        h = produced.replace(minute=0, second=0, microsecond=0)
        hours[h][0] += 1
        if rec is not None:
            hours[h][1] += 1
            observed = parse(rec[1])
            if observed is not None and (produced - observed).total_seconds() > 3600:
                hours[h][2] += 1
    expected = [(h, *v) for h, v in hours.items()]
    assert_same_rows(spark_rows(jobs.stream_arrival_monitor(spark, root)), expected, "arrival monitor")
