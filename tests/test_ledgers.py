"""Accounts of requests and deliveries against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from meteoflow.operators import ledgers, normalize
from meteoflow.operators.messages import decoded_rows
from meteoflow.plans import jobs
from meteoflow.sources.tables import Warehouse
from tests.compare import assert_same_rows, spark_rows

SCALES = ["sf0.01", "odd"]
EPOCH = dt.datetime(1970, 1, 1)


def answered(replies):
    """Replies that give a reading, by id."""
    both = normalize.normalize_current(replies).unionByName(normalize.normalize_historical(replies))
    return {r.reply_id: r for r in normalize.conform(both).collect()}


def local_day(instant):
    return (instant + dt.timedelta(hours=7)).date()


@pytest.mark.parametrize("scale", SCALES)
def test_delivery_audit(spark, roots, scale):
    w = Warehouse(spark, roots[scale])
    replies = w.replies()
    accepted = normalize.union_feeds(normalize.conform(normalize.normalize_current(replies)), normalize.conform(normalize.normalize_historical(replies)))
    accepted = {(r.feed, r.district, dt.datetime.fromisoformat(r.timestamp).astimezone(dt.timezone.utc).replace(tzinfo=None)) for r in accepted.collect()}
    sent = {(r.district, r.timestamp) for r in decoded_rows(w.messages()).collect()}
    stored = {tuple(r) for t in (w.readings(), w.archive()) for r in t.select("district", "timestamp").collect()}
    counts = defaultdict(lambda: [0, 0, 0])
    for feed, *reading in accepted:
        key = tuple(reading)
        row = counts[feed, local_day(key[1])]
        row[0] += 1
        row[1] += key not in sent
        row[2] += key in sent and key not in stored
    assert_same_rows(spark_rows(jobs.delivery_audit(spark, roots[scale])), [(*k, *v) for k, v in counts.items()])


@pytest.mark.parametrize("scale", SCALES)
def test_settle_failed_requests(spark, roots, scale):
    replies = Warehouse(spark, roots[scale]).replies()
    good = answered(replies)
    recovered = {r.reply_id for r in normalize.conform(normalize.normalize_historical(replies, "$.data[0]")).collect()}
    requests = defaultdict(list)
    for r in replies.select("name", "feed", "slot", "fetched_at", "reply_id", "status").collect():
        requests[r.name, r.feed, r.slot].append(tuple(r)[3:])
    expected = []
    for (name, feed, slot), sent in requests.items():
        ids = {r[1] for r in sent}
        if not ids & good.keys():
            outcome = "lost" if feed == "current" else "recovered" if ids & recovered else "refetch"
            expected.append((name, feed, slot, len(sent), max(sent)[2], outcome))
    assert {r[-1] for r in expected} == {"lost", "recovered", "refetch"}
    assert_same_rows(spark_rows(jobs.settle_failed_requests(spark, roots[scale])), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_feed_agreement(spark, roots, scale):
    replies = Warehouse(spark, roots[scale]).replies()
    good, latest = answered(replies), {}
    for r in replies.sort("fetched_at", "reply_id").select("name", "feed", "slot", "reply_id").collect():
        if r.reply_id in good:
            latest[r.feed, r.name, r.slot] = good[r.reply_id]
    pairs = defaultdict(list)
    for (feed, name, slot), reading in latest.items():
        if feed == "current" and ("historical", name, slot) in latest:
            pairs[name].append((reading, latest["historical", name, slot]))
    expected = [(name, len(p), sum(a.temp for a, _ in p) / len(p), sum(b.temp for _, b in p) / len(p), sum(abs(a.temp - b.temp) for a, b in p) / len(p),
                 sum(abs(a.dew_point - b.dew_point) for a, b in p) / len(p), sum(a.weather_main == b.weather_main for a, b in p)) for name, p in pairs.items()]
    assert expected
    assert_same_rows(spark_rows(jobs.feed_agreement(spark, roots[scale])), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_poll_ledger(spark, roots, scale):
    w = Warehouse(spark, roots[scale])
    good, sent = answered(w.replies()), defaultdict(list)
    for r in w.replies().filter("feed = 'current'").select("name", "slot", "fetched_at", "reply_id").collect():
        sent[r.name, (r.slot - EPOCH) // dt.timedelta(hours=3)].append((r.fetched_at, r.reply_id))
    runs = [run for _, run in sent]
    expected = []
    for name in {r.name for r in w.places().collect()}:
        for run in range(min(runs), max(runs) + 1):
            own = sent.get((name, run), [])
            reply = max((r for r in own if r[1] in good), default=(None, None))[1]
            expected.append((name, EPOCH + run * dt.timedelta(hours=3), len(own), reply, "answered" if reply else "failed" if own else "unanswered"))
    assert_same_rows(spark_rows(jobs.poll_ledger(spark, roots[scale])), expected)


def test_empty_log(spark, roots):
    w = Warehouse(spark, roots["sf0.001"])
    none = w.replies().limit(0)
    assert ledgers.poll_ledger(w.places(), none).collect() == []
    assert ledgers.settle_failed_requests(none).collect() == []


def test_every_request_has_one_response(spark, roots):
    """Also those that the recorded log doesn't answer, which keep a row without status."""
    root = roots["sf0.01"]
    names = {r.name for r in Warehouse(spark, root).places().collect()}
    polls = jobs.fetch_current(spark, root).collect()
    assert sorted(r.name for r in polls) == sorted(names)
    planned = {(r.district, r.slot) for r in jobs.backfill_plan(spark, root).collect()}
    past = jobs.fetch_historical(spark, root).collect()
    assert len(past) == len(planned) and {(r.name, r.slot) for r in past} == planned
    assert {r.status is None for r in past} == {True, False} and all(r.url and r.feed == "historical" for r in past if r.status is None and r.url)
