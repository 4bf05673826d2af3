"""Activity jobs against DuckDB, approximate summaries against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from clickrec.operators import activity, approx
from clickrec.plans import activity as jobs
from clickrec.plans.cleaning import cleaned_events
from tests.oracle import assert_same, duckdb_frame
from clickrec.operators.prepare import CLEANED_EVENTS_SQL


@pytest.mark.parametrize("job,sql", [
    (jobs.visitor_sessions, activity.VISITOR_SESSIONS_SQL),
    (jobs.daily_top_items, activity.DAILY_TOP_ITEMS_SQL),
    (jobs.rolling_active_visitors, activity.ROLLING_ACTIVE_VISITORS_SQL),
    (jobs.visitor_funnel_reach, activity.VISITOR_FUNNEL_REACH_SQL),
    (jobs.transaction_baskets, activity.TRANSACTION_BASKETS_SQL),
    (jobs.session_conversion, activity.SESSION_CONVERSION_SQL),
])
def test_against_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_sessions_split_across_bucket_edges(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 3, 3, 23, 50, tzinfo=dt.timezone.utc)
    mins = [0, 20, 40, 71, 71, 200]
    rows = [(1, t0 + dt.timedelta(minutes=m), "view", 5) for m in mins]
    df = spark.createDataFrame(rows, "visitorid long, datetime timestamp, event string, itemid long")
    got = sorted((r.events, r.items) for r in activity.visitor_sessions(df).collect())
    # 0, 20, 40 chain across midnight; 71 starts a new session (gap 31); 200 is alone.
    assert got == [(1, 1), (2, 1), (3, 1)]


def _exact_daily(sf):
    return duckdb_frame(f"SELECT date, count(DISTINCT visitorid) AS n FROM ({CLEANED_EVENTS_SQL}) "
                        "WHERE visitorid IS NOT NULL AND date IS NOT NULL GROUP BY date", sf)


def test_approx_daily_unique_visitors_within_bounds(spark, sf001):
    got = {r.date: r.visitors for r in jobs.approx_daily_unique_visitors(spark, sf001).collect()}
    exact = {r.date.date(): r.n for r in _exact_daily(sf001).itertuples()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= (1 if n < 20 else 0.05 * n)


def test_approx_percentiles_within_rank_bounds(spark, sf001):
    counts = sorted(r.views for r in
                    duckdb_frame(f"SELECT itemid, count(*) AS views FROM ({CLEANED_EVENTS_SQL}) "
                                 "WHERE event = 'view' AND itemid IS NOT NULL GROUP BY 1",
                                 sf001).itertuples())
    n = len(counts)
    for row in jobs.approx_item_view_percentiles(spark, sf001).collect():
        target = math.ceil(row.percentile * n)
        positions = [i + 1 for i, v in enumerate(counts) if v == row.views]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_heavy_hitters_guarantees(spark, sf001):
    views = duckdb_frame(f"SELECT itemid, count(*) AS views FROM ({CLEANED_EVENTS_SQL}) "
                         "WHERE event = 'view' AND itemid IS NOT NULL GROUP BY 1", sf001)
    true = dict(zip(views.itemid, views.views))
    n = sum(true.values())
    got = {r.itemid: r.est_views for r in jobs.approx_heavy_hitter_items(spark, sf001).collect()}
    for item, v in true.items():
        if v > 0.001 * n:
            assert item in got
        if v < (0.001 - 0.0001) * n:
            assert item not in got
    for item, est in got.items():
        assert true[item] - 0.0001 * n <= est <= true[item]


def test_heavy_hitters_with_tiny_summaries(spark):
    # With eps large the summaries must cut counters, exercising the merge.
    rows = [(i % 7 if i % 3 else 1,) for i in range(3000)]
    df = spark.createDataFrame([("view", r[0]) for r in rows], "event string, itemid long") \
        .repartition(4)
    got = {r.itemid: r.est_views for r in approx.approx_heavy_hitter_items(df, 0.3, 0.2).collect()}
    true = {}
    for (i,) in rows:
        true[i] = true.get(i, 0) + 1
    n = len(rows)
    for item, v in true.items():
        if v > 0.3 * n:
            assert item in got
    for item, est in got.items():
        assert true[item] - 0.2 * n <= est <= true[item]


def test_sessions_go_on_past_midnight(spark):
    minute = 60_000
    rows = [(1, at * minute, "view", item) for at, item in (
        (600, 5), (1420, 5), (1439, 6), (1441, 5), (1465, None), (1500, 7), (2879, 8), (2911, 8))]
    df = spark.createDataFrame(rows, "visitorid long, timestamp long, event string, itemid long").withColumn(
        "datetime", F.timestamp_millis("timestamp"))
    got = activity.visitor_sessions(df).orderBy("session_start").collect()
    assert [(r.events, r.views, r.items) for r in got] == [(1, 1, 1), (4, 4, 2), (1, 1, 1), (1, 1, 1), (1, 1, 1)]
