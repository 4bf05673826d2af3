"""Retention, abandoned carts and revenue by category, against DuckDB and worked values."""

from __future__ import annotations

import datetime as dt

import pytest

from clickrec.operators import categories, retention
from clickrec.plans import activity as activity_jobs
from clickrec.plans import catalog as catalog_jobs
from tests.oracle import assert_same

START = dt.datetime(2024, 3, 3, tzinfo=dt.timezone.utc)
EVENTS = "visitorid long, itemid long, event string, datetime timestamp"


@pytest.mark.parametrize("job,sql", [
    (activity_jobs.abandoned_carts, retention.ABANDONED_CARTS_SQL),
    (activity_jobs.visitor_retention, retention.VISITOR_RETENTION_SQL),
    (catalog_jobs.daily_category_revenue, categories.DAILY_CATEGORY_REVENUE_SQL),
])
def test_against_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


def test_retention_of_worked_visits(spark):
    days = [(1, 0), (1, 8), (1, 9), (2, 6), (3, 7), (3, 20), (None, 1), (4, 21), (5, -1)]
    visits = [(v, 9, "view", START + dt.timedelta(days=d)) for v, d in days]
    found = retention.visitor_retention(spark.createDataFrame(visits, EVENTS), START,
                                        START + dt.timedelta(days=20, hours=12))
    assert sorted((r.cohort_week.day, r.weeks_later, r.cohort_size, r.active_visitors, r.retention)
                  for r in found.collect()) == [
        (3, 0, 2, 2, 1.0), (3, 1, 2, 1, 0.5), (3, 2, 2, 0, 0.0), (10, 0, 1, 1, 1.0), (10, 1, 1, 1, 1.0)]


def test_only_purchases_after_the_newest_cart_event_settle_it(spark):
    steps = [(1, 5, "addtocart", 10), (1, 5, "transaction", 9), (2, 5, "addtocart", 10),
             (2, 5, "transaction", 10), (3, 6, "addtocart", 10), (3, 7, "transaction", 12),
             (4, 5, "addtocart", -25), (5, 5, "addtocart", 20), (None, 5, "addtocart", 10)]
    events = [(v, i, e, START + dt.timedelta(days=d)) for v, i, e, d in steps]
    prices = spark.createDataFrame([(5, "n9.000", "0", "1")],
                                   "itemid long, `790` string, available string, categoryid string")
    found = retention.abandoned_carts(spark.createDataFrame(events, EVENTS), prices,
                                      START + dt.timedelta(days=20))
    assert sorted((r.visitorid, r.itemid, r["790"], r.available) for r in found.collect()) == [
        (1, 5, "n9.000", "0"), (3, 6, None, None)]
