"""Cleaning, features and exploration against DuckDB over the test tables."""

from __future__ import annotations

import pytest

from clickrec.operators import features, prepare
from clickrec.sources.tables import read_click_events, read_item_properties
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return read_click_events(spark, sf001)


@pytest.fixture(scope="module")
def cleaned(raw):
    return prepare.prepare_events(raw)


def test_drop_duplicates(raw, sf001):
    assert_same(prepare.drop_duplicate_events(raw), prepare.DISTINCT_EVENTS_SQL, sf001)


def test_add_time_features(raw, sf001):
    assert_same(prepare.add_time_features(prepare.event_columns(raw)),
                prepare.TIME_FEATURES_SQL, sf001)


def test_fill_transaction_id(raw, sf001):
    assert_same(prepare.fill_transaction_id(prepare.event_columns(raw)),
                prepare.FILLED_TRANSACTION_IDS_SQL, sf001)


def test_filter_active_users(raw, sf001):
    assert_same(prepare.filter_active_users(prepare.event_columns(raw)),
                prepare.ACTIVE_VISITOR_ROWS_SQL, sf001)


def test_prepare_events(cleaned, sf001):
    assert assert_same(cleaned, prepare.CLEANED_EVENTS_SQL, sf001) > 0


def test_cleaning_shuffles_event_columns_once_for_each_use(cleaned):
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" not in plan
    assert "day_of_week" not in plan[plan.index("Aggregate [timestamp"):].partition("\n")[2]
    assert plan.count("Aggregate [timestamp") == 1


def test_rows_that_differ_only_in_which_column_is_null_are_two_events(spark):
    rows = [(1, 7, "view", 5, None), (1, 7, "view", None, 5), (1, 8, "view", 5, None),
            (1, 8, "view", 5, None), (1, None, "view", 5, None), (2, None, "view", 5, None)]
    events = spark.createDataFrame(
        rows, "timestamp long, visitorid long, event string, itemid long, transactionid long")
    found = prepare.prepare_events(events).select("visitorid", "itemid", "transactionid").collect()
    assert {tuple(r) for r in found} == {(7, 5, -1), (7, None, 5)} and len(found) == 2


def test_cap_events_prefix(cleaned, sf001):
    assert_same(prepare.cap_events_prefix(cleaned), prepare.CAPPED_EVENTS_SQL, sf001)


def test_user_features(cleaned, sf001):
    assert_same(features.user_features(cleaned), features.USER_FEATURES_SQL, sf001)


def test_item_metrics(cleaned, sf001):
    assert_same(features.item_metrics(cleaned), features.ITEM_METRICS_SQL, sf001)


def test_implicit_ratings(cleaned, sf001):
    assert_same(features.implicit_ratings(cleaned), features.IMPLICIT_RATINGS_SQL, sf001)


def test_top_viewed(cleaned, sf001):
    assert_same(features.top_viewed_items(cleaned), features.TOP_VIEWED_ITEMS_SQL, sf001)


def test_cooccurrence(cleaned, sf001):
    assert_same(features.item_cooccurrence(cleaned), features.ITEM_COOCCURRENCE_SQL, sf001)


def test_cooccurrence_full(cleaned, sf001):
    assert_same(features.item_cooccurrence_full(cleaned),
                features.ITEM_COOCCURRENCE_FULL_SQL, sf001)


def test_lone_events_without_an_item_leave_with_their_visitor(spark):
    rows = [(1, 1, "view", None, None), (1, 1, "view", None, None), (2, 2, "view", 0, None),
            (3, 3, "view", None, None), (3, 3, "view", 0, None), (4, None, "view", 5, None)]
    events = spark.createDataFrame(
        rows, "timestamp long, visitorid long, event string, itemid long, transactionid long")
    kept = prepare.prepare_events(events).collect()
    assert sorted((r.visitorid, r.itemid is None) for r in kept) == [(3, False), (3, True)]


def test_item_pairs_come_from_lists_and_not_from_a_join(cleaned):
    plan = features.item_cooccurrence_full(cleaned)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan.partition("collect_list")[0]
