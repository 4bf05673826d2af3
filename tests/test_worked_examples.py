"""Values worked out by hand for a small event log and catalog, made up for the tests."""

from __future__ import annotations

import pytest

from clickrec.operators import catalog, features, prepare

# Visitor 1 crosses midnight UTC, visitor 3 has one repeated row, visitor 4 has no views.
EVENTS = [
    (1430694000000, 1, "view", 10, None), (1430694000000, 1, "view", 10, None),
    (1430694060000, 1, "view", 10, None), (1430694120000, 1, "view", 20, None),
    (1430697600000, 1, "addtocart", 20, None), (1430701200000, 1, "transaction", 20, 500),
    (1430694000000, 2, "view", 10, None), (1430866800000, 2, "view", 20, None),
    (1430694000000, 3, "view", 30, None), (1430694000000, 3, "view", 30, None),
    (1430694000000, 4, "addtocart", 30, None), (1430694060000, 4, "addtocart", 40, None),
    (1430694120000, 4, "transaction", 40, None),
]
PROPERTIES_1 = [(100, 10, "categoryid", "5"), (100, 10, "available", "1"),
                (100, 20, "categoryid", "7"), (100, 30, "888", "x")]
PROPERTIES_2 = [(200, 10, "categoryid", "6"), (200, 10, "790", "n15.000"),
                (200, 20, "categoryid", None), (100, 40, "available", "0")]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(
        EVENTS, "timestamp long, visitorid long, event string, itemid long, transactionid long")


@pytest.fixture(scope="module")
def cleaned(raw):
    return prepare.prepare_events(raw).cache()


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_cleaning(cleaned):
    assert cleaned.count() == 10
    assert {r.visitorid for r in cleaned.select("visitorid").collect()} == {1, 2, 4}
    last = cleaned.where("transactionid = 500").first()
    assert (str(last.date), last.hour, last.day_of_week) == ("2015-05-04", 1, "Monday")


def test_user_features(cleaned):
    assert rows(features.user_features(cleaned), "visitorid", "total_events", "total_views",
                "total_carts", "total_transactions", "unique_items_viewed", "cart_rate",
                "purchase_rate", "session_days") == [
        (1, 5, 3, 1, 1, 2, 0.3333, 0.3333, 0), (2, 2, 2, 0, 0, 2, 0.0, 0.0, 2),
        (4, 3, 0, 2, 1, 2, 2.0, 1.0, 0)]


def test_item_features(cleaned):
    assert rows(features.item_features(cleaned, None), "itemid", "total_views", "total_carts",
                "total_purchases", "unique_visitors", "cart_conversion", "purchase_conversion") == [
        (10, 3, 0, 0, 2, 0.0, 0.0), (20, 2, 1, 1, 2, 0.5, 0.5), (30, 0, 1, 0, 1, 1.0, 0.0),
        (40, 0, 1, 1, 1, 1.0, 1.0)]


def test_ratings_and_pairs(cleaned):
    assert rows(features.implicit_ratings(cleaned), "visitorid", "itemid", "implicit_rating") == [
        (1, 10, 1), (1, 20, 3), (2, 10, 1), (2, 20, 1), (4, 30, 2), (4, 40, 3)]
    # Repeat views multiply: visitor 1 adds 2 * 1, visitor 2 adds 1.
    assert rows(features.item_cooccurrence(cleaned), "itemid_a", "itemid_b",
                "co_view_count") == [(10, 20, 3)]


def test_item_attributes(spark):
    kind = "timestamp long, itemid long, property string, value string"
    props = catalog.union_parts(spark.createDataFrame(PROPERTIES_1, kind),
                                spark.createDataFrame(PROPERTIES_2, kind))
    found = {r.itemid: (r["790"], r.available, r.categoryid)
             for r in catalog.item_attributes(props).collect()}
    assert found == {10: ("n15.000", "1", "6"), 40: (None, "0", None)}
