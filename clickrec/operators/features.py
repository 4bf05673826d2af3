"""User, item, interaction and co-occurrence features from cleaned events.

All aggregates are keyed and partially combined on the map side; distinct
counts are planned by Spark as a two-level aggregate keyed first by the
(entity, distinct value) pair, so a visitor or item that holds a large share
of the rows is spread over many tasks before its final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrec.operators.catalog import ITEM_ATTRIBUTES_SQL
from clickrec.operators.prepare import CLEANED_EVENTS_SQL

from clickrec.functions import rate, whole_days_between

# Event names of the three funnel stages, compared exactly.
VIEW, CART, PURCHASE = "view", "addtocart", "transaction"
# Implicit rating of each event: the strongest interaction wins.
EVENT_WEIGHTS = {VIEW: 1, CART: 2, PURCHASE: 3}


def event_flags(events: DataFrame) -> DataFrame:
    """0/1 ``is_view``, ``is_cart``, ``is_transaction``; a NULL event gives 0."""
    e = F.col("event")
    return events.select(
        *events.columns,
        F.when(e == VIEW, 1).otherwise(0).alias("is_view"),
        F.when(e == CART, 1).otherwise(0).alias("is_cart"),
        F.when(e == PURCHASE, 1).otherwise(0).alias("is_transaction"),
    )


def user_features(cleaned: DataFrame) -> DataFrame:
    """Per visitor: activity counts, first/last event, cart and purchase rates, span.

    ``cart_rate`` and ``purchase_rate`` divide by views (1 when there are
    none) and may exceed 1; ``session_days`` counts whole 24-hour periods.
    """
    agg = (event_flags(cleaned.where(F.col("visitorid").isNotNull()))
           .groupBy("visitorid")
           .agg(F.count("event").alias("total_events"),
                F.sum("is_view").alias("total_views"),
                F.sum("is_cart").alias("total_carts"),
                F.sum("is_transaction").alias("total_transactions"),
                F.count_distinct("itemid").alias("unique_items_viewed"),
                F.min("datetime").alias("first_event"),
                F.max("datetime").alias("last_event")))
    return agg.select(
        "visitorid", "total_events", "total_views", "total_carts", "total_transactions",
        "unique_items_viewed", "first_event", "last_event",
        rate("total_carts", "total_views").alias("cart_rate"),
        rate("total_transactions", "total_views").alias("purchase_rate"),
        F.coalesce(whole_days_between("first_event", "last_event"), F.lit(0).cast("long"))
        .alias("session_days"),
    )


ITEM_ATTRIBUTE_COLUMNS = ["790", "available", "categoryid"]


def item_metrics(cleaned: DataFrame) -> DataFrame:
    """Per item: view, cart and purchase counts, distinct visitors, conversions."""
    e = F.col("event")
    agg = (cleaned.where(F.col("itemid").isNotNull())
           .groupBy("itemid")
           .agg(F.count_if(e == VIEW).alias("total_views"),
                F.count_if(e == CART).alias("total_carts"),
                F.count_if(e == PURCHASE).alias("total_purchases"),
                F.count_distinct("visitorid").alias("unique_visitors")))
    return agg.select(
        "itemid", "total_views", "total_carts", "total_purchases", "unique_visitors",
        rate("total_carts", "total_views").alias("cart_conversion"),
        rate("total_purchases", "total_views").alias("purchase_conversion"),
    )


def enrich_items(metrics: DataFrame, attributes: DataFrame | None) -> DataFrame:
    """Left-join the current catalog attributes; all three columns always exist."""
    if attributes is None:
        return metrics.select("*", *[F.lit(None).cast("string").alias(c)
                                     for c in ITEM_ATTRIBUTE_COLUMNS])
    return metrics.join(attributes.select("itemid", *ITEM_ATTRIBUTE_COLUMNS), "itemid", "left")


def item_features(cleaned: DataFrame, attributes: DataFrame | None) -> DataFrame:
    """Item metrics with the item's current catalog attributes (NULL if it has none)."""
    return enrich_items(item_metrics(cleaned), attributes)


def implicit_ratings(cleaned: DataFrame) -> DataFrame:
    """Strongest interaction per (visitor, item): view 1, addtocart 2, transaction 3.

    Repeat views do not raise a rating; a pair whose events all lack a weight
    gets a NULL rating.
    """
    e = F.col("event")
    weight = F.when(e == VIEW, 1).when(e == CART, 2).when(e == PURCHASE, 3)
    return (cleaned.where(F.col("visitorid").isNotNull() & F.col("itemid").isNotNull())
            .groupBy("visitorid", "itemid")
            .agg(F.max(weight).cast("int").alias("implicit_rating")))


def view_counts(cleaned: DataFrame) -> DataFrame:
    """View rows per item (event exactly ``view``, non-NULL item)."""
    return (cleaned.where((F.col("event") == VIEW) & F.col("itemid").isNotNull())
            .groupBy("itemid").agg(F.count(F.lit(1)).alias("views")))


def top_viewed_items(cleaned: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` items with the most view rows, ties by lower item id; rank 1..n.

    The cut is a distributed top-n (each task keeps n rows); the numbering
    runs over at most n rows.
    """
    top = view_counts(cleaned).orderBy(F.desc("views"), F.asc("itemid")).limit(n)
    w = Window.orderBy(F.desc("views"), F.asc("itemid"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "itemid", "views")


def _pair_counts(per_visitor_item: DataFrame) -> DataFrame:
    """Sum of v(u,a) * v(u,b) per item pair a < b from (visitorid, itemid, n) rows.

    A visitor's items meet in one list, and each item is sent on with the part of the
    list behind it, so a shuffled pair is two numbers in an array and not a row.
    """
    lists = per_visitor_item.groupBy("visitorid").agg(
        F.array_sort(F.collect_list(F.struct("itemid", "n"))).alias("views"))
    behind = F.slice("views", F.col("place") + 2, F.size("views"))
    sent = (lists.select("views", F.posexplode("views").alias("place", "own"))
            .where(F.col("place") + 1 < F.size("views"))
            .select(F.col("own.itemid").alias("itemid_a"),
                    F.transform(behind, lambda v: v["itemid"]).alias("others"),
                    F.transform(behind, lambda v: v["n"] * F.col("own.n")).alias("counts")))
    return (sent.repartition("itemid_a")
            .select("itemid_a", F.inline(F.arrays_zip("others", "counts")).alias("itemid_b", "both"))
            .groupBy("itemid_a", "itemid_b").agg(F.sum("both").alias("co_view_count")))


def _views_per_visitor_item(cleaned: DataFrame) -> DataFrame:
    return (cleaned.where((F.col("event") == VIEW) & F.col("visitorid").isNotNull()
                          & F.col("itemid").isNotNull())
            .groupBy("visitorid", "itemid").agg(F.count(F.lit(1)).alias("n")))


def item_cooccurrence(cleaned: DataFrame, top_n: int = 50) -> DataFrame:
    """Co-view counts of the ``top_n`` most viewed items; repeat views multiply.

    Views are counted per (visitor, item) before the self-join, so a visitor
    contributes at most ``top_n`` rows to it whatever their number of views;
    the top-item list has at most ``top_n`` rows and is broadcast.
    """
    top = F.broadcast(top_viewed_items(cleaned, top_n).select("itemid"))
    views = cleaned.join(top, "itemid", "left_semi")
    return _pair_counts(_views_per_visitor_item(views))


def item_cooccurrence_full(cleaned: DataFrame, max_items: int = 500) -> DataFrame:
    """Co-view counts over all item pairs, leaving out crawler-like visitors.

    Visitors who viewed more than ``max_items`` distinct items are dropped
    entirely, which also bounds each remaining visitor's pair fan-out at
    max_items * (max_items - 1) / 2.
    """
    n_items = F.count(F.lit(1)).over(Window.partitionBy("visitorid"))
    per_item = _views_per_visitor_item(cleaned).withColumn("n_items", n_items)
    return _pair_counts(per_item.where(F.col("n_items") <= max_items))


# Reference SQL (DuckDB) over the raw ``click_events`` (and ``item_properties``) tables.

_RATE = "round_even(CAST({a} AS DOUBLE) / CASE WHEN {b} > 0 THEN {b} ELSE 1 END * 10000, 0) / 10000"

USER_FEATURES_SQL = f"""
WITH c AS ({CLEANED_EVENTS_SQL}),
g AS (
  SELECT visitorid, count(event) AS total_events,
         count(*) FILTER (WHERE event = 'view') AS total_views,
         count(*) FILTER (WHERE event = 'addtocart') AS total_carts,
         count(*) FILTER (WHERE event = 'transaction') AS total_transactions,
         count(DISTINCT itemid) AS unique_items_viewed,
         min(datetime) AS first_event, max(datetime) AS last_event
  FROM c WHERE visitorid IS NOT NULL GROUP BY visitorid)
SELECT visitorid, total_events, total_views, total_carts, total_transactions,
       unique_items_viewed, first_event, last_event,
       {_RATE.format(a="total_carts", b="total_views")} AS cart_rate,
       {_RATE.format(a="total_transactions", b="total_views")} AS purchase_rate,
       coalesce((epoch_us(last_event) - epoch_us(first_event)) // 86400000000, 0) AS session_days
FROM g
"""

ITEM_METRICS_SQL = f"""
WITH c AS ({CLEANED_EVENTS_SQL}),
g AS (
  SELECT itemid,
         count(*) FILTER (WHERE event = 'view') AS total_views,
         count(*) FILTER (WHERE event = 'addtocart') AS total_carts,
         count(*) FILTER (WHERE event = 'transaction') AS total_purchases,
         count(DISTINCT visitorid) AS unique_visitors
  FROM c WHERE itemid IS NOT NULL GROUP BY itemid)
SELECT itemid, total_views, total_carts, total_purchases, unique_visitors,
       {_RATE.format(a="total_carts", b="total_views")} AS cart_conversion,
       {_RATE.format(a="total_purchases", b="total_views")} AS purchase_conversion
FROM g
"""

IMPLICIT_RATINGS_SQL = f"""
SELECT visitorid, itemid,
       CAST(max(CASE event WHEN 'view' THEN 1 WHEN 'addtocart' THEN 2
                           WHEN 'transaction' THEN 3 END) AS INTEGER) AS implicit_rating
FROM ({CLEANED_EVENTS_SQL})
WHERE visitorid IS NOT NULL AND itemid IS NOT NULL
GROUP BY visitorid, itemid
"""

TOP_VIEWED_ITEMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY views DESC, itemid) AS INTEGER) AS rank, itemid, views
FROM (SELECT itemid, count(*) AS views FROM ({CLEANED_EVENTS_SQL})
      WHERE event = 'view' AND itemid IS NOT NULL GROUP BY itemid)
ORDER BY views DESC, itemid LIMIT 50
"""

VIEW_PAIR_COUNTS_SQL = """
SELECT a.itemid AS itemid_a, b.itemid AS itemid_b, sum(a.n * b.n) AS co_view_count
FROM v a JOIN v b ON a.visitorid = b.visitorid AND a.itemid < b.itemid
GROUP BY 1, 2
"""

ITEM_COOCCURRENCE_SQL = f"""
WITH c AS ({CLEANED_EVENTS_SQL}),
top AS (SELECT itemid FROM (SELECT itemid, count(*) AS views FROM c
        WHERE event = 'view' AND itemid IS NOT NULL GROUP BY itemid)
        ORDER BY views DESC, itemid LIMIT 50),
v AS (SELECT visitorid, itemid, count(*) AS n FROM c
      WHERE event = 'view' AND visitorid IS NOT NULL AND itemid IN (SELECT itemid FROM top)
      GROUP BY 1, 2)
{VIEW_PAIR_COUNTS_SQL}
"""

ITEM_COOCCURRENCE_FULL_SQL = f"""
WITH c AS ({CLEANED_EVENTS_SQL}),
v0 AS (SELECT visitorid, itemid, count(*) AS n FROM c
       WHERE event = 'view' AND visitorid IS NOT NULL AND itemid IS NOT NULL GROUP BY 1, 2),
v AS (SELECT * FROM v0 WHERE visitorid IN
      (SELECT visitorid FROM v0 GROUP BY visitorid HAVING count(*) <= 500))
{VIEW_PAIR_COUNTS_SQL}
"""

ITEM_FEATURES_SQL = f"""
WITH m AS ({ITEM_METRICS_SQL}),
a AS ({ITEM_ATTRIBUTES_SQL})
SELECT m.*, a."790", a.available, a.categoryid FROM m LEFT JOIN a USING (itemid)
"""


def item_to_item_recommendations(cooccurrence: DataFrame, k: int = 10) -> DataFrame:
    """For each item, the k items most often co-viewed with it (ties by lower id).

    Each unordered pair is turned into both directed pairs; the rank filter
    lets Spark keep k rows per item within each partition before the shuffle,
    so a popular item with many neighbours does not ship them all.
    """
    both = cooccurrence.select(F.col("itemid_a").alias("itemid"), F.col("itemid_b").alias("other"),
                               "co_view_count").unionByName(
        cooccurrence.select(F.col("itemid_b").alias("itemid"), F.col("itemid_a").alias("other"),
                            "co_view_count"))
    w = Window.partitionBy("itemid").orderBy(F.desc("co_view_count"), F.asc("other"))
    return (both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("itemid", F.col("rank").cast("int").alias("rank"),
                    F.col("other").alias("similar_itemid"), "co_view_count"))


ITEM_TO_ITEM_RECOMMENDATIONS_SQL = f"""
WITH p AS ({ITEM_COOCCURRENCE_FULL_SQL}),
d AS (SELECT itemid_a AS itemid, itemid_b AS other, co_view_count FROM p
      UNION ALL SELECT itemid_b, itemid_a, co_view_count FROM p)
SELECT itemid, rank, other AS similar_itemid, co_view_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY itemid ORDER BY co_view_count DESC, other)
                 AS INTEGER) AS rank FROM d)
WHERE rank <= 10
"""
