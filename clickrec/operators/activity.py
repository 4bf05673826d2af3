"""Visitor activity: sessions, daily top items, rolling actives, funnel reach, baskets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrec.functions import epoch_ms_date, rate
from clickrec.operators.features import CART, PURCHASE, VIEW
from clickrec.operators.prepare import CLEANED_EVENTS_SQL
from clickrec.session import stored


def visitor_sessions(cleaned: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30),
                     bucket: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Sessions per visitor: a new one starts after more than ``gap`` of inactivity.

    A crawler-like visitor can own a large share of all events, so no window
    runs over a visitor's whole history. Events are first sessionised inside
    (visitor, time bucket) slices. Most of these pieces lie further than ``gap`` from
    both edges of their bucket and are whole sessions; the few others are chained
    per visitor across the edges.
    """
    gap_us = int(gap.total_seconds() * 1_000_000)
    bucket_us = int(bucket.total_seconds() * 1_000_000)
    us, e = F.col("us"), F.col("event")
    ev = (cleaned.where(F.col("visitorid").isNotNull() & F.col("datetime").isNotNull())
          .select("visitorid", F.unix_micros("datetime").alias("us"), "event", "itemid")
          .withColumn("bucket", us - F.pmod(us, F.lit(bucket_us))))
    w = Window.partitionBy("visitorid", "bucket").orderBy("us")
    starts = F.coalesce(us - F.lag("us").over(w) > F.lit(gap_us), F.lit(True))
    pieces = (ev.withColumn("__new", starts.cast("int")).withColumn(
        "local", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("visitorid", "bucket", "local").agg(
            F.min("us").alias("s"), F.max("us").alias("e"), F.count(F.lit(1)).alias("events"),
            F.count_if(e == VIEW).alias("views"), F.count_if(e == CART).alias("carts"),
            F.count_if(e == PURCHASE).alias("purchases"), F.collect_set("itemid").alias("found")))
    at_edge = ((F.col("s") - F.col("bucket") <= gap_us)
               | (F.col("bucket") + F.lit(bucket_us) - F.col("e") <= gap_us))
    # Only pieces that may go on in another bucket need to name their items.
    pieces = stored(pieces.withColumn("at_edge", at_edge).select(
        "*", F.size("found").cast("long").alias("items"),
        F.when(F.col("at_edge"), F.col("found")).alias("itemids")).drop("found"), "session-pieces")
    counts = ["events", "views", "carts", "purchases"]
    edge = pieces.where("at_edge")
    w2 = Window.partitionBy("visitorid").orderBy("s")
    chained = edge.select("visitorid", "bucket", "local", "s", "e").withColumn(
        "__new", F.coalesce(F.col("s") - F.lag("e").over(w2) > F.lit(gap_us), F.lit(True))
        .cast("int")).withColumn(
        "session", F.sum("__new").over(w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # A piece has a row for each of its items; the first of them carries its counts.
    by_item = (edge.join(chained.select("visitorid", "bucket", "local", "session"),
                         ["visitorid", "bucket", "local"])
               .select("visitorid", "session", "s", "e", *counts, F.posexplode_outer("itemids")))
    first = F.coalesce("pos", F.lit(0)) == 0
    across = by_item.groupBy("visitorid", "session").agg(
        F.min("s").alias("s"), F.max("e").alias("e"),
        *[F.sum(F.when(first, F.col(c)).otherwise(0)).alias(c) for c in counts],
        F.count_distinct("col").alias("items"))
    columns = ["visitorid", "s", "e", *counts, "items"]
    return (pieces.where("not at_edge").select(*columns).unionByName(across.select(*columns))
            .select("visitorid", F.timestamp_micros("s").alias("session_start"),
                    F.timestamp_micros("e").alias("session_end"), *counts, "items"))


def daily_top_items(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """Each date's k most viewed items, ties by lower item id; rank 1..k.

    The rank filter lets Spark cut each partition to k rows per date before
    the shuffle (a window group limit).
    """
    counts = (cleaned.where((F.col("event") == VIEW) & F.col("itemid").isNotNull()
                            & F.col("date").isNotNull())
              .groupBy("date", "itemid").agg(F.count(F.lit(1)).alias("views")))
    w = Window.partitionBy("date").orderBy(F.desc("views"), F.asc("itemid"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("date", F.col("rank").cast("int").alias("rank"), "itemid", "views"))


def rolling_active_visitors(cleaned: DataFrame, days: int = 7) -> DataFrame:
    """Distinct visitors per date and over the trailing ``days`` days ending there.

    Each distinct (visitor, date) pair is fanned out to the ``days`` dates
    whose trailing window contains it, a bounded expansion, then counted per
    date with a distinct aggregate keyed by (date, visitor).
    """
    active = (cleaned.where(F.col("date").isNotNull() & F.col("visitorid").isNotNull())
              .select("visitorid", "date").distinct())
    dates = cleaned.where(F.col("date").isNotNull()).select("date").distinct()
    daily = active.groupBy("date").agg(F.count(F.lit(1)).alias("daily_visitors"))
    spread = active.select("visitorid", F.explode(F.sequence(
        F.col("date"), F.date_add("date", days - 1))).alias("date"))
    weekly = spread.groupBy("date").agg(F.count_distinct("visitorid").alias("weekly_visitors"))
    return (dates.join(daily, "date", "left").join(weekly, "date", "left")
            .select("date", F.coalesce("daily_visitors", F.lit(0)).cast("long").alias("daily_visitors"),
                    F.coalesce("weekly_visitors", F.lit(0)).cast("long").alias("weekly_visitors")))


def visitor_funnel_reach(cleaned: DataFrame) -> DataFrame:
    """Visitors reaching each stage, and reaching it after the previous stage on an item.

    Per (visitor, item) the first view, first cart, last cart and last
    purchase times are combined on the map side; a later stage counts when
    its last time is at or after the previous stage's first time.
    """
    e, ts = F.col("event"), F.col("timestamp")
    per = (cleaned.where(F.col("visitorid").isNotNull() & e.isin(VIEW, CART, PURCHASE))
           .groupBy("visitorid", "itemid").agg(
               F.min(F.when(e == VIEW, ts)).alias("first_view"),
               F.min(F.when(e == CART, ts)).alias("first_cart"),
               F.max(F.when(e == CART, ts)).alias("last_cart"),
               F.max(F.when(e == PURCHASE, ts)).alias("last_buy")))
    itemed = F.col("itemid").isNotNull()
    per_visitor = per.groupBy("visitorid").agg(
        F.max(F.col("first_view").isNotNull().cast("int")).alias("v"),
        F.max(F.col("last_cart").isNotNull().cast("int")).alias("c"),
        F.max(F.col("last_buy").isNotNull().cast("int")).alias("p"),
        F.max((itemed & (F.col("last_cart") >= F.col("first_view"))).cast("int")).alias("c2"),
        F.max((itemed & (F.col("last_buy") >= F.col("first_cart"))).cast("int")).alias("p2"))
    totals = per_visitor.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                               for c in ["v", "c", "p", "c2", "p2"]])
    return totals.select(F.explode(F.array(
        F.struct(F.lit(VIEW).alias("stage"), F.col("v").alias("visitors"),
                 F.col("v").alias("after_previous")),
        F.struct(F.lit(CART).alias("stage"), F.col("c").alias("visitors"),
                 F.col("c2").alias("after_previous")),
        F.struct(F.lit(PURCHASE).alias("stage"), F.col("p").alias("visitors"),
                 F.col("p2").alias("after_previous")))).alias("s")).select("s.*")


def transaction_baskets(cleaned: DataFrame) -> DataFrame:
    """One row per purchase transaction: buyer, distinct buyers, time, lines, items."""
    t = cleaned.where((F.col("event") == PURCHASE) & (F.col("transactionid") != -1))
    head = t.groupBy("transactionid").agg(
        F.min("visitorid").alias("visitorid"), F.count_distinct("visitorid").alias("visitors"),
        F.min("datetime").alias("first_at"), F.count(F.lit(1)).alias("lines"))
    items = (t.where(F.col("itemid").isNotNull()).select("transactionid", "itemid").distinct()
             .groupBy("transactionid").agg(F.sort_array(F.collect_list("itemid")).alias("items")))
    return head.join(items, "transactionid", "left").select(
        "transactionid", "visitorid", "visitors", "first_at", "lines",
        F.coalesce("items", F.array().cast("array<bigint>")).alias("items"))


# Reference SQL (DuckDB) over the raw ``click_events`` table.
VISITOR_SESSIONS_SQL = f"""
WITH c AS (SELECT * FROM ({CLEANED_EVENTS_SQL}) WHERE visitorid IS NOT NULL AND datetime IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(datetime) OVER w IS NULL
                       OR datetime - lag(datetime) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM c WINDOW w AS (PARTITION BY visitorid ORDER BY datetime)),
n AS (SELECT *, sum(s) OVER (PARTITION BY visitorid ORDER BY datetime
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT visitorid, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event = 'view') AS views,
       count(*) FILTER (WHERE event = 'addtocart') AS carts,
       count(*) FILTER (WHERE event = 'transaction') AS purchases,
       count(DISTINCT itemid) AS items
FROM n GROUP BY visitorid, sid
"""

DAILY_TOP_ITEMS_SQL = f"""
SELECT date, rank, itemid, views FROM (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY views DESC, itemid) AS INTEGER) AS rank,
         itemid, views
  FROM (SELECT date, itemid, count(*) AS views FROM ({CLEANED_EVENTS_SQL})
        WHERE event = 'view' AND itemid IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""

ROLLING_ACTIVE_VISITORS_SQL = f"""
WITH a AS (SELECT DISTINCT visitorid, date FROM ({CLEANED_EVENTS_SQL})
           WHERE date IS NOT NULL AND visitorid IS NOT NULL),
d AS (SELECT DISTINCT date FROM ({CLEANED_EVENTS_SQL}) WHERE date IS NOT NULL)
SELECT d.date,
       (SELECT count(*) FROM a WHERE a.date = d.date) AS daily_visitors,
       (SELECT count(DISTINCT visitorid) FROM a WHERE a.date BETWEEN d.date - 6 AND d.date)
         AS weekly_visitors
FROM d
"""

VISITOR_FUNNEL_REACH_SQL = f"""
WITH c AS (SELECT * FROM ({CLEANED_EVENTS_SQL})
           WHERE visitorid IS NOT NULL AND event IN ('view', 'addtocart', 'transaction')),
s(stage, prev) AS (VALUES ('view', NULL), ('addtocart', 'view'), ('transaction', 'addtocart'))
SELECT s.stage,
       (SELECT count(DISTINCT visitorid) FROM c WHERE c.event = s.stage) AS visitors,
       CASE WHEN s.prev IS NULL THEN (SELECT count(DISTINCT visitorid) FROM c WHERE c.event = s.stage)
            ELSE (SELECT count(DISTINCT x.visitorid) FROM c x JOIN c y
                  ON x.visitorid = y.visitorid AND x.itemid = y.itemid
                  WHERE x.event = s.stage AND y.event = s.prev AND x."timestamp" >= y."timestamp")
       END AS after_previous
FROM s
"""

TRANSACTION_BASKETS_SQL = f"""
SELECT transactionid, min(visitorid) AS visitorid, count(DISTINCT visitorid) AS visitors,
       min(datetime) AS first_at, count(*) AS lines,
       coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE itemid IS NOT NULL))), []) AS items
FROM ({CLEANED_EVENTS_SQL})
WHERE event = 'transaction' AND transactionid <> -1
GROUP BY transactionid
"""


def session_conversion(sessions: DataFrame) -> DataFrame:
    """Per UTC date of session start: sessions, those reaching a cart and a purchase.

    Rates divide by sessions, rounded to 4 decimals with halves to even.
    """
    day = epoch_ms_date(F.unix_millis("session_start"))
    agg = sessions.groupBy(day.alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("carts") > 0).alias("cart_sessions"),
        F.count_if(F.col("purchases") > 0).alias("purchase_sessions"))
    return agg.select("date", "sessions", "cart_sessions", "purchase_sessions",
                      rate("cart_sessions", "sessions").alias("cart_rate"),
                      rate("purchase_sessions", "sessions").alias("purchase_rate"))


SESSION_CONVERSION_SQL = f"""
SELECT CAST(session_start AS DATE) AS date, count(*) AS sessions,
       count(*) FILTER (WHERE carts > 0) AS cart_sessions,
       count(*) FILTER (WHERE purchases > 0) AS purchase_sessions,
       round_even(CAST(count(*) FILTER (WHERE carts > 0) AS DOUBLE) / count(*) * 10000, 0) / 10000
         AS cart_rate,
       round_even(CAST(count(*) FILTER (WHERE purchases > 0) AS DOUBLE) / count(*) * 10000, 0) / 10000
         AS purchase_rate
FROM ({VISITOR_SESSIONS_SQL})
GROUP BY 1
"""
