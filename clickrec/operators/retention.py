"""Who comes back: retention of new visitors, and carts left behind."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrec.operators.catalog import ITEM_ATTRIBUTES_SQL
from clickrec.operators.features import CART, PURCHASE
from clickrec.operators.prepare import CLEANED_EVENTS_SQL

LOG_START = dt.datetime(2024, 3, 3, tzinfo=dt.timezone.utc)
LOG_END = dt.datetime(2024, 7, 21, tzinfo=dt.timezone.utc)
WEEK = dt.timedelta(days=7)


def abandoned_carts(cleaned: DataFrame, attributes: DataFrame, as_of: dt.datetime = LOG_END,
                    window: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Items put in the cart within ``window`` before ``as_of`` and not bought since.

    Purchases before the newest cart event don't count. Price and availability are
    the catalog's current ones, NULL for items it does not list.
    """
    e, when = F.col("event"), F.col("datetime")
    carts = (cleaned.where((when < F.lit(as_of)) & e.isin(CART, PURCHASE)
                           & F.col("visitorid").isNotNull() & F.col("itemid").isNotNull())
             .groupBy("visitorid", "itemid")
             .agg(F.max(F.when(e == CART, when)).alias("carted_at"),
                  F.max(F.when(e == PURCHASE, when)).alias("bought_at")))
    left = carts.where((F.col("carted_at") >= F.lit(as_of - window))
                       & (F.col("bought_at").isNull() | (F.col("bought_at") < F.col("carted_at"))))
    return left.join(attributes, "itemid", "left").select(
        "visitorid", "itemid", "carted_at", "790", "available")


def visitor_retention(cleaned: DataFrame, start: dt.datetime = LOG_START,
                      end: dt.datetime = LOG_END) -> DataFrame:
    """Share of each week's new visitors with events in each of the following weeks.

    Weeks are counted from ``start``. Events are first reduced to one row per visitor
    and week, so even a crawler has no more rows than there are weeks.
    """
    n_weeks = -((start - end) // WEEK)
    week = F.floor((F.unix_micros("datetime") - F.unix_micros(F.lit(start)))
                   / F.lit(WEEK // dt.timedelta(microseconds=1))).cast("int")
    seen = (cleaned.where((F.col("datetime") >= F.lit(start)) & (F.col("datetime") < F.lit(end))
                          & F.col("visitorid").isNotNull())
            .groupBy("visitorid").agg(F.collect_set(week).alias("weeks"))
            .select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week")))
    active = seen.groupBy("cohort", (F.col("week") - F.col("cohort")).alias("weeks_later")).agg(
        F.count("*").alias("active_visitors"))
    sizes = active.where("weeks_later = 0").select(
        "cohort", F.col("active_visitors").alias("cohort_size"),
        F.explode(F.sequence(F.lit(0), F.lit(n_weeks - 1) - F.col("cohort"))).alias("weeks_later"))
    came_back = F.coalesce("active_visitors", F.lit(0))
    return sizes.join(active, ["cohort", "weeks_later"], "left").select(
        F.date_add(F.lit(start.date()), F.col("cohort") * 7).alias("cohort_week"), "weeks_later",
        "cohort_size", came_back.alias("active_visitors"),
        (came_back / F.col("cohort_size")).alias("retention"))


# Reference SQL (DuckDB) over the raw tables.
ABANDONED_CARTS_SQL = f"""
WITH c AS (SELECT * FROM ({CLEANED_EVENTS_SQL})
           WHERE visitorid IS NOT NULL AND itemid IS NOT NULL AND datetime < TIMESTAMP '2024-07-21'),
k AS (SELECT visitorid, itemid, max(datetime) AS carted_at FROM c WHERE event = 'addtocart' GROUP BY ALL)
SELECT k.visitorid, k.itemid, k.carted_at, a."790", a.available
FROM k LEFT JOIN ({ITEM_ATTRIBUTES_SQL}) a USING (itemid)
WHERE k.carted_at >= TIMESTAMP '2024-06-21' AND NOT EXISTS (
  SELECT 1 FROM c WHERE c.event = 'transaction' AND c.visitorid = k.visitorid AND c.itemid = k.itemid
                    AND c.datetime >= k.carted_at)
"""

VISITOR_RETENTION_SQL = f"""
WITH c AS (SELECT DISTINCT visitorid, date_diff('day', DATE '2024-03-03', CAST(datetime AS DATE)) // 7 AS week
           FROM ({CLEANED_EVENTS_SQL})
           WHERE visitorid IS NOT NULL AND datetime >= TIMESTAMP '2024-03-03'
             AND datetime < TIMESTAMP '2024-07-21'),
f AS (SELECT visitorid, min(week) AS cohort FROM c GROUP BY visitorid),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort),
g AS (SELECT s.*, w.week FROM s JOIN (SELECT range AS week FROM range(20)) w ON w.week >= s.cohort)
SELECT CAST(DATE '2024-03-03' + CAST(g.cohort * 7 AS INTEGER) AS DATE) AS cohort_week,
       CAST(g.week - g.cohort AS INTEGER) AS weeks_later, g.cohort_size,
       count(c.visitorid) AS active_visitors, count(c.visitorid) / g.cohort_size AS retention
FROM g LEFT JOIN f ON f.cohort = g.cohort LEFT JOIN c ON c.visitorid = f.visitorid AND c.week = g.week
GROUP BY g.cohort, g.week, g.cohort_size
"""
