"""Cleaning of the raw event log.

``prepare_events`` is the input of every feature, exploration and ranking job:
it removes exact repeats (including rows re-delivered in a later batch), adds
UTC time fields, fills missing transaction ids and keeps only visitors with at
least two distinct rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrec.functions import (
    epoch_ms_date, epoch_ms_hour, epoch_ms_to_timestamp, weekday_name,
)
from clickrec.sources.tables import EVENT_COLUMNS

TIME_COLUMNS = ["datetime", "date", "hour", "day_of_week"]
CLEANED_COLUMNS = EVENT_COLUMNS + TIME_COLUMNS


def event_columns(click_events: DataFrame) -> DataFrame:
    """The five event columns of a raw event table (landing columns dropped)."""
    return click_events.select(*EVENT_COLUMNS)


def drop_duplicate_events(events: DataFrame) -> DataFrame:
    """One row per distinct five-column event tuple, NULL equal to NULL.

    Runs as a hash aggregate on all five columns, so rows spread over the
    cluster by the whole tuple and a heavy visitor does not form a hot key.
    """
    return event_columns(events).dropDuplicates()


def add_time_features(events: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Add UTC ``datetime``, ``date``, ``hour`` and ``day_of_week`` from epoch ms.

    Out-of-range epoch values (broken clocks) give NULL in all four columns.
    """
    ts = F.col(ts_col)
    date = epoch_ms_date(ts)
    return events.select(
        *events.columns,
        epoch_ms_to_timestamp(ts).alias("datetime"),
        date.alias("date"),
        epoch_ms_hour(ts).alias("hour"),
        weekday_name(date).alias("day_of_week"),
    )


def fill_transaction_id(events: DataFrame, fill: int = -1) -> DataFrame:
    """Replace a NULL ``transactionid`` with ``fill``."""
    return events.withColumn(
        "transactionid", F.coalesce(F.col("transactionid"), F.lit(fill).cast("long")))


def active_visitors(events: DataFrame, min_events: int = 2) -> DataFrame:
    """Visitors (non-NULL) with at least ``min_events`` rows; a partial aggregate."""
    return (events.where(F.col("visitorid").isNotNull())
            .groupBy("visitorid").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_events).select("visitorid"))


def lone_events(events: DataFrame) -> DataFrame:
    """Visitor and item of each (non-NULL) visitor's only distinct row, repeated or not.

    Two rows differ when their 64-bit hashes do, so a visitor's least and greatest
    hash tell, and they combine on the map side. Hashing skips NULLs, so the hash
    also covers which columns are NULL.
    """
    row = F.xxhash64(*EVENT_COLUMNS, *[F.col(c).isNull() for c in EVENT_COLUMNS])
    return (events.where(F.col("visitorid").isNotNull())
            .groupBy("visitorid").agg(F.min(row).alias("least"), F.max(row).alias("greatest"),
                                      F.max("itemid").alias("itemid"))
            .where("least = greatest").select("visitorid", "itemid"))


def _spread(events: DataFrame) -> DataFrame:
    """Deal events out by more than their visitor.

    A semi join on the visitor leaves all of a crawler's events in one task, and
    later steps keyed by visitor would run on that partitioning. This shuffle
    breaks it up and lets adaptive execution split the join itself. Steps keyed by
    visitor and item, such as ratings, need no further shuffle.
    """
    return events.repartition("visitorid", "itemid")


def filter_active_users(events: DataFrame, min_events: int = 2) -> DataFrame:
    """Rows of visitors with at least ``min_events`` rows; NULL visitors dropped.

    The visitor counts are a map-side combined aggregate, and the result is
    spread by event, so a crawler-like visitor does not stay in one task.
    """
    cols = events.columns
    return _spread(events.join(active_visitors(events, min_events), "visitorid", "left_semi")
                   .select(*cols))


def prepare_events(click_events: DataFrame, min_events: int = 2) -> DataFrame:
    """Deduplicate, add time fields, fill transaction ids, keep active visitors.

    A visitor with one distinct row is known by that row's item too, so with the
    default ``min_events`` events are dealt out once, by visitor and item, to drop both
    such visitors and repeats; a crawler-like visitor does not meet in one task.
    """
    if min_events == 2:
        # NULL equals no key. Taking it for item 0 is safe: a lone visitor has no other item.
        item = F.coalesce("itemid", F.lit(0)).alias("item")
        known = event_columns(click_events).where(F.col("visitorid").isNotNull())
        kept = (known.select("*", item)
                .join(lone_events(click_events).select("visitorid", item), ["visitorid", "item"], "left_anti")
                .dropDuplicates([*EVENT_COLUMNS, "item"]).select(*EVENT_COLUMNS))
    else:
        distinct = drop_duplicate_events(click_events)
        kept = _spread(distinct.join(active_visitors(distinct, min_events), "visitorid", "left_semi")
                       .select(*EVENT_COLUMNS))
    return fill_transaction_id(add_time_features(kept)).select(*CLEANED_COLUMNS)


def cap_events_prefix(cleaned: DataFrame, n: int = 200_000) -> DataFrame:
    """The first ``n`` cleaned events in a fixed total order (optional row cap).

    The order is timestamp, visitorid, itemid, event, transactionid, each
    ascending with NULLs first; cleaned rows are distinct, so it is total.
    Planned as a distributed top-n (``TakeOrderedAndProject``).
    """
    order = [F.col(c).asc_nulls_first()
             for c in ["timestamp", "visitorid", "itemid", "event", "transactionid"]]
    return cleaned.orderBy(*order).limit(n)


def write_cleaned_events(cleaned: DataFrame, path: str) -> None:
    """Store cleaned events, replacing the previous table at ``path``."""
    cleaned.write.mode("overwrite").parquet(path)


# Reference SQL (DuckDB) over the raw ``click_events`` table: the instant of
# an epoch-ms value, NULL outside the representable range.
DATETIME_SQL = ('CASE WHEN "timestamp" BETWEEN -9223372036854 AND 9223372036854 '
                'THEN make_timestamp("timestamp" * 1000) END')

DISTINCT_EVENTS_SQL = """
SELECT DISTINCT "timestamp", visitorid, event, itemid, transactionid FROM click_events
"""

TIME_FEATURES_SQL = f"""
SELECT "timestamp", visitorid, event, itemid, transactionid,
       datetime, CAST(datetime AS DATE) AS date, CAST(hour(datetime) AS INTEGER) AS hour,
       dayname(datetime) AS day_of_week
FROM (SELECT "timestamp", visitorid, event, itemid, transactionid, {DATETIME_SQL} AS datetime
      FROM click_events)
"""

FILLED_TRANSACTION_IDS_SQL = """
SELECT "timestamp", visitorid, event, itemid, coalesce(transactionid, -1) AS transactionid
FROM click_events
"""

ACTIVE_VISITOR_ROWS_SQL = """
SELECT "timestamp", visitorid, event, itemid, transactionid FROM click_events
WHERE visitorid IN (SELECT visitorid FROM click_events WHERE visitorid IS NOT NULL
                    GROUP BY visitorid HAVING count(*) >= 2)
"""

CLEANED_EVENTS_SQL = f"""
WITH d AS ({DISTINCT_EVENTS_SQL}),
     a AS (SELECT visitorid FROM d WHERE visitorid IS NOT NULL
           GROUP BY visitorid HAVING count(*) >= 2),
     t AS (SELECT d.*, {DATETIME_SQL} AS datetime FROM d WHERE visitorid IN (SELECT visitorid FROM a))
SELECT "timestamp", visitorid, event, itemid, coalesce(transactionid, -1) AS transactionid,
       datetime, CAST(datetime AS DATE) AS date, CAST(hour(datetime) AS INTEGER) AS hour,
       dayname(datetime) AS day_of_week
FROM t
"""

CAPPED_EVENTS_SQL = f"""
SELECT * FROM ({CLEANED_EVENTS_SQL})
ORDER BY "timestamp" NULLS FIRST, visitorid NULLS FIRST, itemid NULLS FIRST,
         event NULLS FIRST, transactionid NULLS FIRST
LIMIT 200000
"""
