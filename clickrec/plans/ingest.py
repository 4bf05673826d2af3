"""Landing jobs: raw sources as snapshots, CSV lines to typed events, popularity payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrec.operators import features
from clickrec.plans.catalog import item_attributes
from clickrec.plans.cleaning import cleaned_events
from clickrec.session import new_work_dir, stored
from clickrec.sources import csv_lines, landing, popularity
from clickrec.sources.tables import (
    CATEGORY_COLUMNS, EVENT_COLUMNS, PROPERTY_COLUMNS, read_api_responses, read_category_tree,
    read_click_events, read_event_csv_lines, read_item_properties,
)


def land_raw_sources(spark: SparkSession, root: str, snapshot: str | None = None,
                     lake_root: str | None = None) -> DataFrame:
    """Land one daily batch of events plus the current catalog and category tree.

    ``snapshot`` defaults to the newest batch id of the event log. Landing the
    same snapshot again replaces it.
    """
    events = read_click_events(spark, root)
    snap = snapshot or landing.latest_snapshot_id(events)
    sources = {
        "clickstream": events.where(F.col("snapshot") == F.lit(snap)).select(*EVENT_COLUMNS),
        "catalog": read_item_properties(spark, root).select(*PROPERTY_COLUMNS),
        "taxonomy": read_category_tree(spark, root).select(*CATEGORY_COLUMNS),
    }
    return landing.land_sources(spark, sources, lake_root or new_work_dir(spark, "landing"), snap)


def read_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return landing.read_latest_snapshot(read_click_events(spark, root))


def ingest_event_csv(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Parse landed CSV lines; write typed rows by snapshot and quarantine bad lines."""
    out = out_root or new_work_dir(spark, "ingest_event_csv")
    parsed = stored(csv_lines.parse_event_lines(read_event_csv_lines(spark, root)), "parsed-lines")
    good = parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *EVENT_COLUMNS,
                                                        "snapshot")
    landing.write_snapshot(good, f"{out}/clickstream_typed")
    parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "snapshot", "reason") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clickstream_typed").select("file_name", "line_no",
                                                                 *EVENT_COLUMNS)


def check_types(spark: SparkSession, root: str) -> DataFrame:
    return csv_lines.check_types(read_event_csv_lines(spark, root))


def ingest_manifest(spark: SparkSession, root: str) -> DataFrame:
    return csv_lines.ingest_manifest(read_event_csv_lines(spark, root))


def land_popularity_payloads(spark: SparkSession, root: str,
                             out_root: str | None = None) -> DataFrame:
    """Parse service responses; land records by snapshot and report failed fetches.

    Snapshots whose fetches all failed or were empty yield no records and so
    no partition.
    """
    out = out_root or new_work_dir(spark, "popularity")
    responses = read_api_responses(spark, root)
    records = popularity.popularity_records(responses)
    landing.write_snapshot(records.select(*popularity.PAYLOAD_COLUMNS, "fetched_at"),
                           f"{out}/product_popularity")
    popularity.failed_fetches(responses).write.mode("overwrite").parquet(f"{out}/fetch_report")
    return spark.read.parquet(f"{out}/product_popularity").select(*popularity.PAYLOAD_COLUMNS)


def item_features_with_popularity(spark: SparkSession, root: str) -> DataFrame:
    items = features.item_features(cleaned_events(spark, root), item_attributes(spark, root))
    return popularity.with_popularity(items, popularity.popularity_records(
        read_api_responses(spark, root)))


# Reference SQL (DuckDB) over the raw tables.
LAND_RAW_SOURCES_SQL = """
WITH s AS (SELECT max(snapshot) AS s FROM click_events),
c AS (SELECT 'clickstream' AS dataset, count(*) AS n FROM click_events
      WHERE snapshot = (SELECT s FROM s)
      UNION ALL SELECT 'catalog', count(*) FROM item_properties
      UNION ALL SELECT 'taxonomy', count(*) FROM category_tree)
SELECT dataset, (SELECT s FROM s) AS snapshot, n AS records,
       CASE WHEN n > 0 THEN 'LANDED' ELSE 'MISSING' END AS status FROM c
"""

READ_LATEST_SNAPSHOT_SQL = """
SELECT "timestamp", visitorid, event, itemid, transactionid, snapshot FROM click_events
WHERE snapshot = (SELECT max(snapshot) FROM click_events)
"""

_RECORDS_WITH_TIME_SQL = popularity.POPULARITY_RECORDS_SQL.replace(
    "AS avg_sentiment\nFROM e", "AS avg_sentiment, fetched_at\nFROM e")

ITEM_FEATURES_WITH_POPULARITY_SQL = f"""
WITH f AS ({features.ITEM_FEATURES_SQL}),
r AS (SELECT * FROM ({_RECORDS_WITH_TIME_SQL}) WHERE itemid IS NOT NULL),
l AS (SELECT itemid, view_count AS api_view_count, popularity_score, avg_sentiment FROM (
        SELECT *, row_number() OVER (PARTITION BY itemid ORDER BY snapshot DESC, fetched_at DESC,
                                     response_id DESC, position DESC) AS rn FROM r) WHERE rn = 1)
SELECT f.*, l.api_view_count, l.popularity_score, l.avg_sentiment FROM f LEFT JOIN l USING (itemid)
"""
