"""Typed readers for the raw inputs of the daily run.

Each raw table is read with an explicit schema, so a file whose writer
changed a type fails loudly instead of drifting silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

EVENT_COLUMNS = ["timestamp", "visitorid", "event", "itemid", "transactionid"]
PROPERTY_COLUMNS = ["timestamp", "itemid", "property", "value"]
CATEGORY_COLUMNS = ["categoryid", "parentid"]

SCHEMAS: dict[str, StructType] = {
    # One row per tracked action; snapshot is the landing batch that delivered it.
    "click_events": StructType([
        StructField("timestamp", LongType()),
        StructField("visitorid", LongType()),
        StructField("event", StringType()),
        StructField("itemid", LongType()),
        StructField("transactionid", LongType()),
        StructField("snapshot", StringType()),
    ]),
    # Catalog change log: one row per property value seen in a weekly scan.
    "item_properties": StructType([
        StructField("timestamp", LongType()),
        StructField("itemid", LongType()),
        StructField("property", StringType()),
        StructField("value", StringType()),
        StructField("source_file", StringType()),
    ]),
    "category_tree": StructType([
        StructField("categoryid", LongType()),
        StructField("parentid", LongType()),
    ]),
    # Pages fetched from the product popularity service.
    "api_responses": StructType([
        StructField("response_id", LongType()),
        StructField("snapshot", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("page", IntegerType()),
        StructField("body", StringType()),
    ]),
    # Recommendation requests logged by the storefront.
    "rec_requests": StructType([
        StructField("request_id", LongType()),
        StructField("visitorid", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("surface", StringType()),
        StructField("k", IntegerType()),
        StructField("context_itemid", LongType()),
    ]),
    # Items shown in answer to those requests.
    "rec_impressions": StructType([
        StructField("impression_id", LongType()),
        StructField("request_id", LongType()),
        StructField("model", StringType()),
        StructField("position", IntegerType()),
        StructField("itemid", LongType()),
        StructField("shown_at", TimestampType()),
        StructField("clicked_at", TimestampType()),
    ]),
    # Raw landed event CSV files, one row per physical line.
    "event_csv_lines": StructType([
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as ``<root>/<name>.parquet`` with its schema.

    A column that the file lacks is an error; it would otherwise read as NULL.
    """
    missing = sorted(set(SCHEMAS[name].names) - set(file_columns(spark, root, name)))
    if missing:
        raise ValueError(f"{table_path(root, name)} lacks the columns {missing}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def file_columns(spark: SparkSession, root: str, name: str) -> list[str]:
    """The column names that the stored file of a raw table really has."""
    return spark.read.parquet(table_path(root, name)).columns


def read_click_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "click_events")


def read_item_properties(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "item_properties")


def read_category_tree(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "category_tree")


def read_api_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def read_rec_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rec_requests")


def read_rec_impressions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rec_impressions")


def read_event_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_csv_lines")
