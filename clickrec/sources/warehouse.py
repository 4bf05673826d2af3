"""Loading the four feature tables into relational warehouse tables.

The warehouse narrows counts to 32-bit integers and rates to single
precision. ``conform`` casts a table to those column types and reports key
violations and counts that would overflow, so a rejected table is never
loaded. ``store`` replaces the named tables, through JDBC when a URL is
given, otherwise as tables of the session catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

# Column types of the warehouse tables, keys first.
WAREHOUSE_TABLES: dict[str, dict] = {
    "user_features": {
        "keys": ["visitorid"],
        "columns": [("visitorid", "bigint"), ("total_events", "int"), ("total_views", "int"),
                    ("total_carts", "int"), ("total_transactions", "int"),
                    ("unique_items_viewed", "int"), ("first_event", "timestamp"),
                    ("last_event", "timestamp"), ("cart_rate", "float"),
                    ("purchase_rate", "float"), ("session_days", "int")],
    },
    "item_features": {
        "keys": ["itemid"],
        "columns": [("itemid", "bigint"), ("total_views", "int"), ("total_carts", "int"),
                    ("total_purchases", "int"), ("unique_visitors", "int"),
                    ("cart_conversion", "float"), ("purchase_conversion", "float"),
                    ("categoryid", "varchar(100)")],
    },
    "user_item_interactions": {
        "keys": ["visitorid", "itemid"],
        "columns": [("visitorid", "bigint"), ("itemid", "bigint"), ("implicit_rating", "int")],
    },
    "item_cooccurrence": {
        "keys": ["itemid_a", "itemid_b"],
        "columns": [("itemid_a", "bigint"), ("itemid_b", "bigint"), ("co_view_count", "int")],
    },
}


def _int_columns(table: str) -> list[str]:
    return [c for c, t in WAREHOUSE_TABLES[table]["columns"] if t == "int"]


def cast_to_warehouse(df: DataFrame, table: str) -> DataFrame:
    """Project and cast to the warehouse column types (text columns stay strings)."""
    cols = []
    for c, t in WAREHOUSE_TABLES[table]["columns"]:
        spark_type = "string" if t.startswith("varchar") else t
        cols.append(F.col(c).try_cast(spark_type).alias(c) if spark_type == "int"
                    else F.col(c).cast(spark_type).alias(c))
    return df.select(*cols)


def conform_report(df: DataFrame, table: str) -> DataFrame:
    """One row: rows, NULL keys, duplicated key values, 32-bit overflows."""
    spec = WAREHOUSE_TABLES[table]
    keys = spec["keys"]
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    overflow = F.lit(False)
    for c in _int_columns(table):
        overflow = overflow | ~F.col(c).between(INT_MIN, INT_MAX)
    dup = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
           .agg(F.count(F.lit(1))).scalar())
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(null_key).alias("null_keys"),
                  F.count_if(F.coalesce(overflow, F.lit(False))).alias("int_overflows")).select(
        F.lit(table).alias("table_name"), "rows", "null_keys", dup.alias("duplicate_keys"),
        "int_overflows")


def store(spark: SparkSession, tables: dict[str, DataFrame], database: str,
          url: str | None = None, properties: dict | None = None,
          location: str | None = None) -> dict[str, int]:
    """Replace each warehouse table with the conformed frame; returns rows stored.

    A table with NULL keys, duplicated keys or overflowing counts is not
    loaded and is reported with -1. With a ``location``, each table is stored
    in a folder of its own there, so that a later run replaces it even if its
    catalog does not know the table.
    """
    stored = {}
    if url is None:
        loc = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc}")
    for name, df in tables.items():
        report = conform_report(df, name).first()
        if report.null_keys or report.duplicate_keys or report.int_overflows:
            stored[name] = -1
            continue
        typed = cast_to_warehouse(df, name)
        if url is not None:
            typed.write.mode("overwrite").jdbc(url, name, properties=properties or {})
        else:
            writer = typed.write.mode("overwrite")
            if location:
                writer = writer.option("path", f"{location}/{name}")
            writer.saveAsTable(f"{database}.{name}")
        stored[name] = int(report.rows)
    return stored
