"""Catalog jobs: current attributes, property history, as-of lookups, categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrec.operators import catalog as ops
from clickrec.operators import categories as cats
from clickrec.plans.cleaning import cleaned_events
from clickrec.session import new_work_dir
from clickrec.sources.tables import read_category_tree, read_item_properties


def item_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Current attributes of the change log under ``root`` (lazy, not stored)."""
    return ops.item_attributes(read_item_properties(spark, root))


def prepare_item_attributes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the attributes table, store it at ``out`` or in a new folder, and read it back.

    An earlier table at ``out`` is replaced.
    """
    path = out or f"{new_work_dir(spark, 'prepare_item_attributes')}/item_attributes"
    item_attributes(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def latest_properties(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_properties(read_item_properties(spark, root))


def item_property_history(spark: SparkSession, root: str) -> DataFrame:
    return ops.item_property_history(read_item_properties(spark, root))


def transaction_price_asof(spark: SparkSession, root: str) -> DataFrame:
    return ops.transaction_price_asof(cleaned_events(spark, root), read_item_properties(spark, root))


def views_while_unavailable(spark: SparkSession, root: str) -> DataFrame:
    return ops.views_while_unavailable(cleaned_events(spark, root),
                                       read_item_properties(spark, root))


def category_ancestry(spark: SparkSession, root: str) -> DataFrame:
    return cats.category_ancestry(read_category_tree(spark, root))


def category_event_rollup(spark: SparkSession, root: str) -> DataFrame:
    return cats.category_event_rollup(cleaned_events(spark, root), item_attributes(spark, root),
                                      cats.category_ancestry(read_category_tree(spark, root)))


def daily_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and revenue per day and top-level category, at the prices of the time."""
    return cats.daily_category_revenue(transaction_price_asof(spark, root), item_attributes(spark, root),
                                       cats.category_ancestry(read_category_tree(spark, root)))


def merge_property_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Unite the landed change files into one log without repeats, stored at ``out``.

    An earlier log at ``out`` is replaced; without ``out`` the log gets a new folder.
    """
    path = out or f"{new_work_dir(spark, 'merge_property_files')}/change_log"
    ops.merged_change_log(read_item_properties(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def upsert_item_attributes(spark: SparkSession, state_path: str, batch: DataFrame,
                           out_root: str) -> tuple[DataFrame, str]:
    """Merge a batch of change-log rows into the stored attribute state.

    ``state_path`` holds the newest (timestamp, value) per item and kept
    property. The merged state is written to a new version folder below
    ``out_root`` (a path being read is never overwritten); the function
    returns the current attributes and the new state path. Replaying the same
    batch yields the same state.
    """
    state = spark.read.parquet(state_path)
    merged = ops.merge_attribute_state(state, batch)
    version = f"{out_root.rstrip('/')}/state-{_next_version(spark, out_root)}"
    merged.write.mode("overwrite").parquet(version)
    new_state = spark.read.parquet(version)
    return ops.attributes_from_state(new_state), version


def _next_version(spark: SparkSession, out_root: str) -> int:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out_root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return 0
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    versions = [int(n.split("-", 1)[1]) for n in names if n.startswith("state-")
                and n.split("-", 1)[1].isdigit()]
    return max(versions, default=-1) + 1
