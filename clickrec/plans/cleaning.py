"""Cleaning jobs over the raw event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrec.operators import prepare as ops
from clickrec.session import new_work_dir
from clickrec.sources.tables import read_click_events


def cleaned_events(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned events of the raw log under ``root`` (lazy, not stored)."""
    return ops.prepare_events(read_click_events(spark, root))


def prepare_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the raw log, store it at ``out`` or in a new folder, and read it back.

    An earlier table at ``out`` is replaced.
    """
    path = out or f"{new_work_dir(spark, 'prepare_events')}/events_cleaned"
    ops.write_cleaned_events(cleaned_events(spark, root), path)
    return spark.read.parquet(path)


def drop_duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    return ops.drop_duplicate_events(read_click_events(spark, root))


def add_time_features(spark: SparkSession, root: str) -> DataFrame:
    return ops.add_time_features(ops.event_columns(read_click_events(spark, root)))


def fill_transaction_id(spark: SparkSession, root: str) -> DataFrame:
    return ops.fill_transaction_id(ops.event_columns(read_click_events(spark, root)))


def filter_active_users(spark: SparkSession, root: str) -> DataFrame:
    return ops.filter_active_users(ops.event_columns(read_click_events(spark, root)))


def cap_events_prefix(spark: SparkSession, root: str) -> DataFrame:
    return ops.cap_events_prefix(cleaned_events(spark, root))
