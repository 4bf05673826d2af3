"""Exploration and popularity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrec.operators import explore as ops
from clickrec.operators import features as feats
from clickrec.plans.cleaning import cleaned_events
from clickrec.sources.tables import read_click_events


def event_distribution(spark: SparkSession, root: str) -> DataFrame:
    return ops.event_distribution(cleaned_events(spark, root))


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_activity(cleaned_events(spark, root))


def hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    return ops.hourly_activity(cleaned_events(spark, root))


def item_long_tail(spark: SparkSession, root: str) -> DataFrame:
    return ops.item_long_tail(cleaned_events(spark, root))


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    return ops.conversion_funnel(cleaned_events(spark, root))


def item_popularity(spark: SparkSession, root: str) -> DataFrame:
    return ops.item_popularity(read_click_events(spark, root))


def top_viewed_items(spark: SparkSession, root: str) -> DataFrame:
    return feats.top_viewed_items(cleaned_events(spark, root))
