"""Activity and approximate-summary jobs over cleaned events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrec.operators import activity, approx, retention
from clickrec.plans.catalog import item_attributes
from clickrec.plans.cleaning import cleaned_events


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    return activity.visitor_sessions(cleaned_events(spark, root))


def daily_top_items(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_top_items(cleaned_events(spark, root))


def rolling_active_visitors(spark: SparkSession, root: str) -> DataFrame:
    return activity.rolling_active_visitors(cleaned_events(spark, root))


def visitor_funnel_reach(spark: SparkSession, root: str) -> DataFrame:
    return activity.visitor_funnel_reach(cleaned_events(spark, root))


def transaction_baskets(spark: SparkSession, root: str) -> DataFrame:
    return activity.transaction_baskets(cleaned_events(spark, root))


def approx_daily_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_unique_visitors(cleaned_events(spark, root))


def approx_item_view_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_item_view_percentiles(cleaned_events(spark, root))


def approx_heavy_hitter_items(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_heavy_hitter_items(cleaned_events(spark, root))


def session_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of visitor sessions that reach a cart and a purchase."""
    return activity.session_conversion(activity.visitor_sessions(cleaned_events(spark, root)))


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Items lately put in the cart and not bought, for reminder messages."""
    return retention.abandoned_carts(cleaned_events(spark, root), item_attributes(spark, root))


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohorts of new visitors and how many of them come back."""
    return retention.visitor_retention(cleaned_events(spark, root))
