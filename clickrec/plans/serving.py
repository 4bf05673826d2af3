"""Jobs over the log of served recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrec.operators import served
from clickrec.plans.cleaning import cleaned_events
from clickrec.session import new_work_dir, stored
from clickrec.sources.tables import read_rec_impressions, read_rec_requests


def evaluate_served_recommendations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clicks, ranking quality and later purchases per served model and surface.

    Impressions without a logged request are left out; their number is stored as
    ``unanswered`` below ``out`` or a new folder.
    """
    impressions, requests = read_rec_impressions(spark, root), read_rec_requests(spark, root)
    answered = stored(served.answered_impressions(impressions, requests), "answered-impressions")
    lost = impressions.join(requests, "request_id", "left_anti").agg(
        F.count_distinct("impression_id").alias("impressions_without_request"))
    lost.write.mode("overwrite").json(f"{out or new_work_dir(spark, 'served_recommendations')}/unanswered")
    return served.served_quality(answered, cleaned_events(spark, root))


def compare_served_models(spark: SparkSession, root: str) -> DataFrame:
    """Whether one served model earns more clicks or purchases than another."""
    answered = stored(served.answered_impressions(read_rec_impressions(spark, root),
                                                  read_rec_requests(spark, root)), "answered-impressions")
    return served.compare_models(answered, cleaned_events(spark, root))
