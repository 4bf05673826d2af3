"""How far two distributions lie apart, exactly and without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrec.functions import global_row_number, running_totals

PASS, WARN = "PASS", "WARN"


def distribution_gap(before: DataFrame, after: DataFrame, features: list[str],
                     threshold: float = 0.1) -> DataFrame:
    """The greatest difference between the two shares of rows at or below any value.

    Returns (feature, rows_before, rows_after, drift, status) per feature. ``drift``
    is rounded to 6 decimals and NULL when a side has no rows; NULL features count
    as rows below every value. Each distinct value is counted once per side, then
    the counts are summed in the order of values over range partitions.
    """
    def counted(side: DataFrame, n_before: int, n_after: int) -> DataFrame:
        return side.select(F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
            for f in features])).alias("v")).groupBy("v.feature", "v.value").agg(
            (F.count("*") * n_before).alias("before"), (F.count("*") * n_after).alias("after"))

    counts = counted(before, 1, 0).unionByName(counted(after, 0, 1)).groupBy("feature", "value").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after"))
    placed = global_row_number(counts, [F.asc("feature"), F.asc_nulls_first("value")], "place")
    totals = running_totals(placed, ["feature"], "place", ["before", "after"])
    sizes = totals.groupBy("feature").agg(F.max("before").alias("rows_before"),
                                          F.max("after").alias("rows_after"))
    gap = F.abs(F.try_divide("before", "rows_before") - F.try_divide("after", "rows_after"))
    found = (totals.join(F.broadcast(sizes), "feature").groupBy("feature", "rows_before", "rows_after")
             .agg(F.round(F.max(gap), 6).alias("drift")))
    names = before.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(found, "feature", "left").select(
        "feature", F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"), "drift",
        F.when(F.col("drift") > threshold, WARN).otherwise(PASS).alias("status"))
