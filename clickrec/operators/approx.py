"""Approximate summaries for dashboards: distinct counts, percentiles, heavy hitters.

All three are single-pass, mergeable sketches: HyperLogLog++ for distinct
visitors, Spark's quantile summary for percentiles, and Misra-Gries
frequent-item summaries (merged as in Agarwal et al., "Mergeable
Summaries", 2012) for heavy hitters.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickrec.operators.features import VIEW, view_counts
from clickrec.session import checkpoint_root

PERCENTILES = [0.5, 0.9, 0.99, 0.999]


def approx_daily_unique_visitors(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per date (HyperLogLog++, relative std. error ``rsd``)."""
    return (cleaned.where(F.col("visitorid").isNotNull() & F.col("date").isNotNull())
            .groupBy("date").agg(F.approx_count_distinct("visitorid", rsd).alias("visitors")))


def approx_item_view_percentiles(cleaned: DataFrame, percentiles: list[float] = PERCENTILES,
                                 accuracy: int = 10_000) -> DataFrame:
    """Percentiles of views per item from a quantile sketch (rank error ≤ n/accuracy)."""
    counts = view_counts(cleaned)
    est = counts.agg(F.percentile_approx("views", percentiles, accuracy).alias("q"))
    return est.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in percentiles]).alias("percentile"),
        F.col("q").alias("views"))).alias("z")).select(
        F.col("z.percentile").alias("percentile"), F.col("z.views").cast("long").alias("views"))


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Reduce exact or merged counts to at most k counters (undercount only)."""
    if len(counts) <= k:
        return counts
    values = np.sort(counts.to_numpy())[::-1]
    cut = values[k]
    reduced = counts - cut
    return reduced[reduced > 0]


def approx_heavy_hitter_items(cleaned: DataFrame, phi: float = 0.001,
                              eps: float = 0.0001) -> DataFrame:
    """Items with at least about ``phi`` of all views, from Misra-Gries summaries.

    Each partition keeps at most k = ceil(1/eps) counters; summaries are
    merged by adding counters and cutting again to k. An estimate never
    exceeds the true count and falls short by at most eps·N, so reporting
    estimates of at least (phi - eps)·N returns every item above phi·N and
    none below (phi - eps)·N.
    """
    k = int(math.ceil(1.0 / eps))
    views = cleaned.where((F.col("event") == VIEW) & F.col("itemid").isNotNull()).select("itemid")
    schema = StructType([StructField("itemid", LongType()), StructField("n", LongType())])

    def summarise(batches):
        total = 0
        acc = pd.Series(dtype="int64")
        for pdf in batches:
            total += len(pdf)
            acc = acc.add(pdf["itemid"].value_counts(), fill_value=0).astype("int64")
            acc = _misra_gries(acc, k)
        out = pd.DataFrame({"itemid": acc.index.astype("int64"), "n": acc.to_numpy(np.int64)})
        # The partition's row count travels as a counter without an item.
        yield pd.concat([out, pd.DataFrame({"itemid": [None], "n": [total]})], ignore_index=True)

    partial = views.mapInPandas(summarise, schema)
    # The merged summary has at most (partitions x k) rows; it is checkpointed
    # so the two scalars below do not rerun the per-partition summaries.
    checkpoint_root(cleaned.sparkSession)
    merged = partial.groupBy("itemid").agg(F.sum("n").alias("n")).checkpoint()
    total = merged.where(F.col("itemid").isNull()).agg(F.sum("n")).scalar()
    items = merged.where(F.col("itemid").isNotNull())
    # The (k+1)-th largest merged counter: subtracting it restores at most k counters.
    cut = items.orderBy(F.desc("n")).limit(k + 1).agg(
        F.when(F.count(F.lit(1)) > k, F.min("n")).otherwise(F.lit(0))).scalar()
    est = F.col("n") - cut
    return items.where((est > 0) & (est >= F.lit(phi - eps) * total)).select(
        "itemid", est.cast("long").alias("est_views"))
