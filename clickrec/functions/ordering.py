"""Distributed row numbers and running totals without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrec.session import new_work_dir


def global_row_number(df: DataFrame, order: list[Column], name: str, base: int = 0) -> DataFrame:
    """Add ``name``: each row's position in the total order ``order``, from ``base``.

    A plain ``row_number().over(Window.orderBy(...))`` pulls every row into one
    task. Instead the frame is range-partitioned, each partition numbers its own
    rows, and a per-partition offset (one small row per partition) is added. The
    partitioned frame is stored first: planned twice, a range shuffle may draw
    other boundaries, and rows would meet the wrong offset. ``order`` must be a
    total order for stable results.
    """
    pid = "__rank_part"
    path = new_work_dir(df.sparkSession, "row-numbers")
    df.orderBy(*order).withColumn(pid, F.spark_partition_id()).write.parquet(path)
    ranked = df.sparkSession.read.parquet(path)
    local = ranked.withColumn(
        "__rank_local", F.row_number().over(Window.partitionBy(pid).orderBy(*order)))
    sizes = ranked.groupBy(pid).agg(F.count(F.lit(1)).alias("__rank_size"))
    offsets = sizes.withColumn(
        "__rank_offset",
        F.coalesce(F.sum("__rank_size").over(
            Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(pid, "__rank_offset")
    # One row per partition: bounded by the partition count, safe to broadcast.
    out = local.join(F.broadcast(offsets), pid)
    return out.withColumn(
        name, (F.col("__rank_offset") + F.col("__rank_local") - 1 + F.lit(base)).cast("long")
    ).drop(pid, "__rank_local", "__rank_offset")


def running_totals(rows: DataFrame, group: list[str], place: str, values: list[str],
                   slice_bits: int = 16) -> DataFrame:
    """Replace ``values`` by their running totals per group, in the order of ``place``.

    Places are whole numbers that no two rows of a group share, as
    ``global_row_number`` gives. Slices of them have bounded size, and their sums
    give each slice its starting point, so no task holds a whole group.
    """
    sliced = rows.withColumn("__slice", F.shiftright(place, slice_bits))
    earlier = Window.partitionBy(*group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(*group, "__slice").agg(*[F.sum(v).alias(v) for v in values])
              .select(*group, "__slice", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"__{v}")
                                           for v in values]))
    within = (Window.partitionBy(*group, "__slice").orderBy(place)
              .rowsBetween(Window.unboundedPreceding, 0))
    return (sliced.join(starts, [*group, "__slice"])
            .withColumns({v: F.col(f"__{v}") + F.sum(v).over(within) for v in values})
            .drop("__slice", *[f"__{v}" for v in values]))
