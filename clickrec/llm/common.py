"""Shared pieces of the corpus operators: stored intermediates, words and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrec.session import new_work_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage at a table every executor can read, so a lost executor
    costs only the tasks after it, and expensive steps run once.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def group_key(column: Column) -> Column:
    """A non-null text key that keeps null apart from every value, so joins keep null groups."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def running_total(df: DataFrame, group: str, shuffle_key: str, order: list[str],
                  value: Column, slice_bits: int = 10) -> DataFrame:
    """Add the running total of ``value`` per group in the order of ``shuffle_key``.

    ``shuffle_key`` is a uniform 64-bit hash. Each group is cut into
    2^``slice_bits`` slices of the hash range; slice totals give each slice its
    starting point, so no task ever holds a whole group, however large. Adds
    ``up_to`` (the total through the row, itself included) and ``group_total``.
    """
    sliced = df.withColumns({"_slice": F.shiftright(F.col(shuffle_key), 64 - slice_bits),
                             "_value": value})
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(group, "_slice").agg(F.sum("_value").alias("_sum"))
              .select(group, "_slice",
                      F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"),
                      F.sum("_sum").over(Window.partitionBy(group)).alias("group_total")))
    within = (Window.partitionBy(group, "_slice").orderBy(shuffle_key, *order)
              .rowsBetween(Window.unboundedPreceding, 0))
    return (sliced.join(starts, [group, "_slice"])
            .withColumn("up_to", F.col("_start") + F.sum("_value").over(within))
            .drop("_slice", "_start", "_value"))
