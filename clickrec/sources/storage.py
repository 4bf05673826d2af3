"""Tables handed between stages, and the manifest of landed raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> None:
    """Store ``df`` at ``path`` as Parquet, replacing an earlier table there."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def file_manifest(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Per landed text file: data lines (not blank, header excluded) and its size in bytes.

    Read as splittable text with the file metadata column, so large files are
    counted by many tasks; the first line of each file is its header.
    """
    paths = [paths] if isinstance(paths, str) else paths
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
        F.regexp_replace("value", "\r$", "").alias("text"))
    per_file = lines.groupBy("file_name").agg(
        F.count_if(F.col("text") != "").alias("non_blank"),
        F.max("file_size").alias("bytes"))
    return per_file.select("file_name", (F.col("non_blank") - 1).cast("long").alias("data_lines"),
                           F.col("bytes").cast("long").alias("bytes"))
