"""Landing raw batches as snapshot partitions, reading the newest, mirroring to a lake.

A snapshot is a ``snapshot=<yyyyMMdd_HHmmss>`` partition of a dataset folder.
Writes use dynamic partition overwrite: only the partitions present in the
written data are replaced, and Spark's commit protocol publishes a partition
only when its job commits, so readers never see half-written snapshots and a
rerun of the same snapshot replaces it instead of appending twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LANDED, MISSING = "LANDED", "MISSING"


def write_snapshot(df: DataFrame, path: str, snapshot: str | None = None) -> int:
    """Write ``df`` as snapshot partition(s) of ``path``; returns the rows written.

    With ``snapshot`` the rows are stamped with that id; otherwise ``df``
    must carry a ``snapshot`` column. Rows are counted while writing.
    """
    if snapshot is not None:
        df = df.withColumn("snapshot", F.lit(snapshot))
    else:
        # Else every task would write a small file to every snapshot.
        df = df.hint("rebalance", "snapshot")
    obs = Observation(f"landed_{abs(hash(path)) % 10**9}")
    (df.observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot").parquet(path))
    return int(obs.get["rows"])


def land_sources(spark: SparkSession, sources: dict[str, DataFrame], root: str,
                 snapshot: str) -> DataFrame:
    """Land each source under ``<root>/<dataset>`` as snapshot ``snapshot``.

    A source with no rows is reported MISSING and lands nothing; the others
    still land. Returns (dataset, snapshot, records, status) per source.
    """
    report = []
    for name, df in sources.items():
        if df.isEmpty():
            report.append((name, snapshot, 0, MISSING))
            continue
        rows = write_snapshot(df, f"{root.rstrip('/')}/{name}", snapshot)
        report.append((name, snapshot, rows, LANDED))
    return spark.createDataFrame(report, "dataset string, snapshot string, records long, status string")


def latest_snapshot_id(df: DataFrame) -> str:
    """The greatest snapshot id (string order); an empty table is an error."""
    latest = df.agg(F.max("snapshot")).first()[0]
    if latest is None:
        raise ValueError("no snapshot to read: the table is empty")
    return latest


def read_latest_snapshot(df: DataFrame) -> DataFrame:
    """Rows of the newest snapshot (a literal filter, so partitions are pruned)."""
    return df.where(F.col("snapshot") == F.lit(latest_snapshot_id(df)))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def sync_snapshots(spark: SparkSession, source: DataFrame, dest: str) -> DataFrame:
    """Copy snapshots of ``source`` that ``dest`` lacks; existing ones stay untouched.

    Returns (snapshot, rows_copied) for the copied snapshots, counted from
    the destination after the write; a rerun copies nothing.
    """
    have = spark.read.parquet(dest).select("snapshot").distinct() if _exists(spark, dest) \
        else spark.createDataFrame([], "snapshot string")
    new = source.join(have, "snapshot", "left_anti")
    new_ids = [r.snapshot for r in new.select("snapshot").distinct().collect()]
    if not new_ids:
        return spark.createDataFrame([], "snapshot string, rows_copied long")
    write_snapshot(new, dest)
    copied = spark.read.parquet(dest).where(F.col("snapshot").isin(new_ids))
    counts = copied.groupBy("snapshot").agg(F.count(F.lit(1)).alias("rows_copied")).collect()
    return spark.createDataFrame([(r.snapshot, r.rows_copied) for r in counts],
                                 "snapshot string, rows_copied long")
