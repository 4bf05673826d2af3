"""The whole daily run, stage by stage, restartable after a failed stage.

Stages: land, audit, build (clean once, four feature tables, warehouse),
publish (feature views), train (SVD on all ratings) and evaluate (hold-out
metrics). Each stage writes below ``<run_root>/<stage>`` and, when it
succeeds, a ``_stages/<stage>`` marker; a rerun with the same run root skips
marked stages and starts at the first unfinished one. A FAIL in the audit is
reported, not raised.
"""

from __future__ import annotations

import datetime as dt
import time
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickrec.operators import ranking
from clickrec.operators.svd import fit_svd, save_model
from clickrec.plans import build, feature_store, ingest, quality, recommender
from clickrec.session import new_work_dir
from clickrec.sources.tables import read_click_events, read_item_properties

STAGES = ["land", "audit", "build", "publish", "train", "evaluate"]
DONE, SKIPPED = "DONE", "SKIPPED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _marked(spark: SparkSession, run_root: str, stage: str) -> bool:
    p, fsys = _fs(spark, f"{run_root}/_stages/{stage}")
    return fsys.exists(p)


def _mark(spark: SparkSession, run_root: str, stage: str) -> None:
    p, fsys = _fs(spark, f"{run_root}/_stages/{stage}")
    fsys.create(p, True).close()


def daily_batch_run(spark: SparkSession, root: str, run_root: str | None = None,
                    as_of: dt.datetime = feature_store.DEFAULT_AS_OF,
                    n_factors: int = 50) -> DataFrame:
    """Run (or resume) every stage; returns one status row per stage."""
    run_root = run_root or new_work_dir(spark, "daily_batch_run")

    def land() -> None:
        ingest.land_raw_sources(spark, root, lake_root=f"{run_root}/land/lake").collect()
        ingest.land_popularity_payloads(spark, root, out_root=f"{run_root}/land/popularity")

    def audit() -> None:
        checks = quality.data_quality_report(spark, root, report_path=f"{run_root}/audit/report")
        checks.write.mode("overwrite").parquet(f"{run_root}/audit/checks")

    def build_stage() -> None:
        build.build_feature_tables(spark, read_click_events(spark, root),
                                   read_item_properties(spark, root), f"{run_root}/build",
                                   database=f"clickrec_run_{zlib.crc32(run_root.encode())}")

    def publish() -> None:
        users = spark.read.parquet(f"{run_root}/build/user_features")
        items = spark.read.parquet(f"{run_root}/build/item_features")
        feature_store.publish(spark, users, items, as_of, f"{run_root}/publish")

    def ratings() -> DataFrame:
        return ranking.rated(spark.read.parquet(f"{run_root}/build/user_item_interactions"))

    def train() -> None:
        save_model(fit_svd(ratings(), n_factors), f"{run_root}/train/model")

    def evaluate() -> None:
        summary, model = recommender.evaluate_ratings(ratings(), n_factors)
        summary.write.mode("overwrite").parquet(f"{run_root}/evaluate/metrics")
        save_model(model, f"{run_root}/evaluate/model")
        row = summary.first().asDict()
        recommender.write_run_metrics(
            spark, {k: row[k] for k in ("precision_at_10", "recall_at_10", "ndcg_at_10")},
            {"model_type": recommender.MODEL_TYPE, "n_factors": n_factors, "k": 10},
            f"{run_root}/evaluate/runs")

    steps: dict[str, Callable[[], None]] = {
        "land": land, "audit": audit, "build": build_stage, "publish": publish,
        "train": train, "evaluate": evaluate}
    report = []
    for stage in STAGES:
        if _marked(spark, run_root, stage):
            report.append((stage, SKIPPED, 0.0, f"{run_root}/{stage}"))
            continue
        started = time.time()
        steps[stage]()
        _mark(spark, run_root, stage)
        report.append((stage, DONE, round(time.time() - started, 3), f"{run_root}/{stage}"))
    return spark.createDataFrame(report, "stage string, status string, seconds double, output string")

