"""Landing, payload parsing, lake sync idempotence, the feature stage and warehouse checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickrec.plans import build, ingest
from clickrec.sources import landing, popularity
from clickrec.sources.tables import read_api_responses, read_click_events
from tests.oracle import assert_same


@pytest.mark.parametrize("job,sql", [
    (ingest.land_raw_sources, ingest.LAND_RAW_SOURCES_SQL),
    (ingest.read_latest_snapshot, ingest.READ_LATEST_SNAPSHOT_SQL),
    (ingest.land_popularity_payloads, popularity.POPULARITY_RECORDS_SQL),
    (ingest.item_features_with_popularity, ingest.ITEM_FEATURES_WITH_POPULARITY_SQL),
    (build.build_features, build.BUILD_FEATURES_SQL),
    (build.conform_to_warehouse, build.CONFORM_TO_WAREHOUSE_SQL),
])
def test_against_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_landing_rerun_replaces_snapshot(spark, sf0001, scratch):
    lake = f"{scratch}/landing-rerun"
    first = {r.dataset: r.records for r in ingest.land_raw_sources(spark, sf0001, lake_root=lake).collect()}
    second = {r.dataset: r.records for r in ingest.land_raw_sources(spark, sf0001, lake_root=lake).collect()}
    assert first == second
    landed = spark.read.parquet(f"{lake}/clickstream").count()
    assert landed == first["clickstream"]


def test_missing_source_is_reported(spark, scratch):
    empty = spark.createDataFrame([], "a long")
    some = spark.createDataFrame([(1,)], "a long")
    report = {r.dataset: r.status for r in landing.land_sources(
        spark, {"x": empty, "y": some}, f"{scratch}/missing", "20240101_000000").collect()}
    assert report == {"x": "MISSING", "y": "LANDED"}


def test_sync_twice_copies_nothing(spark, sf0001, scratch):
    src = read_click_events(spark, sf0001)
    dest = f"{scratch}/lake-sync"
    first = landing.sync_snapshots(spark, src, dest)
    assert first.agg(F.sum("rows_copied")).first()[0] == src.count()
    assert landing.sync_snapshots(spark, src, dest).count() == 0
    assert spark.read.parquet(dest).count() == src.count()


def test_latest_snapshot_of_empty_table_is_error(spark):
    with pytest.raises(ValueError):
        landing.read_latest_snapshot(spark.createDataFrame([], "snapshot string"))


def test_failed_fetches_report(spark, sf001):
    rows = popularity.failed_fetches(read_api_responses(spark, sf001)).collect()
    assert sum(r.fetches for r in rows) == read_api_responses(spark, sf001).count()


def test_file_manifest_counts_lines_and_bytes(spark, scratch):
    import os
    from clickrec.sources.storage import file_manifest
    folder = f"{scratch}/manifest"
    os.makedirs(folder, exist_ok=True)
    text = "timestamp,visitorid,event,itemid,transactionid\r\n1,2,view,3,\r\n\r\n4,5,view,6,\r\n"
    with open(f"{folder}/a.csv", "w", newline="") as f:
        f.write(text)
    row = file_manifest(spark, folder).first()
    assert (row.data_lines, row.bytes) == (2, len(text.encode()))


def test_quality_report_can_raise_on_fail(spark, sf0001, scratch):
    from clickrec.plans import quality as quality_jobs
    with pytest.raises(RuntimeError):
        quality_jobs.data_quality_report(spark, sf0001, report_path=f"{scratch}/qr-raise",
                                         raise_on_fail=True)


def test_warehouse_replaces_tables_its_catalog_does_not_know(spark, scratch):
    """As after a restart: another database name stands for a catalog that was lost."""
    from clickrec.sources import warehouse
    location = f"{scratch}/restarted-warehouse"
    for database, rows in (("before_restart", [(1, 10, 3)]), ("after_restart", [(1, 10, 1), (2, 10, 2)])):
        table = spark.createDataFrame(rows, "visitorid long, itemid long, implicit_rating int")
        assert warehouse.store(spark, {"user_item_interactions": table}, database,
                               location=location) == {"user_item_interactions": len(rows)}
        assert spark.table(f"{database}.user_item_interactions").count() == len(rows)
