"""Catalog, category and audit jobs against DuckDB over the test tables."""

from __future__ import annotations

import pytest

from clickrec.operators import catalog, categories, quality
from clickrec.plans import catalog as catalog_jobs
from clickrec.plans import quality as quality_jobs
from tests.oracle import assert_same


@pytest.mark.parametrize("job,sql", [
    (catalog_jobs.latest_properties, catalog.LATEST_PROPERTIES_SQL),
    (catalog_jobs.item_attributes, catalog.ITEM_ATTRIBUTES_SQL),
    (catalog_jobs.item_property_history, catalog.ITEM_PROPERTY_HISTORY_SQL),
    (catalog_jobs.transaction_price_asof, catalog.TRANSACTION_PRICE_ASOF_SQL),
    (catalog_jobs.views_while_unavailable, catalog.VIEWS_WHILE_UNAVAILABLE_SQL),
    (catalog_jobs.category_ancestry, categories.CATEGORY_ANCESTRY_SQL),
    (catalog_jobs.category_event_rollup, categories.CATEGORY_EVENT_ROLLUP_SQL),
])
def test_catalog_jobs(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", [
    (quality_jobs.check_schema, quality.CHECK_SCHEMA_SQL),
    (quality_jobs.check_nulls, quality.CHECK_NULLS_SQL),
    (quality_jobs.check_duplicates, quality.CHECK_DUPLICATES_SQL),
    (quality_jobs.check_event_domain, quality.CHECK_EVENT_DOMAIN_SQL),
    (quality_jobs.timestamp_range, quality.TIMESTAMP_RANGE_SQL),
    (quality_jobs.check_transaction_ids, quality.CHECK_TRANSACTION_IDS_SQL),
    (quality_jobs.check_future_timestamps, quality.CHECK_FUTURE_TIMESTAMPS_SQL),
    (quality_jobs.events_summary, quality.EVENTS_SUMMARY_SQL),
    (quality_jobs.item_coverage, quality.ITEM_COVERAGE_SQL),
    (quality_jobs.category_summary, quality.CATEGORY_SUMMARY_SQL),
    (quality_jobs.late_arrivals_report, quality.LATE_ARRIVALS_REPORT_SQL),
])
def test_quality_jobs(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_quality_report_order_and_values(spark, sf001, scratch):
    import json
    import os

    report_path = f"{scratch}/quality-report"
    rows = quality_jobs.data_quality_report(spark, sf001, report_path=report_path).collect()
    got = [(r.ordinal, r.check, r.status, r.observed) for r in sorted(rows, key=lambda r: r.ordinal)]
    assert [g[0] for g in got] == list(range(1, len(got) + 1))
    names = [g[1] for g in got]
    events = ["timestamp", "visitorid", "event", "itemid", "transactionid"]
    assert names[:10] == ["Schema Match", *[f"Missing Values — {c}" for c in events],
                          "Duplicate Rows", "Event Types", "Timestamp Range",
                          "Transaction ID Consistency"]
    assert names[10] == "Schema Match (items)"
    assert names[-3:] == ["Item Coverage", "Schema Match (categories)", "Root Categories"]
    by_name = {g[1]: g for g in got}
    dup = quality_jobs.check_duplicates(spark, sf001).first()
    assert by_name["Duplicate Rows"][2:] == (dup.status, dup.duplicate_rows)
    txn = quality_jobs.check_transaction_ids(spark, sf001).first()
    assert by_name["Transaction ID Consistency"][2:] == (txn.status, txn.missing_ids)
    outside = sum(r.rows for r in quality_jobs.check_event_domain(spark, sf001).collect())
    assert by_name["Event Types"][2:] == ("FAIL" if outside else "PASS", outside)
    assert by_name["Timestamp Range"][3] == quality_jobs.timestamp_range(spark, sf001).first().days
    nulls = {(r.table_name, r.column_name): r for r in quality_jobs.check_nulls(spark, sf001).collect()}
    for c in events:
        n = nulls[("click_events", c)]
        assert by_name[f"Missing Values — {c}"][2:] == (n.status, n.null_count)
    prop_missing = [n for n in names if n.startswith("Missing — ")]
    assert prop_missing == [f"Missing — {c}" for (t, c) in nulls if t == "item_properties"]
    assert by_name["Schema Match"][2:] == ("PASS", 5)
    cats = quality_jobs.category_summary(spark, sf001).first()
    assert by_name["Root Categories"][3] == cats.root_categories
    files = [f for f in os.listdir(report_path) if f.endswith(".json")]
    doc = json.loads(open(os.path.join(report_path, files[0])).read())
    assert len(doc["checks"]) == len(got) and "run_time" in doc and "events" in doc
