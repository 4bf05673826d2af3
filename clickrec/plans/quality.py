"""Audit jobs over the raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickrec.operators import prepare
from clickrec.operators import quality as ops
from clickrec.session import new_work_dir, stored
from clickrec.sources.tables import (
    PROPERTY_COLUMNS, SCHEMAS, file_columns, read_category_tree, read_click_events,
    read_item_properties, table_path,
)


def _events(spark, root):
    return prepare.event_columns(read_click_events(spark, root))


def _props(spark, root):
    return read_item_properties(spark, root).select(*PROPERTY_COLUMNS)


def check_schema(spark: SparkSession, root: str) -> DataFrame:
    """Compare the columns of the stored files with the expected ones."""
    return ops.check_schema(spark, {name: spark.read.parquet(table_path(root, name)) for name in
                                    ("click_events", "item_properties", "category_tree")})


def check_nulls(spark: SparkSession, root: str) -> DataFrame:
    return ops.check_nulls(_events(spark, root), _props(spark, root))


def check_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return ops.check_duplicates(_events(spark, root))


def check_event_domain(spark: SparkSession, root: str) -> DataFrame:
    return ops.check_event_domain(_events(spark, root))


def timestamp_range(spark: SparkSession, root: str) -> DataFrame:
    return ops.timestamp_range(_events(spark, root))


def check_transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    return ops.check_transaction_ids(_events(spark, root))


def check_future_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return ops.check_future_timestamps(_events(spark, root))


def events_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.events_summary(_events(spark, root))


def item_coverage(spark: SparkSession, root: str) -> DataFrame:
    return ops.item_coverage(_props(spark, root))


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.category_summary(read_category_tree(spark, root))


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    return ops.late_arrivals_report(read_click_events(spark, root))


def data_quality_report(spark: SparkSession, root: str, report_path: str | None = None,
                        run_time: dt.datetime | None = None,
                        raise_on_fail: bool = False) -> DataFrame:
    """Run every check in order, save the JSON report document, return the checks.

    A FAIL status does not stop the run unless ``raise_on_fail`` is set, in
    which case the report is still written first.
    """
    # Read by the expected schema even if a file departs from it: the report says so.
    raw = {name: spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
           for name in ("click_events", "item_properties", "category_tree")}
    events = prepare.event_columns(raw["click_events"])
    props, tree = raw["item_properties"].select(*PROPERTY_COLUMNS), raw["category_tree"]
    event_names, property_names = (
        [c for c in file_columns(spark, root, name) if c != landed]
        for name, landed in (("click_events", "snapshot"), ("item_properties", "source_file")))
    checks = stored(ops.quality_report(events, props, tree, event_names, property_names),
                    "quality-checks")
    path = report_path or f"{new_work_dir(spark, 'data_quality_report')}/report"
    ops.write_quality_report(
        checks, {"events": ops.events_summary(events), "items": ops.item_coverage(props),
                 "categories": ops.category_summary(tree)},
        path, run_time or dt.datetime.now(dt.timezone.utc))
    if raise_on_fail:
        failed = [r.check for r in checks.where("status = 'FAIL'").select("check").collect()]
        if failed:
            raise RuntimeError(f"data quality checks failed: {', '.join(failed)}")
    return checks
