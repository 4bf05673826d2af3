"""Guards for skewed visitors, wide frames and changed input files."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from clickrec.functions.ordering import global_row_number
from clickrec.plans import quality
from clickrec.sources.tables import read_category_tree, table_path


def test_numbering_keeps_every_row_of_a_wide_frame(spark):
    n = 200_000
    wide = spark.range(n).select((F.col("id") * 7919 % n).alias("k"),
                                 F.repeat(F.lit("text"), 30).alias("extra"))
    got = global_row_number(wide, [F.asc("k")], "at").agg(
        F.count("*"), F.sum((F.col("at") == F.col("k")).cast("long"))).first()
    assert tuple(got) == (n, n)


def test_a_changed_file_fails_the_schema_check(spark, sf0001, tmp_path):
    root = f"{tmp_path}"
    for name in ("click_events", "item_properties", "category_tree"):
        table = spark.read.parquet(table_path(sf0001, name))
        if name == "click_events":
            table = table.withColumnRenamed("itemid", "item")
        if name == "category_tree":
            table = table.withColumnRenamed("parentid", "parent").withColumn("new", F.lit(1))
        table.write.parquet(table_path(root, name))
    found = {r.table_name: r for r in quality.check_schema(spark, root).collect()}["category_tree"]
    assert (found.status, found.missing) == ("FAIL", ["parentid"])
    assert found.extra == ["new", "parent"]
    report = {r.ordinal: r for r in quality.data_quality_report(spark, root).collect()}
    assert report[min(report)].status == "FAIL" and "itemid" in report[min(report)].details
    with pytest.raises(ValueError, match="parentid"):
        read_category_tree(spark, root)
