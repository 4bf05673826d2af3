"""Jobs over served recommendations, drift, merged change files and keyed tables."""

from __future__ import annotations

import datetime as dt

import numpy as np

from clickrec.operators import catalog
from clickrec.operators.drift import distribution_gap
from clickrec.plans import catalog as catalog_jobs
from tests.oracle import assert_same


def test_merged_change_log_matches_sql(spark, sf0001):
    assert_same(catalog_jobs.merge_property_files(spark, sf0001), catalog.MERGED_CHANGE_LOG_SQL, sf0001)


def test_drift_of_worked_samples(spark):
    def table(values):
        return spark.createDataFrame([(v,) for v in values], "x double")

    a, b = table([1.0, 2.0, 3.0, 4.0]), table([3.0, 3.0, 4.0, 9.0])
    for first, second in ((a, b), (b, a)):
        assert distribution_gap(first, second, ["x"]).first()[1:] == (4, 4, 0.5, "WARN")
    assert distribution_gap(a, table([]), ["x"]).first()[1:] == (4, 0, None, "PASS")
