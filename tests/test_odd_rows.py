"""Core jobs over a copy of the tables with NULLs, repeated rows and repeated keys.

The odd copy sits beside the scale folders; these tests are skipped without it.
"""

from __future__ import annotations

import os

import pytest

from clickrec.operators import  features, prepare
from clickrec.sources import csv_lines
from clickrec.sources.tables import read_click_events, read_event_csv_lines
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


@pytest.mark.parametrize("fn,sql", [
    (csv_lines.ingest_event_csv, csv_lines.INGEST_EVENT_CSV_SQL),
    (csv_lines.check_types, csv_lines.CHECK_TYPES_SQL),
    (csv_lines.ingest_manifest, csv_lines.INGEST_MANIFEST_SQL),
])
def test_odd_csv_lines(spark, odd, fn, sql):
    assert_same(fn(read_event_csv_lines(spark, odd)), sql, odd)


def test_cleaning_is_idempotent(spark, odd):
    once = prepare.prepare_events(read_click_events(spark, odd))
    twice = prepare.prepare_events(once.select(*prepare.EVENT_COLUMNS))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_results_ignore_partitioning(spark, odd):
    raw = read_click_events(spark, odd)
    a = features.user_features(prepare.prepare_events(raw))
    b = features.user_features(prepare.prepare_events(raw.repartition(13).sortWithinPartitions("itemid")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
