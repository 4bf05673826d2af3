"""Plan shape checks and properties of the split and metrics."""

from __future__ import annotations

import pytest
from clickrec.plans import activity, build, cleaning, exploration


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    plan = _plan(exploration.item_popularity(spark, sf0001))
    assert "ReadSchema: struct<event:string,itemid:bigint>" in plan
    assert "EqualTo(event,view)" in plan


def test_cleaning_deals_events_out_once(spark, sf0001):
    assert "REPARTITION_BY_COL" not in _plan(cleaning.cleaned_events(spark, sf0001))


@pytest.mark.parametrize("job", [activity.visitor_sessions, build.conform_to_warehouse])
def test_jobs_with_several_steps_clean_the_log_once(spark, sf0001, job):
    assert "click_events.parquet" not in _plan(job(spark, sf0001))
