"""The daily run resumes after a failed stage and skips finished ones."""

from __future__ import annotations

import pytest

from clickrec.plans import daily_run


def test_rerun_skips_finished_stages(spark, sf0001, scratch, monkeypatch):
    run_root = f"{scratch}/daily-run"
    calls = []
    original = daily_run.fit_svd

    def failing_fit(*args, **kwargs):
        calls.append(1)
        raise RuntimeError("simulated loss of the training stage")

    monkeypatch.setattr(daily_run, "fit_svd", failing_fit)
    with pytest.raises(RuntimeError):
        daily_run.daily_batch_run(spark, sf0001, run_root=run_root, n_factors=5)
    monkeypatch.setattr(daily_run, "fit_svd", original)
    report = {r.stage: r.status for r in
              daily_run.daily_batch_run(spark, sf0001, run_root=run_root, n_factors=5).collect()}
    assert report == {"land": "SKIPPED", "audit": "SKIPPED", "build": "SKIPPED",
                      "publish": "SKIPPED", "train": "DONE", "evaluate": "DONE"}
    again = {r.status for r in
             daily_run.daily_batch_run(spark, sf0001, run_root=run_root, n_factors=5).collect()}
    assert again == {"SKIPPED"}
    metrics = spark.read.parquet(f"{run_root}/evaluate/metrics").first()
    assert 0.0 <= metrics.ndcg_at_10 <= 1.0
