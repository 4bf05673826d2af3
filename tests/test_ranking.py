"""Rating matrix, split, SVD and ranking operators."""

from __future__ import annotations

import numpy as np
import pytest
from clickrec.plans import recommender
from clickrec.session import new_work_dir


def _dense(pdf):
    us = np.sort(pdf.visitorid.unique())
    its = np.sort(pdf.itemid.unique())
    a = np.zeros((len(us), len(its)))
    a[np.searchsorted(us, pdf.visitorid), np.searchsorted(its, pdf.itemid)] = pdf.implicit_rating
    return us, its, a


def test_evaluations_share_a_log_and_jobs_load_the_saved_model(spark, sf0001):
    out = new_work_dir(spark, "evaluations")
    for _ in range(2):
        recommender.evaluate_recommender(spark, sf0001, n_factors=5, out=out)
    assert spark.read.text(f"{out}/runs").count() == 2
    recs = recommender.batch_recommendations(spark, sf0001, k=3, model_path=f"{out}/model",
                                             out=f"{out}/recommendations")
    users = spark.read.parquet(f"{out}/model/user_factors").count()
    assert recs.select("visitorid").distinct().count() == users
