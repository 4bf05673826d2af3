"""Recommender jobs: rating matrix, split, SVD fit, evaluation and serving lists."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrec.operators import explore, features, ranking
from clickrec.operators.svd import SvdModel, fit_svd, load_model, save_model
from clickrec.operators.features import EVENT_WEIGHTS
from clickrec.operators.prepare import prepare_events
from clickrec.plans.cleaning import cleaned_events
from clickrec.session import new_work_dir, stored
from clickrec.sources.keyed import merge_keyed, read_keyed
from clickrec.sources.tables import read_click_events, read_rec_requests

MODEL_TYPE = "svd"
DEFAULT_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def ratings(spark: SparkSession, root: str) -> DataFrame:
    """Implicit ratings with a non-NULL value: the entries of the rating matrix."""
    return ranking.rated(features.implicit_ratings(cleaned_events(spark, root)))


def index_ids(spark: SparkSession, root: str) -> DataFrame:
    return ranking.index_id_table(ratings(spark, root))


def matrix_stats(spark: SparkSession, root: str) -> DataFrame:
    return ranking.matrix_stats(ratings(spark, root))


def split_interactions(spark: SparkSession, root: str) -> DataFrame:
    return ranking.split_interactions(ratings(spark, root))


def sample_test_users(spark: SparkSession, root: str) -> DataFrame:
    return ranking.sample_test_users(split_interactions(spark, root))


def train_recommender(spark: SparkSession, root: str, n_factors: int = 50,
                      model_path: str | None = None) -> DataFrame:
    """Fit the truncated SVD on all ratings, save it, return its singular values."""
    model = fit_svd(ratings(spark, root), n_factors)
    path = model_path or f"{new_work_dir(spark, 'train_recommender')}/model"
    save_model(model, path)
    return spark.read.parquet(f"{path}/singular_values")


def _model_and_ratings(spark: SparkSession, root: str, n_factors: int,
                       model_path: str | None) -> tuple[SvdModel, DataFrame]:
    """The model saved at ``model_path``, or one fitted now, with the ratings."""
    r = stored(ratings(spark, root), "ratings")
    if model_path is None:
        model_path = f"{new_work_dir(spark, 'model')}/model"
        save_model(fit_svd(r, n_factors), model_path)
    return load_model(spark, model_path), r


def batch_recommendations(spark: SparkSession, root: str, k: int = 10, n_factors: int = 50,
                          model_path: str | None = None, out: str | None = None) -> DataFrame:
    """Top k unrated items for every visitor in the model, stored keyed by visitor.

    The table goes to ``out``, replacing an earlier one, or to a new folder.
    """
    model, r = _model_and_ratings(spark, root, n_factors, model_path)
    recs = ranking.top_k_unseen(model.scaled_user_factors(), model.item_factors, r, k)
    path = out or f"{new_work_dir(spark, 'batch_recommendations')}/recommendations"
    recs.repartition("visitorid").sortWithinPartitions("visitorid", "rank") \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def recommend_for_requests(spark: SparkSession, root: str, default_k: int = 10,
                           n_factors: int = 50, model_path: str | None = None) -> DataFrame:
    """Answer each logged request with its k (10 when NULL) best unrated items.

    Candidates are computed once per visitor for the largest k any of their
    requests asks for, then cut per request.
    """
    model, r = _model_and_ratings(spark, root, n_factors, model_path)
    req = (read_rec_requests(spark, root).dropDuplicates(["request_id"])
           .select("request_id", "visitorid",
                   F.coalesce(F.col("k"), F.lit(default_k)).alias("k")))
    per_visitor = req.groupBy("visitorid").agg(F.max("k").alias("k"))
    users = model.scaled_user_factors().join(per_visitor, "visitorid")
    recs = ranking.top_k_unseen(users, model.item_factors, r, "k")
    return (req.join(recs, "visitorid").where(F.col("rank") <= F.col("k"))
            .select("request_id", "rank", "visitorid", "itemid", "score"))


def evaluate_ratings(r: DataFrame, n_factors: int = 50, k: int = 10, seed: int = 42,
                     test_fraction: float = 0.2, holdout: bool = True) -> tuple[DataFrame, SvdModel]:
    """Hold out a share of ratings, fit on the rest, rank unseen items, measure.

    Returns a one-row frame of mean precision, recall and NDCG at k (4
    decimals) with evaluated and skipped user counts, and the fitted model.
    Test users the model lacks (no training rows) are skipped and counted;
    test items unknown to the model stay in the truth as misses. With
    ``holdout=False`` the model is fitted on all ratings, test rows included
    (it has then seen the items it is scored on), and only the ranking
    excludes training items.
    """
    split = stored(ranking.split_interactions(r, seed, test_fraction), "split-ratings")
    train = split.where(F.col("split") == ranking.TRAIN)
    test = split.where(F.col("split") == ranking.TEST)
    model = fit_svd(train if holdout else split, n_factors)
    test_users = test.select("visitorid").distinct()
    known = model.user_factors.select("visitorid")
    evaluated = test_users.join(known, "visitorid", "left_semi")
    skipped = test_users.join(known, "visitorid", "left_anti")
    users = model.scaled_user_factors().join(evaluated, "visitorid", "left_semi")
    recs = ranking.top_k_unseen(users, model.item_factors, train, k, round_digits=9)
    per_user = ranking.ranking_metrics(recs, test, evaluated, k)
    summary = ranking.mean_metrics(per_user, k).select(
        "*", skipped.agg(F.count(F.lit(1))).scalar().alias("users_skipped"))
    return summary, model


def evaluate_recommender(spark: SparkSession, root: str, n_factors: int = 50, k: int = 10,
                         out: str | None = None) -> DataFrame:
    """Hold-out evaluation; saves the model and appends a run record.

    Runs that name the same folder ``out`` share one log and replace the model.
    """
    work = out or new_work_dir(spark, "evaluate_recommender")
    summary, model = evaluate_ratings(ratings(spark, root), n_factors, k)
    save_model(model, f"{work}/model")
    row = summary.first().asDict()
    write_run_metrics(spark, {m: row[m] for m in
                              (f"precision_at_{k}", f"recall_at_{k}", f"ndcg_at_{k}")},
                      {"model_type": MODEL_TYPE, "n_factors": n_factors, "k": k},
                      f"{work}/runs")
    return spark.createDataFrame([row], summary.schema)


def write_run_metrics(spark: SparkSession, metrics: dict, params: dict, path: str,
                      run_id: str | None = None) -> None:
    """Append one run record (parameters, metrics, time) as a JSON line."""
    record = {"run_id": run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S"),
              "logged_at": dt.datetime.now(dt.timezone.utc).isoformat(), **params,
              **{k: float(v) for k, v in metrics.items()}}
    spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1) \
        .write.mode("append").text(path)


def recommendation_coverage(spark: SparkSession, root: str, k: int = 10,
                            n_factors: int = 50, model_path: str | None = None) -> DataFrame:
    """How much of the catalog, and of its long tail, the batch recommendations show."""
    model, r = _model_and_ratings(spark, root, n_factors, model_path)
    recs = ranking.top_k_unseen(model.scaled_user_factors(), model.item_factors, r, k)
    tail = explore.item_long_tail(cleaned_events(spark, root))
    return ranking.recommendation_coverage(recs, model.item_factors, tail)


def _epoch_ms(at: dt.datetime) -> int:
    return int(at.timestamp() * 1000)


def ratings_before(spark: SparkSession, root: str, cutoff: dt.datetime) -> DataFrame:
    """Non-NULL ratings over the events dated before ``cutoff``."""
    events = read_click_events(spark, root).where(F.col("timestamp") < _epoch_ms(cutoff))
    return ranking.rated(features.implicit_ratings(prepare_events(events)))


def refresh_recommendations(spark: SparkSession, root: str, model_path: str, store: str,
                            cutoff: dt.datetime = DEFAULT_CUTOFF, k: int = 10) -> DataFrame:
    """Recommend from the saved model to visitors active since ``cutoff``, without a fit.

    A visitor's current ratings are folded into the model by projection, so newcomers
    are served too. Their rows in the keyed table ``store`` are replaced; the rows of
    all others stay. Returns the new recommendations.
    """
    model = load_model(spark, model_path)
    cleaned = stored(cleaned_events(spark, root), "cleaned-events")
    current = stored(ranking.rated(features.implicit_ratings(cleaned)), "ratings")
    active = cleaned.where(F.col("timestamp") >= _epoch_ms(cutoff)).select("visitorid").distinct()
    # One sum for each factor combines on the map side, however many ratings a visitor has.
    folded = (current.join(active, "visitorid", "left_semi").join(model.item_factors, "itemid")
              .groupBy("visitorid").agg(F.array(*[
                  F.sum(F.col("implicit_rating") * F.get("factors", F.lit(i)))
                  for i in range(model.rank)]).alias("factors")))
    recs = stored(ranking.top_k_unseen(folded, model.item_factors, current, k, round_digits=9),
                  "refreshed-recommendations")
    merge_keyed(recs, store, "visitorid", keys=active)
    return recs


def _first_factors(model: SvdModel, n: int) -> SvdModel:
    """The truncation to ``n`` factors, which a fit with fewer factors would give."""
    cut = F.slice("factors", 1, n).alias("factors")
    return SvdModel(model.user_factors.select("visitorid", cut), model.item_factors.select("itemid", cut),
                    model.singular_values[:n])


def popularity_model(train: DataFrame) -> SvdModel:
    """A model of one factor by which an item's score is its number of ratings."""
    return SvdModel(
        train.select("visitorid").distinct().select("visitorid", F.array(F.lit(1.0)).alias("factors")),
        train.groupBy("itemid").agg(F.array(F.count("*").cast("double")).alias("factors")), [1.0])


def choose_recommender(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                       days: int = 14, k: int = 10, out: str | None = None) -> DataFrame:
    """Train candidates before ``cutoff``, test them on the ``days`` after it, save the best.

    Candidates are item popularity and truncated SVDs of 10 and 50 factors. All are
    tested on the same visitors: those with training ratings who then touched an item
    new to them. The best by NDCG is saved below ``out`` and served from there by
    ``served_model``, which finds the former model until the new one is complete.
    """
    work = out or new_work_dir(spark, "choose_recommender")
    train = stored(ratings_before(spark, root, cutoff), "training-ratings")
    later = F.col("timestamp").between(_epoch_ms(cutoff), _epoch_ms(cutoff + dt.timedelta(days=days)) - 1)
    truth = stored(read_click_events(spark, root)
                   .where(later & F.col("event").isin(list(EVENT_WEIGHTS)) & F.col("itemid").isNotNull())
                   .select("visitorid", "itemid").distinct()
                   .join(train, ["visitorid", "itemid"], "left_anti")
                   .join(train.select("visitorid").distinct(), "visitorid", "left_semi"), "later-items")
    users = truth.select("visitorid").distinct()
    svd = fit_svd(train, 50)
    candidates = {"popular": popularity_model(train), "svd_10": _first_factors(svd, 10), "svd_50": svd}
    names = [f"{metric}_at_{k}" for metric in ("precision", "recall", "ndcg")]
    rows = []
    for name, model in candidates.items():
        tested = model.scaled_user_factors().join(users, "visitorid", "left_semi")
        recs = ranking.top_k_unseen(tested, model.item_factors, train, k, round_digits=9)
        found = ranking.mean_metrics(ranking.ranking_metrics(recs, truth, users, k), k).first()
        n = found["users_evaluated"]
        rows.append((name, n, *(found[m] if n else None for m in names)))
        write_run_metrics(spark, dict(zip(names, rows[-1][2:])) if n else {},
                          {"model_type": name, "n_factors": model.rank, "k": k,
                           "cutoff": cutoff.isoformat(), "users": n}, f"{work}/runs")
    best = min(rows, key=lambda r: (-(r[-1] or 0.0), r[0]))[0]
    folder = f"models/{uuid.uuid4().hex}"
    save_model(candidates[best], f"{work}/{folder}")
    merge_keyed(spark.createDataFrame([("served", best, folder)], "slot string, name string, folder string"),
                f"{work}/served", "slot", n_buckets=1)
    return spark.createDataFrame(
        [(*r, r[0] == best) for r in rows], "candidate string, users long, "
        + ", ".join(f"{m} double" for m in names) + ", chosen boolean")


def served_model(spark: SparkSession, out: str) -> SvdModel:
    """The model that ``choose_recommender`` last saved below ``out``."""
    return load_model(spark, f"{out}/{read_keyed(spark, f'{out}/served').first()['folder']}")
