"""Propensity models that predict client behaviour over the next 90 days."""

from __future__ import annotations

import statistics

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import fill_null
from tablewright.jobs import DEFAULT_SEED, job
from tablewright.models.candidates import (
    Candidate,
    build_param_grid,
    family,
    feature_importances,
    with_score,
)
from tablewright.models.classification import build_balanced_table, with_prediction
from tablewright.models.explain import permutation_importance
from tablewright.models.features import (
    FEATURES,
    LABEL,
    TREE_FEATURES,
    FeatureEncoder,
    nominal,
    build_training_table,
)
from tablewright.models.search import ROC_AUC, fit_best, out_of_fold
from tablewright.operators.columns import columns_of_kind
from tablewright.operators.correlation import class_f_scores, features_by_score
from tablewright.operators.joins import join_all, union_all
from tablewright.operators.metrics import (
    evaluate_classifier,
    apply_threshold,
    precision_at_k,
    evaluate_ranking,
)
from tablewright.operators.ordering import report_rank
from tablewright.operators.quantiles import Quantile, aggregate
from tablewright.operators.sampling import count_by_class, random_fold, stratified_split
from tablewright.plans.marketing.mart import HORIZON_DAYS, PointInTimeHistory
from tablewright.plans.marketing.purchases import (
    favourite_categories,
    aggregate_order_sizes,
)
from tablewright.session import checkpoint, run_concurrently
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import literal_table

KEY = ["client_id"]
OUTCOME_COLUMNS = ("target", "later_cost")
CATEGORICAL_FEATURES = ("pop_event", "fav_category_top", "fav_category_last")
NUM_SELECTED_FEATURES = 20
FOLDS = 3
CANDIDATES = (
    *family(
        "linear",
        LogisticRegression,
        build_param_grid(regParam=(0.01, 0.1), elasticNetParam=[0.5]),
    ),
    *family(
        "forest",
        RandomForestClassifier,
        build_param_grid(maxDepth=(3, 6), numTrees=[100]),
    ),
    *family(
        "boosted", GBTClassifier, build_param_grid(maxDepth=(1, 2), stepSize=[0.2])
    ),
)
LINEAR_MODEL = Candidate("linear", LogisticRegression, {"regParam": 0.01})
PURCHASE_FEATURES = (
    "days_from_last_purchase",
    "purchases_all",
    "items_all",
    "cost_all",
)
EVENT_FEATURES = {"sends": "send", "opens": "open", "clicks": "click"}
# Revenue decreases up to this tolerance are treated as rounding error.
MIN_DECLINE = 0.001


def _log_features(clients: DataFrame) -> dict[str, Column]:
    """Return a signed log transform of each numeric feature, so the guest account's extreme values don't dominate."""
    numeric_cols = columns_of_kind(
        clients.drop(*KEY, *OUTCOME_COLUMNS, *CATEGORICAL_FEATURES), "number"
    )
    return {
        f"log_{name}": fill_null(F.signum(name) * F.log1p(F.abs(name)), 0.0)
        for name in numeric_cols
    }


@job
def purchase_propensity_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict each client's 90-day purchase probability using the best of three model families."""
    store = VersionedStore(spark, out_dir)
    history = PointInTimeHistory.read(spark, data_dir)
    feature_dfs = [
        history.clients(),
        aggregate_order_sizes(history.purchases),
        favourite_categories(history.purchases),
    ]
    clients = join_all(feature_dfs, KEY, "left")
    log_features = _log_features(clients)
    clients = checkpoint(
        clients.withColumns(log_features).select(
            *KEY, "target", *CATEGORICAL_FEATURES, *log_features
        )
    )
    clients = checkpoint(
        stratified_split(
            clients, KEY, "target", seed, test=0.05, validation=0.15, folds=FOLDS
        )
    )

    def fit_encoder(train_df: DataFrame) -> FeatureEncoder:
        top_features = features_by_score(
            class_f_scores(train_df, list(log_features), "target")
        )[:NUM_SELECTED_FEATURES]
        return FeatureEncoder.fit(
            train_df, top_features, CATEGORICAL_FEATURES, [FEATURES, TREE_FEATURES]
        )

    training_table = build_balanced_table(
        clients.filter("split = 'train'"), KEY, "target"
    )
    model, encoder, trials = fit_best(
        training_table, CANDIDATES, FOLDS, ROC_AUC, prepare=fit_encoder
    )

    scored = with_prediction(model, encoder.transform(clients.drop("fold")))
    scored = store.write_table(
        "propensity",
        scored.select(*KEY, "target", "split", "probability", "prediction"),
    )
    store.report("propensity_trials", trials)
    store.report(
        "propensity_quality", evaluate_classifier(scored, "target", by=["split"])
    )
    store.report("propensity_features", feature_importances(model, encoder.names))
    return scored


def _build_snapshot(history: PointInTimeHistory) -> DataFrame:
    """Build a point-in-time snapshot of client features with the ``cutoff`` date and ``target`` label."""
    clients = history.clients()
    features = _log_features(clients)
    return checkpoint(
        clients.withColumns(features).select(
            *KEY, history.cutoff.alias("cutoff"), "target", *features
        )
    )


def _score_out_of_time(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    if len(count_by_class(train_df, "target")) < 2:
        return test_df.withColumn("probability", F.lit(0.5))
    encoder = FeatureEncoder.fit(
        train_df, train_df.drop(*KEY, "cutoff", "target").columns
    )
    examples = encoder.transform(train_df).select(
        *KEY, FEATURES, nominal(F.col("target"), LABEL, 2)
    )
    return with_score(
        LINEAR_MODEL.fit(build_training_table(examples, KEY)),
        encoder.transform(test_df),
        "probability",
    )


@job
def purchase_propensity_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folds: int = 3,
    top: int = 100,
) -> DataFrame:
    """Backtest purchase predictions, moving the cutoff back 90 days with each fold.

    Each fold trains on the snapshot from 90 days earlier, whose labels were all known at the fold's cutoff.
    If that snapshot does not contain both classes, every client is assigned a probability of 0.5.
    """
    store = VersionedStore(spark, out_dir)
    snapshots = run_concurrently(
        spark,
        lambda offset: _build_snapshot(
            PointInTimeHistory.read(spark, data_dir, offset)
        ),
        range(1, folds + 2),
    )

    def score_fold(fold: int) -> DataFrame:
        scored = _score_out_of_time(snapshots[fold], snapshots[fold - 1])
        return scored.select(
            F.lit(fold).alias("fold"), *KEY, "cutoff", "target", "probability"
        )

    scored = store.write_table(
        "propensity_backtest",
        union_all(run_concurrently(spark, score_fold, range(1, folds + 1))),
    )
    metrics = evaluate_classifier(
        scored.withColumn("prediction", apply_threshold("probability")),
        "target",
        ["fold"],
    )
    metrics = metrics.join(
        precision_at_k(scored, "target", "probability", top, "client_id", ["fold"]),
        "fold",
    )
    auc_scores = [
        row["roc_auc"] for row in store.report("propensity_backtest_folds", metrics)
    ]
    if auc_scores := [auc for auc in auc_scores if auc is not None]:
        auc_stats = {
            "mean": statistics.fmean(auc_scores),
            "std": statistics.pstdev(auc_scores),
        }
        store.report(
            "propensity_backtest_roc_auc",
            {**auc_stats, "min": min(auc_scores), "max": max(auc_scores)},
        )
    return scored


@job
def purchase_propensity_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    repeats: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rank seven client features by permutation importance, measured as a purchase classifier's drop in accuracy.

    The classifier is a class-balanced logistic regression that minimises the summed loss plus half the squared
    L2 norm of its coefficients. Returns an empty DataFrame unless both target classes are present.
    """
    history = PointInTimeHistory.read(spark, data_dir)
    features = [*PURCHASE_FEATURES, *EVENT_FEATURES]
    event_counts = [
        F.count_if(F.col("event") == event).alias(name)
        for name, event in EVENT_FEATURES.items()
    ]
    buyers = history.clients(days=()).select(*KEY, "target", *PURCHASE_FEATURES)
    clients = checkpoint(
        buyers.join(
            history.messages.groupBy(*KEY).agg(*event_counts), KEY, "left"
        ).fillna(0)
    )
    class_counts = count_by_class(clients, "target")
    if len(class_counts) < 2:
        return literal_table(
            spark,
            [],
            "feature string, n bigint, accuracy double, importance double, rank int",
        )
    n_rows = sum(class_counts.values())
    encoder = FeatureEncoder.fit(clients, features)
    estimator = Candidate(
        "linear",
        LogisticRegression,
        {"regParam": 1 / n_rows, "standardization": False, "tol": 1e-9},
    )
    model = estimator.fit(
        build_balanced_table(encoder.transform(clients).drop(*features), KEY, "target")
    )

    def with_loss(df: DataFrame) -> DataFrame:
        is_misclassified = F.col("prediction") != F.col("target")
        return with_prediction(model, encoder.transform(df)).withColumn(
            "loss", is_misclassified.cast("int")
        )

    accuracy = 1 - with_loss(clients).agg(F.avg("loss")).first()[0]
    ranking = permutation_importance(
        clients, KEY, features, with_loss, repeats=repeats, seed=seed
    ).select(
        "feature",
        F.lit(n_rows).cast("bigint").alias("n"),
        F.lit(accuracy).alias("accuracy"),
        F.col("permutation_importance").alias("importance"),
    )
    ranking = checkpoint(
        ranking.withColumn("rank", report_rank(F.desc("importance"), "feature"))
    )
    signs = {"positive": F.col("importance") > 0, "negative": F.col("importance") < 0}
    aggs = [
        F.sort_array(F.collect_list(F.when(cond, F.col("feature")))).alias(sign)
        for sign, cond in signs.items()
    ]
    VersionedStore(spark, out_dir).report("propensity_importance", ranking.agg(*aggs))
    return ranking


@job
def declining_customer_segment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag recent buyers for retention if they have top-quartile revenue and at least median risk of spending less.

    Predictions are out-of-fold: each client is scored by a model trained only on other clients.
    """
    store = VersionedStore(spark, out_dir)
    lookback_days = HORIZON_DAYS - 1
    clients = PointInTimeHistory.read(spark, data_dir).clients(
        days=(30, lookback_days, 180, 360)
    )
    clients = clients.filter(F.col("days_from_last_purchase") <= lookback_days)
    log_features = _log_features(clients)
    revenue = F.col(f"cost_{lookback_days}d")
    declined = (revenue - F.col("later_cost") > MIN_DECLINE).cast("int")
    clients = clients.withColumns(
        {"revenue_90d": revenue, "declined": declined, **log_features}
    )
    clients = checkpoint(clients.select(*KEY, "revenue_90d", "declined", *log_features))

    examples = (
        FeatureEncoder.fit(clients, list(log_features))
        .transform(clients)
        .drop(*log_features)
    )
    examples = examples.select(
        "*",
        nominal(F.col("declined"), LABEL, 2),
        random_fold(KEY, FOLDS, seed).alias("fold"),
    )
    training_table = build_training_table(examples, KEY)
    scores = out_of_fold(
        training_table, [LINEAR_MODEL], FOLDS
    ).scores.withColumnRenamed("score", "decline_probability")
    scored = checkpoint(
        scores.select(*KEY, "revenue_90d", "declined", "decline_probability")
    )

    thresholds = {
        "revenue": Quantile("revenue_90d", 0.75),
        "risk": Quantile("decline_probability"),
    }
    revenue_q3, median_risk = aggregate(scored, [], thresholds).first()
    is_high_value = F.col("revenue_90d") >= revenue_q3
    segment = F.when(
        is_high_value & (F.col("decline_probability") >= median_risk), "retain"
    ).otherwise("other")
    segments = scored.withColumns({"high_value": is_high_value, "segment": segment})
    summary = segments.groupBy("segment").agg(
        F.count("*").alias("clients"), F.sum("revenue_90d").alias("revenue")
    )
    store.report(
        "decline_quality", evaluate_ranking(scored, "declined", "decline_probability")
    )
    store.report("decline_segments", summary)
    return segments
