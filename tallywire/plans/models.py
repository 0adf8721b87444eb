"""Jobs that fit a model to the postings."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallywire.models.forecast import forecast_latest_day
from tallywire.models.peer_groups import PeerGroups, build_account_features
from tallywire.models.spurious import (
    SpuriousModel,
    evaluate_predictions,
    build_transaction_features,
)
from tallywire.models.surprise import score_outliers
from tallywire.models.training import save_parameters
from tallywire.operators.reviews import get_latest_labels
from tallywire.plans.replay import resolve_workspace
from tallywire.sources.tables import read_table
from tallywire.storage.folders import materialize

log = logging.getLogger(__name__)

HOLDOUT_FROM = datetime(2024, 4, 2, tzinfo=UTC)


def account_peer_groups(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cluster the accounts into six peer groups and save the model for assigning new accounts."""
    model_path = f"{resolve_workspace(spark, root)}/peer_groups"
    features_df = materialize(
        build_account_features(read_table(spark, data_dir, "posted_txns"))
    )
    PeerGroups.fit(features_df).save(spark, model_path)
    return PeerGroups.load(spark, model_path).assign(features_df)


def learned_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    holdout_from: datetime = HOLDOUT_FROM,
) -> DataFrame:
    """Train a spurious-transaction classifier on labelled arrivals before ``holdout_from`` and score every transaction.

    The model is saved as ``spurious_model`` and its evaluation metrics on the holdout set as ``holdout_quality``.
    """
    root = resolve_workspace(spark, root)
    in_training = col("arrived_at") < lit(holdout_from)
    features_df = build_transaction_features(read_table(spark, data_dir, "posted_txns"))
    labels_df = get_latest_labels(read_table(spark, data_dir, "txn_reviews"))
    examples_df = materialize(features_df.join(labels_df, "transaction_id", "left"))
    SpuriousModel.fit(examples_df.where(in_training)).save(
        spark, f"{root}/spurious_model"
    )
    scored_df = SpuriousModel.load(spark, f"{root}/spurious_model").score(examples_df)
    holdout_metrics = evaluate_predictions(scored_df.where(~in_training))
    save_parameters(spark, f"{root}/holdout_quality", holdout_metrics)
    log.info("holdout quality: %s", holdout_metrics)
    data_split = when(in_training, "train").otherwise("holdout").alias("data_split")
    return scored_df.select("transaction_id", "amount", data_split, "label", "score")


def hourly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each source system's hourly dollar revenue for the latest day, to detect shortfalls."""
    return forecast_latest_day(read_table(spark, data_dir, "posted_txns"))


def unsupervised_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every posting by how unusual its combination of amount, hour, source and velocity is for its account."""
    return score_outliers(read_table(spark, data_dir, "posted_txns"))
