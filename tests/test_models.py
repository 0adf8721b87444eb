"""Tests for model accuracy on holdout data, reproducibility and absence of data leakage."""

import math

import numpy as np
import pandas as pd
import pytest

from tallywire.models.peer_groups import FEATURES, PeerGroups
from tallywire.models.training import load_parameters
from tallywire.plans import models
from tests.support import (
    assert_same_rows,
    time_at,
    group_rows,
    make_posting,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    labels = labels.astype(bool)
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


def log_loss(scores, labels: pd.Series) -> float:
    return -np.mean(np.log(np.where(labels.astype(bool), scores, 1 - scores)))


def test_peer_groups_cover_every_account(spark, tables):
    result_df = models.account_peer_groups(spark, tables.path)
    expected = tables.sql(
        """SELECT account_id, ln(count(*)) AS log_count, avg(ln(1 + abs(amount))) AS mean_log_amount,
                  avg((amount < 0)::INT) AS refund_share
           FROM posted_txns WHERE account_id IS NOT NULL AND isfinite(amount) GROUP BY 1"""
    )
    assert_same_rows(result_df.drop("peer_group"), expected)
    assert {row["peer_group"] for row in collect_dicts(result_df)} <= set(range(6))


def test_peer_groups_are_compact_reproducible_and_persisted(spark, recorded, tmp_path):
    result_df = models.account_peer_groups(spark, recorded.path, str(tmp_path))
    accounts_pdf = pd.DataFrame(collect_dicts(result_df))
    features = accounts_pdf[list(FEATURES)].to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    groups = accounts_pdf["peer_group"].to_numpy()
    assert set(groups) == set(range(6))
    centroids = np.stack([features[groups == group].mean(axis=0) for group in range(6)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == groups).mean() >= 0.95
    assert ((features - centroids[groups]) ** 2).sum() <= (features**2).sum() / 2
    assert_same_rows(
        models.account_peer_groups(spark, recorded.path), collect_dicts(result_df)
    )
    loaded_model = PeerGroups.load(spark, f"{tmp_path}/peer_groups")
    assert_same_rows(
        loaded_model.assign(result_df.drop("peer_group")), collect_dicts(result_df)
    )


def test_identical_accounts_share_one_peer_group(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        posted_txns=[
            make_posting("t", 0.1, 0, account_id=f"ACC-{n}") for n in range(40)
        ],
    )
    assert {
        row["peer_group"]
        for row in collect_dicts(models.account_peer_groups(spark, tables.path))
    } == {0}


def test_every_transaction_gets_a_learned_score(spark, tables):
    result_df = models.learned_anomaly_scores(spark, tables.path)
    expected = tables.sql(
        """SELECT transaction_id, arg_min(amount, (arrived_at, amount)) AS amount,
                  if(min(arrived_at) < TIMESTAMPTZ '2024-04-02 00:00:00Z', 'train', 'holdout') AS data_split,
                  (SELECT arg_max(is_spurious, (reviewed_at, review_id)) FROM txn_reviews
                   WHERE transaction_id = posted_txns.transaction_id AND is_spurious IS NOT NULL) AS label
           FROM posted_txns WHERE transaction_id IS NOT NULL AND isfinite(amount) GROUP BY 1"""
    )
    assert_same_rows(result_df.drop("score"), expected)
    assert all(0 <= row["score"] <= 1 for row in collect_dicts(result_df))


def test_learned_scores_outperform_amount_baseline_without_label_leakage(
    spark, recorded, tmp_path
):
    scored_pdf = pd.DataFrame(
        collect_dicts(
            models.learned_anomaly_scores(spark, recorded.path, str(tmp_path))
        )
    )
    labelled_pdf = scored_pdf.dropna(subset="label")
    train, holdout = (
        labelled_pdf[labelled_pdf["data_split"] == split]
        for split in ("train", "holdout")
    )
    auc = roc_auc(holdout["score"], holdout["label"])
    loss = log_loss(holdout["score"], holdout["label"])
    assert auc > roc_auc(holdout["amount"].abs(), holdout["label"])
    assert loss < 0.7 * log_loss(train["label"].mean(), holdout["label"])
    metrics = load_parameters(spark, f"{tmp_path}/holdout_quality")
    assert (metrics["roc_auc"], metrics["log_loss"]) == pytest.approx(
        (auc, loss), abs=1e-3
    )

    holdout_ids = set(holdout["transaction_id"])
    flipped_reviews = [
        (
            review | {"is_spurious": not review["is_spurious"]}
            if review["transaction_id"] in holdout_ids
            else review
        )
        for review in recorded.sql("SELECT * FROM txn_reviews")
    ]
    postings = recorded.sql("SELECT * FROM posted_txns")[::-1]
    tables = write_tables(
        tmp_path / "flipped", posted_txns=postings, txn_reviews=flipped_reviews
    )
    rescored_df = models.learned_anomaly_scores(spark, tables.path).select(
        "transaction_id", "score"
    )
    assert dict(rescored_df.collect()) == dict(
        zip(scored_pdf["transaction_id"], scored_pdf["score"])
    )


@pytest.mark.parametrize(
    ("spurious_amount", "expected"), [(9_000.0, (0, 1)), (20.0, (0.25, 0.25))]
)
def test_learned_scores_when_amount_is_fully_predictive_or_uninformative(
    spark, tmp_path, spurious_amount, expected
):
    labels = {f"t{n}": n % 4 == 0 for n in range(200)}
    postings = [
        make_posting(
            txn_id, spurious_amount if labels[txn_id] else 20.0, 0, account_id=txn_id
        )
        for txn_id in labels
    ]
    reviews = [
        {
            "review_id": review_id,
            "transaction_id": txn_id,
            "is_spurious": labels[txn_id],
            "reviewed_at": time_at(0),
        }
        for review_id, txn_id in enumerate(labels)
    ]
    tables = write_tables(tmp_path, posted_txns=postings, txn_reviews=reviews)
    scores = dict(
        collect_sorted_tuples(
            models.learned_anomaly_scores(spark, tables.path), "label", "score"
        )
    )
    assert (scores[False], scores[True]) == pytest.approx(expected, abs=0.01)


def test_forecast_reports_actual_and_mean_revenue(spark, tables):
    result = collect_dicts(models.hourly_revenue_forecast(spark, tables.path))
    assert (
        len(group_rows(result, ["source_system", "hour_start"]))
        == len(result)
        == (96 if tables.postings() else 0)
    )
    usd_postings = (
        row
        for row in tables.postings()
        if row["currency"] == "USD" and row["event_time"]
    )
    postings_with_hour = (
        row | {"hour": pd.Timestamp(row["event_time"]).floor("h")}
        for row in usd_postings
    )
    hourly_groups = group_rows(postings_with_hour, ["source_system", "hour"])
    for row in result:
        hour_starts = (row["hour_start"] - pd.Timedelta(days=days) for days in range(7))
        actual, *prior_totals = (
            sum(
                posting["amount"]
                for posting in hourly_groups[row["source_system"], start]
            )
            for start in hour_starts
        )
        assert (row["actual_amount"], row["naive_amount"]) == pytest.approx(
            (actual, sum(prior_totals) / 6), abs=1e-6
        )
        assert math.isfinite(row["forecast_amount"])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_naive_mean(spark, data_folder, scale):
    forecast_pdf = pd.DataFrame(
        collect_dicts(models.hourly_revenue_forecast(spark, f"{data_folder}/{scale}"))
    )
    mae = (
        forecast_pdf[["forecast_amount", "naive_amount"]]
        .sub(forecast_pdf["actual_amount"], axis=0)
        .abs()
        .mean()
    )
    assert mae["forecast_amount"] < mae["naive_amount"]


def test_forecast_ignores_the_target_day(spark, tmp_path):
    history = [make_posting(f"t{n}", 10.0 + n % 17, -997 * n) for n in range(1, 500)]
    low_revenue_tables, high_revenue_tables = (
        write_tables(
            tmp_path / str(amount),
            posted_txns=[*history, make_posting("today", amount, 60)],
        )
        for amount in (1.0, 1e6)
    )
    expected = collect_dicts(
        models.hourly_revenue_forecast(spark, low_revenue_tables.path).drop(
            "actual_amount"
        )
    )
    assert_same_rows(
        models.hourly_revenue_forecast(spark, high_revenue_tables.path).drop(
            "actual_amount"
        ),
        expected,
    )


def test_every_posting_gets_an_outlier_score(spark, tables):
    result_df = models.unsupervised_outlier_scores(spark, tables.path)
    key_columns = ["transaction_id", "account_id", "source_system", "event_time"]
    assert_same_rows(
        result_df.select(*key_columns),
        tables.sql(f"SELECT {', '.join(key_columns)} FROM posted_txns"),
    )
    assert all(0 <= row["outlier_score"] < math.inf for row in collect_dicts(result_df))


def test_outlier_scores_agree_with_unseen_analyst_labels(spark, recorded):
    scored_pdf = pd.DataFrame(
        collect_dicts(models.unsupervised_outlier_scores(spark, recorded.path))
    )
    reviews_pdf = pd.DataFrame(
        recorded.sql("SELECT transaction_id, is_spurious FROM txn_reviews")
    ).dropna()
    labelled_pdf = scored_pdf.merge(reviews_pdf, on="transaction_id")
    assert roc_auc(labelled_pdf["outlier_score"], labelled_pdf["is_spurious"]) > 0.8


def test_outlier_scores_detect_rare_combination_of_common_feature_values(
    spark, tmp_path
):
    pos_postings = [
        make_posting(f"till{day}", 20.0, 86_400 * day) for day in range(0, 800, 2)
    ]
    billing_postings = [
        make_posting(f"bill{day}", 5_000.0, 86_400 * day, source_system="billing_sys")
        for day in range(1, 800, 2)
    ]
    tables = write_tables(
        tmp_path,
        posted_txns=[
            *pos_postings,
            *billing_postings,
            make_posting("mixed", 5_000.0, 86_400 * 800),
        ],
    )
    scored_df = models.unsupervised_outlier_scores(spark, tables.path)
    scores = dict(scored_df.select("transaction_id", "outlier_score").collect())
    assert scores["mixed"] > max(scores["till400"], scores["bill401"]) + 2
