"""Logistic regression on analyst labels to predict the probability that a transaction is spurious."""

import math
from dataclasses import asdict, dataclass
from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    ln,
    log1p,
    struct,
    try_divide,
    when,
)

from tallywire.functions.amounts import is_finite
from tallywire.functions.clock import elapsed_micros, to_micros
from tallywire.models.training import (
    load_parameters,
    reproducible,
    save_parameters,
    sample_training_set,
)
from tallywire.operators.anomalies import ACCOUNT_KEYS
from tallywire.operators.timeline import Timeline, count, running_max, running_sum
from tallywire.storage.folders import materialize

_REPEAT_WINDOW = timedelta(minutes=2)
# Divided by the label count to get the L2 penalty, which matters for a few hundred labels and shrinks with more.
_REGULARIZATION_STRENGTH = 8.0
_SCORE_BINS = 100_000


def build_transaction_features(transactions: DataFrame) -> DataFrame:
    """Keep the first arrival with a finite amount for each transaction id and add account history features.

    ``size`` is ln(1 + |amount|) and ``usual_size`` is its mean over the ``prior_count`` earlier arrivals.
    ``twin`` is the account's previous posting with the same absolute amount and source system, if any.
    """
    order_columns = [
        "arrived_at",
        "amount",
        "event_time",
        "account_id",
        "source_system",
    ]
    deduplicated_df = (
        transactions.where(col("transaction_id").isNotNull() & is_finite())
        .groupBy("transaction_id")
        .agg(F.min(struct(*order_columns)).alias("first"))
        .select("transaction_id", "first.*", F.abs("first.amount").alias("magnitude"))
    )
    match_order = ["source_system", "magnitude", "arrived_at", "transaction_id"]
    previous = col("previous")
    matches_previous = previous["source_system"].eqNullSafe(col("source_system")) & (
        previous["magnitude"] == col("magnitude")
    )
    return (
        Timeline.of(
            materialize(deduplicated_df), ACCOUNT_KEYS, ["arrived_at", "transaction_id"]
        )
        .before(prior_count=count(), prior_size=running_sum(log1p("magnitude")))
        .reordered(match_order)
        .before(previous=running_max(struct(*match_order, "amount", "event_time")))
        .rows()
        .select(
            "transaction_id",
            "amount",
            "event_time",
            "arrived_at",
            "prior_count",
            log1p("magnitude").alias("size"),
            try_divide("prior_size", "prior_count").alias("usual_size"),
            when(
                matches_previous, struct("previous.amount", "previous.event_time")
            ).alias("twin"),
        )
    )


def _build_feature_columns() -> dict[str, Column]:
    """Build the feature expressions. Ramps allow a piecewise-linear fit of ``size`` and ``size - usual_size``."""

    def ramp(value: Column, knot: float) -> Column:
        return least(greatest(value - knot, lit(0.0)), lit(1.0))

    amount = col("amount")
    log_amount = col("size")
    history_weight = col("prior_count") / (col("prior_count") + 1)
    in_repeat_window = F.abs(
        elapsed_micros("twin.event_time", "event_time")
    ) <= to_micros(_REPEAT_WINDOW)
    features = {
        **{
            f"charge_size_{knot}": when(amount > 0, ramp(log_amount, knot))
            for knot in range(3, 12)
        },
        **{
            f"refund_size_{knot}": when(amount < 0, ramp(log_amount, knot))
            for knot in range(3, 12)
        },
        **{
            f"above_usual_{knot}": history_weight
            * ramp(log_amount - col("usual_size"), knot)
            for knot in range(4)
        },
        "no_history": 1 - history_weight,
        "repeats_twin": (col("twin.amount") == amount) & in_repeat_window,
        "refunds_twin": (amount < 0) & (col("twin.amount") > 0),
    }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }


@dataclass(frozen=True)
class SpuriousModel:
    """A logistic model whose intercept and feature weights give the log-odds that a transaction is spurious."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> "SpuriousModel":
        """Fit on :func:`build_transaction_features` output with a ``label``; intercept-only if a class is missing."""
        label = col("label")
        spurious_count, genuine_count = examples.agg(
            count_if(label), count_if(~label)
        ).first()
        if not spurious_count or not genuine_count:
            return cls(math.log((spurious_count + 1) / (genuine_count + 1)), {})
        features = _build_feature_columns()
        training_df = examples.where(label.isNotNull()).select(
            "transaction_id",
            label.cast("double"),
            array_to_vector(array(*features.values())).alias("features"),
        )
        row_count = spurious_count + genuine_count
        # With so few features, Newton's method needs far fewer passes over the data than gradient descent.
        estimator = GeneralizedLinearRegression(
            family="binomial",
            regParam=_REGULARIZATION_STRENGTH / row_count,
            maxIter=15,
            tol=1e-2,
        )
        with sample_training_set(
            training_df, "transaction_id", row_count
        ) as training_df:
            model = estimator.fit(training_df)
        intercept, *weights = reproducible(
            [model.intercept, *model.coefficients.toArray()]
        )
        return cls(intercept, dict(zip(features, weights)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SpuriousModel":
        """Load the latest model saved at ``path``."""
        return cls(**load_parameters(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model for scoring."""
        save_parameters(spark, path, asdict(self))

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability, to the output of :func:`build_transaction_features`."""
        features = _build_feature_columns()
        log_odds = sum(
            (weight * features[name] for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return features_df.withColumn("score", 1 / (1 + exp(-log_odds)))


def evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Compute class counts, log loss and ROC AUC from the ``label`` and ``score`` columns.

    Scores are ranked in narrow bins, which bounds the number of ROC curve points regardless of the row count.
    """
    label = col("label")
    true_class_prob = when(label, col("score")).otherwise(1 - col("score"))
    bins_df = (
        predictions.where(label.isNotNull())
        .groupBy(floor(col("score") * _SCORE_BINS).alias("bin"))
        .agg(
            count_if(label).alias("hits"),
            count_if(~label).alias("others"),
            F.sum(-ln(greatest(true_class_prob, lit(1e-15)))).alias("loss"),
        )
    )
    negatives_below = F.sum("others").over(Window.orderBy("bin")) - col("others") / 2
    positives = F.sum("hits")
    negatives = F.sum("others")
    metrics_df = bins_df.withColumn("outranked", negatives_below).agg(
        positives.alias("spurious"),
        negatives.alias("genuine"),
        try_divide(F.sum("loss"), positives + negatives).alias("log_loss"),
        try_divide(
            F.sum(col("hits") * col("outranked")), positives.cast("double") * negatives
        ).alias("roc_auc"),
    )
    return metrics_df.first().asDict()
