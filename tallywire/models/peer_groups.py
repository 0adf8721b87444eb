"""K-means clustering of accounts into peer groups with similar behaviour."""

import warnings
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
)

from tallywire.functions.amounts import ZERO_TOLERANCE, is_finite
from tallywire.models.training import (
    SEED,
    load_parameters,
    reproducible,
    save_parameters,
    sample_training_set,
)

FEATURES = ("log_count", "mean_log_amount", "refund_share")

_NUM_ATTEMPTS = 5


def build_account_features(transactions: DataFrame) -> DataFrame:
    """Compute the log transaction count, mean log absolute amount and refund share for each account."""
    return (
        transactions.where(col("account_id").isNotNull() & is_finite())
        .groupBy("account_id")
        .agg(
            ln(count("*")).alias("log_count"),
            avg(log1p(F.abs("amount"))).alias("mean_log_amount"),
            (count_if(col("amount") < 0) / count("*")).alias("refund_share"),
        )
    )


@dataclass(frozen=True)
class PeerGroups:
    """A fitted k-means model: feature means, standard deviations and centroids in standardised space."""

    means: list[float]
    spreads: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, features_df: DataFrame, num_clusters: int = 6) -> "PeerGroups":
        """Cluster the output of :func:`build_account_features`, retrying with a new seed if a cluster is empty."""
        row_count, means, stddevs = features_df.agg(
            count("*"), array(*map(avg, FEATURES)), array(*map(stddev_pop, FEATURES))
        ).first()
        origin = [0.0] * len(FEATURES)
        if not row_count:
            return cls(origin, origin, [origin])
        scaler = cls(reproducible(means), reproducible(stddevs), [origin])
        training_df = features_df.select(
            "account_id",
            array_to_vector(array(*scaler._standardised())).alias("features"),
        )
        with sample_training_set(training_df, "account_id", row_count) as training_df:
            for attempt in range(_NUM_ATTEMPTS):
                model = KMeans(
                    k=num_clusters, seed=SEED + attempt, tol=0.01, maxIter=50
                ).fit(training_df)
                if sum(map(bool, model.summary.clusterSizes)) >= min(
                    num_clusters, row_count
                ):
                    break
            else:
                warnings.warn(
                    f"some of the {num_clusters} peer groups stayed empty in {_NUM_ATTEMPTS} fits",
                    stacklevel=2,
                )
        return cls(
            scaler.means,
            scaler.spreads,
            sorted(map(reproducible, model.clusterCenters())),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PeerGroups":
        """Load the latest model saved at ``path``."""
        return cls(**load_parameters(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model so that new accounts can be assigned later."""
        save_parameters(spark, path, asdict(self))

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Add ``peer_group``, the index of the nearest centroid."""
        scaled_features = self._standardised()

        def squared_distance(centroid: list[float]) -> Column:
            return sum(
                (value - coordinate) ** 2
                for value, coordinate in zip(scaled_features, centroid)
            )

        candidates = [
            struct(
                squared_distance(centroid).alias("distance"),
                lit(cluster_id).alias("group"),
            )
            for cluster_id, centroid in enumerate(self.centres)
        ]
        return features_df.withColumn(
            "peer_group", array_min(array(*candidates))["group"]
        )

    def _standardised(self) -> list[Column]:
        return [
            (col(name) - mean) / stddev if stddev > ZERO_TOLERANCE else lit(0.0)
            for name, mean, stddev in zip(FEATURES, self.means, self.spreads)
        ]
