"""Customer segmentation by purchase mix."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.models.convergence import warn_if_not_converged
from cardledger.operators.concurrency import run_concurrently
from cardledger.operators.lineage import materialize
from cardledger.schemas import TRANSACTION_TYPES

SHARE_COLUMNS = {f"{name.lower()}_share": name for name in TRANSACTION_TYPES}

# k-means can converge to a poor local optimum, so keep the best of several initialisations.
_N_INITIALISATIONS = 3


def compute_purchase_mix(transactions: DataFrame) -> DataFrame:
    """Compute each customer's share of transactions by type, excluding unknown types."""
    txn_type = F.col("transaction_type")
    valid_df = transactions.filter(
        F.isnotnull("cust_ssn") & txn_type.isin(*TRANSACTION_TYPES)
    )
    shares = (
        (F.count_if(txn_type == name) / F.count("*")).alias(column)
        for column, name in SHARE_COLUMNS.items()
    )
    return valid_df.groupBy("cust_ssn").agg(*shares)


def assign_segments(transactions: DataFrame, k: int) -> DataFrame:
    """Return each customer's purchase mix and k-means ``segment``, from 0 to ``k`` - 1."""
    mixes = materialize(compute_purchase_mix(transactions))
    if mixes.select(*SHARE_COLUMNS).distinct().limit(2).count() < 2:
        return mixes.withColumn("segment", F.lit(0))
    features = mixes.withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))
    estimators = (
        KMeans(k=k, seed=seed, maxIter=100, tol=1e-3)
        for seed in range(_N_INITIALISATIONS)
    )
    models = run_concurrently(
        mixes.sparkSession, *(partial(kmeans.fit, features) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    warn_if_not_converged(
        "k-means", best_model.summary.numIter, best_model.getMaxIter()
    )
    return (
        best_model.transform(features)
        .drop("features")
        .withColumnRenamed("prediction", "segment")
    )


def compute_centroids(assignments: DataFrame) -> DataFrame:
    """Compute each segment's customer count and mean purchase mix."""
    return assignments.groupBy("segment").agg(
        F.count("*").alias("n_customers"),
        *(F.avg(name).alias(name) for name in SHARE_COLUMNS),
    )
