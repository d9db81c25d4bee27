"""Anomaly scoring of transactions against customer profiles of value, type and branch.

Each score is a *surprisal*: the negative log-likelihood of a transaction given the customer's other
transactions. Scoring is leave-one-out, so a single outlier cannot mask itself. Profiles of
customers with few transactions are smoothed towards the population prior.

The prior weights for type and branch are also estimated from the data, and duplicate transactions
count once during fitting. Each surprisal is then calibrated by capping it at the negative log of
the fraction of transactions that score at least as high. This puts the three scores on one scale:
at a threshold t, each flags at most a fraction exp(-t).

Profiles consist only of sums and counts, so they are computed with partial aggregation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.operators.dedupe import count_duplicates, expand_duplicates
from cardledger.operators.joins import lookup_join
from cardledger.operators.lineage import materialize
from cardledger.schemas import TRANSACTION_COLUMNS, TRANSACTION_TYPES

# Weight of the population prior, as a pseudo-count of the customer's own amounts.
_PRIOR_WEIGHT = 3.0
# Weight of the prior pooled over all types, as a pseudo-count of one type's transactions.
_TYPE_PRIOR_WEIGHT = 30.0
# Variance floor for log amounts, so a one-cent deviation from a fixed fee is not flagged.
_MIN_VARIANCE = 0.01
# Student's t degrees of freedom; the heavier tails allow for occasional large purchases.
_DEGREES_OF_FREEDOM = 30
_SCORE_COMPONENTS = ("value", "type", "branch")
# Calibration bin width. Surprisals in the same bin count as ties, which can only lower them.
_TIE_WIDTH = 0.02

# Sentinel for a missing SSN or any branch that is not in the branch table.
_UNKNOWN = -1


def _with_features(transactions: DataFrame, branches: DataFrame) -> DataFrame:
    """Add ``who``, ``place``, the log ``amount`` and ``kind`` (type index, 0 if unknown)."""
    known_branches = branches.select("branch_code", F.col("branch_code").alias("place"))
    type_index = F.find_in_set(
        F.initcap(F.trim("transaction_type")), F.lit(",".join(TRANSACTION_TYPES))
    )
    abs_value = F.abs("transaction_value")
    return lookup_join(transactions, known_branches, ["branch_code"], "left").select(
        *transactions.columns,
        F.coalesce("cust_ssn", F.lit(_UNKNOWN)).alias("who"),
        F.coalesce("place", F.lit(_UNKNOWN)).alias("place"),
        F.coalesce(type_index, F.lit(0)).alias("kind"),
        F.when(abs_value < float("inf"), F.log1p(abs_value)).alias("amount"),
    )


def _build_type_profiles(features: DataFrame) -> DataFrame:
    """Compute each type's share and the mean and variance of its amounts (at most eight rows)."""
    amount = F.col("amount")
    type_stats = features.groupBy("kind").agg(
        F.count("*").alias("n"),
        F.count(amount).alias("n_amounts"),
        F.sum(amount).alias("total"),
        F.sum(amount * amount).alias("squares"),
    )

    def global_sum(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy())

    def smoothed_mean(column: str) -> Column:
        prior = _TYPE_PRIOR_WEIGHT * F.try_divide(
            global_sum(column), global_sum("n_amounts")
        )
        return (F.coalesce(column, F.lit(0.0)) + prior) / (
            F.col("n_amounts") + _TYPE_PRIOR_WEIGHT
        )

    mean = smoothed_mean("total")
    return type_stats.select(
        "kind",
        (F.col("n") / global_sum("n")).alias("kind_share"),
        mean.alias("kind_mean"),
        F.greatest(smoothed_mean("squares") - mean * mean, F.lit(_MIN_VARIANCE)).alias(
            "kind_variance"
        ),
    )


def _build_customer_profiles(features: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each customer's ``home`` state, counts by type and branch, and ``excess`` moments.

    The branch counts have at most one entry per known branch, plus one for all unknown branches.
    """
    excess = F.col("excess")
    type_columns = [f"n_kind_{i}" for i in range(len(TRANSACTION_TYPES) + 1)]
    branch_stats = features.groupBy("who", "place").agg(
        F.count("*").alias("n"),
        F.count(excess).alias("n_amounts"),
        F.sum(excess).alias("excess_total"),
        F.sum(excess * excess).alias("excess_squares"),
        *(
            F.count_if(F.col("kind") == i).alias(name)
            for i, name in enumerate(type_columns)
        ),
    )
    profiles = branch_stats.groupBy("who").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n", "n_amounts", "excess_total", "excess_squares")
        ),
        F.array(*map(F.sum, type_columns)).alias("n_by_kind"),
        F.map_from_entries(F.collect_list(F.struct("place", "n"))).alias("n_by_place"),
    )
    state = F.upper("cust_state")
    home_states = customers.filter(state.rlike(r"\A[A-Z]{2}\z")).select(
        F.col("ssn").alias("who"), state.alias("home")
    )
    return profiles.join(home_states, "who", "left").fillna(
        {"home": "", "excess_total": 0.0}
    )


def _compute_branch_shares_by_state(customer_profiles: DataFrame) -> DataFrame:
    """Compute each branch's share of transactions by customer home state."""
    branch_counts = (
        customer_profiles.select("home", F.explode("n_by_place").alias("place", "n"))
        .groupBy("home", "place")
        .agg(F.sum("n").alias("n"))
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("home"))
    return branch_counts.select("home", "place", share.alias("place_share"))


def _estimate_prior_weight(category_counts: DataFrame) -> Column:
    """Estimate the weight of the population prior, as a pseudo-count of customer transactions.

    ``category_counts`` has one row per customer and category, with the customer's total ``n``, the
    category count ``alike`` and the population ``share``. Under a Dirichlet prior of weight w, two
    of a customer's transactions differ w / (w + 1) times as often as the population shares predict.
    """
    n, n_in_category = F.col("n"), F.col("alike")
    observed_mismatches = F.sum(n_in_category * ((n - n_in_category) / (n - 1))) + 1
    expected_mismatches = F.sum(n_in_category * (1 - F.col("share"))) + 1
    weight = observed_mismatches / F.greatest(
        expected_mismatches - observed_mismatches, F.lit(1.0)
    )
    return category_counts.filter(n > 1).agg(F.coalesce(weight, F.lit(1.0))).scalar()


def _categorical_surprisal(
    feature: str, profiles: DataFrame, shares: DataFrame, keys: list[str]
) -> Column:
    """Return the surprisal of the transaction's ``kind`` or ``place``."""
    counts = F.col(f"n_by_{feature}")
    share = F.col(f"{feature}_share")
    exploded = (F.posexplode if feature == "kind" else F.explode)(counts).alias(
        feature, "alike"
    )
    category_counts = lookup_join(profiles.select("home", "n", exploded), shares, keys)
    weight = _estimate_prior_weight(category_counts.withColumn("share", share))
    return F.log(
        (F.col("n") - 1 + weight) / (counts[F.col(feature)] - 1 + weight * share)
    )


def _value_surprisal_columns() -> dict[str, Column]:
    """Return columns for the expected value and the surprisal of the actual value."""
    excess = F.col("excess")
    held_out = F.coalesce(excess, F.lit(0.0))
    n_others = F.col("n_amounts") - excess.isNotNull().cast("int")
    others_total = F.col("excess_total") - held_out
    mean = others_total / (n_others + 1)
    sum_squares = F.col("excess_squares") - held_out * held_out - others_total * mean
    variance = (sum_squares + _PRIOR_WEIGHT * F.col("kind_variance")) / (
        n_others + _PRIOR_WEIGHT
    )
    z_squared = (
        (excess - mean) * (excess - mean) / F.greatest(variance, F.lit(_MIN_VARIANCE))
    )
    surprisal = (_DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(z_squared / _DEGREES_OF_FREEDOM)
    return {
        "usual_value": F.rint(F.expm1(F.col("kind_mean") + mean) * 100) / 100,
        "value_surprise": F.coalesce(surprisal, F.lit(0.0)),
    }


def _calibrate_surprisals(scored: DataFrame) -> dict[str, Column]:
    """Cap each surprisal at the negative log of its empirical tail probability.

    Surprisals are below 1,000, which bounds the size of the lookup table sent to each task.
    """
    bins = [
        F.floor(F.col(f"{component}_surprise") / _TIE_WIDTH)
        for component in _SCORE_COMPONENTS
    ]
    counts = scored.select(F.posexplode(F.array(*bins))).groupBy("pos", "col").count()
    component_window = Window.partitionBy("pos")
    tail_count = F.sum("count").over(component_window.orderBy(F.desc("col")))
    caps = materialize(
        counts.withColumn(
            "rarity", F.log(F.sum("count").over(component_window) / tail_count)
        )
    )
    cap_by_bin = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("col", "rarity")))
    )
    return {
        f"{component}_surprise": F.least(
            f"{component}_surprise",
            caps.filter(F.col("pos") == i).agg(cap_by_bin).scalar()[bin_id],
        )
        for i, (component, bin_id) in enumerate(zip(_SCORE_COMPONENTS, bins))
    }


def score_anomalies(
    transactions: DataFrame, customers: DataFrame, branches: DataFrame, threshold: float
) -> DataFrame:
    """Score each transaction with three surprisals and their maximum, ``unusual_score``.

    ``main_reason`` names the top component, and ``is_unusual`` flags scores at or above
    ``threshold``. Transactions without an SSN are scored together as a single customer.
    """
    deduplicated = materialize(
        count_duplicates(transactions.select(*TRANSACTION_COLUMNS))
    )
    features = _with_features(deduplicated, branches)
    type_profiles = materialize(_build_type_profiles(features))
    features = features.join(F.broadcast(type_profiles), "kind")
    features = features.withColumn("excess", F.col("amount") - F.col("kind_mean"))
    profiles = materialize(_build_customer_profiles(features, customers))
    branch_shares = materialize(_compute_branch_shares_by_state(profiles))
    score_columns = _value_surprisal_columns() | {
        "type_surprise": _categorical_surprisal(
            "kind", profiles, type_profiles, ["kind"]
        ),
        "branch_surprise": _categorical_surprisal(
            "place", profiles, branch_shares, ["home", "place"]
        ),
    }
    joined = lookup_join(
        lookup_join(features, profiles, ["who"]), branch_shares, ["home", "place"]
    )
    output_columns = [*TRANSACTION_COLUMNS, *score_columns]
    scored = materialize(
        joined.withColumns(score_columns).select(*output_columns, "n_copies")
    )

    score = F.greatest(*(f"{name}_surprise" for name in _SCORE_COMPONENTS))
    reason = F.coalesce(
        *(
            F.when(F.col(f"{name}_surprise") == score, name)
            for name in _SCORE_COMPONENTS
        )
    )
    results = {
        "unusual_score": score,
        "main_reason": reason,
        "is_unusual": score >= threshold,
    }
    return expand_duplicates(
        scored.withColumns(_calibrate_surprisals(scored)).withColumns(results)
    )
