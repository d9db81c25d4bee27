"""Sketch-based reports whose shuffle size does not grow with transaction volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.dates import month_start
from cardledger.operators.sketches import limit_partitions

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values, of any type, into a mergeable HyperLogLog sketch."""
    return F.expr(
        f"hll_sketch_agg(nvl2(`{column}`, xxhash64(`{column}`), NULL), {_SKETCH_BITS})"
    )


def estimate_branch_reach(transactions: DataFrame) -> DataFrame:
    """Estimate distinct customers per branch, by month and overall (null ``month_start``)."""
    monthly = (
        transactions.dropna(subset=["timeid", "branch_code", "cust_ssn"])
        .groupBy("branch_code", month_start("timeid").alias("month_start"))
        .agg(distinct_sketch("cust_ssn").alias("customers"))
    )
    grouping_sets = [["branch_code", "month_start"], ["branch_code"]]
    return monthly.groupingSets(grouping_sets, "branch_code", "month_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("n_customers")
    )


def estimate_value_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile value for each transaction type."""
    type_col = "transaction_type"
    value_col = "transaction_value"
    quantiles = F.percentile_approx(
        value_col, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        limit_partitions(
            transactions.filter(F.isnotnull(type_col) & F.isnotnull(value_col))
        )
        .groupBy(type_col)
        .agg(
            F.count("*").alias("n_values"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_cards(transactions: DataFrame, share: float) -> DataFrame:
    """Find cards used in more than ``share`` of the transactions with a card, with exact counts.

    A Misra-Gries pass yields at most 2 / ``share`` candidates with no false negatives. A second
    pass counts each candidate and groups all other cards together, so no pass shuffles every card.
    """
    if not 0.0002 <= share <= 1:
        raise ValueError("the share must be from 0.0002 to 1")
    cards = transactions.select("credit_card_no").filter(F.isnotnull("credit_card_no"))
    summary = limit_partitions(cards).freqItems(["credit_card_no"], share / 2)
    candidates = summary.select(
        F.explode("credit_card_no_freqItems").alias("candidate")
    )
    counts = (
        cards.join(
            F.broadcast(candidates),
            F.col("credit_card_no") == F.col("candidate"),
            "left",
        )
        .groupBy(F.col("candidate").alias("credit_card_no"))
        .agg(F.count("*").alias("n_transactions"))
    )
    # An unpartitioned window is safe here: it holds only one row per candidate.
    total_count = F.sum("n_transactions").over(Window.partitionBy())
    return (
        counts.withColumn("is_frequent", F.col("n_transactions") > share * total_count)
        .filter(F.col("is_frequent") & F.isnotnull("credit_card_no"))
        .drop("is_frequent")
    )
