"""Transaction count and sum aggregations.

A *tally* has the columns ``n_transactions`` and ``cents``. Both are additive, so a report can
pre-aggregate transactions into a tally before any joins and reaggregate it afterwards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.money import to_dollars, value_cents


def tally_aggregates() -> list[Column]:
    """Return the aggregates that build a tally. The count includes rows with a null value."""
    return [F.count("*").alias("n_transactions"), F.sum(value_cents()).alias("cents")]


def tally_merge_aggregates() -> list[Column]:
    """Return the aggregates that merge tally rows."""
    return [
        F.sum("n_transactions").alias("n_transactions"),
        F.sum("cents").alias("cents"),
    ]


def aggregate_transactions(transactions: DataFrame, *keys: Column | str) -> DataFrame:
    """Count and sum transactions grouped by ``keys``."""
    return transactions.groupBy(*keys).agg(*tally_aggregates())


def reaggregate_tallies(tallies: DataFrame, *keys: Column | str) -> DataFrame:
    """Reaggregate existing tallies by ``keys``."""
    return tallies.groupBy(*keys).agg(*tally_merge_aggregates())


def convert_cents_to_dollars(
    tallies: DataFrame, output_col: str = "total_value"
) -> DataFrame:
    """Replace ``cents`` with a dollar column in the same position."""
    return tallies.withColumn("cents", to_dollars("cents")).withColumnRenamed(
        "cents", output_col
    )
