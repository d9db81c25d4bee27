"""Forecast a month's daily transaction counts from all previous months.

The forecast is a product of three factors:

* a base daily rate per transaction type, exponentially weighted towards recent months;
* a seasonal factor comparing this calendar month in each earlier year with the base rate before it;
* a day-of-week factor.

The last two are pooled across all types, which is far less noisy than estimating them per type.
No day or month is excluded. Outlier days far from their month's median are downweighted, as are
months with rows on only a few days, which more likely reflect missing data than inactivity.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.dates import month_start
from cardledger.operators.lineage import materialize
from cardledger.schemas import TRANSACTION_TYPES

# Exponential decay factor: a month's weight relative to the following month.
_DECAY = 0.85
# A day's weight is halved when it deviates from the monthly median by this many typical spreads.
_SPREADS_TO_HALF = 3
# A month is weighted by its coverage (the fraction of days with rows) raised to this power.
_COVERAGE_POWER = 4
# Pseudocount that shrinks the seasonal factor towards 1, in transactions per day for one year.
_NO_SEASON_WEIGHT = 0.1


def compute_daily_counts(transactions: DataFrame, month: dt.date) -> DataFrame:
    """Return zero-filled ``n_actual`` per known type and day, for ``month`` and prior months with rows.

    The row count is bounded by the calendar, not the input, so downstream windows and joins stay small.
    """
    is_in_scope = (F.col("timeid") <= F.last_day(F.lit(month))) & F.col(
        "transaction_type"
    ).isin(*TRANSACTION_TYPES)
    observed_counts = materialize(
        transactions.filter(is_in_scope).groupBy("transaction_type", "timeid").count()
    )
    target_month = transactions.sparkSession.range(1).select(
        F.lit(month).alias("first")
    )
    date_spine = (
        target_month.union(observed_counts.select(month_start("timeid")))
        .distinct()
        .select(F.explode(F.sequence("first", F.last_day("first"))).alias("timeid"))
        .select(F.explode(F.lit(list(TRANSACTION_TYPES))), "timeid", F.lit(0))
    )
    by_day = observed_counts.union(date_spine).groupBy("transaction_type", "timeid")
    return by_day.agg(F.sum("count").alias("n_actual"))


def _weighted_mean(value_col: str, weight: Column) -> Column:
    return F.try_divide(F.sum(F.col(value_col) * weight), F.sum(weight))


def _build_weighted_history(daily_counts: DataFrame, month: dt.date) -> DataFrame:
    """Return prior days with their ``weight`` and their month's ``age``, ``trust`` and ``rate``."""
    n = F.col("n_actual")
    month_window = Window.partitionBy("age")
    median = F.median(n).over(Window.partitionBy("age", "transaction_type"))
    deviation = (n - median) / (median / 2 + F.sqrt(median + 1))
    has_rows = F.sign(F.sum(n).over(Window.partitionBy("age", "timeid")))
    return (
        daily_counts.withColumn(
            "age", F.months_between(F.lit(month), month_start("timeid")).cast("int")
        )
        .filter(F.col("age") > 0)
        .repartition("age")
        .withColumns(
            {
                "weight": 1 / (1 + (deviation / _SPREADS_TO_HALF) ** 2),
                "has_rows": has_rows,
            }
        )
        .withColumn("trust", F.avg("has_rows").over(month_window) ** _COVERAGE_POWER)
        .withColumn(
            "rate",
            F.sum(n * F.col("weight")).over(month_window)
            / F.sum("weight").over(month_window),
        )
    )


def _seasonal_factor(history: DataFrame) -> Column:
    """Return the ratio of actual to expected rates for this calendar month over all prior years."""
    months = history.groupBy("age").agg(
        F.max("trust").alias("trust"), F.max("rate").alias("rate")
    )
    preceding_window = Window.orderBy(F.desc("age")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    decayed_weight = F.col("trust") * _DECAY ** F.col("age")
    total_weight = F.sum(decayed_weight).over(preceding_window)
    expected = F.try_divide(
        F.sum(decayed_weight * F.col("rate")).over(preceding_window), total_weight
    )
    # A year gets full weight if the history preceding it is complete.
    completeness = F.try_divide(
        total_weight * (1 - _DECAY), _DECAY ** (F.col("age") + 1)
    )
    weighted_months = months.withColumns(
        {"expected": expected, "weight": F.col("trust") * completeness}
    )
    actual, expected = (
        F.coalesce(F.sum(F.col(name) * F.col("weight")), F.lit(0.0)) + _NO_SEASON_WEIGHT
        for name in ("rate", "expected")
    )
    return (
        weighted_months.filter(F.col("age") % 12 == 0).agg(actual / expected).scalar()
    )


def forecast_month(transactions: DataFrame, month: dt.date) -> DataFrame:
    """Return ``n_actual`` and ``n_forecast`` per type and day of the month starting on ``month``."""
    daily_counts = compute_daily_counts(transactions, month).withColumn(
        "weekday", F.weekday("timeid")
    )
    history = materialize(_build_weighted_history(daily_counts, month))
    weight = F.col("weight") * F.col("trust")
    base_rates = history.groupBy("transaction_type").agg(
        _weighted_mean("n_actual", weight * _DECAY ** F.col("age")).alias("rate")
    )
    weekday_ratio = F.try_divide(
        _weighted_mean("n_actual", weight), _weighted_mean("rate", weight)
    )
    weekday_factors = history.groupBy("weekday").agg(weekday_ratio.alias("of_weekday"))
    factor = _seasonal_factor(history) * F.coalesce("of_weekday", F.lit(1.0))
    forecast = F.coalesce("rate", F.lit(0.0)) * factor
    return (
        daily_counts.filter(F.col("timeid") >= month)
        .join(base_rates, "transaction_type", "left")
        .join(weekday_factors, "weekday", "left")
        .select("transaction_type", "timeid", "n_actual", forecast.alias("n_forecast"))
    )
