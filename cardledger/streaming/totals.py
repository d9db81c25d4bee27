"""Running totals. State is one row per group, so no watermark is needed and no data is dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger import tables
from cardledger.functions.dates import month_start, transaction_date
from cardledger.functions.money import percentage, to_dollars, value_cents
from cardledger.operators.joins import fits_broadcast
from cardledger.operators.tallies import tally_aggregates, convert_cents_to_dollars
from cardledger.plans.loans import MARRIED_MEN, SELF_EMPLOYED, Cohort, has_outcome
from cardledger.sources.warehouse import Warehouse
from cardledger.streaming.runner import (
    SMALL_STATE_SETTINGS,
    Flow,
    build_append_flow,
    build_upsert_flow,
)

_BRANCH_SALTS = 32


def build_daily_type_total_flows(
    warehouse: Warehouse, raw_df: DataFrame, max_delay_days: int
) -> list[Flow]:
    """Maintain totals by day and type, routing late and undated rows to a separate table.

    Lateness is computed from each row's ``received_at``. A watermark would make it depend on
    micro-batch boundaries.
    """
    transactions_df = raw_df.withColumn("timeid", transaction_date())
    is_late = F.datediff(F.col("received_at").cast("date"), "timeid") > max_delay_days
    key_cols = ["timeid", "transaction_type"]
    totals_df = (
        transactions_df.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(
            F.count_if(~is_late).alias("n_transactions"),
            to_dollars(F.sum(F.when(~is_late, value_cents()))).alias("total_value"),
            F.count_if(is_late).alias("n_late"),
        )
    )
    reason = F.when(F.isnull("timeid"), "undated").when(is_late, "late")
    late_or_undated_df = transactions_df.withColumn("reason", reason).filter(
        F.isnotnull("reason")
    )
    return [
        build_upsert_flow(warehouse, tables.DAILY_TYPE_TOTAL, totals_df, key_cols),
        build_append_flow(warehouse, tables.UNTIMELY_TRANSACTION, late_or_undated_df),
    ]


def build_state_type_total_flows(
    warehouse: Warehouse, raw_df: DataFrame, branches_df: DataFrame
) -> list[Flow]:
    """Maintain totals by branch state and type. Unknown branches are grouped under a null state."""
    states_df = branches_df.select("branch_code", "branch_state")
    if fits_broadcast(states_df):
        joined_df = raw_df.join(F.broadcast(states_df), "branch_code", "left")
        settings = SMALL_STATE_SETTINGS
    else:
        # Skewed join keys cannot be detected up front in a stream, so salt every branch.
        replicated_df = states_df.withColumn(
            "salt", F.explode(F.lit(list(range(_BRANCH_SALTS))))
        )
        salted_df = raw_df.withColumn("salt", F.spark_partition_id() % _BRANCH_SALTS)
        joined_df = salted_df.join(replicated_df, ["branch_code", "salt"], "left")
        settings = None
    key_cols = ["branch_state", "transaction_type"]
    last_received_at = F.max("received_at").alias("last_received_at")
    totals_df = joined_df.groupBy(*key_cols).agg(*tally_aggregates(), last_received_at)
    return [
        build_upsert_flow(
            warehouse,
            tables.STATE_TYPE_TOTAL,
            convert_cents_to_dollars(totals_df),
            key_cols,
            settings,
        )
    ]


def build_cohort_rate_flows(
    warehouse: Warehouse, applications_df: DataFrame
) -> list[Flow]:
    """Maintain monthly approval rates for the self-employed and rejection rates for married men."""

    def cohort_membership(cohort: Cohort) -> Column:
        name = F.lit(cohort.name)
        is_match = has_outcome(cohort.outcome)
        return F.when(
            cohort.includes(), F.struct(name.alias("cohort"), is_match.alias("match"))
        )

    members_df = applications_df.select(
        F.inline(
            F.array_compact(
                F.array(
                    cohort_membership(SELF_EMPLOYED), cohort_membership(MARRIED_MEN)
                )
            )
        ),
        month_start(F.col("submitted_at").cast("date")).alias("month_start"),
    )
    key_cols = ["cohort", "month_start"]
    n_total = F.count("*")
    n_matching = F.count_if("match")
    rates_df = members_df.groupBy(*key_cols).agg(
        n_total.alias("n_applications"),
        n_matching.alias("n_matching"),
        (n_total - n_matching).alias("n_other"),
        percentage(n_matching, n_total).alias("pct_matching"),
    )
    return [build_upsert_flow(warehouse, tables.COHORT_RATE, rates_df, key_cols)]
