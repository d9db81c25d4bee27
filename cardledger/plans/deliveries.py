"""Deduplicate and upsert redelivered or corrected transactions and customer records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.cleansing import unformat_phone
from cardledger.functions.dates import parse_instant
from cardledger.operators.dedupe import deduplicate_by_key, min_row_by
from cardledger.operators.joins import lookup_join
from cardledger.plans.curate import cleanse_records, cleanse_transactions
from cardledger.plans.edits import settle_ssns, with_edit_marks
from cardledger.schemas import (
    CUSTOMER_DETAILS,
    CUSTOMER_RECORD,
    MONTH_COLUMNS,
    TRANSACTION_RECORD,
)


def deduplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Deduplicate identical transactions, adding the copy count and earliest arrival time."""
    return raw.groupBy(*TRANSACTION_RECORD).agg(
        F.count("*").alias("n_copies"), F.min("received_at").alias("first_received_at")
    )


def get_latest_deliveries(raw: DataFrame) -> DataFrame:
    """Return the latest full row for each transaction ID, with its delivery count."""
    detail_cols = [name for name in raw.columns if name != "transaction_id"]
    latest_first = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("received_at")
    grouped = raw.groupBy("transaction_id").agg(
        min_row_by(latest_first, detail_cols).alias("latest"),
        F.count("*").alias("n_deliveries"),
    )
    return grouped.select(
        "transaction_id", *(f"latest.{name}" for name in detail_cols), "n_deliveries"
    )


def deduplicate_transaction_feed(feed: DataFrame) -> DataFrame:
    """Keep the last parsed line for each transaction ID and cleanse it."""
    return cleanse_transactions(
        deduplicate_by_key(feed, ["transaction_id"], [F.desc("line_id")])
    )


def locate_corrected_transactions(
    existing: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the ``incoming`` IDs that are already stored, with their month partitions."""
    id_partitions = existing.select("transaction_id", *MONTH_COLUMNS)
    incoming_ids = incoming.select("transaction_id")
    return lookup_join(
        id_partitions, incoming_ids, ["transaction_id"], "left_semi"
    ).distinct()


def merge_transactions(
    existing: DataFrame, incoming: DataFrame, corrected: DataFrame
) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, tagging each row with its ``origin``."""
    updated_ids = corrected.select(
        "transaction_id", F.lit("updated").alias("origin")
    ).distinct()
    unchanged = lookup_join(
        existing, updated_ids.select("transaction_id"), ["transaction_id"], "left_anti"
    )
    upserts = incoming.join(updated_ids, "transaction_id", "left").fillna(
        {"origin": "inserted"}
    )
    return unchanged.withColumn("origin", F.lit("kept")).unionByName(
        upserts, allowMissingColumns=True
    )


def _deduplicate_customer_feed(feed: DataFrame) -> DataFrame:
    latest_first = [
        parse_instant(F.col("last_updated")).desc_nulls_last(),
        F.desc("line_id"),
    ]
    return deduplicate_by_key(feed, ["ssn"], latest_first)


def merge_customer_records(existing: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert ``feed`` into ``existing``, keeping the latest record per SSN with its ``origin``.

    Unparseable timestamps rank as oldest. Ties resolve to the last line of the feed.
    """

    def candidate_columns(name: str) -> list[Column | str]:
        instant = parse_instant(F.col("last_updated")).alias("instant")
        return ["ssn", F.struct(instant, *CUSTOMER_RECORD).alias(name)]

    incoming = _deduplicate_customer_feed(feed).select(*candidate_columns("new"))
    joined = existing.select(*candidate_columns("old")).join(incoming, "ssn", "full")
    is_newer = F.isnull("old.instant") | (F.col("new.instant") >= F.col("old.instant"))
    origin = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnotnull("new") & is_newer, "updated")
        .otherwise("kept")
    )
    latest_record = F.when(origin == "kept", F.col("old")).otherwise(F.col("new"))
    merged = joined.select(latest_record.alias("winner"), origin.alias("origin"))
    return merged.select(*(f"winner.{name}" for name in CUSTOMER_RECORD), "origin")


def merge_into_customers(
    customers: DataFrame, feed: DataFrame, branches: DataFrame
) -> DataFrame:
    """Upsert into cleansed customers as in ``merge_customer_records``, preserving edited cells.

    ``branches`` must already be cleansed. If an edited SSN collides with that of a newly delivered
    customer, it reverts to its original value.
    """
    raw_phones = branches.withColumn(
        "branch_phone", unformat_phone(F.col("branch_phone"))
    )
    customers = with_edit_marks(customers)
    incoming = with_edit_marks(
        cleanse_records(_deduplicate_customer_feed(feed), raw_phones)
    )
    joined = customers.alias("old").join(incoming.alias("new"), "original_ssn", "full")
    old_ts, new_ts = (
        parse_instant(F.col(f"{side}.record_updated")) for side in ("old", "new")
    )
    is_newer = F.isnotnull("new.ssn") & (old_ts.isNull() | (new_ts >= old_ts))

    def merge_column(name: str) -> Column:
        use_new = F.isnull("old.ssn")
        if name in (*CUSTOMER_DETAILS, "record_updated"):
            use_new |= F.col("is_newer") & ~F.map_contains_key(
                "old.cell_edit_ids", name
            )
        return (
            F.when(use_new, F.col(f"new.{name}"))
            .otherwise(F.col(f"old.{name}"))
            .alias(name)
        )

    non_key_cols = (name for name in customers.columns if name != "original_ssn")
    merged = joined.withColumn("is_newer", is_newer).select(
        "original_ssn", *map(merge_column, non_key_cols)
    )
    return settle_ssns(merged, merged)
