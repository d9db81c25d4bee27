"""Streaming ingestion of transactions into warehouse tables."""

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger import tables
from cardledger.functions.json_text import is_blank
from cardledger.functions.money import value_cents
from cardledger.operators.tallies import convert_cents_to_dollars
from cardledger.plans.curate import cleanse_transactions, with_storage_month
from cardledger.schemas import REJECTION_COLUMN, TRANSACTION_RECORD
from cardledger.sources.json_lines import parse_lines
from cardledger.sources.warehouse import Batch, Warehouse
from cardledger.streaming.runner import LARGE_STATE_SETTINGS, Flow, build_append_flow


def credit_lines(warehouse: Warehouse, lines_df: DataFrame) -> list[Flow]:
    """Append a stream of ``(file_name, json_text)`` to the transaction table and its quarantine."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        parsed_df = parse_lines(batch_df, TRANSACTION_RECORD)
        cleansed_df = with_storage_month(
            cleanse_transactions(parsed_df, "file_name", REJECTION_COLUMN)
        )
        warehouse.append(
            tables.CREDIT_CARD, cleansed_df, batch, tables.CREDIT_CARD_LAYOUT
        )
        blanks_by_file = batch_df.filter(is_blank(F.col("json_text"))).groupBy(
            "file_name"
        )
        warehouse.append(
            tables.BLANK_CREDIT_LINES,
            blanks_by_file.agg(F.count("*").alias("n_blank")),
            batch,
        )

    return [
        Flow("credit_lines", lines_df.select("file_name", "json_text"), process_batch)
    ]


def summarise_ingested_files(warehouse: Warehouse) -> DataFrame:
    """Count loaded, quarantined and blank lines per ingested file, and sum the loaded value."""
    one = F.lit(1)
    loaded_df = warehouse.read(tables.CREDIT_CARD).select(
        "file_name", one.alias("n_loaded"), value_cents().alias("cents")
    )
    quarantined_df = warehouse.quarantine(tables.CREDIT_CARD).select(
        "file_name", one.alias("n_quarantined")
    )
    lines_df = loaded_df.unionByName(
        quarantined_df, allowMissingColumns=True
    ).unionByName(warehouse.read(tables.BLANK_CREDIT_LINES), allowMissingColumns=True)
    count_cols = ["n_loaded", "n_quarantined", "n_blank"]
    return convert_cents_to_dollars(
        lines_df.filter(F.isnotnull("file_name"))
        .groupBy("file_name")
        .agg(*(F.sum(name).alias(name) for name in [*count_cols, "cents"]))
        .fillna(0, count_cols)
    )


def build_deduplication_flows(warehouse: Warehouse, raw_df: DataFrame) -> list[Flow]:
    """Build a flow that appends each distinct transaction exactly once.

    Duplicates can arrive arbitrarily late, so there is no watermark and state holds every distinct
    row. ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an
    aggregation combines them map-side. A row is new if its first and last batch times are equal.
    """
    # The state store compares keys bytewise, so add zero to normalize -0.0 to 0.0.
    value = F.col("transaction_value") + 0.0
    # In a stream, current_timestamp() is the micro-batch timestamp and is stable across replays.
    df = raw_df.withColumns(
        {"transaction_value": value, "batch_time": F.current_timestamp()}
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    distinct_df = df.groupBy(*TRANSACTION_RECORD).agg(is_new.alias("is_new"))
    flow = build_append_flow(
        warehouse,
        tables.DISTINCT_TRANSACTION,
        distinct_df.filter("is_new").drop("is_new"),
    )
    return [
        dataclasses.replace(flow, output_mode="update", settings=LARGE_STATE_SETTINGS)
    ]
