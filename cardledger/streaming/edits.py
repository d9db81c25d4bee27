"""Apply streaming edits to the customer table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger import tables
from cardledger.operators.lineage import materialized
from cardledger.operators.rejections import rejection
from cardledger.plans.edits import screen_edits, set_cells, with_edit_marks
from cardledger.schemas import CUSTOMER_DETAILS
from cardledger.sources.warehouse import Batch, Warehouse
from cardledger.streaming.runner import Flow


def prepare_editable_customers(warehouse: Warehouse) -> DataFrame:
    """Read the customer table, first adding the edit metadata that upserts need if it is absent."""
    customers_df = warehouse.read(tables.CUSTOMER)
    tracked_df = with_edit_marks(customers_df)
    return (
        customers_df
        if tracked_df is customers_df
        else warehouse.rewrite(tables.CUSTOMER, tracked_df)
    )


def customer_edits(warehouse: Warehouse, edits_df: DataFrame) -> list[Flow]:
    """Build a flow that logs customer edits, quarantines invalid ones and applies the rest.

    Each micro-batch looks up the affected customers once and upserts only those. The table tracks
    which edit last set each field, so the query itself is stateless.
    """
    prepare_editable_customers(warehouse)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with materialized(batch_df) as staged_df:
            keys_df = staged_df.select(F.col("ssn").alias("original_ssn"))
            with materialized(warehouse.find(tables.CUSTOMER, keys_df)) as customers_df:
                validated_df = screen_edits(staged_df, customers_df, CUSTOMER_DETAILS)
                log_df = validated_df.select(
                    *staged_df.columns, rejection(F.col("fault"))
                )
                warehouse.append(tables.STREAMED_CUSTOMER_EDIT, log_df, batch)
                updated_df = set_cells(
                    customers_df, staged_df, CUSTOMER_DETAILS, "inner"
                )
                warehouse.upsert(tables.CUSTOMER, updated_df, batch, keys_df.columns)

    return [Flow("customer_edits", edits_df, process_batch)]
