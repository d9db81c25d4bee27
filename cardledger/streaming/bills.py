"""Incrementally update monthly bills from new, redelivered and corrected transactions.

Each micro-batch runs in two steps. The first upserts the latest record per transaction ID, along
with the record it replaced. The second reads those changes back, subtracts the replaced records
from their bills and adds the new ones. After a failure between the steps, only the second is redone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger import tables
from cardledger.functions.dates import transaction_date
from cardledger.functions.money import value_cents
from cardledger.operators.dedupe import deduplicate_by_key, ascending_nulls_last
from cardledger.operators.lineage import materialized
from cardledger.operators.tallies import convert_cents_to_dollars, reaggregate_tallies
from cardledger.plans.billing import bill_month, is_billable
from cardledger.schemas import TRANSACTION_RECORD, to_ddl
from cardledger.sources.warehouse import Batch, Warehouse
from cardledger.streaming.runner import Flow

_ID_KEY = ["transaction_id", "id_range"]
_BILL_KEY = ["credit_card_no", "bill_month"]
# A bill has one row for all normal amounts, plus one per ``unit`` for extremely large amounts.
_BILL_UNIT_KEY = [*_BILL_KEY, "unit"]

# IDs are sequential, so a batch touches few ranges. Ranges map to partitions round-robin.
_ID_RANGE_BITS = 24
_ID_PARTITIONS = 4096


def _latest_first() -> list[Column]:
    return [F.desc("received_at"), *ascending_nulls_last(TRANSACTION_RECORD)]


def _find_replacements(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return incoming rows that are new or supersede a stored row, which goes in ``replaced``."""
    combined_df = incoming_df.withColumn("is_new", F.lit(True)).unionByName(
        existing_df.select(*incoming_df.columns, F.lit(False).alias("is_new"))
    )
    window = Window.partitionBy(*_ID_KEY).orderBy(*_latest_first(), "is_new")
    ranked_df = combined_df.withColumns(
        {
            "wins": F.row_number().over(window) == 1,
            "replaced": F.lead(F.struct(*TRANSACTION_RECORD)).over(window),
        }
    )
    return ranked_df.filter(F.col("is_new") & F.col("wins")).select(
        *incoming_df.columns, "replaced"
    )


def _upsert_latest_deliveries(
    warehouse: Warehouse, batch_df: DataFrame, batch: Batch
) -> DataFrame:
    """Upsert the latest record per transaction and return only the rows this batch wrote."""
    table = tables.STANDING_TRANSACTION
    batch_label = F.lit(batch.label())
    id_range = F.pmod(
        F.shiftright("transaction_id", _ID_RANGE_BITS), F.lit(_ID_PARTITIONS)
    )
    incoming_df = deduplicate_by_key(batch_df, _ID_KEY[:1], _latest_first())
    incoming_df = incoming_df.withColumns({"id_range": id_range, "batch": batch_label})
    if warehouse.has(table):
        # Materializing gives the batch a known size, so a small one is joined without a shuffle.
        with materialized(incoming_df) as staged_df:
            existing_df = warehouse.find(table, staged_df.select(*_ID_KEY))
            warehouse.upsert(
                table, _find_replacements(staged_df, existing_df), batch, _ID_KEY
            )
    else:
        null_record = F.lit(None).cast(f"struct<{to_ddl(TRANSACTION_RECORD)}>")
        initial_df = incoming_df.withColumn("replaced", null_record)
        warehouse.upsert(
            table, initial_df, batch, _ID_KEY, tables.STANDING_TRANSACTION_LAYOUT
        )
    return warehouse.last_written(table).filter(F.col("batch") == batch_label)


def _sum_postings(postings_df: DataFrame) -> DataFrame:
    sum_cols = ("n_transactions", "n_values", "units")
    return postings_df.groupBy(*_BILL_UNIT_KEY).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )


def _to_decimal_units(cents: Column) -> tuple[Column, Column]:
    """Split cents into a unit and a decimal multiple of it, so amounts can be subtracted exactly.

    The unit is one cent except for extremely large amounts. Infinity and NaN are their own units.
    """
    magnitude = F.abs(cents)
    is_finite = magnitude < float("inf")
    unit = (
        F.when(~is_finite, cents)
        .when(magnitude >= 2.0**62, F.pow(2, F.floor(F.log2(magnitude)) - 60))
        .otherwise(1.0)
    )
    whole_units = F.when(is_finite, cents / unit).otherwise(1).try_cast("bigint")
    units = F.when(magnitude < 2.0**53, cents.try_cast("decimal(26, 4)")).otherwise(
        whole_units
    )
    return unit, units.cast("decimal(26, 4)")


def _compute_bill_deltas(changes_df: DataFrame) -> DataFrame:
    """Compute the net change per bill: new records minus the records they replaced."""
    old_and_new = F.posexplode(
        F.array(F.col("replaced"), F.struct(*TRANSACTION_RECORD))
    )
    sign, (unit, units) = F.col("is_added") * 2 - 1, _to_decimal_units(value_cents())
    return _sum_postings(
        changes_df.select(old_and_new.alias("is_added", "row"))
        .select("is_added", "row.*")
        .withColumn("timeid", transaction_date())
        .filter(is_billable())
        .select(
            "credit_card_no",
            bill_month(),
            unit.alias("unit"),
            sign.alias("n_transactions"),
            F.when(F.isnotnull("transaction_value"), sign).alias("n_values"),
            F.when(F.isnotnull("transaction_value"), sign * units).alias("units"),
        )
    )


def build_running_bill_flows(warehouse: Warehouse, raw_df: DataFrame) -> list[Flow]:
    """Build a flow that updates each card's monthly bills from the latest transaction records."""
    table = tables.RUNNING_BILL

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        deltas_df = _compute_bill_deltas(
            _upsert_latest_deliveries(warehouse, batch_df, batch)
        )
        if not warehouse.has(table):
            warehouse.upsert(
                table, deltas_df, batch, _BILL_UNIT_KEY, tables.RUNNING_BILL_LAYOUT
            )
            return
        with materialized(deltas_df) as staged_df:
            bills_df = _sum_postings(
                staged_df.unionByName(
                    warehouse.find(table, staged_df.select(*_BILL_UNIT_KEY))
                )
            )
            warehouse.upsert(table, bills_df, batch, _BILL_UNIT_KEY)

    return [Flow(table, raw_df, process_batch)]


def read_current_bills(warehouse: Warehouse) -> DataFrame:
    """Read the stored bills that have at least one transaction."""
    cents = F.when(F.col("n_values") > 0, F.col("units").cast("double") * F.col("unit"))
    subtotals_df = warehouse.read(tables.RUNNING_BILL).filter(
        F.col("n_transactions") > 0
    )
    return convert_cents_to_dollars(
        reaggregate_tallies(subtotals_df.withColumn("cents", cents), *_BILL_KEY),
        "total_monthly_bill",
    )
