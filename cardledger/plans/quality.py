"""Data quality audits and profiles for the raw inputs and load stages."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.dates import transaction_date
from cardledger.functions.json_text import get_json_type, with_json_objects
from cardledger.functions.money import to_cents, to_dollars
from cardledger.operators.dedupe import count_duplicates
from cardledger.operators.sketches import limit_partitions
from cardledger.operators.tallies import (
    convert_cents_to_dollars,
    aggregate_transactions,
)
from cardledger.plans.curate import cleanse_customers
from cardledger.plans.estimates import distinct_sketch
from cardledger.plans.listings import customers_with_state_branches
from cardledger.schemas import TRANSACTION_COLUMNS


def _audit_fields(stage: str, df: DataFrame, n_distinct: Column) -> list[Column]:
    column_types = ", ".join(f"{name} {sql_type}" for name, sql_type in df.dtypes)
    return [
        F.lit(stage).alias("stage"),
        F.coalesce(F.sum("n_copies"), F.lit(0)).alias("n_rows"),
        F.coalesce(n_distinct, F.lit(0)).alias("n_distinct_rows"),
        F.lit(column_types).alias("column_types"),
    ]


def _audit_stage(stage: str, distinct_rows: DataFrame) -> DataFrame:
    return distinct_rows.agg(
        *_audit_fields(stage, distinct_rows.drop("n_copies"), F.count("*"))
    )


def _audit_credit_stages(raw: DataFrame) -> DataFrame:
    """Audit the raw and curated transaction stages with a single shuffle.

    The raw distinct count is derived by counting, for each distinct cleansed row, the distinct
    combinations of the columns that cleansing drops: the arrival time and the date parts.
    """
    dropped_columns = [name for name in raw.columns if name not in TRANSACTION_COLUMNS]
    with_date = raw.withColumn("timeid", transaction_date())
    distinct_rows = with_date.groupBy(*TRANSACTION_COLUMNS).agg(
        F.count("*").alias("n_copies"),
        F.size(F.collect_set(F.struct(*dropped_columns))).alias("n_ways"),
    )
    raw_fields = _audit_fields("raw_credit", raw, F.sum("n_ways"))
    curated_fields = _audit_fields(
        "curated_credit", with_date.select(*TRANSACTION_COLUMNS), F.count("*")
    )
    audit = distinct_rows.agg(
        F.array(F.struct(*raw_fields), F.struct(*curated_fields)).alias("stages")
    )
    return audit.select(F.inline("stages"))


def audit_stages(
    raw_customers: DataFrame, raw_branches: DataFrame, raw_credit: DataFrame
) -> DataFrame:
    """Return each load stage's row count, distinct count and column types, one pass per stage."""
    distinct_customers = count_duplicates(raw_customers)
    distinct_branches = count_duplicates(raw_branches)
    # Joining deduplicated inputs yields distinct rows, so the large output needs no extra shuffle.
    pairs = customers_with_state_branches(
        distinct_customers,
        distinct_branches.withColumnsRenamed(
            {"last_updated": "branch_last_updated", "n_copies": "n_branch_copies"}
        ),
    )
    n_pair_copies = F.col("n_copies") * F.coalesce("n_branch_copies", F.lit(1))
    distinct_pairs = pairs.withColumn("n_copies", n_pair_copies).drop("n_branch_copies")
    one = F.lit(1).cast("long")
    stages = {
        "raw_customer": distinct_customers,
        "raw_branch": distinct_branches,
        "customer_branch_join": distinct_pairs,
        "curated_customer": cleanse_customers(raw_customers, raw_branches).withColumn(
            "n_copies", one
        ),
    }
    audits = [_audit_stage(*stage) for stage in stages.items()]
    return reduce(DataFrame.unionByName, [*audits, _audit_credit_stages(raw_credit)])


def summarise_table(
    table_name: str,
    df: DataFrame,
    key: str,
    required_column: str,
    value_column: str | None = None,
) -> DataFrame:
    """Return a table's row count, distinct keys, ``required_column`` nulls and total value."""
    cents = (
        to_cents(F.col(value_column)) if value_column else F.lit(None).cast("double")
    )
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("n_rows"),
        F.count_distinct(key).alias("n_keys"),
        F.count_if(F.isnull(required_column)).alias("n_incomplete"),
        to_dollars(F.sum(cents)).alias("total_value"),
    )


def find_orphan_keys(
    customers: DataFrame, branches: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return the customer, branch and card keys in transactions that have no matching record."""

    def key_fields(kind: str, column: str) -> list[Column]:
        return [
            F.lit(kind).alias("kind"),
            F.col(column).cast("string").alias("missing_value"),
        ]

    key_columns = {
        "customer": "cust_ssn",
        "branch": "branch_code",
        "card": "credit_card_no",
    }
    foreign_keys = F.explode(
        F.array(*(F.struct(*key_fields(*pair)) for pair in key_columns.items()))
    ).alias("link")
    reference_keys = (
        customers.select(*key_fields("customer", "ssn"))
        .union(customers.select(*key_fields("card", "credit_card_no")))
        .union(branches.select(*key_fields("branch", "branch_code")))
        .dropna()
        .select(F.struct("*").alias("on_file"))
        .distinct()
    )
    totals = aggregate_transactions(
        transactions.select(foreign_keys, "transaction_value"), "link"
    )
    # Avoid an anti join: Catalyst may push it below the aggregation, where the keys are skewed.
    joined = totals.join(reference_keys, F.col("link") == F.col("on_file"), "left")
    return convert_cents_to_dollars(
        joined.filter(F.isnull("on_file")).select("link.*", "n_transactions", "cents")
    )


def column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and approximate distinct counts per column, in one pass over each table."""
    profiles = []
    for table, df in tables.items():
        stats = limit_partitions(df).agg(
            F.count("*").alias("n_rows"),
            F.array(*map(F.count, df.columns)).alias("n_filled"),
            F.array(*map(distinct_sketch, df.columns)).alias("sketch"),
            F.lit(df.columns).alias("column_name"),
        )
        per_column = F.inline(F.arrays_zip("column_name", "n_filled", "sketch"))
        profiles.append(
            stats.select(F.lit(table).alias("table_name"), "n_rows", per_column)
        )
    return reduce(DataFrame.unionByName, profiles).select(
        "table_name",
        "column_name",
        "n_rows",
        (F.col("n_rows") - F.col("n_filled")).alias("n_null"),
        F.hll_sketch_estimate("sketch").alias("n_distinct"),
    )


def infer_fields(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Infer a common type for the values of every top-level key in each feed's ``json_text``."""
    lines = reduce(
        DataFrame.unionByName,
        (
            df.select(F.lit(feed).alias("feed"), "json_text")
            for feed, df in feeds.items()
        ),
    )
    type_counts = (
        with_json_objects(lines, "objects", F.col("json_text"), in_array=False)
        .select("feed", F.explode(F.get("objects", 0)).alias("field_name", "value"))
        .groupBy(
            "feed", "field_name", F.schema_of_variant("value").alias("variant_type")
        )
        .count()
        .withColumn("kind", get_json_type(F.col("variant_type")))
    )
    inferred_type = (
        F.when(F.min("kind") == F.max("kind"), F.max("kind"))
        .when(F.every(F.col("kind").isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return type_counts.groupBy("feed", "field_name").agg(
        inferred_type.alias("inferred_type"),
        F.sum(F.when(F.isnotnull("kind"), F.col("count")).otherwise(0)).alias(
            "n_filled"
        ),
    )
