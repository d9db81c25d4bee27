"""Ad hoc queries for exploring and profiling raw inputs before they are loaded."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import parameters
from cardledger.operators.dedupe import ascending_nulls_last
from cardledger.operators.ranking import ranking_order, top_key_by, top_k
from cardledger.operators.tallies import (
    convert_cents_to_dollars,
    aggregate_transactions,
)
from cardledger.plans.spending import compute_totals_by
from cardledger.schemas import RAW_TABLES
from cardledger.sources.inputs import read_input


def count_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each input table."""
    count_dfs = (
        read_input(spark, data_dir, table).agg(
            F.lit(table).alias("table_name"), F.count("*").alias("n_rows")
        )
        for table in RAW_TABLES
    )
    return reduce(DataFrame.unionByName, count_dfs)


def get_first_rows(
    spark: SparkSession, data_dir: str, table: str = "card_transactions", n: int = 20
) -> DataFrame:
    """Return the first n rows of an input table, sorted by all columns for determinism."""
    n = parameters.validate_row_count(n)
    df = read_input(spark, data_dir, table)
    return df.orderBy(*ascending_nulls_last(df.columns)).limit(n)


def select_columns(
    spark: SparkSession,
    data_dir: str,
    table: str = "card_transactions",
    columns: Sequence[str] = ("transaction_id", "transaction_value < 0 AS is_refund"),
) -> DataFrame:
    """Select columns or SQL expressions from an input table."""
    return read_input(spark, data_dir, table).selectExpr(*columns)


def drop_columns(
    spark: SparkSession,
    data_dir: str,
    table: str = "card_transactions",
    columns: Sequence[str] = ("cust_ssn", "credit_card_no"),
) -> DataFrame:
    """Return an input table without the given columns, such as those containing PII."""
    df = read_input(spark, data_dir, table)
    # ``drop`` silently ignores unknown names, so a typo would leave the column in the output.
    if unknown_columns := sorted(set(columns) - set(df.columns)):
        raise parameters.ParameterError(
            f"{table} has no column {', '.join(unknown_columns)}"
        )
    return df.drop(*columns)


def filter_rows(
    spark: SparkSession,
    data_dir: str,
    table: str = "card_transactions",
    conditions: Sequence[str] = ("transaction_type=Gas", "txn_year=2024"),
) -> DataFrame:
    """Filter an input table to the rows that match every ``column=value`` condition."""
    df = read_input(spark, data_dir, table)
    for condition in conditions:
        column, separator, value = condition.partition("=")
        if not separator or column not in df.columns:
            raise parameters.ParameterError(
                f"write column=value, with a column of {table}"
            )
        df = df.filter(
            F.col(column) == F.lit(value).try_cast(df.schema[column].dataType)
        )
    return df


def get_distinct_rows(
    spark: SparkSession, data_dir: str, table: str = "card_customers"
) -> DataFrame:
    """Return an input table with exact duplicate rows removed."""
    return read_input(spark, data_dir, table).distinct()


def count_by(
    spark: SparkSession,
    data_dir: str,
    table: str = "card_transactions",
    keys: Sequence[str] = ("txn_year", "txn_month"),
) -> DataFrame:
    """Count an input table's rows by the grouping keys, excluding rows with a null key."""
    df = read_input(spark, data_dir, table).dropna(subset=list(keys))
    return df.groupBy(*keys).agg(F.count("*").alias("n_rows"))


def value_counts(
    spark: SparkSession,
    data_dir: str,
    table: str = "card_customers",
    column: str = "cust_state",
) -> DataFrame:
    """Count the occurrences of each non-null value in a column, most frequent first."""
    return count_by(spark, data_dir, table, [column]).orderBy(
        *ranking_order("n_rows", column)
    )


def compute_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum all transactions."""
    return convert_cents_to_dollars(
        aggregate_transactions(read_input(spark, data_dir, "card_transactions"))
    )


def compute_totals_by_key(
    spark: SparkSession, data_dir: str, key: str = "cust_ssn"
) -> DataFrame:
    """Count and sum transactions by a key column, excluding null keys."""
    return compute_totals_by(read_input(spark, data_dir, "card_transactions"), key)


def compute_totals_sorted_by_key(
    spark: SparkSession, data_dir: str, key: str = "branch_code"
) -> DataFrame:
    """Count and sum transactions by a key column, excluding null keys and sorting by key."""
    return compute_totals_by_key(spark, data_dir, key).orderBy(key)


def get_top_k_totals(
    spark: SparkSession, data_dir: str, key: str = "credit_card_no", k: int = 10
) -> DataFrame:
    """Rank the top k keys by total transaction value."""
    k = parameters.validate_row_count(k)
    return top_k(
        compute_totals_by_key(spark, data_dir, key),
        ranking_order("total_value", key),
        k,
    )


def get_largest_total(
    spark: SparkSession, data_dir: str, key: str = "branch_code"
) -> DataFrame:
    """Return the key with the highest total transaction value, along with that total."""
    return compute_totals_by_key(spark, data_dir, key).agg(
        top_key_by("total_value", key).alias(key),
        F.max("total_value").alias("total_value"),
    )


def inspect_json(spark: SparkSession, files: str) -> DataFrame:
    """Read JSON Lines files, inferring the schema from all records."""
    return spark.read.json(files, recursiveFileLookup=True)
