"""Data access layer for the bank's raw inputs and cleansed tables."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import tables
from cardledger.operators.rejections import accepted
from cardledger.parameters import ParameterError
from cardledger.plans import curate, loan_pages
from cardledger.schemas import CUSTOMER_RECORD, LOAN_RECORD
from cardledger.sources.inputs import read_input, stream_input
from cardledger.sources.jdbc import Database, scan_table
from cardledger.sources.warehouse import Warehouse

# Location of the cleansed tables: a warehouse directory, a database, or None if not yet stored.
Store = str | Database | None

LOAN_SOURCES = ("history", "endpoint", "both")

# Integer columns used to partition each table's JDBC read across connections.
_PARTITION_COLUMNS = {
    tables.CUSTOMER: ("ssn",),
    tables.BRANCH: ("branch_code",),
    tables.CREDIT_CARD: ("transaction_id", "cust_ssn"),
    tables.LOAN_APPLICATION: ("application_id", "record_no"),
}


def read_exported_table(
    spark: SparkSession, database: Database, table: str
) -> DataFrame:
    """Read one of the four cleansed tables over JDBC.

    The database collation may ignore case or trailing spaces, so string columns are wrapped in a
    no-op expression that blocks predicate pushdown. Numeric and date filters are still pushed down.
    """
    df = scan_table(spark, database, table, *_PARTITION_COLUMNS[table])

    def block_pushdown(name: str) -> Column:
        return F.substr(name, F.lit(1))

    return df.withColumns(
        {name: block_pushdown(name) for name, dtype in df.dtypes if dtype == "string"}
    )


class Bank:
    """Provides access to the raw inputs in ``data_dir`` and the cleansed tables.

    A cleansed table is read from the warehouse if it exists there, including all edits and merges
    since it was loaded. Otherwise it is derived from the raw inputs. If the warehouse is a
    database, cleansed tables are always read from it, with no fallback.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, warehouse: Store = None
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._database = warehouse if isinstance(warehouse, Database) else None
        self._location = None if self._database else warehouse

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse at the configured directory, or a new one if none was given."""
        return Warehouse(self._spark, self._location)

    def raw(self, table: str) -> DataFrame:
        """Read a raw input table."""
        return read_input(self._spark, self._data_dir, table)

    def stream(self, table: str) -> DataFrame:
        """Read a raw input table as a streaming DataFrame."""
        return stream_input(self._spark, self._data_dir, table)

    def _is_stored(self, table: str) -> bool:
        if self._database:
            return table in _PARTITION_COLUMNS
        return self._location is not None and self.warehouse.has(table)

    def _stored(self, table: str) -> DataFrame:
        if self._database:
            return read_exported_table(self._spark, self._database, table)
        return self.warehouse.read(table)

    def customer_records(self) -> DataFrame:
        """Return uncleansed customer records from merged deliveries, falling back to raw input."""
        if self._is_stored(tables.CUSTOMER_CURRENT_RECORD):
            return self._stored(tables.CUSTOMER_CURRENT_RECORD).select(*CUSTOMER_RECORD)
        return self.raw("card_customers")

    def customers(self) -> DataFrame:
        """Return the cleansed customers."""
        if self._is_stored(tables.CUSTOMER):
            return self._stored(tables.CUSTOMER)
        return curate.cleanse_customers(
            self.customer_records(), self.raw("bank_branches")
        )

    def current_customers(self) -> DataFrame:
        """Return one row per customer, for jobs that need only the name, state or ZIP code."""
        if self._is_stored(tables.CUSTOMER):
            return self._stored(tables.CUSTOMER)
        # Phone and email are the last tie-breakers, so they can be pruned from the scan and shuffle.
        return curate.get_latest_records(
            self.customer_records().drop("cust_phone", "cust_email")
        )

    def ssns(self) -> DataFrame:
        """Return the distinct customer SSNs."""
        if self._is_stored(tables.CUSTOMER):
            return self._stored(tables.CUSTOMER).select("ssn")
        return self.customer_records().select("ssn").distinct()

    def branches(self) -> DataFrame:
        """Return the cleansed branches."""
        if self._is_stored(tables.BRANCH):
            return self._stored(tables.BRANCH)
        return curate.cleanse_branches(self.raw("bank_branches"))

    def transactions(self) -> DataFrame:
        """Return the cleansed transactions."""
        if not self._is_stored(tables.CREDIT_CARD):
            return curate.cleanse_transactions(self.raw("card_transactions"))
        df = self._stored(tables.CREDIT_CARD)
        if self._database:
            return df.withColumns(
                {"txn_year": F.year("timeid"), "txn_month": F.month("timeid")}
            )
        return df

    def endpoint_loans(self) -> DataFrame:
        """Return the loan applications fetched from the endpoint, including their unknown keys."""
        if self._is_stored(tables.LOAN_APPLICATION):
            return self._stored(tables.LOAN_APPLICATION)
        return accepted(loan_pages.loan_applications(self.raw("loan_responses")))

    def loans(self, source: str = "history") -> DataFrame:
        """Return loan applications from ``history``, ``endpoint`` or ``both``.

        The two sources hold different applications. The result always has the history schema;
        ``submitted_at`` is null for endpoint rows because the endpoint does not provide it.
        """
        if source not in LOAN_SOURCES:
            raise ParameterError(f"the source must be one of {', '.join(LOAN_SOURCES)}")
        if source == "history":
            return self.raw("loan_applications")
        null_submitted_at = F.lit(None).cast("timestamp_ntz").alias("submitted_at")
        endpoint_df = self.endpoint_loans().select(*LOAN_RECORD, null_submitted_at)
        return (
            endpoint_df
            if source == "endpoint"
            else self.loans().unionByName(endpoint_df)
        )
