"""Jobs for customer lookup and entity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import parameters
from cardledger.bank import Bank, Store
from cardledger.plans import curate, edits, identity, listings, requests
from cardledger.schemas import CUSTOMER_COLUMNS


def find_customer(
    spark: SparkSession, data_dir: str, ssn: str, warehouse: Store = None
) -> DataFrame:
    """Look up a customer's account details by SSN."""
    ssn_filter = F.col("ssn") == parameters.ssn(ssn)
    return (
        Bank(spark, data_dir, warehouse)
        .customers()
        .filter(ssn_filter)
        .select(*CUSTOMER_COLUMNS)
    )


def get_customer_details(
    spark: SparkSession, data_dir: str, warehouse: Store = None
) -> DataFrame:
    """Return account details for every valid customer request in the queue."""
    bank = Bank(spark, data_dir, warehouse)
    return requests.requested_customers(bank.raw("report_requests"), bank.customers())


def identify_current_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each customer."""
    return curate.get_latest_records(Bank(spark, data_dir).raw("card_customers"))


def join_customer_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw customer records to branches on state."""
    read_raw = Bank(spark, data_dir).raw
    return listings.customers_with_state_branches(
        read_raw("card_customers").select("ssn", "cust_state", "last_updated"),
        read_raw("bank_branches").select(
            "branch_state", "branch_code", "branch_city", "branch_phone"
        ),
    ).drop("branch_state")


def group_customer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into households linked by shared addresses, emails and cards."""
    return identity.resolve_households(Bank(spark, data_dir).raw("card_customers"))


def match_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers enrolled under multiple SSNs, tolerating typos without matching relatives."""
    return identity.find_duplicate_people(Bank(spark, data_dir).raw("card_customers"))


def resolve_ssn_changes(
    spark: SparkSession, data_dir: str, warehouse: Store = None
) -> DataFrame:
    """Resolve chains of SSN changes to the final SSN, to trace transactions under former SSNs."""
    bank = Bank(spark, data_dir, warehouse)
    return edits.trace_ssn_changes(bank.raw("customer_edits"), bank.transactions())
