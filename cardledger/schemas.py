"""Schemas for the raw inputs and the cleansed tables."""

from collections.abc import Mapping

# Known transaction types, ordered and spelled as in the bank's reports.
TRANSACTION_TYPES = (
    "Education",
    "Entertainment",
    "Healthcare",
    "Grocery",
    "Test",
    "Gas",
    "Bills",
)

# One version of a customer's record.
CUSTOMER_RECORD = {
    "ssn": "bigint",
    "first_name": "string",
    "middle_name": "string",
    "last_name": "string",
    "credit_card_no": "string",
    "apt_no": "string",
    "street_name": "string",
    "cust_city": "string",
    "cust_state": "string",
    "cust_country": "string",
    "cust_zip": "string",
    "cust_phone": "bigint",
    "cust_email": "string",
    "last_updated": "string",
}

BRANCH_RECORD = {
    "branch_code": "bigint",
    "branch_name": "string",
    "branch_street": "string",
    "branch_city": "string",
    "branch_state": "string",
    "branch_zip": "bigint",
    "branch_phone": "string",
    "last_updated": "string",
}

# Raw transaction fields, excluding the arrival timestamp.
TRANSACTION_RECORD = {
    "transaction_id": "bigint",
    "txn_day": "bigint",
    "txn_month": "bigint",
    "txn_year": "bigint",
    "credit_card_no": "string",
    "cust_ssn": "bigint",
    "branch_code": "bigint",
    "transaction_type": "string",
    "transaction_value": "double",
}

# Fields provided by the loan applicant.
LOAN_FORM = {
    "gender": "string",
    "married": "string",
    "dependents": "string",
    "education": "string",
    "self_employed": "string",
    "income": "bigint",
    "loan_amount": "bigint",
    "credit_history": "bigint",
}

LOAN_RECORD = {"application_id": "bigint", **LOAN_FORM, "application_status": "string"}

_FEED_LINE = {"line_id": "bigint", "file_name": "string", "json_text": "string"}

RAW_TABLES = {
    "card_customers": CUSTOMER_RECORD,
    "bank_branches": BRANCH_RECORD,
    "card_transactions": {**TRANSACTION_RECORD, "received_at": "timestamp_ntz"},
    "loan_applications": {**LOAN_RECORD, "submitted_at": "timestamp_ntz"},
    "credit_feed": _FEED_LINE,
    "customer_feed": _FEED_LINE,
    "customer_edits": {
        "edit_id": "bigint",
        "ssn": "bigint",
        "column_name": "string",
        "new_value": "string",
        "edited_at": "timestamp_ntz",
    },
    "loan_responses": {
        "response_id": "bigint",
        "url": "string",
        "status_code": "int",
        "body": "string",
        "fetched_at": "timestamp_ntz",
    },
    "report_requests": {
        "request_id": "bigint",
        "report": "string",
        "zip_text": "string",
        "year_text": "string",
        "month_text": "string",
        "type_text": "string",
        "state_text": "string",
        "ssn_text": "string",
        "card_text": "string",
        "start_text": "string",
        "end_text": "string",
    },
}

CUSTOMER_COLUMNS = (
    "ssn",
    "first_name",
    "middle_name",
    "last_name",
    "credit_card_no",
    "full_street_address",
    "cust_city",
    "cust_state",
    "cust_country",
    "cust_zip",
    "cust_phone",
    "cust_email",
    "last_updated",
)

# Non-key columns of the cleansed customer table.
CUSTOMER_DETAILS = CUSTOMER_COLUMNS[1:]

TRANSACTION_COLUMNS = (
    "transaction_id",
    "timeid",
    "credit_card_no",
    "cust_ssn",
    "branch_code",
    "transaction_type",
    "transaction_value",
)

# Kept alongside ``timeid`` in cleansed transactions. Unlike a filter on the date alone, a filter on
# these enables row group skipping on the raw input and partition pruning on the stored table.
MONTH_COLUMNS = ("txn_year", "txn_month")

# Struct column holding the rejection reason; null for valid rows. The warehouse routes rejected
# rows to the target table's quarantine.
REJECTION_COLUMN = "rejection"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
