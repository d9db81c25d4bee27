"""Warehouse table names, and storage layouts for the large tables."""

from cardledger.schemas import MONTH_COLUMNS
from cardledger.sources.warehouse import Layout

# Partition by month. Sorting by customer lets lookups skip most Parquet pages, and makes partial
# aggregation by customer or card more effective before the shuffle.
CREDIT_CARD_LAYOUT = Layout(partition_by=MONTH_COLUMNS, sort_by=("cust_ssn",))
STATEMENT_LAYOUT = Layout(partition_by=("bill_month",), sort_by=("cust_ssn",))
# Partition pruning lets each micro-batch read only the partitions containing its keys.
STANDING_TRANSACTION_LAYOUT = Layout(
    partition_by=("id_range",), sort_by=("transaction_id",)
)
RUNNING_BILL_LAYOUT = Layout(partition_by=("bill_month",), sort_by=("credit_card_no",))

# Loaded and cleansed.
CUSTOMER = "customer"
BRANCH = "branch"
CREDIT_CARD = "credit_card"
LOAN_APPLICATION = "loan_application"

# Raw source data, typed but not cleansed.
CREDIT_DELIVERY = "credit_delivery"
CUSTOMER_DELIVERY = "customer_delivery"
CUSTOMER_RECORD = "customer_record"
CUSTOMER_CURRENT_RECORD = "customer_current_record"
LOAN_RESPONSE = "loan_response"

# Validation results and logs.
VALID_CUSTOMER = "valid_customer"
VALID_BRANCH = "valid_branch"
VALID_TRANSACTION = "valid_transaction"
ACCEPTED_TRANSACTION = "accepted_transaction"
RECONCILIATION = "reconciliation"
VALID_REQUEST = "valid_request"
CUSTOMER_EDIT = "customer_edit"
MERGED_CREDIT_FEED = "merged_credit_feed"
MERGED_CUSTOMER_FEED = "merged_customer_feed"

# Published reports.
CUSTOMER_HISTORY = "customer_history"
DASHBOARD = "dashboard"
STATEMENT = "statement"
UNBILLED_TRANSACTION = "unbilled_transaction"

# Model results.
ELIGIBILITY_MODEL = "eligibility_model"
ELIGIBILITY_QUALITY = "eligibility_quality"
LOAN_AMOUNT_QUALITY = "loan_amount_quality"
SEGMENT = "segment"

# Maintained by streaming queries.
BLANK_CREDIT_LINES = "blank_credit_lines"
DISTINCT_TRANSACTION = "distinct_transaction"
DAILY_TYPE_TOTAL = "daily_type_total"
UNTIMELY_TRANSACTION = "untimely_transaction"
STATE_TYPE_TOTAL = "state_type_total"
STANDING_TRANSACTION = "standing_transaction"
RUNNING_BILL = "running_bill"
STREAMED_CUSTOMER_EDIT = "streamed_customer_edit"
COHORT_RATE = "cohort_rate"
LOAN_DECISION = "loan_decision"
