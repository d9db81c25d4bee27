"""Score loan applications streamed from the API endpoint."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger import tables
from cardledger.models import eligibility
from cardledger.models.linear import LinearModel
from cardledger.plans.loan_pages import explode_page_records, parse_record_fields
from cardledger.schemas import REJECTION_COLUMN
from cardledger.sources.warehouse import Warehouse
from cardledger.streaming.runner import Flow, build_append_flow


def build_loan_decision_flows(
    warehouse: Warehouse, responses_df: DataFrame, model: LinearModel
) -> list[Flow]:
    """Build a flow that scores applications from valid pages and quarantines other responses."""
    applications_df = explode_page_records(responses_df).select(
        "response_id",
        "record_no",
        *parse_record_fields(strict_text=True),
        REJECTION_COLUMN
    )
    prediction_cols = (
        F.when(F.isnull(REJECTION_COLUMN), F.col(name)).alias(name)
        for name in ("approval_probability", "predicted_status")
    )
    decisions_df = eligibility.with_predictions(applications_df, model).select(
        "response_id", "record_no", "application_id", *prediction_cols, REJECTION_COLUMN
    )
    return [build_append_flow(warehouse, tables.LOAN_DECISION, decisions_df)]
