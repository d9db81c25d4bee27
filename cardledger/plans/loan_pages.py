"""Parse the loan endpoint's paginated JSON responses into loan applications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.json_text import get_typed_value, with_json_objects
from cardledger.operators.dedupe import deduplicate_by_key
from cardledger.operators.rejections import rejection
from cardledger.schemas import LOAN_RECORD, REJECTION_COLUMN
from cardledger.sources.http import is_success

# Maps each application column to its JSON key in the endpoint's response.
ENDPOINT_KEYS = {
    "application_id": "Application_ID",
    "gender": "Gender",
    "married": "Married",
    "dependents": "Dependents",
    "education": "Education",
    "self_employed": "Self_Employed",
    "income": "Income",
    "loan_amount": "Loan_Amount",
    "credit_history": "Credit_History",
    "application_status": "Application_Status",
}


def get_final_responses(responses: DataFrame) -> DataFrame:
    """Return each URL's latest successful response, or its latest failure if none succeeded."""
    successes_first = is_success(F.col("status_code")).desc()
    return deduplicate_by_key(
        responses, ["url"], [successes_first, F.desc("response_id")]
    )


def explode_page_records(
    responses: DataFrame, page_id: str = "response_id"
) -> DataFrame:
    """Explode pages into one row per application: ``page_id``, ``record_no`` and JSON ``record``.

    A failed response, or one whose body is not strictly a JSON array of objects, yields one row
    with a ``rejection`` instead. The body of a failed response is never parsed.
    """
    succeeded = is_success(F.col("status_code"))
    reason = F.when(~succeeded, "no_success").when(F.isnull("_page"), "malformed")
    return (
        with_json_objects(
            responses, "_page", F.when(succeeded, F.col("body")), in_array=True
        )
        .select(page_id, "_page", rejection(reason, "url", "status_code", "body"))
        .select(
            page_id,
            F.posexplode_outer("_page").alias("_index", "record"),
            REJECTION_COLUMN,
        )
        .filter(F.isnotnull("record") | F.isnotnull(REJECTION_COLUMN))
        .select(
            page_id,
            (F.col("_index") + 1).alias("record_no"),
            "record",
            REJECTION_COLUMN,
        )
    )


def parse_record_fields(strict_text: bool) -> list[Column]:
    """Parse known ``record`` fields into typed columns; non-integers in integer fields become null.

    A number in a string field becomes null with ``strict_text``, and is otherwise cast to string.
    """
    fields = []
    for name, sql_type in LOAN_RECORD.items():
        value = F.col("record")[ENDPOINT_KEYS[name]]
        lenient = sql_type == "string" and not strict_text
        fields.append(
            (
                value.cast("string") if lenient else get_typed_value(value, sql_type)
            ).alias(name)
        )
    return fields


def loan_applications(responses: DataFrame) -> DataFrame:
    """Build the loan table by running ``parse_applications`` on each URL's final response."""
    return parse_applications(get_final_responses(responses), "response_id")


def parse_applications(responses: DataFrame, page_id: str) -> DataFrame:
    """Parse responses into applications, with a rejection row per failed or malformed response.

    Keys outside the table schema are listed in ``extra_keys``, and preserved with their values
    as a JSON object in ``extra_fields``.
    """
    extras = F.map_filter("record", lambda key, _: ~key.isin(*ENDPOINT_KEYS.values()))
    records = explode_page_records(responses, page_id).withColumn("extras", extras)
    return records.select(
        page_id,
        "record_no",
        *parse_record_fields(strict_text=False),
        F.array_join(F.sort_array(F.map_keys("extras")), ",").alias("extra_keys"),
        F.when(F.size("extras") > 0, F.to_json("extras")).alias("extra_fields"),
        REJECTION_COLUMN,
    )
