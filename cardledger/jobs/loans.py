"""Reports on loan applications.

``source`` selects the applications to report on: ``history``, ``endpoint`` or ``both``.
"""

from pyspark.sql import DataFrame, SparkSession

from cardledger.bank import Bank, Store
from cardledger.operators.rejections import accepted
from cardledger.parameters import ParameterError
from cardledger.plans import loan_pages, loans


def self_employed_approval(
    spark: SparkSession, data_dir: str, warehouse: Store = None, source: str = "history"
) -> DataFrame:
    """Report the approval rate for self-employed applicants."""
    return loans.compute_outcome_share(
        Bank(spark, data_dir, warehouse).loans(source), loans.SELF_EMPLOYED
    )


def married_male_rejection(
    spark: SparkSession, data_dir: str, warehouse: Store = None, source: str = "history"
) -> DataFrame:
    """Report the rejection rate for married male applicants."""
    return loans.compute_outcome_share(
        Bank(spark, data_dir, warehouse).loans(source), loans.MARRIED_MEN
    )


def cohort_outcome_share(
    spark: SparkSession,
    data_dir: str,
    warehouse: Store = None,
    field: str = "education",
    answer: str = "Degree",
    outcome: str = "approved",
    source: str = "history",
) -> DataFrame:
    """Report the approval or rejection rate for the cohort where ``field`` equals ``answer``."""
    if outcome not in loans.STATUS_CODES:
        raise ParameterError(f"the outcome must be {' or '.join(loans.STATUS_CODES)}")
    cohort = loans.Cohort(field, {field: answer}, outcome)
    return loans.compute_outcome_share(
        Bank(spark, data_dir, warehouse).loans(source), cohort
    )


def list_approved_self_employed_loans(
    spark: SparkSession, data_dir: str, warehouse: Store = None, source: str = "history"
) -> DataFrame:
    """List approved applications from self-employed applicants."""
    applications_df = Bank(spark, data_dir, warehouse).loans(source)
    return loans.filter_by_cohort_outcome(applications_df, loans.SELF_EMPLOYED)


def loan_approval_by_cohort(
    spark: SparkSession, data_dir: str, warehouse: Store = None, source: str = "history"
) -> DataFrame:
    """Report rates by gender, marital status, self-employment and education, with all subtotals."""
    return loans.compute_rates_by_cohort(Bank(spark, data_dir, warehouse).loans(source))


def loan_approval_by_income(
    spark: SparkSession, data_dir: str, warehouse: Store = None, source: str = "history"
) -> DataFrame:
    """Report the approval rate in each income decile."""
    return loans.compute_rates_by_income_decile(
        Bank(spark, data_dir, warehouse).loans(source)
    )


def applications_ever_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the applications in all valid endpoint responses, including superseded responses."""
    df = accepted(
        loan_pages.explode_page_records(Bank(spark, data_dir).raw("loan_responses"))
    )
    return df.select(
        "response_id", "record_no", *loan_pages.parse_record_fields(strict_text=False)
    )
