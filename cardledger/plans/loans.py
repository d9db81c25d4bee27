"""Approval and rejection rates of loan applications."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.money import percentage
from cardledger.operators.windows import group_sum, sliced_window, sum_before

# Maps each outcome to its application status code.
STATUS_CODES = {"approved": "Y", "rejected": "N"}

COHORT_TRAITS = ("gender", "married", "self_employed", "education")


def has_outcome(outcome: str) -> Column:
    """Return a predicate for applications with the given outcome, ``approved`` or ``rejected``."""
    return F.col("application_status") == STATUS_CODES[outcome]


@dataclass(frozen=True)
class Cohort:
    """A group of applicants defined by field values, with a target outcome to measure."""

    name: str
    answers: Mapping[str, str]
    outcome: str

    def includes(self) -> Column:
        """Return a predicate for applications that belong to the cohort."""
        return reduce(
            and_, (F.col(field) == value for field, value in self.answers.items())
        )


SELF_EMPLOYED = Cohort("self_employed", {"self_employed": "Yes"}, "approved")
MARRIED_MEN = Cohort("married_male", {"married": "Yes", "gender": "Male"}, "rejected")


def _count_outcome(outcome: str) -> Column:
    return F.count_if(has_outcome(outcome)).alias(f"n_{outcome}")


def share_of(outcome: str) -> Column:
    """Compute ``pct_<outcome>``: ``n_<outcome>`` as a percentage of ``n_applications``."""
    return percentage(F.col(f"n_{outcome}"), F.col("n_applications")).alias(
        f"pct_{outcome}"
    )


def compute_outcome_share(applications: DataFrame, cohort: Cohort) -> DataFrame:
    """Summarise a cohort in one row: its target outcome versus all others, including undecided."""
    counts = applications.filter(cohort.includes()).agg(
        F.count("*").alias("n_applications"), _count_outcome(cohort.outcome)
    )
    other_count = F.col("n_applications") - F.col(f"n_{cohort.outcome}")
    return counts.withColumn("n_other", other_count).select(
        "*", share_of(cohort.outcome), share_of("other")
    )


def filter_by_cohort_outcome(applications: DataFrame, cohort: Cohort) -> DataFrame:
    """Return the cohort's applications that have its target outcome."""
    return applications.filter(cohort.includes() & has_outcome(cohort.outcome))


def compute_rates_by_cohort(applications: DataFrame) -> DataFrame:
    """Compute approval and rejection rates per combination of ``COHORT_TRAITS``, with subtotals.

    The cube expands each row sixteen times, so applications are pre-aggregated into counts.
    """
    base_counts = applications.groupBy(*COHORT_TRAITS).agg(
        F.count("*").alias("n_applications"), *map(_count_outcome, STATUS_CODES)
    )
    count_cols = ("n_applications", "n_approved", "n_rejected")
    grouped_by = F.concat_ws(
        ",", *(F.when(F.grouping(t) == 0, F.lit(t)) for t in COHORT_TRAITS)
    )
    cube = base_counts.cube(*COHORT_TRAITS).agg(
        grouped_by.alias("grouped_by"),
        *(F.sum(name).alias(name) for name in count_cols),
    )
    return cube.select(
        "grouped_by", *COHORT_TRAITS, *count_cols, *map(share_of, STATUS_CODES)
    )


def compute_rates_by_income_decile(applications: DataFrame) -> DataFrame:
    """Compute the approval rate per exact income decile. Equal incomes share a decile."""
    income_counts = (
        applications.filter(F.isnotnull("income"))
        .groupBy("income")
        .agg(F.count("*").alias("n_applications"), _count_outcome("approved"))
    )
    count_col = F.col("n_applications")
    cumulative_counts = sliced_window(
        income_counts,
        [],
        [F.asc("income")],
        n_below=sum_before(count_col),
        n_all=group_sum(count_col),
    )
    decile = (F.expr("(10 * n_below) div n_all") + 1).cast("int").alias("decile")
    deciles = cumulative_counts.groupBy(decile).agg(
        F.min("income").alias("min_income"),
        F.max("income").alias("max_income"),
        F.sum("n_applications").alias("n_applications"),
        F.sum("n_approved").alias("n_approved"),
    )
    return deciles.select("*", share_of("approved"))
