"""Helpers for DataFrames with a ``rejection`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.schemas import REJECTION_COLUMN


def rejection(reason: Column, *details: Column | str) -> Column:
    """Build the ``rejection`` struct from a reason and its details; null if the reason is null."""
    return F.when(reason.isNotNull(), F.struct(reason.alias("reason"), *details)).alias(
        REJECTION_COLUMN
    )


def accepted(df: DataFrame) -> DataFrame:
    """Return the valid rows, without the ``rejection`` column."""
    return df.filter(F.isnull(REJECTION_COLUMN)).drop(REJECTION_COLUMN)


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``rejection``."""
    return df.filter(F.isnotnull(REJECTION_COLUMN))


def union_rejections(result: DataFrame, source: DataFrame) -> DataFrame:
    """Union ``result`` with the rejections from its ``source`` so both can be written at once."""
    return result.unionByName(
        rejected(source).select(REJECTION_COLUMN), allowMissingColumns=True
    )
