"""Corpus table schemas, and the word-splitting and column helpers shared by all operators."""

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the file or directory ``<table>.parquet`` using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, returning an empty array for null."""
    normalized = F.coalesce(text, F.lit(""))
    # Literal replacements and a single-character split are much faster than matching WORD_PATTERN.
    for whitespace in "\t\n\x0b\x0c\r":
        normalized = F.replace(normalized, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def assign_fold(id_col: str, n_folds: int) -> Column:
    """Assign a zero-based fold from the CRC-32 of the ID string, reproducible in other tools."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % n_folds


def uniform(*seeds: Column | str) -> Column:
    """Return a pseudorandom number in the open interval (0, 1), determined only by ``seeds``."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / float(1 << 52)


def working_name(purpose: str) -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"_{purpose}_{uuid.uuid4().hex[:12]}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields, replacing columns of the same name."""
    temp_col = working_name("fields")
    # Use explode because the optimiser inlines a projection at each use, but never a generator.
    df = df.select("*", F.explode(F.array(struct)).alias(temp_col))
    field_names = df.schema[temp_col].dataType.names
    return df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


@contextlib.contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each action instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
