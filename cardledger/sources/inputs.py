"""Readers for the raw inputs: one Parquet file or directory per table, ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cardledger.schemas import RAW_TABLES, to_ddl

# Maximum files per micro-batch, so that a stream interrupted during a backlog loses little work.
FILES_PER_BATCH = 1000


def _get_schema(table: str) -> str:
    if table not in RAW_TABLES:
        raise LookupError(
            f"{table!r} is not an input; the inputs are {', '.join(RAW_TABLES)}"
        )
    return to_ddl(RAW_TABLES[table])


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw input table with its declared schema."""
    return spark.read.schema(_get_schema(table)).parquet(f"{data_dir}/{table}.parquet")


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Build a stream reader that processes every new file, regardless of its age.

    By default, Spark skips files modified over a week before the newest, such as late arrivals.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a raw input table as a stream that picks up new files as they arrive."""
    reader = build_file_stream_reader(spark, files_per_batch).schema(_get_schema(table))
    # Use a glob, which can also match a single file; a plain path must be a directory.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")
