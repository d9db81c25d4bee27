"""Read JSON-lines files with a declared schema.

Files are read as text and parsed afterwards, so that malformed lines can be quarantined with their
original text and source file, and so that batch and streaming reads share one parser.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.json_text import is_blank, with_json_record
from cardledger.operators.rejections import rejection
from cardledger.sources.inputs import FILES_PER_BATCH, build_file_stream_reader

# Overrides for JSON keys that differ from the upper-cased column name.
_SHORT_KEYS = {"txn_day": "DAY", "txn_month": "MONTH", "txn_year": "YEAR"}


def json_key(column: str) -> str:
    """Return the source JSON key for a column."""
    return _SHORT_KEYS.get(column, column.upper())


def _with_file_name(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("json_text"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_name, json_text)`` for each line of a file or all files under a directory."""
    return _with_file_name(spark.read.text(path, recursiveFileLookup=True))


def stream_lines(
    spark: SparkSession, directory: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Like ``read_lines``, but as a stream that picks up files as they land in the directory."""
    reader = build_file_stream_reader(spark, files_per_batch)
    return _with_file_name(reader.text(directory, recursiveFileLookup=True))


def parse_lines(
    lines: DataFrame, schema: Mapping[str, str], required_column: str | None = None
) -> DataFrame:
    """Parse ``json_text`` into the ``schema`` columns and a ``rejection``, skipping blank lines.

    A whole line is rejected unless it is a single JSON object that matches the declared types and
    has a non-null ``required_column``, if one is given. Missing keys become null, numbers in string
    fields are cast to strings, and unknown keys are ignored.
    """
    json_schema = {json_key(name): sql_type for name, sql_type in schema.items()}
    text = F.col("json_text")
    parsed = F.col("_record")
    reason = F.when(parsed.isNull(), "malformed")
    if required_column:
        reason = reason.when(
            parsed[json_key(required_column)].isNull(), f"no_{required_column}"
        )
    return with_json_record(
        lines.filter(~is_blank(text)), "_record", text, json_schema
    ).select(
        *(name for name in lines.columns if name != "json_text"),
        *(parsed[json_key(name)].alias(name) for name in schema),
        rejection(reason, "file_name", text),
    )


def read_records(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> DataFrame:
    """Read JSON-lines files into typed rows, setting ``rejection`` for malformed lines."""
    return parse_lines(read_lines(spark, path), schema).drop("file_name")
