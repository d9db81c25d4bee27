"""Deterministic deduplication by key."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending_nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return the standard tie-break order: each column ascending, with nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column]
) -> DataFrame:
    """Keep the first row for each key according to ``order``.

    Spark applies the limit in every input task before the shuffle (``WindowGroupLimit``), so a hot
    key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def min_row_by(priority: Column, columns: Sequence[str]) -> Column:
    """Aggregate to the row with the lowest ``priority``, breaking ties as ``ascending_nulls_last``.

    The result is a struct with a field for each of ``columns``. Unlike ``deduplicate_by_key``, it
    can share a shuffle with other aggregates of the group.
    """
    fields = [priority.alias("_priority")]
    for name in columns:
        # Structs compare with nulls first, so precede each field with a flag that sorts nulls last.
        fields += [F.isnull(name).alias(f"_no_{name}"), F.col(name)]
    return F.min(F.struct(*fields))


def count_duplicates(df: DataFrame, count_col: str = "n_copies") -> DataFrame:
    """Return the distinct rows with their occurrence counts."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(count_col))


def expand_duplicates(
    df: DataFrame, count_col: str = "n_copies", per_task: int = 100_000
) -> DataFrame:
    """Invert ``count_duplicates``. Only rows with a count above ``per_task`` are shuffled."""
    n = F.col(count_col)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (
        df.filter(n > per_task)
        .withColumn("_first", F.explode(F.sequence(F.lit(0), n - 1, F.lit(per_task))))
        .repartition(n_partitions, *df.columns, "_first")
        .withColumn(count_col, F.least(n - F.col("_first"), F.lit(per_task)))
        .drop("_first")
    )
    exploded = F.explode(F.array_repeat(F.lit(0), n.cast("int")))
    return (
        df.filter(n <= per_task)
        .union(chunks)
        .withColumn(count_col, exploded)
        .drop(count_col)
    )
