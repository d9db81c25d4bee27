"""Sorting, top-k and ranking operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.operators.joins import fits_broadcast
from cardledger.operators.lineage import materialize
from cardledger.operators.windows import row_number, sliced_window


def ranking_order(measure: str, key: str) -> list[Column]:
    """Return the ranking sort order: ``measure`` descending with nulls last, then ``key``."""
    return [F.desc_nulls_last(measure), F.asc(key)]


def sort_skew_safe(
    df: DataFrame, order: Sequence[Column], selective: bool = True
) -> DataFrame:
    """Sort by ``order``, breaking ties by input partition ID so equal rows can span tasks.

    A sort evaluates its input twice, once for sampling. The small output of a ``selective`` scan or
    join is therefore shuffled first, since rereading the shuffle is cheaper than recomputing it.
    """
    tagged = df.withColumn("_source", F.spark_partition_id())
    if selective:
        tagged = tagged.hint("rebalance")
    return tagged.orderBy(*order, "_source").drop("_source")


def top_key_by(measure: str, key: str) -> Column:
    """Aggregate to the smallest ``key`` among those with the highest non-null ``measure``."""
    value = F.col(measure)
    return F.min_by(key, F.when(value.isNotNull(), F.struct(-value, F.col(key))))


def _add_rank(
    df: DataFrame, order: Sequence[Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn("rank_no", F.row_number().over(window))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank_no``. Each task emits only its local top k."""
    return _add_rank(df.orderBy(*order).limit(k), order)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank_no``."""
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k > threshold:
        ranked = rank_all(df, order, group_cols)
    else:
        # Up to the threshold, Spark limits each group to k rows per task before the shuffle.
        ranked = _add_rank(df, order, group_cols)
    return ranked.filter(F.col("rank_no") <= k)


def rank_all(
    df: DataFrame, order: Sequence[Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a ``rank_no`` to every row according to ``order``.

    Only tables small enough to broadcast are ranked in a single task. Spark estimates an
    aggregate's size from its input, so a table that appears larger is materialized and rechecked.
    """
    if not fits_broadcast(df):
        df = materialize(df)
    if fits_broadcast(df):
        return _add_rank(df, order, group_cols)
    ranked = sliced_window(df, group_cols, order, rank_no=row_number())
    return ranked.withColumn("rank_no", F.col("rank_no").cast("int"))
