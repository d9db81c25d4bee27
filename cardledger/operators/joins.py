"""Joins between a large, possibly skewed table and a table with few rows per key.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
and never on the null-supplying side of an outer join. The lookup tables here are usually
deduplicated or aggregated first, so hot keys are salted explicitly.
"""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.operators.lineage import materialize
from cardledger.operators.sketches import limit_partitions

_SALT = "_salt"
# Salts are hash-partitioned, so several small buckets per partition balance better than one.
_SALTS_PER_PARTITION = 4
# Keys that share a counter with a hot key are also salted, growing a lookup by at most 1/16.
_COUNTERS_PER_SALT = 16


def fits_broadcast(lookup: DataFrame, copies: int = 1) -> bool:
    """Whether so many ``copies`` of ``lookup`` are within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark sizes a join as the product of its sides. Lookups are built with joins that do not
    multiply rows, so the total size of their inputs is used when that is smaller.
    """
    threshold = lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    plan = lookup._jdf.queryExecution().optimizedPlan()
    inputs = plan.collectLeaves()
    input_bytes = sum(
        inputs.apply(i).stats().sizeInBytes() for i in range(inputs.size())
    )
    return copies * min(plan.stats().sizeInBytes(), input_bytes) <= threshold


def _get_salt_count(df: DataFrame) -> int:
    return (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _SALTS_PER_PARTITION
    )


class _Salting:
    """Salts hot keys on one side of a join and replicates the other side's rows for each salt.

    ``counts`` holds the row count for each value of ``counter``. Salts are allocated by share of
    rows, and the shares sum to one, so fewer than ``_get_salt_count`` values are hot in any table.
    """

    def __init__(
        self, counts: DataFrame, counter: Column, salt_col: str = _SALT
    ) -> None:
        counts = counts.toDF("_counter", "count")
        n_salts = F.ceil(
            F.col("count")
            / counts.agg(F.sum("count")).scalar()
            * _get_salt_count(counts)
        )
        salt_counts = counts.select("_counter", n_salts.cast("int").alias("_n_salts"))
        self._hot = salt_counts.filter(F.col("_n_salts") > 1)
        self._counter = counter
        self._name = salt_col
        self._n_salts = F.coalesce("_n_salts", F.lit(1))

    @classmethod
    def sketched(
        cls, df: DataFrame, keys: Sequence[str], salt_col: str = _SALT
    ) -> Self:
        """Estimate key frequencies with a fixed-size hash sketch, without shuffling the keys."""
        counter = F.pmod(
            _hash_keys(df, keys), F.lit(_get_salt_count(df) * _COUNTERS_PER_SALT)
        )
        counts = (
            limit_partitions(df.select(counter.alias("_counter")))
            .groupBy("_counter")
            .count()
        )
        return cls(counts, counter, salt_col)

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(self._hot), self._counter.eqNullSafe(F.col("_counter")), "left"
        )
        return joined.select(*df.columns, salt.alias(self._name))

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row a salt derived from its input partition ID.

        Unlike a row hash, this also distributes exact duplicates; unlike a random salt, it is
        deterministic across task retries.
        """
        return self._with_salt(df, F.spark_partition_id() % self._n_salts)

    def copied(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        return self._with_salt(df, F.explode(F.sequence(F.lit(0), self._n_salts - 1)))


def _hash_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in ``df`` so both sides hash consistently."""
    return F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType.simpleString()) for key in keys)
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with a broadcast join if ``lookup`` is small, else a salted shuffle join.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    salting = _Salting.sketched(facts, keys)
    return (
        salting.spread(facts)
        .join(salting.copied(lookup), [*keys, _SALT], how)
        .drop(_SALT)
    )


def skewed_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, salting those that are hot on either or both sides."""
    salt_cols = ("_left_salt", "_right_salt")
    left_salts, right_salts = (
        _Salting.sketched(df, keys, c) for df, c in zip((left, right), salt_cols)
    )
    left, right = right_salts.copied(left_salts.spread(left)), left_salts.copied(
        right_salts.spread(right)
    )
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def prefilter_by_keys(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop facts whose keys are not in ``lookup``, if a broadcast semi join is possible.

    This is only an optimisation ahead of a join on those keys; a large ``lookup`` filters nothing.
    """
    lookup = lookup.select(*keys)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), "left_semi")
    return facts


def left_join_dimension(dimension: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Compute ``dimension LEFT JOIN facts`` in two scans of the facts, one reading only the key.

    A plain outer join could neither broadcast the dimension nor split a hot key.
    """
    if fits_broadcast(dimension):
        unmatched = dimension.join(facts.select(key).distinct(), key, "left_anti")
        return facts.join(F.broadcast(dimension), key).unionByName(
            unmatched, allowMissingColumns=True
        )
    # One materialized count identifies both hot keys and unmatched keys.
    key_counts = materialize(facts.groupBy(key).agg(F.count("*").alias("_n_facts")))
    salting = _Salting(key_counts, F.col(key))
    joined = salting.copied(dimension.join(key_counts, key, "left")).join(
        salting.spread(facts).withColumn("_is_fact", F.lit(True)), [key, _SALT], "left"
    )
    return joined.filter(F.col("_is_fact") | F.isnull("_n_facts")).drop(
        _SALT, "_is_fact", "_n_facts"
    )


def date_range_join(
    facts: DataFrame,
    ranges: DataFrame,
    key: str,
    date_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join on ``key`` where ``date_col`` is between ``start_col`` and ``end_col``, inclusive.

    Each range is binned by the months of the year it overlaps, at most twelve regardless of its
    length. A fact is then compared only with ranges that share its key and month.
    """
    start, end = F.col(start_col), F.col(end_col)
    month_diff = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    month_offsets = F.explode(F.sequence(F.lit(0), F.least(month_diff, F.lit(11))))
    binned_ranges = (
        ranges.filter(start <= end)
        .withColumn("_month", month_offsets)
        .withColumn("_month", F.month(F.add_months(start, "_month")))
    )
    facts = facts.withColumn("_month", F.month(date_col))
    if fits_broadcast(ranges, copies=12):
        candidates = facts.join(F.broadcast(binned_ranges), [key, "_month"])
    else:
        candidates = skewed_join(facts, binned_ranges, [key, "_month"])
    return candidates.filter(F.col(date_col).between(start, end)).drop("_month")


def as_of_join(
    facts: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Join each fact to the latest version of its key at or before its ``time_col``.

    ``versions`` must have at most one row per key and time. Unmatched facts get nulls.
    Both sides are sorted into one timeline per key and salt, and versions are forward-filled,
    so the cost does not grow with facts times versions.
    """
    value_columns = [name for name in versions.columns if name not in (key, time_col)]
    version_structs = versions.dropna(subset=[key, time_col]).select(
        key, time_col, F.struct(*value_columns).alias("_version")
    )
    salting = _Salting.sketched(facts, [key])
    timeline = salting.spread(facts).unionByName(
        salting.copied(version_structs), allowMissingColumns=True
    )
    timeline = timeline.withColumn("_is_fact", F.isnull("_version"))
    fill_window = (
        Window.partitionBy(key, _SALT)
        .orderBy(F.asc_nulls_first(time_col), "_is_fact")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_version", F.last("_version", ignorenulls=True).over(fill_window)
        )
        .filter("_is_fact")
        .select(*facts.columns, "_version.*")
    )
