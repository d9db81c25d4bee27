"""Helpers that keep the cost of merging sketches independent of data size."""

from pyspark.sql import DataFrame

# An autoscaling cluster may have very few cores at planning time.
_MIN_CORES = 250


def limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to at most four partitions per core, assuming at least ``_MIN_CORES`` cores.

    Each task builds its own sketch, and all sketches are then merged. This makes the number of
    sketches scale with cluster size rather than data size.
    """
    return df.coalesce(
        4 * max(df.sparkSession.sparkContext.defaultParallelism, _MIN_CORES)
    )
