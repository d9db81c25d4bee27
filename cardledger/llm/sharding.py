"""Uniform random shuffle into equal-sized shards, with a single exchange of the rows.

Follows Gustedt, "Efficient Sampling of Random Permutations" (2008). The number of rows each input
partition sends to each receiver is sampled from the hypergeometric distribution implied by a
uniform permutation. Each partition then permutes its rows and distributes them according to those
counts, and each receiver permutes its incoming rows. A receiver is a segment of a shard, so no task
needs a whole shard. The communication matrix is also sampled on the executors, using built-in
expressions.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.corpus import uniform, working_name
from cardledger.operators.lineage import materialize

# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_ROW_INDEX_BITS = 33
# Number of bisections between repartitions of the communication matrix.
_BISECTIONS_PER_STAGE = 5


def _is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a plain scan with deterministic partitioning and row order."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    is_file_scan = plan.nodeName() == "LogicalRelation" and bool(df.inputFiles())
    return is_file_scan or plan.nodeName() == "Range"


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many ``successes`` occur in ``draws`` from ``population``, without replacement.

    Uses the Gumbel-max trick: the outcome maximizing log probability plus Gumbel noise is an exact
    sample. Outcomes more than ``5 * sqrt(successes)`` from the mean are skipped, as their total
    probability is under 1e-21, far below the resolution of a random double.
    """
    mean = successes * (draws / population)
    radius = 5 * F.sqrt(successes)
    lower_bound = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - radius)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + radius))

    def make_state(log_weight: Column, best_score: Column, outcome: Column) -> Column:
        return F.struct(
            log_weight.alias("log_weight"),
            best_score.alias("best"),
            outcome.alias("outcome"),
        )

    def update_state(acc: Column, k: Column) -> Column:
        gumbel_score = acc["log_weight"] - F.log(-F.log(uniform(seed, k)))
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        return make_state(
            acc["log_weight"] + F.log(pmf_ratio),
            F.greatest(acc["best"], gumbel_score),
            F.when(gumbel_score > acc["best"], k).otherwise(acc["outcome"]),
        )

    initial_state = make_state(F.lit(0.0), F.lit(-math.inf), lower_bound)
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_state
    )["outcome"]


def _sample_multivariate_hypergeometric(
    sizes: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of items drawn from each group, given the group ``sizes``."""

    def make_state(population: Column, draws: Column, counts: Column) -> Column:
        return F.struct(
            population.alias("population"), draws.alias("drawn"), counts.alias("shares")
        )

    def sample_group(acc: Column, size: Column) -> Column:
        def update_state(count: Column) -> Column:
            counts = F.array_append(acc["shares"], count)
            return make_state(acc["population"] - size, acc["drawn"] - count, counts)

        group_seed = F.xxhash64(seed, acc["population"])
        count = sample_hypergeometric(acc["population"], size, acc["drawn"], group_seed)
        return F.transform(F.array(count), update_state)[0]

    initial_state = make_state(population, draws, F.array().cast("array<long>"))
    return F.aggregate(sizes, initial_state, sample_group)["shares"]


def _segment_offset(segment: Column, n_rows: int, n_segments: int) -> Column:
    """Return the start offset of a segment in the global permutation."""
    return F.call_function("div", segment.cast("long") * n_rows, F.lit(n_segments))


def sample_communication_matrix(
    partition_sizes: DataFrame, n_rows: int, n_segments: int, seed: int
) -> DataFrame:
    """Sample the communication matrix and return its nonzero cells as ``(part, segment, count)``.

    ``partition_sizes`` holds ``(part, count)`` rows whose counts sum to ``n_rows``. The segment
    range is bisected repeatedly. At each step, the rows for the first half are sampled without
    replacement from the rows that the partitions send to the whole range.
    """
    first = F.col("first")
    stop = F.col("stop")
    senders = F.col("senders")
    middle = F.shiftright(first + stop + 1, 1)
    first_offset, middle_offset, stop_offset = (
        _segment_offset(s, n_rows, n_segments) for s in (first, middle, stop)
    )
    first_half_counts = _sample_multivariate_hypergeometric(
        senders["count"],
        stop_offset - first_offset,
        middle_offset - first_offset,
        F.xxhash64(F.lit(seed), first, stop),
    )

    def build_half(start: Column, end: Column, is_first: bool) -> Column:
        def split_count(sender: Column, count: Column) -> Column:
            return sender.withField(
                "count", count if is_first else sender["count"] - count
            )

        active_senders = F.filter(
            F.zip_with(senders, "shares", split_count),
            lambda sender: sender["count"] > 0,
        )
        return F.struct(
            start.alias("first"), end.alias("stop"), active_senders.alias("senders")
        )

    halves = F.inline(
        F.array(build_half(first, middle, True), build_half(middle, stop, False))
    )
    spans = partition_sizes.agg(
        F.lit(0).alias("first"),
        F.lit(n_segments).alias("stop"),
        F.sort_array(F.collect_list(F.struct("part", "count"))).alias("senders"),
    )
    for depth in range((n_segments - 1).bit_length()):
        if depth and depth % _BISECTIONS_PER_STAGE == 0:
            spans = spans.repartition(1 << depth, "first")
        spans = spans.select(
            "*", F.explode(F.array(first_half_counts)).alias("shares")
        ).select(halves)
    return spans.select(first.alias("segment"), F.inline(senders))


def _compute_segment_ranges(matrix: DataFrame, bin_size: int) -> DataFrame:
    """Return the row range ``[start, stop)`` per partition and segment, once per bin it spans."""
    stop = F.sum("count").over(Window.partitionBy("part").orderBy("segment"))
    ranges = matrix.select(
        "part", "segment", (stop - F.col("count")).alias("start"), stop.alias("stop")
    )
    bins = F.sequence(
        F.floor(F.col("start") / bin_size), F.floor((F.col("stop") - 1) / bin_size)
    )
    return ranges.withColumn("stride", F.explode(bins))


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, a contiguous zero-based row index per shard.

    Shard sizes differ by at most one, and every permutation is equally likely. The result is
    deterministic for the same files, settings and seed, even with task retries. Any input other
    than a plain scan is materialized first so that it cannot change between passes.

    Column values are never inspected, so nulls, ties and duplicates need no special handling.
    Existing ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    df = df if _is_plain_scan(df) else materialize(df)
    partition_sizes = materialize(
        df.groupBy(F.spark_partition_id().alias("part")).count()
    )
    n_partitions, n_rows = partition_sizes.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    segments_per_shard = math.ceil(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) / n_shards
    )
    n_segments = n_shards * segments_per_shard
    # Size the range join bins to the average range, so each row is compared with about two ranges.
    bin_size = n_rows // max(n_partitions * n_segments, 1) + 1
    ranges = materialize(
        _compute_segment_ranges(
            sample_communication_matrix(partition_sizes, n_rows, n_segments, seed),
            bin_size,
        )
    )

    row_id_name, range_name, segment_name = map(
        working_name, ("ticket", "run", "segment")
    )
    row_id = F.col(row_id_name)
    row_range = F.col(range_name)
    segment = F.col(segment_name)
    permuted = (
        df.withColumn(row_id_name, F.monotonically_increasing_id())
        .sortWithinPartitions(F.xxhash64(F.lit(seed), F.lit("send"), row_id), row_id)
        .withColumn(row_id_name, F.monotonically_increasing_id())
    )
    row_index = row_id.bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    join_condition = [
        row_range["part"] == F.shiftright(row_id, _ROW_INDEX_BITS),
        row_range["stride"] == F.floor(row_index / bin_size),
        row_range["start"] <= row_index,
        row_range["stop"] > row_index,
    ]
    partitioned = (
        permuted.join(ranges.select(F.struct("*").alias(range_name)), join_condition)
        .withColumn(segment_name, row_range["segment"])
        .drop(range_name)
        .repartitionById(n_segments, segment)
    )
    segment_window = Window.partitionBy(segment).orderBy(
        F.xxhash64(F.lit(seed), F.lit("receive"), row_id), row_id
    )
    shard = F.floor(segment / segments_per_shard).cast("int")
    segment_start, shard_start = (
        _segment_offset(s, n_rows, n_segments)
        for s in (segment, shard * segments_per_shard)
    )
    slot = segment_start - shard_start + F.row_number().over(segment_window) - 1
    return partitioned.withColumns({"shard": shard, "slot": slot}).drop(
        row_id_name, segment_name
    )


def write_shards(df: DataFrame, path: str, n_shards: int, seed: int = 0) -> DataFrame:
    """Write ``shuffle_into_shards`` output as Parquet partitioned by shard, and read it back.

    ``path`` must not already exist. Empty shards have no partition directory.
    """
    sharded = shuffle_into_shards(df, n_shards, seed)
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return df.sparkSession.read.schema(sharded.schema).parquet(path)
