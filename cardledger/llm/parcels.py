"""Shuffle integer columns as compressed messages.

A Spark row costs about 30 bytes and a microsecond, which is too much overhead for every token of a
corpus. A message is a single row holding the data that a task has buffered for one shard.

With very many shards, messages would become tiny. Each task therefore sends to at most ``FAN_OUT``
destinations, each a range of shards, and relay stages merge and repartition those messages. This
keeps messages large at any scale, and the number of relay stages is logarithmic in the shard count.
"""

import contextlib
import itertools
import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import batches
from cardledger.llm.corpus import releasing_shuffles

SCHEMA = "shard long, kind long, columns array<binary>, span long"

# A relay doubles the shuffle cost, so it only pays off once messages shrink to about 1000 elements.
FAN_OUT = 2048
# Sentinel shard id for elements that should not be sent.
NO_SHARD = -1

_HEADER_FORMAT = "<qqq"
_RELAY_CHUNK_SIZE = 1 << 20
# Value counts at which a task flushes its buffer and at which a message bypasses the buffer.
_GATHERED, _LARGE = 1 << 24, 1 << 18
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class ShardMessage(NamedTuple):
    """Int64 columns addressed to a shard. Each shard receives its messages ordered by ``kind``.

    If ``span`` covers several shards, an extra last column holds each element's zero-based shard
    offset within the span.
    """

    shard: int
    kind: int
    columns: Sequence[np.ndarray]
    span: int = 1


@contextlib.contextmanager
def exchanging(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable early shuffle file cleanup and limit Arrow batches to a few megabytes."""
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    try:
        with releasing_shuffles(spark):
            yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_limit)


def _compress(values: np.ndarray) -> bytes:
    """Compress negative values, such as hashes, at full width and all others as byte planes."""
    max_code = int(values.max(initial=0)) + 1
    codes = np.maximum(values, -1).astype(np.min_scalar_type(max_code)) + 1
    planes = [
        (codes >> bits).astype(np.uint8) for bits in range(0, max_code.bit_length(), 8)
    ]
    negatives = values[codes == 0]
    codec = pa.Codec("zstd", 1)
    frames = (codec.compress(part, asbytes=True) for part in (negatives, *planes))
    return b"".join(
        [struct.pack(_HEADER_FORMAT, len(values), len(negatives), len(planes)), *frames]
    )


def _decompress(packed: bytes) -> np.ndarray:
    size, n_negatives, width = struct.unpack_from(_HEADER_FORMAT, packed)
    raw = pa.decompress(
        packed[struct.calcsize(_HEADER_FORMAT) :],
        8 * n_negatives + size * width,
        "zstd",
    )
    *lower_planes, top_plane = np.frombuffer(raw, np.uint8)[8 * n_negatives :].reshape(
        width, size
    )
    codes = top_plane.astype(np.min_scalar_type(256**width - 1))
    for plane in reversed(lower_planes):
        codes <<= 8
        codes |= plane
    values = codes.astype(np.int64) - 1
    if n_negatives:
        values[np.flatnonzero(codes == 0)] = np.frombuffer(raw, np.int64, n_negatives)
    return values


def argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    """Return a stable argsort by shard, omitting ``NO_SHARD``. This is also the delivery order."""
    sort_keys = (shards - NO_SHARD).astype(
        np.min_scalar_type(shards.max(initial=0) - NO_SHARD)
    )
    return np.argsort(sort_keys, kind="stable")[
        len(sort_keys) - np.count_nonzero(sort_keys) :
    ]


def _initial_shard_span(n_shards: int) -> int:
    """Return the number of shards per first-hop destination, balancing fan-out across hops."""
    n_hops = next(n for n in itertools.count(1) if FAN_OUT**n >= n_shards)
    n_destinations = min(math.ceil(n_shards ** (1 / n_hops)), FAN_OUT)
    return math.ceil(n_shards / n_destinations)


def partition_by_shard(
    shards: np.ndarray, n_shards: int, kind: int, columns: Sequence[np.ndarray]
) -> Iterator[ShardMessage]:
    """Partition the columns into messages that ``map_shards`` routes to each element's shard."""
    span = _initial_shard_span(n_shards)
    if span > 1:
        shards, columns = shards // span, [*columns, shards % span]
    order = argsort_by_shard(shards)
    shards, *columns = (column.take(order) for column in (shards, *columns))
    for start, stop in itertools.pairwise(
        [*batches.run_starts(shards).tolist(), len(shards)]
    ):
        yield ShardMessage(
            int(shards[start]) * span,
            kind,
            [part[start:stop] for part in columns],
            span,
        )


def concat_messages(messages: Iterable[ShardMessage]) -> list[np.ndarray]:
    """Concatenate the corresponding columns of the messages."""
    return [
        np.concatenate(parts)
        for parts in zip(*(message.columns for message in messages))
    ]


def concat_in_chunks(
    messages: Iterable[ShardMessage], size: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate message columns into chunks of about ``size`` elements."""
    buffer, n_buffered = [], 0
    for message in messages:
        buffer.append(message)
        n_buffered += len(message.columns[0])
        if n_buffered >= size:
            columns = concat_messages(buffer)
            buffer = []
            n_buffered = 0
            yield columns
    if buffer:
        yield concat_messages(buffer)


def _coalesce_messages(messages: Iterable[ShardMessage]) -> Iterator[ShardMessage]:
    buffers, buffered_size = {}, 0

    def flush() -> Iterator[ShardMessage]:
        while buffers:
            _, group = buffers.popitem()
            yield group[0]._replace(columns=concat_messages(group))

    for message in messages:
        size = sum(map(len, message.columns))
        if size >= _LARGE:
            yield message
        else:
            buffers.setdefault((message.shard, message.kind, message.span), []).append(
                message
            )
        # Count large messages too, since buffered ones may share their arrays. Add object overhead.
        buffered_size += size + 100
        if buffered_size >= _GATHERED:
            yield from flush()
            buffered_size = 0
    yield from flush()


def to_batches(messages: Iterable[ShardMessage]) -> Iterator[pa.RecordBatch]:
    """Serialize messages to ``SCHEMA`` rows, coalescing small ones by destination and kind."""
    rows, n_bytes = [], 0
    for message in _coalesce_messages(messages):
        rows.append(
            message._asdict() | {"columns": list(map(_compress, message.columns))}
        )
        n_bytes += sum(map(len, rows[-1]["columns"]))
        if n_bytes >= batches.CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def from_batches(record_batches: Iterable[pa.RecordBatch]) -> Iterator[ShardMessage]:
    """Deserialize messages from ``SCHEMA`` rows."""
    for batch in record_batches:
        headers = (batch[name].to_pylist() for name in ("shard", "kind", "span"))
        for shard, kind, span, columns in zip(*headers, batch["columns"]):
            yield ShardMessage(
                shard, kind, list(map(_decompress, columns.as_py())), span
            )


def _relay(messages: Iterator[ShardMessage]) -> Iterator[ShardMessage]:
    for (first_shard, kind, span), group in itertools.groupby(
        messages, lambda m: (*m[:2], m.span)
    ):
        if span == 1:
            yield from group
            continue
        for *columns, shards in concat_in_chunks(group, _RELAY_CHUNK_SIZE):
            for message in partition_by_shard(shards, span, kind, columns):
                yield message._replace(shard=first_shard + message.shard)


def map_shards(
    messages: DataFrame,
    n_shards: int,
    process_shard: Callable[[int, Iterator[ShardMessage]], Iterable[ShardMessage]],
    stored: DataFrame | None = None,
    light: bool = False,
    n_active_shards: int | None = None,
) -> DataFrame:
    """Call ``process_shard`` on each shard and its messages in turn; return the output messages.

    ``messages`` may come from ``partition_by_shard``. Each ``stored`` message targets a single
    shard and skips the relay stages. Fewer tasks are launched if the workload is ``light``, or if
    only ``n_active_shards`` consecutive shards have messages.
    """

    def relay_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return to_batches(_relay(from_batches(record_batches)))

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        by_shard = itertools.groupby(
            from_batches(record_batches), lambda message: message.shard
        )
        yield from to_batches(
            itertools.chain.from_iterable(itertools.starmap(process_shard, by_shard))
        )
        pa.default_memory_pool().release_unused()

    span = n_shards
    while (span := _initial_shard_span(span)) > 1:
        # Rebalancing splits each span's messages across as many tasks as their size requires.
        rebalanced = messages.hint("rebalance", "shard").sortWithinPartitions(
            "shard", "kind", "span"
        )
        messages = rebalanced.mapInArrow(relay_partition, SCHEMA)
    # Starting a Python task costs about half as much as processing a full shard.
    shards_per_core = math.ceil(
        n_shards / messages.sparkSession.sparkContext.defaultParallelism
    )
    n_tasks = math.ceil(
        (n_active_shards or n_shards) / min(shards_per_core, 16 if light else 4)
    )
    partitioned = (
        messages if stored is None else messages.union(stored)
    ).repartitionById(n_tasks, (F.col("shard") % n_tasks).cast("int"))
    return partitioned.sortWithinPartitions("shard", "kind").mapInArrow(
        process_partition, SCHEMA
    )


def write_messages(messages: DataFrame, path: str) -> None:
    """Write messages to Parquet, partitioned by kind.

    Messages are large and already compressed, so row groups are kept small.
    """
    options = {
        "compression": "none",
        "parquet.enable.dictionary": "false",
        "parquet.column.statistics.enabled": "false",
        "parquet.page.size.row.check.min": "1",
        "parquet.block.size": str(1 << 24),
    }
    messages.write.options(**options).partitionBy("kind").parquet(path)
