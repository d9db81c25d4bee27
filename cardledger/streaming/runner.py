"""Run streaming queries that write to the warehouse with exactly-once semantics.

Spark replays the last micro-batch after an interruption. To make writes idempotent, each one
carries its ``Batch``, and tables skip batches that have already been committed.
"""

import contextlib
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardledger.sources.warehouse import Batch, Warehouse

# Each state partition writes a file per micro-batch, so use few partitions for small state.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}
# Use RocksDB to keep unbounded state off-heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted file system, the default checkpoint manager spawns several processes per rename.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}

_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame and its batch handler. ``name`` determines the checkpoint location."""

    name: str
    rows: DataFrame
    store: Callable[[DataFrame, Batch], None]
    output_mode: str = "append"
    settings: Mapping[str, str] | None = None


def _make_idempotent_writer(
    warehouse: Warehouse, table: str, write_batch: Callable[[DataFrame, Batch], None]
) -> Callable[[DataFrame, Batch], None]:
    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if warehouse.has_taken(table, batch):
            # Spark commits streaming state only if the batch is evaluated, so run a no-op write.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch)

    return process_batch


def build_append_flow(warehouse: Warehouse, table: str, stream_df: DataFrame) -> Flow:
    """Build a flow that appends the stream's rows to a table."""

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        warehouse.append(table, batch_df, batch)

    return Flow(
        table, stream_df, _make_idempotent_writer(warehouse, table, append_batch)
    )


def build_upsert_flow(
    warehouse: Warehouse,
    table: str,
    totals_df: DataFrame,
    key_cols: Sequence[str],
    settings: Mapping[str, str] | None = SMALL_STATE_SETTINGS,
) -> Flow:
    """Build a flow that syncs a table with a streaming aggregation by upserting changed groups."""

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        warehouse.upsert(table, batch_df, batch, key_cols)

    return Flow(
        table,
        totals_df,
        _make_idempotent_writer(warehouse, table, upsert_batch),
        "update",
        settings,
    )


@contextlib.contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup and keeps its copy."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start(warehouse: Warehouse, flow: Flow, every: str | None = None) -> StreamingQuery:
    """Start a flow from its checkpoint. See ``run`` for ``every``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it changes exactly when batch IDs reset.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        flow.store(batch_df, Batch(f"{flow.name}/{query_id}", batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        flow.rows.writeStream.foreachBatch(process_batch)
        .outputMode(flow.output_mode)
        .option("checkpointLocation", warehouse.folder.path(f"checkpoints/{flow.name}"))
        .trigger(**trigger)
    )
    settings = dict(flow.settings or {})
    if warehouse.folder.location.startswith("file:"):
        settings |= _MOUNTED_CHECKPOINT_SETTINGS
    with _STREAM_START_LOCK, _override_settings(warehouse.spark, settings):
        return writer.start()


def run(warehouse: Warehouse, flows: Sequence[Flow], every: str | None = None) -> None:
    """Run flows concurrently until all available input has been processed.

    If ``every`` is a trigger interval such as ``"1 minute"``, keep polling for input instead. If
    one flow fails, the others are stopped and its error is raised.
    """
    queries: list[StreamingQuery] = []
    try:
        for flow in flows:
            queries.append(start(warehouse, flow, every))
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
    for flow in flows:
        if not warehouse.folder.names(f"checkpoints/{flow.name}/commits"):
            # No input files yet. Write an empty batch so the tables exist for downstream readers.
            flow.store(
                warehouse.spark.createDataFrame([], flow.rows.schema),
                Batch(flow.name, 0),
            )
