"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

import atexit
import contextlib
import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from cardledger.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@functools.cache
def _get_local_temp_dir() -> str:
    """Return a temporary directory that is removed at process exit."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="cardledger-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return f"file:{temp_dir.name}"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_dir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _reserve_path(spark: SparkSession, prefix: str) -> tuple[str, Callable[[], None]]:
    """Reserve a unique path in the shared directory and return it with a cleanup callback."""
    folder = Folder(spark, get_shared_dir(spark))
    name = folder.reserve(prefix)

    def cleanup() -> None:
        # The JVM may already have shut down at exit, and a leftover table is harmless.
        with contextlib.suppress(Py4JError, OSError):
            folder.remove_if_own(name)

    return folder.path(name), cleanup


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a path like ``new_shared_path``, but delete its contents at process exit."""
    path, cleanup = _reserve_path(spark, prefix)
    atexit.register(cleanup)
    return path


def _write_checkpoint(rows: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """Write to the shared directory and return the reloaded DataFrame and a cleanup callback."""
    path, cleanup = _reserve_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), cleanup


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once and persist them in the shared directory until process exit.

    Uses Parquet rather than ``checkpoint()`` so that Spark has accurate size statistics for the
    result and can prune columns when reading it.
    """
    checkpointed, cleanup = _write_checkpoint(rows)
    atexit.register(cleanup)
    return checkpointed


@contextlib.contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up when the block exits, as long-running streams require."""
    checkpointed, cleanup = _write_checkpoint(rows)
    try:
        yield checkpointed
    finally:
        cleanup()
