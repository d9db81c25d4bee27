"""Named Parquet tables with atomic commits.

Spark's overwrite mode clears a directory before writing to it, so a failure leaves a partial table
and a table cannot be overwritten while it is being read. Instead, each write goes to a new
directory and is committed by a small manifest listing the table's current directories::

    <table>/write=<number>-<id>/part=rows/[<partition directories>/]*.parquet
    <table>/write=<number>-<id>/part=quarantine/...
    <table>/_versions/<number>.json

Concurrent writers to a table are not supported. Superseded directories are deleted only if this run
wrote them; ``unused_folders`` lists the rest for external retention management.
"""

import dataclasses
import json
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardledger.operators.dedupe import deduplicate_by_key
from cardledger.operators.joins import lookup_join
from cardledger.operators.lineage import new_shared_path
from cardledger.schemas import REJECTION_COLUMN
from cardledger.sources.files import Folder

# Number of pending upserts on a table that triggers a merge.
MAX_PENDING_UPSERTS = 16
# Upserts are compacted into the base table once they reach this fraction of its size.
_COMPACTION_SHARE = 0.1
# Maximum lookup values pushed down as a scan filter. Larger lookups rely on the join alone.
_MAX_PARTITIONS = 5000
_MAX_PUSHED_KEYS = 200


class MissingTable(LookupError):
    """Raised when the requested table does not exist yet."""


class Batch(NamedTuple):
    """Identifies an input batch. Each batch of a source is committed to a table at most once."""

    source: str
    number: int

    def label(self) -> str:
        """Return the label used to tag the batch's rows."""
        return f"{self.source}/{self.number}"


class Layout(NamedTuple):
    """A table's partition columns and the sort order within each file."""

    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()


UNPARTITIONED = Layout()


@dataclasses.dataclass
class _Version:
    """Manifest for one table version. Directory paths are relative to the table root."""

    number: int = 0
    fields: dict[str, dict] = dataclasses.field(default_factory=dict)
    layout: Layout = UNPARTITIONED
    key: list[str] = dataclasses.field(default_factory=list)
    rows: list[str] = dataclasses.field(default_factory=list)
    upserts: list[str] = dataclasses.field(default_factory=list)
    quarantine: list[str] = dataclasses.field(default_factory=list)
    batches: dict[str, int] = dataclasses.field(default_factory=dict)

    def __post_init__(self) -> None:
        self.layout = Layout(*map(tuple, self.layout))

    def writes(self) -> set[str]:
        return {
            data_dir.split("/")[0]
            for data_dir in self.rows + self.upserts + self.quarantine
        }


class Warehouse:
    """Tables under one root directory, which defaults to a new path in shared storage."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, location or new_shared_path(spark, "warehouse"))

    def version(self, table: str) -> int:
        """Return the table's current version number, or 0 if it does not exist."""
        names = self.folder.names(f"{table}/_versions")
        numbers = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        return max(numbers, default=0)

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return self.version(table) > 0

    def has_taken(self, table: str, batch: Batch) -> bool:
        """Return whether the batch has already been committed to the table."""
        return self._current(table).batches.get(batch.source, -1) >= batch.number

    def read(self, table: str) -> DataFrame:
        """Read the table with any pending upserts applied."""
        version = self._existing(table)
        columns = [name for name in version.fields if name != REJECTION_COLUMN]
        base_df = self._scan(table, version, version.rows).select(*columns)
        if not version.upserts:
            return base_df
        upserts_df = self._latest_upserts(table, version)
        keys_df = upserts_df.select(F.struct(*version.key).alias("_key"))
        unchanged_df = base_df.join(
            keys_df, F.struct(*version.key) == F.col("_key"), "left_anti"
        )
        return unchanged_df.unionByName(upserts_df)

    def find(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Look up rows by key. The columns of ``keys_df`` must be the table's key columns.

        Only partitions containing the keys are scanned. Small key sets are joined without a
        shuffle, and very small ones are also pushed down so that Parquet can skip pages.
        """
        version = self._existing(table)
        key = keys_df.columns
        scan_df = self._scan(table, version, version.rows + version.upserts)
        for name in {key[0], *version.layout.partition_by} & set(key):
            limit = (
                _MAX_PARTITIONS
                if name in version.layout.partition_by
                else _MAX_PUSHED_KEYS
            )
            values = [
                value for (value,) in keys_df.select(name).distinct().take(limit + 1)
            ]
            if len(values) <= limit:
                scan_df = scan_df.filter(F.col(name).isin(values))
        matched_df = lookup_join(scan_df, keys_df.distinct(), key, "left_semi")
        latest_df = (
            deduplicate_by_key(matched_df, key, [F.desc("write")])
            if version.upserts
            else matched_df
        )
        return latest_df.select(*version.fields).drop(REJECTION_COLUMN)

    def quarantine(self, table: str) -> DataFrame:
        """Read the table's quarantined rows, each with its ``rejection``."""
        version = self._existing(table)
        return self._scan(table, version, version.quarantine).select(*version.fields)

    def with_quarantine(self, table: str) -> DataFrame:
        """Read the table's base rows together with its quarantined rows."""
        version = self._existing(table)
        return self._scan(table, version, version.rows + version.quarantine).select(
            *version.fields
        )

    def last_written(self, table: str) -> DataFrame:
        """Read only the rows from the table's latest write."""
        version = self._existing(table)
        data_dirs = version.rows + version.upserts
        latest_dirs = [
            path
            for path in data_dirs
            if path.startswith(_write_dir_name(version.number))
        ]
        return (
            self._scan(table, version, latest_dirs)
            .select(*version.fields)
            .drop(REJECTION_COLUMN)
        )

    def read_or_create(
        self,
        table: str,
        build_df: Callable[[], DataFrame],
        layout: Layout = UNPARTITIONED,
    ) -> DataFrame:
        """Read the table, creating it first if it does not exist."""
        if self.has(table):
            return self.read(table)
        return self.replace(table, build_df(), layout)

    def replace(
        self,
        table: str,
        df: DataFrame,
        layout: Layout = UNPARTITIONED,
        batch: Batch | None = None,
    ) -> DataFrame:
        """Create or overwrite the table and read it back. ``df`` may be derived from the table."""
        new_version = _Version(self.version(table), layout=layout)
        self._publish(table, df, new_version, new_version.rows, batch)
        return self.read(table)

    def rewrite(
        self, table: str, df: DataFrame, batch: Batch | None = None
    ) -> DataFrame:
        """Like ``replace``, but preserve the table's layout, quarantine and committed batch IDs."""
        version = self._existing(table)
        version.rows, version.upserts = [], []
        self._publish(table, df, version, version.rows, batch)
        return self.read(table)

    def replace_partitions(
        self, table: str, df: DataFrame, partitions: Iterable[Sequence[int]]
    ) -> DataFrame:
        """Overwrite the listed partitions with ``df``, which may leave some of them empty.

        Files in all other partitions are left untouched.
        """
        version = self._existing(table)
        partition_cols = version.layout.partition_by
        replaced_suffixes = tuple(
            "".join(
                f"/{name}={value}"
                for name, value in zip(partition_cols, values, strict=True)
            )
            for values in partitions
        )
        leaf_dirs = [
            leaf for path in version.rows for leaf in self._leaves(table, version, path)
        ]
        version.rows = [
            leaf for leaf in leaf_dirs if not leaf.endswith(replaced_suffixes)
        ]
        self._publish(table, df, version, version.rows)
        return self.read(table)

    def append(
        self, table: str, df: DataFrame, batch: Batch, layout: Layout = UNPARTITIONED
    ) -> None:
        """Append a batch to the table, unless it has already been committed.

        ``layout`` applies only when the table is created.
        """
        if self.has_taken(table, batch):
            return
        version = self._current(table)
        if not version.number:
            version.layout = layout
        self._publish(table, df, version, version.rows, batch)

    def upsert(
        self,
        table: str,
        df: DataFrame,
        batch: Batch,
        key: Sequence[str],
        layout: Layout = UNPARTITIONED,
    ) -> None:
        """Upsert one row per ``key``, unless the batch has already been committed.

        Only the given rows are written; they override older rows at read time (merge-on-read).
        Accumulated upserts are merged with each other, and the whole table is compacted only once
        they reach ``_COMPACTION_SHARE`` of its size.
        """
        if self.has_taken(table, batch):
            return
        version = self._current(table)
        version.key = list(key)
        if not version.number:
            version.layout = layout
        self._publish(
            table, df, version, version.upserts if version.rows else version.rows, batch
        )
        # Merge only after the write, because ``df`` may read files that merging deletes.
        if len(version.upserts) < MAX_PENDING_UPSERTS:
            return
        base_size, upsert_size = (
            sum(self.folder.size(f"{table}/{data_dir}") for data_dir in data_dirs)
            for data_dirs in (version.rows, version.upserts)
        )
        if upsert_size >= base_size * _COMPACTION_SHARE:
            self.compact(table)
        else:
            merged_df, version.upserts = self._latest_upserts(table, version), []
            self._publish(table, merged_df, version, version.upserts)

    def compact(self, table: str) -> None:
        """Compact the table's small writes into a single write."""
        self.rewrite(table, self.read(table).hint("rebalance"))

    def unused_folders(self, table: str) -> list[str]:
        """List orphaned directories left by superseded or incomplete writes from earlier runs."""
        write_dirs = {
            name for name in self.folder.names(table) if name.startswith("write=")
        }
        orphaned_dirs = write_dirs - self._current(table).writes()
        return [self.folder.path(f"{table}/{name}") for name in sorted(orphaned_dirs)]

    def _current(self, table: str) -> _Version:
        number = self.version(table)
        if not number:
            return _Version()
        return _Version(
            **json.loads(self.folder.read_text(_version_file(table, number)))
        )

    def _existing(self, table: str) -> _Version:
        version = self._current(table)
        if not version.number:
            raise MissingTable(f"there is no table {table} in {self.folder.location}")
        return version

    def _scan(
        self, table: str, version: _Version, data_dirs: Sequence[str]
    ) -> DataFrame:
        schema = StructType.fromJson({"fields": list(version.fields.values())})
        reader = self.spark.read.schema(schema).option(
            "basePath", self.folder.path(table)
        )
        return reader.parquet(
            *(self.folder.path(f"{table}/{data_dir}") for data_dir in data_dirs)
        )

    def _latest_upserts(self, table: str, version: _Version) -> DataFrame:
        upserts_df = self._scan(table, version, version.upserts)
        latest_df = deduplicate_by_key(upserts_df, version.key, [F.desc("write")])
        return latest_df.select(*version.fields).drop(REJECTION_COLUMN)

    def _leaves(self, table: str, version: _Version, path: str) -> list[str]:
        """List the leaf partition directories at or below ``path``."""
        if f"/{version.layout.partition_by[-1]}=" in path:
            return [path]
        subdirs = [name for name in self.folder.names(f"{table}/{path}") if "=" in name]
        return [
            leaf
            for name in subdirs
            for leaf in self._leaves(table, version, f"{path}/{name}")
        ]

    def _publish(
        self,
        table: str,
        df: DataFrame,
        version: _Version,
        data_dirs: list[str],
        batch: Batch | None = None,
    ) -> None:
        """Write ``df``, register it in ``data_dirs`` (a list in ``version``), and commit."""
        previous_version = self._current(table)
        write_dir = self.folder.reserve(
            f"{table}/{_write_dir_name(version.number + 1)}"
        )
        try:
            self._write(df, self.folder.path(write_dir), version.layout)
            if self.version(table) != version.number:
                raise RuntimeError(
                    f"another job changed table {table} during this write"
                )
        except Exception:
            self.folder.remove_if_own(write_dir)
            raise

        dir_name = write_dir.rpartition("/")[2]
        for part, part_dirs in (
            ("rows", data_dirs),
            ("quarantine", version.quarantine),
        ):
            if self.folder.exists(f"{write_dir}/part={part}"):
                part_dirs.append(f"{dir_name}/part={part}")
        version.number += 1
        version.fields |= {field.name: field.jsonValue() for field in df.schema}
        if batch:
            version.batches[batch.source] = batch.number
        manifest_json = json.dumps(dataclasses.asdict(version))
        self.folder.create_text(_version_file(table, version.number), manifest_json)

        self.folder.remove_if_own(_version_file(table, previous_version.number))
        for superseded_dir in (
            previous_version.writes() | {dir_name}
        ) - version.writes():
            self.folder.remove_if_own(f"{table}/{superseded_dir}")

    @staticmethod
    def _write(df: DataFrame, path: str, layout: Layout) -> None:
        """Write valid and rejected rows to separate directories in a single pass."""
        if {"write", "part"} & {name.lower() for name in df.columns}:
            raise ValueError(
                "the column names write and part are taken by the folder layout"
            )
        partition_cols = layout.partition_by
        if partition_cols:
            # Rebalance to avoid small files and to split skewed partitions across tasks.
            df = df.hint("rebalance", *partition_cols)
        if REJECTION_COLUMN in df.columns:
            part = F.when(F.isnull(REJECTION_COLUMN), "rows").otherwise("quarantine")
            df, partition_cols = df.withColumn("part", part), ("part", *partition_cols)
        else:
            path = f"{path}/part=rows"
        if layout.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *layout.sort_by)
        df.write.partitionBy(*partition_cols).parquet(path)


def _write_dir_name(number: int) -> str:
    return f"write={number:012d}"


def _version_file(table: str, number: int) -> str:
    return f"{table}/_versions/{number:012d}.json"
