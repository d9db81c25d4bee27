"""Parallel reads and writes of relational database tables over JDBC."""

import contextlib
import math
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WRITE_ATTEMPTS = 3
# A table is split into at most this many ranges per connection before large ones are salted.
_RANGES_PER_CONNECTION = 4


@dataclass(frozen=True)
class Database:
    """Database connection settings. ``options`` holds extra options for Spark's JDBC source.

    ``tables`` maps warehouse table names to database table names where they differ.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    max_connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict)
    tables: Mapping[str, str] = field(default_factory=dict)

    def name_of(self, table: str) -> str:
        """Return the database table name, validated because it is interpolated into SQL."""
        name = self.tables.get(table, table)
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
            raise ValueError(
                f"{name!r} is not a plain table name; choose the schema in the URL"
            )
        return name

    def properties(self) -> dict[str, str]:
        """Return the connection properties for Spark's JDBC reader and writer."""
        overrides = {"user": self.user, "password": self.password, **self.options}
        defaults = {"batchsize": "10000", "fetchsize": "10000"}
        return defaults | {
            name: value for name, value in overrides.items() if value is not None
        }


def _get_dialect(spark: SparkSession, database: Database):
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(database.url)


class _Transaction:
    """Runs SQL statements on a single connection from Spark's JDBC connection factory."""

    def __init__(self, spark: SparkSession, database: Database) -> None:
        self._jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        self._url = database.url
        self._properties = spark._jvm.PythonUtils.toScalaMap(database.properties())
        factory = _get_dialect(spark, database).createConnectionFactory(
            self._options("none")
        )
        self.connection = factory.apply(-1)

    def _options(self, table: str):
        return self._jdbc.JdbcOptionsInWrite(self._url, table, self._properties)

    def has(self, table: str) -> bool:
        return self._jdbc.JdbcUtils.tableExists(self.connection, self._options(table))

    def numbers(self, query: str) -> list[int]:
        """Run a single-row query and return its values as integers. Nulls are returned as 0."""
        with contextlib.closing(
            self.connection.createStatement().executeQuery(query)
        ) as result:
            result.next()
            return [
                result.getLong(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def renaming(self, old_name: str, new_name: str) -> str:
        if self._url.startswith(("jdbc:derby:", "jdbc:db2:")):
            return f"RENAME TABLE {old_name} TO {new_name}"
        return f"ALTER TABLE {old_name} RENAME TO {new_name}"

    def commit(self, *statements: str) -> None:
        self.connection.setAutoCommit(False)
        try:
            for statement in statements:
                self.connection.createStatement().executeUpdate(statement)
        except Exception:
            self.connection.rollback()
            raise
        self.connection.commit()


@contextlib.contextmanager
def _open_transaction(
    spark: SparkSession, database: Database
) -> Iterator[_Transaction]:
    transaction = _Transaction(spark, database)
    with contextlib.closing(transaction.connection):
        yield transaction


def _write_with_retry(rows: DataFrame, database: Database, table: str) -> None:
    """Write the rows to a new table, retrying if its row count does not match the source.

    A task that fails just after committing is retried by Spark and inserts duplicate rows.
    """
    expected_count = rows.count()
    # Force columns to be nullable, as a NOT NULL constraint could reject later changes.
    nullable = rows.select(
        *(F.when(F.isnotnull(c), F.col(c)).alias(c) for c in rows.columns)
    )
    repartitioned = nullable.repartition(database.max_connections)
    for _ in range(_WRITE_ATTEMPTS):
        repartitioned.write.jdbc(
            database.url, table, "overwrite", database.properties()
        )
        with _open_transaction(rows.sparkSession, database) as transaction:
            if transaction.numbers(f"SELECT COUNT(*) FROM {table}") == [expected_count]:
                return
    raise RuntimeError(
        f"table {table} did not match its source after {_WRITE_ATTEMPTS} attempts"
    )


@contextlib.contextmanager
def _stage_rows(
    rows: DataFrame, database: Database, staging: str
) -> Iterator[_Transaction]:
    """Load a staging table and yield a transaction. Drop the table on exit unless renamed."""
    try:
        _write_with_retry(rows, database, staging)
        with _open_transaction(rows.sparkSession, database) as transaction:
            yield transaction
    finally:
        with _open_transaction(rows.sparkSession, database) as transaction:
            if transaction.has(staging):
                transaction.commit(f"DROP TABLE {staging}")


def overwrite_table(rows: DataFrame, database: Database, table: str) -> None:
    """Create or replace a table, using at most ``max_connections`` concurrent connections.

    Rows are written to a staging table that is swapped in only once complete. A failed write
    therefore leaves the existing table intact, and ``rows`` can safely be read from that table.
    """
    table = database.name_of(table)
    suffix = uuid.uuid4().hex[:8]
    staging = f"{table}_new_{suffix}"
    backup = f"{table}_old_{suffix}"
    with _stage_rows(rows, database, staging) as transaction:
        statements = [transaction.renaming(staging, table)]
        if transaction.has(table):
            statements = [
                transaction.renaming(table, backup),
                *statements,
                f"DROP TABLE {backup}",
            ]
        transaction.commit(*statements)


def apply_changes(changes: DataFrame, database: Database, table: str, key: str) -> None:
    """Apply inserts, updates and deletes to a table in place, according to ``change_kind``.

    Changes are written to a staging table using up to ``max_connections`` connections, then merged
    in one transaction, so an interruption or task retry cannot cause partial or duplicate writes.
    """
    table = database.name_of(table)
    staging = f"{table}_changes_{uuid.uuid4().hex[:8]}"
    quote = _get_dialect(changes.sparkSession, database).quoteIdentifier
    columns, key = [
        quote(name) for name in changes.columns if name != "change_kind"
    ], quote(key)

    def build_select(change_kind: str, projection: str) -> str:
        return f"SELECT {projection} FROM {staging} WHERE {quote('change_kind')} LIKE '{change_kind}'"

    assignments = ", ".join(
        f"{name} = (SELECT {name} FROM {staging} WHERE {staging}.{key} = {table}.{key})"
        for name in columns
        if name != key
    )
    with _stage_rows(changes, database, staging) as transaction:
        transaction.commit(f"CREATE UNIQUE INDEX {staging}_key ON {staging} ({key})")
        transaction.commit(
            f"DELETE FROM {table} WHERE {key} IN ({build_select('deleted', key)})",
            f"UPDATE {table} SET {assignments} WHERE {key} IN ({build_select('updated', key)})",
            f"INSERT INTO {table} ({', '.join(columns)}) {build_select('inserted', ', '.join(columns))}",
        )


class _Range(NamedTuple):
    n_rows: int
    low: int
    high: int


def _compute_balanced_ranges(
    transaction: _Transaction, table: str, column: str, n_partitions: int
) -> list[_Range]:
    """Bisect a column's values into sorted ranges, targeting ``1/n_partitions`` of the rows each."""

    def query_range(condition: str) -> _Range:
        aggregates = f"COUNT(*), MIN({column}), MAX({column})"
        return _Range(
            *transaction.numbers(
                f"SELECT {aggregates} FROM {table} WHERE {column} {condition}"
            )
        )

    ranges = [query_range("IS NOT NULL")]
    target_rows = math.ceil(ranges[0].n_rows / n_partitions)
    for _ in range(_RANGES_PER_CONNECTION * n_partitions - 1):
        largest = max(
            (r for r in ranges if r.low < r.high and r.n_rows > target_rows),
            default=None,
        )
        if largest is None:
            break
        midpoint = (largest.low + largest.high) // 2
        ranges.remove(largest)
        ranges.append(query_range(f"BETWEEN {largest.low} AND {midpoint}"))
        ranges.append(query_range(f"BETWEEN {midpoint + 1} AND {largest.high}"))
    return sorted(ranges, key=lambda r: r.low)


def scan_table(
    spark: SparkSession,
    database: Database,
    table: str,
    partition_column: str,
    salt_column: str | None = None,
) -> DataFrame:
    """Read a table over ``max_connections`` connections, using the database's schema.

    The read is range-partitioned on the integer ``partition_column``, so each connection can use
    an index on it. Every row is read exactly once, including those with a null key. An optional
    integer ``salt_column`` further splits skewed keys. Filters and projections on the result are
    pushed down to the database.
    """
    table = database.name_of(table)
    n_partitions = database.max_connections
    quote = _get_dialect(spark, database).quoteIdentifier
    column = quote(partition_column)
    with _open_transaction(spark, database) as transaction:
        ranges = _compute_balanced_ranges(transaction, table, column, n_partitions)
    n_rows = sum(key_range.n_rows for key_range in ranges)

    # The predicates are contiguous and open-ended, so they also cover rows inserted later.
    predicates = [f"{column} IS NULL"]
    for index, key_range in enumerate(ranges):
        predicate = f"{column} >= {key_range.low}" if index else f"{column} IS NOT NULL"
        if index + 1 < len(ranges):
            predicate += f" AND {column} < {ranges[index + 1].low}"
        n_buckets = (
            round(key_range.n_rows * n_partitions / n_rows)
            if salt_column and n_rows
            else 1
        )
        if n_buckets > 1:
            salt = f"ABS(MOD(COALESCE({quote(salt_column)}, 0), {n_buckets}))"
            predicates += [
                f"{predicate} AND {salt} = {bucket}" for bucket in range(n_buckets)
            ]
        else:
            predicates.append(predicate)
    properties = database.properties()
    df = spark.read.jdbc(
        database.url, table, predicates=predicates, properties=properties
    )
    return df.coalesce(n_partitions)
