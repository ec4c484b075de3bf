"""JDBC reads and upserts for relational databases."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Row, SparkSession

from growthwatch.errors import InvalidParameterError
from growthwatch.functions.dates import (
    is_in_period,
    from_local_timestamp,
    to_local_timestamp,
)
from growthwatch.settings import Period
from growthwatch.sources.key_ranges import (
    KeyRanges,
    build_planned_predicates,
    sql_literal,
)
from growthwatch.sources.schemas import EMPLOYEE_KEY, SCHEMAS, Schema, validate_schema

_JDBC_OPTIONS = {"fetchsize": "10000", "batchsize": "10000"}
# Split keys for range-partitioned reads. Tables not listed here use their first column.
SPLIT_KEYS = {
    "purchase_docs": ("doc_date", "company_id"),
    "sales_docs": ("doc_date", "company_id", "doc_id"),
    "employees": EMPLOYEE_KEY,
    "employee_leaves": EMPLOYEE_KEY,
}


def get_split_key_schema(
    table: str, split_by: Mapping[str, str | Sequence[str]]
) -> Schema:
    """Return the names and types of the columns used to range-partition a table."""
    split_columns = {**SPLIT_KEYS, **split_by}.get(table) or next(iter(SCHEMAS[table]))
    key_schema = {
        column: SCHEMAS[table].get(column)
        for column in (
            [split_columns] if isinstance(split_columns, str) else split_columns
        )
    }
    for column, data_type in key_schema.items():
        if data_type not in ("date", "int", "bigint", "string"):
            raise InvalidParameterError(
                f"{table} has no date, whole-number or text column {column} to be divided by"
            )
    return key_schema


def _get_jvm_timezone(spark: SparkSession) -> str | None:
    """Return the JVM's default time zone, or None if it is UTC.

    JDBC interprets wall-clock timestamps in this zone. For most databases Spark assumes UTC,
    which would shift every timestamp by the zone's offset on a non-UTC JVM.
    """
    timezone = spark._jvm.java.time.ZoneId.systemDefault().normalized().toString()
    return None if timezone == "Z" else timezone


def _build_key_condition(
    columns: Schema, keys: Sequence[str], left: str, right: str
) -> str:
    value_conditions = [f"{left}.{key} = {right}.{key}" for key in keys]
    # SQL comparisons may ignore trailing spaces, so also compare the lengths of string keys.
    length_conditions = [
        f"LENGTH({left}.{key}) = LENGTH({right}.{key})"
        for key in keys
        if columns[key] == "string"
    ]
    return " AND ".join(value_conditions + length_conditions)


def _fetch_first_column(cursor: JavaObject, query: str) -> Iterator[str]:
    """Lazily yield a query's first column as strings. The next query on the cursor invalidates the iterator."""
    result_set = cursor.executeQuery(query)
    while result_set.next():
        yield result_set.getString(1)


def _build_upsert_statements(
    target: str,
    staging: str,
    columns: Schema,
    keys: Sequence[str],
    update_columns: Sequence[str],
) -> Iterator[str]:
    """Yield the SQL to upsert from a staging table. Avoids MERGE, which skips check constraints in Derby."""
    key_condition = partial(_build_key_condition, columns, keys)
    if update_columns:
        match_clause = (
            f"FROM {staging} incoming WHERE {key_condition('incoming', 'known')}"
        )
        assignments = ", ".join(
            f"{column} = (SELECT incoming.{column} {match_clause})"
            for column in update_columns
        )
        yield f"UPDATE {target} known SET {assignments} WHERE EXISTS (SELECT 1 {match_clause})"
    yield (
        f"INSERT INTO {target} ({', '.join(columns)}) SELECT {', '.join(columns)} FROM {staging} incoming "
        f"WHERE NOT EXISTS (SELECT 1 FROM {target} known WHERE {key_condition('known', 'incoming')})"
    )


@dataclass(frozen=True)
class Database:
    """A JDBC database client. The driver JAR must be on Spark's classpath.

    Attributes:
        url: JDBC URL.
        properties: Connection properties such as `user` and `password`, plus any Spark JDBC options.
        tables: Mapping of logical to physical table names, where they differ. For reads, a value can
            also be an aliased subquery that renames and casts columns.
        connections: Maximum number of concurrent connections per read or write.
        split_by: Per-table date, integer or string column(s) used to range-partition reads across
            connections. Use the leading columns of one of the table's indexes.
        range_plan: Output folder of `read_range_plan`. Tables in the plan use its partition boundaries.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    tables: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    split_by: Mapping[str, str | Sequence[str]] = field(default_factory=dict)
    range_plan: str | None = None

    def name_of(self, table: str) -> str:
        """Return the physical name of a logical table."""
        return self.tables.get(table, table)

    def has_table(self, spark: SparkSession, table: str) -> bool:
        if table in self.tables:
            return True
        with self._connection(spark) as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            with closing(metadata.getTables(None, None, stored_name, None)) as matches:
                return matches.next()

    def read(
        self, spark: SparkSession, table: str, period: Period | None = None
    ) -> DataFrame:
        """Read a table, partitioned evenly across connections, and validate its schema.

        If `period` is given, the date filter is pushed down and only matching documents are partitioned.
        """
        unpartitioned_df = self._scan(spark, table)
        df = (
            self._scan(spark, table, predicates)
            if (predicates := self.key_ranges(spark, table, period))
            else unpartitioned_df
        )
        return df.filter(is_in_period(period)) if period else df

    def key_ranges(
        self, spark: SparkSession, table: str, period: Period | None = None
    ) -> list[str]:
        """Return one predicate per JDBC partition, or an empty list for a single-partition read."""
        key_schema = get_split_key_schema(table, self.split_by)
        date_bounds = (
            [sql_literal(str(day), "date") for day in (period.start, period.end)]
            if period
            else []
        )
        date_filters = [
            f"doc_date {comparison} {bound}"
            for comparison, bound in zip((">=", "<="), date_bounds)
        ]
        # Date boundaries planned from an older snapshot would put a later period in a single partition.
        if not (period and next(iter(key_schema)) == "doc_date") and (
            planned_ranges := self._planned_ranges(spark, table, key_schema)
        ):
            return build_planned_predicates(
                key_schema, planned_ranges, self.connections, date_filters
            )
        with self._connection(spark) as connection, closing(
            connection.createStatement()
        ) as cursor:
            ranges = KeyRanges(
                partial(_fetch_first_column, cursor), self.name_of(table), key_schema
            )
            return ranges.conditions(self.connections, date_filters)

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows from the executors. Not idempotent: a retried task can insert duplicates."""
        if timezone := _get_jvm_timezone(df.sparkSession):
            ntz_columns = [
                name for name, data_type in df.dtypes if data_type == "timestamp_ntz"
            ]
            df = df.withColumns(
                {name: from_local_timestamp(timezone, name) for name in ntz_columns}
            )
        options = self._options(numPartitions=str(self.connections))
        df.write.jdbc(self.url, self.name_of(table), mode="append", properties=options)

    def upsert(
        self,
        df: DataFrame,
        table: str,
        keys: Sequence[str],
        update_columns: Sequence[str] = (),
    ) -> None:
        """Atomically insert rows with new keys and update `update_columns` for existing keys.

        The executors load a staging table, which is applied to the target in a single transaction.
        """
        spark = df.sparkSession
        target = self.name_of(table)
        with self.staged(df, table, keys) as staging:
            self.execute(
                spark,
                *_build_upsert_statements(
                    target, staging, dict(df.dtypes), keys, update_columns
                ),
            )

    @contextmanager
    def staged(self, df: DataFrame, table: str, keys: Sequence[str]) -> Iterator[str]:
        """Load `df` into a temporary staging table with the target's column types and yield its name."""
        spark = df.sparkSession
        staging = f"staging_{uuid.uuid4().hex}"
        self.execute(
            spark,
            f"CREATE TABLE {staging} AS SELECT {', '.join(df.columns)} FROM {self.name_of(table)} WITH NO DATA",
            f"ALTER TABLE {staging} ADD COLUMN load_order BIGINT GENERATED ALWAYS AS IDENTITY",
        )
        try:
            self.append(df, staging)
            key_condition = _build_key_condition(
                dict(df.dtypes), keys, "earlier", "later"
            )
            # Deduplicate by key, since a task retried after committing stages its rows twice.
            self.execute(
                spark,
                f"CREATE INDEX {staging}_key ON {staging} ({', '.join(keys)})",
                f"DELETE FROM {staging} later WHERE EXISTS "
                f"(SELECT 1 FROM {staging} earlier WHERE {key_condition} AND earlier.load_order < later.load_order)",
            )
            yield staging
        finally:
            self.execute(spark, f"DROP TABLE {staging}")

    def fetch(self, spark: SparkSession, query: str) -> list[Row]:
        """Run a query and collect its rows to the driver. Use only for small result sets."""
        return spark.read.jdbc(
            self.url, f"({query}) answer", properties=self._options()
        ).collect()

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute the statements in a single transaction, rolling back if any of them fails."""
        with self._connection(spark) as connection, closing(
            connection.createStatement()
        ) as cursor:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    cursor.execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Open a connection through Spark's JDBC connection factory to use the same drivers and credentials."""
        jvm = spark._jvm
        options = jvm.PythonUtils.toScalaMap(
            self._options(url=self.url, dbtable="unused")
        )
        jdbc_options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            options
        )
        connection_factory = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).createConnectionFactory(jdbc_options)
        with closing(connection_factory.apply(-1)) as connection:
            yield connection

    def _planned_ranges(
        self, spark: SparkSession, table: str, key_schema: Schema
    ) -> list[tuple[list[str | None], int]]:
        """Collect the lower bound and row count of each range planned for this table and key (a small result)."""
        if not self.range_plan:
            return []
        plan_df = spark.read.parquet(self.range_plan)
        ranges = plan_df.filter(
            (plan_df.table_name == table)
            & (plan_df.key_columns == ", ".join(key_schema))
        ).collect()
        return [
            (json.loads(row.first_key), row.row_count)
            for row in sorted(ranges, key=lambda row: row.range_number)
        ]

    def _scan(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        timezone = _get_jvm_timezone(spark)
        properties = self._options(preferTimestampNTZ=str(timezone is None))
        df = spark.read.jdbc(
            self.url, self.name_of(table), predicates=predicates, properties=properties
        )
        df = df.toDF(*[name.lower() for name in df.columns])
        if timezone:
            timestamp_columns = [
                name for name, data_type in df.dtypes if data_type == "timestamp"
            ]
            df = df.withColumns(
                {name: to_local_timestamp(timezone, name) for name in timestamp_columns}
            )
        return validate_schema(table, df)

    def _options(self, **overrides: str) -> dict[str, str]:
        return {**_JDBC_OPTIONS, **self.properties, **overrides}
