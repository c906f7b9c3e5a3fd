"""Warehouse storage: versioned Parquet tables registered in the session catalog.

A table is replaced by writing the new contents to a fresh folder and only then
pointing the catalog entry at it, so a failed or interrupted write never leaves
a half-written table behind. Views are stored queries over the current tables.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


class Warehouse:
    """Staging and warehouse namespaces stored under one shared root folder.

    ``staging`` and ``warehouse`` name the two catalog databases. Each table
    version lives in ``{root}/{namespace}/{table}/v-...``; the catalog entry is
    swapped to the new version after the write has committed.
    """

    def __init__(self, spark: SparkSession, root: str, staging: str = "stg", warehouse: str = "dw"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.staging = staging
        self.warehouse = warehouse

    # -- namespaces -------------------------------------------------------
    def ensure(self) -> "Warehouse":
        """Create both namespaces if the session's catalog lacks them.

        Their own folders stay empty: a catalog may delete a namespace's folder with it,
        and table files must outlive that.
        """
        for ns in (self.staging, self.warehouse):
            if not self.spark.catalog.databaseExists(ns):
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{_quote(self.root)}/_namespaces/{ns}'")
        return self

    def reset(self) -> "Warehouse":
        """Drop both namespaces and recreate them empty.

        Dropping forgets the tables; their files stay where they were written.
        """
        self.forget()
        return self.ensure()

    def forget(self) -> None:
        """Drop both namespaces from the catalog; the tables' files stay."""
        for ns in (self.staging, self.warehouse):
            self.spark.sql(f"DROP DATABASE IF EXISTS {ns} CASCADE")

    # -- tables -----------------------------------------------------------
    def name(self, namespace: str, table: str) -> str:
        return f"{namespace}.{table}"

    def exists(self, namespace: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(namespace, table))

    def table(self, namespace: str, table: str) -> DataFrame:
        return self.spark.table(self.name(namespace, table))

    def location(self, namespace: str, table: str) -> str:
        """The folder of a table's current version."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(namespace, table)}")
        return described.where("col_name = 'Location'").first()["data_type"]

    def new_version_path(self, namespace: str, table: str) -> str:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return f"{self.root}/{namespace}/{table}/v-{stamp}-{uuid.uuid4().hex[:8]}"

    def point_to(
        self, namespace: str, table: str, path: str, columns: list[tuple[str, str]] | None = None
    ) -> DataFrame:
        """Make the catalog entry of ``table`` read the Parquet files at ``path``.

        When the table exists with the same columns (``columns`` of the data
        written there, read from the files when not given), its location is
        changed in one catalog update, so readers never find it missing; a
        table whose columns change is dropped and recreated.
        """
        self.ensure()
        qualified = self.name(namespace, table)
        location = _quote(path)
        if self.exists(namespace, table):
            written = columns if columns is not None else _columns(self.spark.read.parquet(path))
            same = _columns(self.table(namespace, table)) == written
        else:
            same = False
        if same:
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")
        return self.spark.table(qualified)

    def write_version(self, df: DataFrame, namespace: str, table: str) -> str:
        """Write ``df`` as a new, not yet visible version of a table; return its folder."""
        path = self.new_version_path(namespace, table)
        df.write.mode("errorifexists").parquet(path)
        return path

    def replace_table(self, df: DataFrame, namespace: str, table: str) -> DataFrame:
        """Write ``df`` as a new version and swap the table to it. Safe to repeat."""
        return self.point_to(namespace, table, self.write_version(df, namespace, table), _columns(df))

    def replace_in_order(self, builds: Sequence[tuple[str, str, Callable[[], DataFrame]]]) -> None:
        """Replace several tables, committing them in the given order.

        Each ``(namespace, table, build)`` is built and written as a new
        version concurrently with the others; the catalog entries are then
        swapped in order, stopping at the first table whose build or write
        failed. Tables after a failure keep their previous contents, exactly as
        if the loads had run one after another.
        """
        from starmart.session import run_concurrently

        self.ensure()

        def write(ns: str, table: str, build) -> tuple[str, list[tuple[str, str]]]:
            df = build()
            return self.write_version(df, ns, table), _columns(df)

        tasks = {(ns, table): (lambda ns=ns, table=table, build=build: write(ns, table, build)) for ns, table, build in builds}
        written = run_concurrently(tasks, return_exceptions=True)
        for (ns, table), outcome in written.items():
            if isinstance(outcome, BaseException):
                raise outcome
            path, columns = outcome
            self.point_to(ns, table, path, columns)

    def append_table(self, df: DataFrame, namespace: str, table: str, unique: Sequence[str]) -> DataFrame:
        """Append ``df`` to the current version of a table, matching columns by position.

        Rows in which a ``unique`` column is NULL, repeated or already in the table stop the append
        before anything is written. Stored rows are read only between the batch's smallest and
        largest value, so with ascending keys the files' statistics rule out nearly all of them.
        Spark commits the appended files as one job, so a failed append adds nothing, and a
        finished one can't be added twice.
        """
        from starmart.operators.checks import check_unique, require_empty

        stored = self.table(namespace, table)
        for column in unique:
            require_empty(df.where(F.col(column).isNull()).limit(1), f"{table}: rows without {column}")
            require_empty(check_unique(df, [column]), f"{table}: repeated {column}")
            least, most = df.agg(F.min(column), F.max(column)).first()
            if least is not None:
                near = stored.where(F.col(column).between(F.lit(least), F.lit(most))).select(column)
                require_empty(near.join(df.select(column), column, "left_semi"), f"{table}: known {column}")
        df.write.insertInto(self.name(namespace, table))
        return self.table(namespace, table)

    def row_counts(self, tables: Mapping[str, tuple[str, str]]) -> DataFrame:
        """One row per label: (table_name, rows) of the named catalog tables."""
        from starmart.operators.ordering import row_counts

        return row_counts({label: self.table(ns, t) for label, (ns, t) in tables.items()})

    # -- views ------------------------------------------------------------
    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a view in the warehouse namespace; ``query`` runs whenever it is read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(self.warehouse, name)} AS {query}")

    # -- records of finished builds -------------------------------------------
    def save(self) -> None:
        """Record the current tables and views, so that :func:`open_warehouse` finds them.

        Call it when a build is complete: until then a later session sees the build before.
        """
        self._record(self._entries())

    def successor(self) -> "Warehouse":
        """A warehouse with namespaces of its own, in which the next build of this one can grow."""
        tag = uuid.uuid4().hex[:10]
        return Warehouse(self.spark, self.root, f"{self.staging}_{tag}", f"{self.warehouse}_{tag}")

    def take_over(self, built: "Warehouse", views: Mapping[str, str]) -> None:
        """Make the tables of the finished warehouse ``built`` the current ones, all at once.

        One record, written as one file, is the switch. The catalog's entries follow it; if that
        is interrupted, :meth:`restore` completes it. Tables that ``built`` lacks stay.
        """
        own = {built.staging: self.staging, built.warehouse: self.warehouse}
        tables = [(own[ns], name, None, path) for ns, name, query, path in built._entries() if query is None]
        taken = {entry[:2] for entry in tables} | {(self.warehouse, name) for name in views}
        kept = [entry for entry in self._entries() if entry[:2] not in taken]
        self._record(kept + tables + [(self.warehouse, name, query, None) for name, query in views.items()])
        self.restore()

    def restore(self) -> "Warehouse":
        """Point the catalog at the tables and views of the last record."""
        saved = self.spark.read.parquet(self._record_path())
        latest = saved.agg(F.max("saved_at")).first()[0]
        entries = saved.where(F.col("saved_at") == latest).collect()
        for entry in entries:
            if entry.query is None:
                self.point_to(entry.namespace, entry.name, entry.path)
        for entry in entries:
            if entry.query is not None:
                self.publish_view(entry.name, entry.query)
        return self

    def _entries(self) -> list[tuple[str, str, str | None, str | None]]:
        """(namespace, name, query of a view, folder of a table) of everything in the catalog."""
        entries = []
        for ns in (self.staging, self.warehouse):
            for row in self.spark.sql(f"SHOW TABLES IN {ns}").where("NOT isTemporary").collect():
                described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(ns, row.tableName)}").collect()
                details = {r.col_name: r.data_type for r in described}
                entries.append((ns, row.tableName, details.get("View Text"), details.get("Location")))
        return entries

    def _record(self, entries: Sequence[tuple[str, str, str | None, str | None]]) -> None:
        saved = self.spark.createDataFrame(entries, "namespace string, name string, query string, path string")
        saved = saved.coalesce(1).withColumn("saved_at", F.lit(time.time_ns()))
        saved.write.mode("append").parquet(self._record_path())

    def _record_path(self) -> str:
        return f"{self.root}/{self.warehouse}/_saved"


def named_warehouse(spark: SparkSession, root: str, name: str) -> Warehouse:
    """The warehouse ``name`` under ``root``; its staging tables are in ``{name}_staging``."""
    return Warehouse(spark, root, staging=f"{name}_staging", warehouse=name)


def lasting_warehouse(spark: SparkSession, root: str, name: str) -> Warehouse:
    """The warehouse ``name`` as last saved, or an empty one if it is new."""
    wh = named_warehouse(spark, root, name)
    try:
        return wh.restore()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return wh.ensure()


def open_warehouse(spark: SparkSession, root: str, name: str) -> Warehouse:
    """Register the tables and views last saved for warehouse ``name`` in this session's catalog."""
    return named_warehouse(spark, root, name).restore()


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    batch_size: int = 1000,
    num_partitions: int | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Send rows to a relational database in batches.

    Each partition opens its own connection and commits its rows in batches of
    ``batch_size``; ``num_partitions`` caps the number of concurrent
    connections. With ``mode='overwrite'`` the target is truncated instead of
    dropped, so its definition and grants survive. Encryption is requested
    through the driver's URL or ``options`` (for PostgreSQL, ``sslmode``).
    """
    writer = (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("truncate", "true")
    )
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
