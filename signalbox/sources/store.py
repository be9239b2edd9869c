"""A versioned store of Parquet tables with atomic multi-table transactions.

Each transaction writes to new subfolders, then commits with a single rename that publishes a small JSON
manifest listing the folders of each table::

    <root>/<table>/write=<id>/[<column>=<value>/]part-*.parquet
    <root>/_versions/<number>/tables.json

When there are too many partitions for one folder each, they can share ``bucket=b<number>`` folders instead.

Partial writes from a failed job are never visible to readers. Files are never overwritten or deleted,
so running queries are unaffected; ``Store.unused_folders`` lists candidates for retention cleanup.

Concurrent data changes to the same table conflict. Compaction does not change any rows, so it can run
concurrently with appends.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalbox.session import run_concurrently
from signalbox.sources.files import HadoopFolder, escape_glob_path
from signalbox.sources.scratch import create_scratch_dir

_VERSIONS_DIR = "_versions"
_MANIFEST_FILE = "tables.json"
_FOLDER_PREFIX = "folder."
_WRITTEN, _COMPACTED = "/write=w", "/write=c"
_BUCKET = "bucket"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the same table first. Rerun the job to build on that commit."""


class TableEntry(NamedTuple):
    """A table's manifest entry. The ``revision`` changes on every write that may modify its rows."""

    ddl: str
    partition_by: str | None
    folders: list[str]
    revision: str = ""


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def bucket_name(column: str, num_buckets: int) -> Column:
    """Return the hash bucket name for a column's value. It never collides with a partition value."""
    return F.concat(
        F.lit("b"), F.pmod(F.xxhash64(column), F.lit(num_buckets)).cast("string")
    )


class Version:
    """A point-in-time snapshot of a store's tables."""

    def __init__(self, store: Store, number: int):
        self.store = store
        self.number = number
        manifest = (
            json.loads(
                store.folder.read_text(f"{_VERSIONS_DIR}/{number}/{_MANIFEST_FILE}")
            )
            if number
            else {}
        )
        self.change_id: str | None = manifest.get("change_id")
        self.properties: dict[str, Any] = manifest.get("properties", {})
        self.tables = {
            name: TableEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    def partitions(self, name: str) -> set[str]:
        """Return a partitioned table's partition values as strings, or an empty set if the table does not exist."""
        return (
            set(map(_parse_partition_value, self.tables[name].folders))
            if name in self.tables
            else set()
        )

    def uncompacted_partitions(self, name: str) -> set[str]:
        """Return the partitions that have been written to since their last compaction."""
        return {
            _parse_partition_value(path)
            for path in self.tables[name].folders
            if _COMPACTED not in path
        }

    def read(self, name: str, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a table. Passing ``partitions`` prunes all others before Spark lists any files."""
        if name not in self.tables:
            raise LookupError(
                f"The store at {self.store.folder.location} has no table {name}."
            )
        return self.store.scan(name, self.tables[name], partitions)

    def folder(self, name: str) -> str | None:
        """Return the path of a published folder of non-table files, or None if there is none."""
        relative_path = self.properties.get(_FOLDER_PREFIX + name)
        return relative_path and self.store.folder.path(relative_path)


class Transaction:
    """Writes staged on top of the ``base`` version, invisible to readers until committed.

    Write methods that return a DataFrame read the written rows back from their files. A partition column
    must contain non-null dates or integers.
    """

    def __init__(self, base: Version):
        self.base = base
        self.tables: dict[str, TableEntry] = {}
        self.properties: dict[str, Any] = {}
        self._store = base.store

    def read(self, name: str, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a table, including this transaction's uncommitted writes."""
        if name in self.tables:
            return self._store.scan(name, self.tables[name], partitions)
        return self.base.read(name, partitions)

    def create(self, name: str, ddl: str, partition_by: str | None = None) -> None:
        """Create an empty table, unless it already exists with the same schema and partitioning."""
        entry = TableEntry(_schema_to_ddl(StructType.fromDDL(ddl)), partition_by, [])
        if self._existing(name, entry) is None:
            self.tables[name] = entry

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append rows to a table, creating it if it does not exist."""
        return self._extend(name, self._write(name, df, partition_by), replaced=set())

    def append_all(
        self, tables: Mapping[str, DataFrame], partition_by: str | None = None
    ) -> None:
        """Append to several tables concurrently."""
        run_concurrently(
            self._store.spark,
            lambda name: self.append(name, tables[name], partition_by),
            tables,
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite a table with ``df``. ``options`` are passed to the Parquet writer."""
        self.tables[name] = self._write(name, df, partition_by, options)
        return self._store.scan(name, self.tables[name])

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        emptied: Iterable[object] = (),
        options: Mapping[str, str] | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        """Overwrite the partitions present in ``df`` and clear those in ``emptied``, leaving the rest unchanged.

        Set ``arranged`` to skip the shuffle when ``df`` already has the desired file layout.
        """
        new_entry = self._write(name, df, partition_by, options, arranged=arranged)
        return self._extend(
            name,
            new_entry,
            replaced={
                *map(_parse_partition_value, new_entry.folders),
                *map(str, emptied),
            },
        )

    def replace_buckets(
        self, name: str, df: DataFrame, bucket: Column, emptied: Iterable[object] = ()
    ) -> None:
        """Overwrite a partitioned table's buckets that are present in ``df`` and clear the folders in ``emptied``.

        ``bucket`` comes from ``bucket_name``. Bucketed rows are read by bucket name, not by partition value.
        """
        entry = self.tables.get(name) or self.base.tables[name]
        new_entry = self._write(name, df.withColumn(_BUCKET, bucket), _BUCKET)
        new_entry = new_entry._replace(
            ddl=_schema_to_ddl(df.schema), partition_by=entry.partition_by
        )
        self._extend(
            name,
            new_entry,
            replaced={
                *map(_parse_partition_value, new_entry.folders),
                *map(str, emptied),
            },
        )

    def compact(
        self, name: str, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> None:
        """Rewrite the partitions in ``df``, which must hold exactly their current rows in the desired file layout."""
        entry = self.tables.get(name) or self.base.tables[name]
        new_entry = self._write(
            name, df, entry.partition_by, options, _COMPACTED
        )._replace(revision=entry.revision)
        self._extend(
            name,
            new_entry,
            replaced=set(map(_parse_partition_value, new_entry.folders)),
        )

    def replace_folder(self, name: str) -> str:
        """Return a new folder path for non-table files. On commit, it replaces the previous folder of that name."""
        self.properties[_FOLDER_PREFIX + name] = folder = (
            f"{name}{_WRITTEN}{uuid.uuid4().hex}"
        )
        return self._store.folder.path(folder)

    def withdraw(self, name: str) -> None:
        """Discard the staged changes to a table."""
        self.tables.pop(name, None)

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        options: Mapping[str, str] | None = None,
        write_prefix: str = _WRITTEN,
        arranged: bool = False,
    ) -> TableEntry:
        revision = uuid.uuid4().hex
        root = self._store.folder
        folder = f"{name}{write_prefix}{revision}"
        if partition_by and write_prefix == _WRITTEN and not arranged:
            # Rebalance to write one file per small partition and split large partitions across tasks.
            df = df.hint("rebalance", partition_by)
        df.write.options(**(options or {})).parquet(
            root.path(folder), partitionBy=partition_by
        )
        folders = (
            [f"{folder}/{child}" for child in root.subfolders(folder)]
            if partition_by
            else [folder]
        )
        return TableEntry(_schema_to_ddl(df.schema), partition_by, folders, revision)

    def _existing(self, name: str, expected: TableEntry) -> TableEntry | None:
        entry = self.tables.get(name) or self.base.tables.get(name)
        if entry and (entry.ddl, entry.partition_by) != (
            expected.ddl,
            expected.partition_by,
        ):
            raise ValueError(
                f"Table {name} is stored with other columns or partitions: {entry.ddl}"
            )
        return entry

    def _extend(
        self, name: str, new_entry: TableEntry, replaced: set[str]
    ) -> DataFrame:
        existing = self._existing(name, new_entry)
        retained_folders = (
            [
                path
                for path in existing.folders
                if _parse_partition_value(path) not in replaced
            ]
            if existing
            else []
        )
        self.tables[name] = new_entry._replace(
            folders=retained_folders + new_entry.folders
        )
        return self._store.scan(name, new_entry)


class Store:
    """A collection of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = HadoopFolder(spark, root)

    def current(self) -> Version:
        """Return the latest version. Version numbers are contiguous, so exponential search finds it in O(log n)."""

        def is_missing(number: int) -> bool:
            return not self.folder.exists(f"{_VERSIONS_DIR}/{number}/{_MANIFEST_FILE}")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return Version(
            self,
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1,
        )

    def read(self, name: str) -> DataFrame:
        """Read one table. For a consistent snapshot of several tables, read them from the same ``current()``."""
        return self.current().read(name)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically if the block exits without an exception."""
        txn = Transaction(self.current())
        yield txn
        needs_commit = bool(txn.tables or txn.properties)
        while needs_commit:
            needs_commit = not self._publish(txn)

    def unused_folders(self) -> list[str]:
        """List folders the latest version does not reference: superseded, orphaned, or still being written."""
        latest = self.current()
        referenced = {
            path for entry in latest.tables.values() for path in entry.folders
        }
        referenced |= {
            path
            for name, path in latest.properties.items()
            if name.startswith(_FOLDER_PREFIX)
        }
        parents = {path.rpartition("/")[0] for path in referenced}
        table_folders = {
            name for name in self.folder.subfolders() if not name.startswith("_")
        }
        candidates = (
            f"{parent}/{child}"
            for parent in parents | table_folders
            for child in self.folder.subfolders(parent)
        )
        unused = set(candidates) - referenced - parents
        return sorted(self.folder.path(path) for path in unused if "/write=" in path)

    def scan(
        self, name: str, entry: TableEntry, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read the folders of a manifest entry, optionally pruned to the given partitions."""
        schema, folders = StructType.fromDDL(entry.ddl), entry.folders
        if partitions is not None:
            partition_values = set(map(str, partitions))
            folders = [
                path
                for path in folders
                if _parse_partition_value(path) in partition_values
            ]
        if not folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema)
        if entry.partition_by:
            reader = reader.option("basePath", self.folder.path(name))
        # Partition and bucket folders use different partition column names, so they need separate scans.
        paths_by_layout: dict[bool, list[str]] = {}
        for path in folders:
            paths_by_layout.setdefault(f"/{_BUCKET}=" in path, []).append(
                escape_glob_path(self.folder.path(path))
            )
        scans = (
            reader.parquet(*paths).selectExpr(*schema.names)
            for paths in paths_by_layout.values()
        )
        return reduce(lambda acc, df: acc.union(df), scans)

    def _publish(self, txn: Transaction) -> bool:
        """Try to commit a transaction as the next version. Return False if another writer claimed that number."""
        latest, base = self.current(), txn.base
        rebased_entries = {
            name: _rebase_entry(name, entry, base, latest)
            for name, entry in txn.tables.items()
        }
        change_id = uuid.uuid4().hex
        manifest = {
            "change_id": change_id,
            "properties": latest.properties | txn.properties,
            "tables": {
                name: entry._asdict()
                for name, entry in (latest.tables | rebased_entries).items()
            },
        }
        staging_dir = f"{_VERSIONS_DIR}/draft-{change_id}"
        self.folder.write_text(f"{staging_dir}/{_MANIFEST_FILE}", json.dumps(manifest))
        # A rename never overwrites a non-empty folder, so the first writer's manifest is preserved.
        self.folder.rename(staging_dir, f"{_VERSIONS_DIR}/{latest.number + 1}")
        return Version(self, latest.number + 1).change_id == change_id


def _rebase_entry(
    name: str, staged_entry: TableEntry, base: Version, latest: Version
) -> TableEntry:
    """Rebase an entry onto the latest version. Concurrent changes conflict unless one only compacted other folders."""
    base_entry = base.tables.get(name)
    latest_entry = latest.tables.get(name)
    if latest_entry == base_entry:
        return staged_entry
    if base_entry and base_entry.revision in (
        staged_entry.revision,
        latest_entry.revision,
    ):
        removed = set(base_entry.folders) - set(staged_entry.folders)
        added = set(staged_entry.folders) - set(base_entry.folders)
        if removed <= set(latest_entry.folders):
            data_change_entry = (
                latest_entry
                if staged_entry.revision == base_entry.revision
                else staged_entry
            )
            return data_change_entry._replace(
                folders=sorted(set(latest_entry.folders) - removed | added)
            )
    raise ConcurrentWriteError(
        f"Table {name} was changed while this job was writing it."
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a typed DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def open_store(spark: SparkSession, root: str | None) -> Store:
    """Open the store at ``root``. Without a root, create a scratch store that lasts until the application exits."""
    return Store(spark, root or create_scratch_dir(spark, "store"))
