"""Parquet tables with atomic multi-table transactions for incremental jobs.

Plain Parquet cannot be updated in place, and overwriting a table while reading it loses the data if
the job fails midway. A transaction therefore only appends folders, at a cost proportional to the
changed data, and commits by adding a small manifest that lists the live folders. Readers use the
latest manifest and never see a partial transaction.

Tables used for lookups are bucketed by their lookup columns, so a join shuffles only the incoming
rows and not the stored ones.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank, struct, when
from pyspark.sql.types import StructType

from offerscope.operators.sizes import is_estimated_small, partition_bytes
from offerscope.sinks.buckets import read_bucketed, write_bucketed
from offerscope.sources.files import Location
from offerscope.workspace import materialize

log = logging.getLogger(__name__)

# A table is compacted once it has more folders than this.
MAX_FOLDERS = 32

_VERSION = "_version"
_CLEARED = "_cleared"
_LOOKUP = "_lookup"
_FOLDER = "write"


@dataclass(frozen=True)
class Table:
    """The storage layout of a table.

    Attributes:
        key: upsert key. A transaction replaces all earlier rows for each key it writes. Without a
            key, the table is append-only.
        lookup: join key for looking up stored rows. In a keyed table, a subset of ``key``.
        partition_by: partition columns, which let readers prune folders.
    """

    key: tuple[str, ...] = ()
    lookup: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    def lookup_value(self) -> Column:
        """Combine the lookup columns into a non-null struct, for use as a null-safe join key."""
        return struct(*self.lookup).alias(_LOOKUP)


@dataclass
class Manifest:
    """A committed snapshot: each table's folders and layout, and the last micro-batch applied."""

    version: int = 0
    batch_id: int = -1
    folders: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    buckets: dict[str, int] = field(default_factory=dict)


class TableStore:
    """A set of tables under one root folder. Supports only one writer at a time."""

    def __init__(
        self, spark: SparkSession, root: str, tables: Mapping[str, Table]
    ) -> None:
        self.spark = spark
        self.root = root
        self.tables = tables
        self._manifests = Location(spark, f"{root}/manifests")
        self._version = max(map(int, self._manifests.names()), default=0)

    def manifest(self) -> Manifest:
        """Load the latest committed manifest."""
        while self._manifest_file(self._version + 1).exists():
            self._version += 1
        if not self._version:
            return Manifest()
        return Manifest(**json.loads(self._manifest_file(self._version).read_text()))

    def read(self, name: str) -> DataFrame:
        """Read the table's latest committed snapshot. Later commits do not affect the result."""
        return self.read_together(name)[0]

    def read_together(self, *names: str) -> list[DataFrame]:
        """Read several tables as of the same commit, even while a job is writing to them."""
        snapshot = Transaction(self, self.manifest())
        return [snapshot.read(name) for name in names]

    @contextmanager
    def change(self, batch_id: int | None = None) -> Iterator[Transaction]:
        """Open a multi-table transaction that commits only if the block exits without error."""
        manifest = self.manifest()
        manifest.version += 1
        if batch_id is not None:
            manifest.batch_id = batch_id
        txn = Transaction(self, manifest)
        yield txn
        for name, folders in list(manifest.folders.items()):
            if len(folders) > MAX_FOLDERS:
                txn.compact(name)
        manifest_json = json.dumps(asdict(manifest))
        self._manifest_file(manifest.version).write_text(manifest_json, overwrite=False)
        log.info("Committed version %d of %s", manifest.version, self.root)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by compaction or failed writes; safe to delete when no job runs."""
        live_folders = self.manifest().folders
        return [
            f"{self.root}/{name}/{folder}"
            for name in self.tables
            for folder in Location(self.spark, f"{self.root}/{name}").names()
            if folder not in live_folders.get(name, ())
        ]

    def _manifest_file(self, version: int) -> Location:
        return self._manifests / f"{version:012}"


class Transaction:
    """A snapshot of a store's tables that includes the transaction's own uncommitted writes."""

    def __init__(self, store: TableStore, manifest: Manifest) -> None:
        self._store = store
        self._manifest = manifest

    def __contains__(self, name: str) -> bool:
        return name in self._manifest.folders

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Read the table's current rows, optionally filtered to the lookup keys in ``matching``."""
        return self._current(name, matching).drop(_LOOKUP)

    def read_partitions(self, name: str, like: DataFrame) -> DataFrame:
        """Read the current rows of the partitions present in ``like``, pruning all others."""
        return self.read(name).filter(_partition_filter(self._store.tables[name], like))

    def with_held(self, name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Left join the table on its lookup key, adding its ``columns`` as the struct ``held``.

        Expects at most one stored row per key; ``held`` is null if there is no match. A large table
        is filtered to the keys in ``df`` during the scan, to avoid sorting all of it.
        """
        stored_struct = struct(*columns).alias("held")
        if name not in self:
            return df.withColumn("held", when(lit(False), stored_struct))
        stored_df = self._current(name).select(_LOOKUP, stored_struct)
        if not is_estimated_small(stored_df):
            df = materialize(df)
            stored_df = self._current(name, matching=df).select(_LOOKUP, stored_struct)
        keyed_df = df.select("*", self._store.tables[name].lookup_value())
        # Force a sort-merge join: keys compress so well that estimates based on file size would
        # make Spark broadcast far too many of them.
        return keyed_df.join(stored_df.hint("merge"), _LOOKUP, "left").drop(_LOOKUP)

    def absent(self, name: str, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose lookup key is not in the table (an anti join)."""
        joined_df = self.with_held(name, df, self._store.tables[name].lookup)
        return joined_df.filter(col("held").isNull()).drop("held")

    def write(
        self, name: str, df: DataFrame, clearing: DataFrame | None = None
    ) -> DataFrame:
        """Write ``df`` and return its rows read back from storage, to avoid recomputing them.

        Earlier rows for the keys in ``clearing`` are deleted even if ``df`` does not replace them.
        """
        table = self._store.tables[name]
        df = df.withColumn(_CLEARED, lit(False))
        if name not in self:
            self._lay_out(name, size=0)
        elif clearing is not None:
            tombstones = clearing.select(*table.key, lit(True).alias(_CLEARED))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        folder = self._add_folder(
            name, df.withColumn(_VERSION, lit(self._manifest.version))
        )
        return _drop_tombstones(self._scan(name, [folder], bucketed=False)).drop(
            _LOOKUP
        )

    def compact(self, name: str) -> None:
        """Merge the newest folders, stopping before one that exceeds their combined size.

        A row's folder at least doubles in size with each further merge, so large old folders are
        rarely rewritten. A full compaction also adjusts the bucket count to the table's size.
        """
        table = self._store.tables[name]
        folders = self._manifest.folders[name]
        sizes = [
            Location(self._store.spark, self._path(name, folder)).size()
            for folder in folders
        ]
        start = len(folders) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        df = _get_latest_records(self._scan(name, folders[start:]), table)
        if start == 0:
            df = df.filter(~col(_CLEARED))
            self._lay_out(name, sum(sizes))
        del folders[start:]
        self._add_folder(name, df)

    def _current(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        if name not in self:
            raise FileNotFoundError(
                f"No table {name} in the store at {self._store.root}"
            )
        table = self._store.tables[name]
        folders = self._manifest.folders[name]
        df = self._scan(name, folders)
        if matching is not None:
            if table.partition_by and set(table.partition_by) <= set(table.lookup):
                df = df.filter(_partition_filter(table, matching))
            lookup_keys = matching.select(table.lookup_value()).distinct()
            df = df.join(lookup_keys.hint("shuffle_hash"), _LOOKUP, "left_semi")
        return _drop_tombstones(
            _get_latest_records(df, table) if len(folders) > 1 else df
        )

    def _lay_out(self, name: str, size: int) -> None:
        """Set a new or rewritten table's bucket count: one per core, or more for a large table."""
        spark = self._store.spark
        if self._store.tables[name].lookup:
            min_buckets = size // partition_bytes(spark)
            self._manifest.buckets[name] = max(
                spark.sparkContext.defaultParallelism, min_buckets
            )

    def _add_folder(self, name: str, df: DataFrame) -> str:
        table = self._store.tables[name]
        manifest = self._manifest
        folder = f"{_FOLDER}=v{manifest.version}-{uuid.uuid4().hex}"
        path = self._path(name, folder)
        if name in manifest.buckets:
            df = df.withColumn(_LOOKUP, table.lookup_value())
            write_bucketed(
                df, path, _LOOKUP, manifest.buckets[name], table.partition_by
            )
        elif table.partition_by:
            df = df.hint("rebalance", *table.partition_by)
            df.write.parquet(path, partitionBy=table.partition_by)
        else:
            df.write.parquet(path)
        manifest.folders.setdefault(name, []).append(folder)
        manifest.schemas[name] = df.schema.jsonValue()
        return folder

    def _scan(self, name: str, folders: list[str], bucketed: bool = True) -> DataFrame:
        spark = self._store.spark
        table = self._store.tables[name]
        base = self._path(name)
        schema = StructType.fromJson(self._manifest.schemas[name])
        columns = list(schema.names)
        if bucketed and name in self._manifest.buckets:
            layout = (
                _LOOKUP,
                self._manifest.buckets[name],
                [_FOLDER, *table.partition_by],
            )
            df = read_bucketed(
                spark, base, folders, schema.add(_FOLDER, "string"), *layout
            )
            return df.select(*columns)
        reader = spark.read.schema(schema).option("basePath", base)
        df = reader.parquet(*(self._path(name, folder) for folder in folders)).select(
            *columns
        )
        return df.withColumn(_LOOKUP, table.lookup_value()) if table.lookup else df

    def _path(self, *parts: str) -> str:
        return "/".join([self._store.root, *parts])


def _partition_filter(table: Table, like: DataFrame) -> Column:
    partition = struct(*table.partition_by).cast("string")
    # Collect one value per partition to the driver, so the scan can prune with a literal filter.
    return partition.isin(
        [value for (value,) in like.select(partition).distinct().collect()]
    )


def _get_latest_records(df: DataFrame, table: Table) -> DataFrame:
    if not table.key:
        return df
    # Include the bucket column so that the window needs no shuffle.
    key_window = Window.partitionBy(*([_LOOKUP] if table.lookup else []), *table.key)
    version_rank = rank().over(key_window.orderBy(desc(_VERSION)))
    return df.withColumn("_age", version_rank).filter(col("_age") == 1).drop("_age")


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col(_CLEARED)).drop(_CLEARED, _VERSION)
