"""A versioned store of Parquet tables with atomic multi-table commits.

A commit writes its rows to new Parquet folders (parts) and then publishes a JSON manifest listing each table's
parts. A job that fails midway therefore leaves the previous version intact, and an upsert writes only the
changed rows instead of rewriting the table. Versions are never overwritten or deleted. A store supports one
writer at a time. Large parts are hash-bucketed by a key, so a lookup reads only the buckets it needs.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from minespark import limits
from minespark.session import run_concurrently
from minespark.sources import filesystem
from minespark.sources.tables import create_small_dataframe, write_table

# Maximum number of parts in a table before the newest ones are compacted.
MAX_PARTS = 16


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``. ``by`` optionally names the column to bucket on for lookups.

    For all change types, ``is_copy`` means the size of the rows can be estimated from their input files.
    """

    rows: DataFrame
    by: str | None = None
    is_copy: bool = False


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame
    by: str | None = None
    is_copy: bool = False


@dataclass(frozen=True)
class Upsert:
    """Insert ``rows``, replacing stored rows with the same key. Keys must be unique and non-null.

    If the rows are already partitioned by ``hash_bucket`` of the first key, set ``buckets`` to the bucket count to
    write without a shuffle. Columns in ``remarks`` appear in ``TableStore.last_change`` but not in the table.
    """

    rows: DataFrame
    keys: Sequence[str]
    is_copy: bool = False
    buckets: int | None = None
    remarks: Sequence[str] = ()

    @property
    def by(self) -> str:
        return self.keys[0]


Change = Replace | Append | Upsert
RowFilter = Callable[[DataFrame], DataFrame]


class TableStore:
    """The tables under ``path`` as of a given version, by default the latest when the store is opened."""

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.version = self._newest_version() if version is None else version
        manifest = self._manifest(self.version)
        self._tables: dict[str, dict] = manifest["tables"]
        self.properties: dict = manifest["properties"]
        self._last_changes: dict[str, dict] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(
        self,
        name: str,
        matching: DataFrame | None = None,
        row_filter: RowFilter | None = None,
    ) -> DataFrame:
        """Return the table's current rows, optionally semi-joined to ``matching`` on its (key) columns.

        With ``row_filter``, ``matching`` is used only for bucket pruning. The filter then selects rows by key at
        scan time, and may remap the keys one-to-one.
        """
        if name not in self:
            raise LookupError(
                f"nothing has been committed to the table {name!r} in {self.path}"
            )
        table = self._tables[name]
        return self._combine(table, table["parts"], matching, row_filter)

    def last_change(self, name: str) -> DataFrame:
        """Read back the rows that this instance last committed to the table."""
        change = self._last_changes[name]
        return self._combine(change, change["parts"])

    def stored_rows(self, name: str) -> int:
        """Count the rows in the table's files, including superseded ones."""
        table = self._tables[name]
        return self._combine(table | {"keys": []}, table["parts"]).count()

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Return the table, or an empty DataFrame with ``schema`` if nothing has been committed to it."""
        return (
            self.read(name)
            if name in self
            else create_small_dataframe(self.spark, [], schema)
        )

    def commit(self, **updates: Change | int | float | str | list) -> None:
        """Atomically apply the given table changes and property updates."""
        tables = dict(self._tables)
        properties = dict(self.properties)
        changed_tables = [
            name for name, update in updates.items() if isinstance(update, Change)
        ]
        staged = run_concurrently(
            self.spark, lambda name: self._stage(name, updates[name]), changed_tables
        )
        tables.update(zip(changed_tables, (table for table, _ in staged), strict=True))
        properties.update(
            (name, value)
            for name, value in updates.items()
            if name not in changed_tables
        )
        manifest = json.dumps({"tables": tables, "properties": properties})
        filesystem.publish_text(
            self.spark, self._manifest_path(self.version + 1), manifest
        )
        self.version, self._tables, self.properties = (
            self.version + 1,
            tables,
            properties,
        )
        self._last_changes.update(
            zip(
                changed_tables,
                (change_entry for _, change_entry in staged),
                strict=True,
            )
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by older versions or incomplete commits, for use by a retention policy."""
        active_parts = {
            part for table in self._tables.values() for part in table["parts"]
        }
        stored_parts = (
            f"{name}/{part}"
            for name in self._tables
            for part in filesystem.list_names(self.spark, f"{self.path}/{name}")
        )
        return [
            f"{self.path}/{part}" for part in stored_parts if part not in active_parts
        ]

    def _stage(self, name: str, change: Change) -> tuple[dict, dict]:
        """Write a change's rows. Return the table's next manifest entry and an entry for the new rows only."""
        existing_parts = (
            []
            if isinstance(change, Replace) or name not in self
            else self._tables[name]["parts"]
        )
        is_upsert = isinstance(change, Upsert)
        if is_upsert and change.buckets:
            part = self._write_in_place(name, change)
        else:
            part = self._write(name, change.rows, change.by, change.is_copy)
        table = {
            "schema": (
                change.rows.drop(*change.remarks) if is_upsert else change.rows
            ).schema.jsonValue(),
            "keys": list(change.keys) if is_upsert else [],
            "by": change.by,
            "parts": [*existing_parts, part],
        }
        change_entry = {
            "schema": change.rows.schema.jsonValue(),
            "keys": [],
            "parts": [part],
        }
        return (
            self._compact(name, table) if len(table["parts"]) > MAX_PARTS else table
        ), change_entry

    def _compact(self, name: str, table: dict) -> dict:
        """Merge from the first part that is no larger than all later parts combined, or else merge the last two."""
        parts = table["parts"]
        sizes = [
            filesystem.get_folder_size_bytes(self.spark, f"{self.path}/{part}")
            for part in parts
        ]
        candidates = (
            index
            for index, size in enumerate(sizes[:-1])
            if size <= sum(sizes[index + 1 :])
        )
        start = next(candidates, len(parts) - 2)
        return table | {
            "parts": [
                *parts[:start],
                self._write(name, self._combine(table, parts[start:]), table["by"]),
            ]
        }

    def _write(
        self, name: str, rows: DataFrame, by: str | None, is_copy: bool = False
    ) -> str:
        """Write a new part and return its name. Large parts are bucketed and suffixed with the bucket count.

        Unless ``is_copy`` is set, the rows are first written unbucketed to measure their size.
        """
        part = self._new_part(name)
        folder = f"{self.path}/{part}"

        def choose_bucket_count(*paths: str) -> int:
            size_bytes = (
                sum(
                    filesystem.get_folder_size_bytes(self.spark, path) for path in paths
                )
                if by
                else 0
            )
            return 1 << (size_bytes // limits.BUCKET_BYTES.of(rows)).bit_length()

        def write_bucketed(df: DataFrame, num_buckets: int) -> None:
            bucketed = df.withColumn("bucket_", hash_bucket(by, num_buckets)).hint(
                "rebalance", "bucket_"
            )
            # Sorting by key improves compression, both on disk and in the shuffles of later lookups.
            bucketed.sortWithinPartitions("bucket_", by).write.parquet(
                f"{folder}.{num_buckets}", partitionBy="bucket_"
            )

        if (
            is_copy
            and (num_buckets := choose_bucket_count(*map(unquote, rows.inputFiles())))
            > 1
        ):
            write_bucketed(rows, num_buckets)
            return f"{part}.{num_buckets}"
        unbucketed = write_table(rows, folder)
        if (num_buckets := choose_bucket_count(folder)) == 1:
            return part
        write_bucketed(unbucketed, num_buckets)
        fs, unbucketed_path = filesystem.resolve_hadoop_path(self.spark, folder)
        fs.delete(unbucketed_path, True)
        return f"{part}.{num_buckets}"

    def _write_in_place(self, name: str, change: Upsert) -> str:
        """Write rows that are already partitioned by bucket as a new part, without a shuffle."""
        part = f"{self._new_part(name)}.{change.buckets}"
        rows = change.rows.withColumn("bucket_", hash_bucket(change.by, change.buckets))
        # The first key has few values per bucket and is dictionary-encoded. The others compress better when sorted.
        sorted_rows = rows.sortWithinPartitions("bucket_", *reversed(change.keys))
        sorted_rows.write.parquet(
            f"{self.path}/{part}", partitionBy="bucket_", compression="zstd"
        )
        return part

    def _new_part(self, name: str) -> str:
        return f"{name}/v{self.version + 1}-{uuid4().hex[:12]}"

    def _combine(
        self,
        table: dict,
        parts: list[str],
        matching: DataFrame | None = None,
        row_filter: RowFilter | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(table["schema"])
        keys = table["keys"]
        by = table.get("by")
        max_buckets, bucket_ids = max(map(_bucket_count, parts)), None
        if max_buckets > 1 and matching is not None and by in matching.columns:
            lookup_keys = matching.select(col(by).cast(schema[by].dataType))
            bucket_ids = [
                bucket
                for (bucket,) in lookup_keys.select(hash_bucket(by, max_buckets))
                .distinct()
                .collect()
            ]

        def get_scan_paths(part: str) -> list[str]:
            folder = f"{self.path}/{part}"
            num_buckets = _bucket_count(part)
            if bucket_ids is None or num_buckets == 1:
                return [folder]
            bucket_folders = {
                f"bucket_={bucket % num_buckets}" for bucket in bucket_ids
            }
            return [
                f"{folder}/{name}"
                for name in filesystem.list_names(self.spark, folder)
                if name in bucket_folders
            ]

        def scan(*selected_parts: str) -> DataFrame:
            """Read the parts, filtering at scan time so that looking up a few keys never shuffles the table."""
            paths = (
                folder for part in selected_parts for folder in get_scan_paths(part)
            )
            rows = self.spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
            if row_filter:
                return row_filter(rows)
            return (
                rows
                if matching is None
                else rows.join(matching, matching.columns, "semi").select(*rows.columns)
            )

        if not keys or len(parts) == 1:
            return scan(*parts)
        base, *deltas = map(scan, parts)
        updates = _get_latest_rows(deltas, keys)
        return (
            base.join(updates, keys, "left_anti")
            .select(*base.columns)
            .unionByName(updates)
        )

    def _newest_version(self) -> int:
        names = filesystem.list_names(self.spark, f"{self.path}/_commits")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def _manifest(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "properties": {}}
        return json.loads(
            filesystem.read_text(self.spark, self._manifest_path(version))
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:012d}.json"


def hash_bucket(key: str, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets))


def _bucket_count(part: str) -> int:
    return int(part.partition(".")[2] or 1)


def _get_latest_rows(parts: list[DataFrame], keys: list[str]) -> DataFrame:
    """Deduplicate by key, keeping the row from the latest part that contains the key."""
    if len(parts) == 1:
        return parts[0]
    indexed_parts = (
        part.withColumn("_part", lit(index)) for index, part in enumerate(parts)
    )
    recency_rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("_part")))
    rows = reduce(DataFrame.unionByName, indexed_parts).withColumn("_age", recency_rank)
    return rows.filter("_age = 1").drop("_part", "_age")
