"""Storage for a job's output tables, with atomic multi-table commits.

Overwriting a Parquet folder deletes the old table before the new one exists, and appending to one
duplicates rows when a batch is retried. A store avoids both by treating data files as immutable::

    <store>/000002-9f3c.../table=accepted/part-*.parquet    regular data files written by Spark
    <store>/_commits/000002.json                            manifest of each table's current files

The JSON commit file is created last, so uncommitted output from an interrupted job is never read.
A store assumes a single writer at a time. The listed files contain exactly a table's current rows,
so any Parquet reader can use them. A store never deletes data written by an earlier run;
:meth:`Store.unused_folders` lists the folders that can be cleaned up.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, when
from pyspark.sql.types import StructType

from rowgate.functions.columns import column_named
from rowgate.sources.folders import Location
from rowgate.sources.scratch import new_scratch_path

_COMMITS = "_commits"
_TABLE_COLUMN = "table"
_PARTS_PER_SIZE_TIER = 8
_FILE_BYTES = 128 * 1024 * 1024


class Store:
    """Named tables under one root folder. Uses a new scratch folder if ``path`` is omitted."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.root = Location(spark, path or new_scratch_path(spark))
        self._own_folders: list[str] = []
        self._own_commits: list[int] = []

    def read(self, table: str) -> DataFrame:
        """Read a table as of the latest commit."""
        tables = self._state()["tables"]
        if table not in tables:
            raise LookupError(f"{self.root} has no table {table!r}")
        return _read(self.root, tables[table], _paths(tables[table]["parts"]))

    def replace(
        self, table: str, rows: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite a table with ``rows`` and return the committed table."""
        with self.commit() as commit:
            commit.write(table, rows, file_format=file_format)
        return self.read(table)

    @contextmanager
    def commit(self, batch: str | int | None = None) -> Iterator["Commit"]:
        """Open a transaction that commits atomically when the block exits without an error.

        ``batch`` identifies the input batch for :meth:`has_batch`. Integer batch ids, such as
        those of a stream, must be increasing, and only the latest is stored.
        """
        manifest = self._state()
        manifest["number"] += 1
        if isinstance(batch, int):
            manifest["last_batch"] = batch
        elif batch is not None:
            manifest["batches"].append(batch)
        folder = f"{manifest['number']:06d}-{uuid4().hex[:12]}"
        self._own_folders.append(folder)
        yield Commit(self.root, folder, manifest["tables"])
        self._commit_file(manifest["number"]).create_text(json.dumps(manifest))
        self._own_commits.append(manifest["number"])

    def has_table(self, table: str) -> bool:
        """Return whether any commit has written this table."""
        return table in self._state()["tables"]

    def has_batch(self, batch: str | int) -> bool:
        """Return whether this batch has already been committed."""
        manifest = self._state()
        is_processed = isinstance(batch, int) and batch <= manifest.get(
            "last_batch", -1
        )
        return is_processed or str(batch) in manifest["batches"]

    def start_run(self) -> int:
        """Register a new job run on this store and return its 1-based run number."""
        runs_folder = self.root / "_runs"
        run_number = sum(name.isdigit() for name in runs_folder.names()) + 1
        (runs_folder / f"{run_number:06d}").create_text(
            self.spark.sparkContext.applicationId
        )
        return run_number

    def folders(self) -> dict[str, list[str]]:
        """Return each table's data paths, for readers that do not use this library.

        Paths are folders, or individual files where an upsert has replaced part of a folder.
        """
        return {
            table: [f"{self.root}/{path}" for path in _paths(metadata["parts"])]
            for table, metadata in self._state()["tables"].items()
        }

    def unused_folders(self) -> list[str]:
        """List folders that no table references: superseded versions and uncommitted writes."""
        referenced = _referenced_folders(self._state())
        data_folders = (
            name for name in self.root.names() if name.split("-")[0].isdigit()
        )
        return [
            f"{self.root}/{name}" for name in data_folders if name not in referenced
        ]

    def discard_own_versions(self, grace: int) -> None:
        """Delete versions written by this instance and superseded at least ``grace`` commits ago.

        The grace period lets readers of earlier versions finish.
        """
        oldest_retained = self._state()["number"] - grace
        if not self._commit_file(oldest_retained).exists():
            return
        referenced = _referenced_folders(
            json.loads(self._commit_file(oldest_retained).read_text())
        )
        for folder in list(self._own_folders):
            if folder not in referenced and int(folder.split("-")[0]) < oldest_retained:
                (self.root / folder).delete()
                self._own_folders.remove(folder)
        while self._own_commits and self._own_commits[0] < oldest_retained:
            self._commit_file(self._own_commits.pop(0)).delete()

    def _commit_file(self, version: int) -> Location:
        return self.root / f"{_COMMITS}/{version:06d}.json"

    def _state(self) -> dict:
        """Load the manifest from the latest commit file."""
        stems = (name.removesuffix(".json") for name in (self.root / _COMMITS).names())
        latest_version = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        if not latest_version:
            return {"number": 0, "batches": [], "tables": {}}
        return json.loads(self._commit_file(latest_version).read_text())


class Commit:
    """The staged writes of one :meth:`Store.commit` transaction."""

    def __init__(self, root: Location, folder: str, tables: dict) -> None:
        self._root = root
        self._folder = folder
        self._tables = tables

    def write(
        self,
        table: str,
        rows: DataFrame,
        *,
        append: bool = False,
        file_format: str = "parquet",
    ) -> None:
        """Overwrite a table with ``rows``, or append them if ``append`` is set."""
        rows.write.format(file_format).save(f"{self._root}/{self._folder_of(table)}")
        self._record(table, rows.schema, file_format, append)

    def split(
        self,
        rows: DataFrame,
        target_table: Column,
        tables: Mapping[str, Sequence[str]],
        *,
        append: Collection[str] = (),
    ) -> None:
        """Write several tables in a single pass over ``rows``, without caching.

        Args:
            target_table: the name of each row's destination table.
            tables: the columns of each table. A row's other values are never written.
            append: the tables to append to; the others are overwritten.
        """
        rows = rows.withColumn(_TABLE_COLUMN, target_table)
        columns = []
        for name in dict.fromkeys(name for names in tables.values() for name in names):
            in_schema = col(_TABLE_COLUMN).isin(
                [table for table in tables if name in tables[table]]
            )
            columns.append(when(in_schema, column_named(name)).alias(name))
        routed_df = rows.select(_TABLE_COLUMN, *columns)
        routed_df.write.partitionBy(_TABLE_COLUMN).parquet(
            f"{self._root}/{self._folder}"
        )
        for table, names in tables.items():
            schema = StructType([routed_df.schema[name] for name in names])
            self._record(table, schema, "parquet", table in append)

    def withdraw(self, table: str, keys: DataFrame) -> DataFrame | None:
        """Remove files containing any of ``keys`` from a table's manifest and return all their rows.

        The caller must append the rows it wants to retain (copy-on-write). Only the key columns of
        the other files are read. Returns None if no file matches.
        """
        metadata = self._tables.get(table)
        if metadata is None or not metadata["parts"]:
            return None
        table_df = _read(self._root, metadata, _paths(metadata["parts"]))
        file_path = substring_index("_metadata.file_path", "/", -3).alias("_file")
        matched_df = table_df.select(*keys.columns, file_path).join(
            keys, keys.columns, "semi"
        )
        matched_files = {
            unquote(row[0]) for row in matched_df.select("_file").distinct().collect()
        }
        touched_folders = {path.rpartition("/")[0] for path in matched_files}
        for part in metadata["parts"]:
            if part["folder"] in touched_folders:
                names = part.get("files") or _list_data_files(
                    self._root / part["folder"]
                )
                part["files"] = [
                    name
                    for name in names
                    if f"{part['folder']}/{name}" not in matched_files
                ]
                part["bytes"] = part["bytes"] * len(part["files"]) // len(names)
        metadata["parts"] = [
            part for part in metadata["parts"] if part.get("files") != []
        ]
        return (
            _read(self._root, metadata, sorted(matched_files))
            if matched_files
            else None
        )

    def _folder_of(self, table: str) -> str:
        return f"{self._folder}/{_TABLE_COLUMN}={table}"

    def _record(
        self, table: str, schema: StructType, file_format: str, append: bool
    ) -> None:
        parts = self._tables.get(table, {}).get("parts", []) if append else []
        metadata = {"format": file_format, "schema": schema.jsonValue(), "parts": parts}
        self._tables[table] = metadata
        self._add_part(metadata, self._folder_of(table))
        self._compact(metadata, f"{self._folder}/merged={table}")

    def _add_part(self, metadata: dict, folder: str) -> None:
        if (self._root / folder).exists():
            metadata["parts"].append(
                {"folder": folder, "bytes": (self._root / folder).size()}
            )

    def _compact(self, metadata: dict, folder: str) -> None:
        """Run size-tiered compaction, merging similarly sized parts once their tier is full.

        A table therefore has a few parts per order of magnitude, and a row is rewritten once per tier.
        """
        tiers = defaultdict(list)
        for part in metadata["parts"]:
            tiers[part["bytes"].bit_length() // 3].append(part)
        to_compact = [
            part
            for tier in tiers.values()
            if len(tier) >= _PARTS_PER_SIZE_TIER
            for part in tier
        ]
        if to_compact:
            num_files = sum(part["bytes"] for part in to_compact) // _FILE_BYTES + 1
            rows = _read(self._root, metadata, _paths(to_compact)).coalesce(num_files)
            rows.write.format(metadata["format"]).save(f"{self._root}/{folder}")
            metadata["parts"] = [
                part for part in metadata["parts"] if part not in to_compact
            ]
            self._add_part(metadata, folder)


def _paths(parts: Sequence[dict]) -> list[str]:
    """Return each part's folder path, or the paths of its remaining files if it lists them."""
    return [
        f"{part['folder']}/{name}".removesuffix("/")
        for part in parts
        for name in part.get("files", [""])
    ]


def _list_data_files(folder: Location) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]


def _read(root: Location, metadata: dict, paths: Sequence[str]) -> DataFrame:
    reader = root.spark.read.format(metadata["format"]).schema(
        StructType.fromJson(metadata["schema"])
    )
    return reader.load([f"{root}/{path}" for path in paths])


def _referenced_folders(manifest: dict) -> set[str]:
    parts = (
        part for metadata in manifest["tables"].values() for part in metadata["parts"]
    )
    return {part["folder"].split("/")[0] for part in parts}
