"""Upserting batches into a stored table by rewriting only the files that contain their keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rowgate.sources.scratch import materialize, scratch_scope
from rowgate.sources.store import Commit, Store


@dataclass(frozen=True)
class MergedTable:
    """A table that, at every commit, equals ``combine`` applied to all rows merged so far.

    ``combine`` must preserve the schema and operate per group of ``keys``, which must not be null.
    Combining any subsets of its input beforehand must not change its result. Selecting the latest
    row per key is one such function.
    """

    store: Store
    name: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]

    def merge(self, rows: DataFrame, batch: str | int | None = None) -> None:
        """Upsert rows atomically, skipping a ``batch`` that has already been merged."""
        if batch is not None and self.store.has_batch(batch):
            return
        with self.store.commit(batch) as commit:
            self.merge_in(commit, rows)

    def merge_in(self, commit: Commit, rows: DataFrame) -> None:
        """Upsert rows within an existing commit, which may also change other tables."""
        if not self.store.has_table(self.name):
            commit.write(self.name, self.combine(rows))
            return
        with scratch_scope():
            changes = materialize(self.combine(rows))
            existing = commit.withdraw(self.name, changes.select(*self.keys))
            merged = (
                changes
                if existing is None
                else self.combine(changes.unionByName(existing))
            )
            commit.write(self.name, merged, append=True)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self.store.read(self.name)


def replace_keys(commit: Commit, table: str, keys: DataFrame, rows: DataFrame) -> None:
    """Delete all rows matching ``keys`` from a table and insert ``rows``."""
    existing = commit.withdraw(table, keys)
    if existing is not None:
        rows = rows.unionByName(existing.join(keys, keys.columns, "anti"))
    commit.write(table, rows, append=True)
