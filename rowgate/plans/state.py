"""Intermediate results passed between validation steps."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

_COLUMN_PREFIX = "_rowgate_state_"

Changes = Mapping[str, Column | None]
"""State updates by name. None drops a value that no later step needs."""


@dataclass(frozen=True)
class State:
    """Named values stored as DataFrame columns or, inside a list, as fields of an ``item`` struct.

    The state is flat regardless of the contract's depth, because Spark reads a top-level column far
    more cheaply than a nested struct field. Each record field is namespaced by a prefix.
    """

    item: Column | None = None
    prefix: str = ""

    def __getitem__(self, name: str) -> Column:
        if self.item is None:
            return col(_COLUMN_PREFIX + self.prefix + name)
        return self.item[self.prefix + name]

    def part(self, key: str) -> "State":
        """Return the state scoped to the child named ``key``."""
        return State(self.item, f"{self.prefix}{key}_")


Step = Callable[[State], Changes]


def prefix_changes(key: str, changes: Changes) -> Changes:
    """Prefix the changes to a :meth:`State.part` so that they apply to the parent state."""
    return {f"{key}_{name}": value for name, value in changes.items()}


def apply_item_changes(item: Column, changes: Changes) -> Column:
    """Apply a step's changes to the state struct of a list item."""
    for name, value in changes.items():
        if value is not None:
            item = item.withField(name, value)
    fields_to_drop = [name for name, value in changes.items() if value is None]
    return item.dropFields(*fields_to_drop) if fields_to_drop else item


def apply_row_changes(df: DataFrame, changes: Changes) -> DataFrame:
    """Apply a step's changes to a DataFrame. Unused columns are left for Catalyst to prune."""
    updates = {name: value for name, value in changes.items() if value is not None}
    return df.withColumns(
        {_COLUMN_PREFIX + name: value for name, value in updates.items()}
    )
