"""Helpers for the ``faults`` column, which holds validation errors.

Each error is a ``struct<path, code, message>``. Paths join field names and zero-based indexes with
dots, as in ``employees.1.email``; the root path is ``$``. Messages never include input values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat_ws,
    get,
    lit,
    regexp_replace,
    size,
    sort_array,
    transform,
)

from rowgate.functions.columns import let, struct_of
from rowgate.functions.text import join_sorted

ROOT_PATH = "$"


def make_error(path: Column, code: str, message: str) -> Column:
    """Build a validation error struct."""
    return struct_of(path=path, code=lit(code), message=lit(message))


def is_valid(errors: Column | str = "faults") -> Column:
    """Check that there are no validation errors."""
    return size(errors) == 0


def first_error_code(errors: Column | str = "faults") -> Column:
    """Return the code of the first error, or null if there are no errors."""
    return get(errors, 0)["code"]


def fault_list(errors: Column | str = "faults") -> Column:
    """Format errors as sorted, comma-separated ``path:code`` pairs; empty if there are none."""
    return join_sorted(
        transform(errors, lambda e: concat_ws(":", e["path"], e["code"]))
    )


def field_path(path: Column) -> Column:
    """Replace array indexes with ``*`` so the path identifies a field rather than one value."""
    return regexp_replace(path, r"(?<![^.])[0-9]++(?![^.])", "*")


def error_labels(errors: Column | str = "faults") -> Column:
    """Return a sorted array of distinct ``field_path:code`` labels."""
    labels = transform(
        errors, lambda e: concat_ws(":", field_path(e["path"]), e["code"])
    )
    return sort_array(array_distinct(labels))


def error_counts(errors: Column | str = "faults") -> Column:
    """Count errors by field path and code, as ``array<struct<field_path, code, faults>>``."""

    def count_by_key(keys: Column) -> Column:
        def with_count(key: Column) -> Column:
            count = size(keys) - size(array_remove(keys, key))
            return key.withField("faults", count.cast("bigint"))

        return transform(array_distinct(keys), with_count)

    return let(
        transform(
            errors,
            lambda e: struct_of(field_path=field_path(e["path"]), code=e["code"]),
        ),
        count_by_key,
    )
