"""Helpers for building column expressions."""

from collections.abc import Callable, Iterable, Mapping
from functools import cache, partial, reduce
from itertools import chain
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    lit,
    struct,
    transform,
    try_element_at,
)
from pyspark.sql.types import ArrayType, DataType, StructType


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword name, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def struct_of(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument, in the order given."""
    return struct(*alias_columns(**fields))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Requires at least one condition."""
    return reduce(or_, conditions)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark's subexpression elimination only applies outside conditional branches and lambdas.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap an expensive expression so it is computed once, as a new column.

    Catalyst would inline a plain expression into downstream filters, but cannot inline a generator.
    """
    return explode(array(value))


def literal(value: Any, data_type: DataType) -> Column:
    """Convert a Python value to a literal of the given type. Dicts and objects become structs."""
    if value is not None and isinstance(data_type, ArrayType):
        return array(*(literal(item, data_type.elementType) for item in value)).cast(
            data_type
        )
    if value is not None and isinstance(data_type, StructType):
        get_field = value.get if isinstance(value, Mapping) else partial(getattr, value)
        return struct_of(
            **{f.name: literal(get_field(f.name), f.dataType) for f in data_type}
        )
    return lit(value).cast(data_type)


def lookup(mapping: Mapping[str, str], key: Column) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    return try_element_at(_constant_map(tuple(mapping.items())), key)


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


@cache
def _constant_map(entries: tuple[tuple[str, str], ...]) -> Column:
    return create_map(*map(lit, chain.from_iterable(entries)))
