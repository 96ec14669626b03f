"""Rules that a contract attaches to a type: checks, rewrites and plain Python code."""

import operator
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from numbers import Number
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnan,
    length,
    map_contains_key,
    size,
    transform_values,
    when,
)

from rowgate.functions import documents
from rowgate.functions.columns import let

Expression = Callable[[Column], Column]

_LITERAL_OR_END = re.compile(r"(?P<literal>\\Q.*?\\E|\\.|\[(?:\\.|[^\]\\])*\])|\$")


@dataclass(frozen=True, eq=False)
class Check:
    """Gives a fault unless ``test`` is true; a null result fails too.

    ``limit`` is the bound of a built-in constraint, kept so that it can be exported.
    """

    test: Expression
    message: str
    code: str = "rule"
    limit: Any = None


@dataclass(frozen=True, eq=False)
class Rewrite:
    """Replaces a value that has passed the rules before this one with another of its type."""

    apply: Expression


@dataclass(frozen=True, eq=False)
class PythonRule:
    """Ordinary code that gets one value and returns it, changed or not, or raises ``ValueError``.

    A record comes as a ``Row``, and can be returned as one or as a dict. The error's text becomes
    the fault's message. The function runs in Python workers on Arrow batches, after the type's
    other rules, and only for values that have passed them. Prefer :class:`Check` and
    :class:`Rewrite` where column functions can say the same.
    """

    function: Callable[[Any], Any]


Rule = Check | Rewrite | PythonRule


def gt(limit: Any) -> Check:
    """The value must be above ``limit``."""
    return _make_bound_check(operator.gt, "above", limit)


def ge(limit: Any) -> Check:
    """The value must be at least ``limit``."""
    return _make_bound_check(operator.ge, "at least", limit)


def lt(limit: Any) -> Check:
    """The value must be below ``limit``."""
    return _make_bound_check(operator.lt, "below", limit)


def le(limit: Any) -> Check:
    """The value must be at most ``limit``."""
    return _make_bound_check(operator.le, "at most", limit)


def _make_bound_check(
    compare: Callable[[Column, Any], Column], words: str, limit: Any
) -> Check:
    def test(value: Column) -> Column:
        # Spark sorts NaN above every number, so it would pass any lower bound.
        is_comparable = ~isnan(value) if isinstance(limit, Number) else True
        return compare(value, limit) & is_comparable

    return Check(test, f"must be {words} {limit}", compare.__name__, limit)


def min_length(limit: int) -> Check:
    """The text must have at least ``limit`` code points."""
    message = f"must have a length of at least {limit}"
    return Check(lambda text: length(text) >= limit, message, "min_length", limit)


def max_length(limit: int) -> Check:
    """The text must have at most ``limit`` code points."""
    message = f"must have a length of at most {limit}"
    return Check(lambda text: length(text) <= limit, message, "max_length", limit)


def pattern(regex: str) -> Check:
    """The text must contain a match of a Java regular expression.

    Character classes know Unicode, and ``$`` means the very end of the text, whereas Java would
    also accept a line feed after it.
    """
    exact = "(?U)" + _LITERAL_OR_END.sub(lambda found: found["literal"] or r"\z", regex)
    return Check(
        lambda text: text.rlike(exact), f"must match {regex}", "pattern", regex
    )


def min_items(limit: int) -> Check:
    """The list must have at least ``limit`` items."""
    message = f"must have {limit} or more items"
    return Check(lambda items: size(items) >= limit, message, "min_items", limit)


def max_items(limit: int) -> Check:
    """The list must have at most ``limit`` items."""
    message = f"must have {limit} or fewer items"
    return Check(lambda items: size(items) <= limit, message, "max_items", limit)


CONSTRAINTS = {
    constraint.__name__: constraint
    for constraint in (
        gt,
        ge,
        lt,
        le,
        min_length,
        max_length,
        pattern,
        min_items,
        max_items,
    )
}


def forbid_key(key: str) -> Check:
    """A rule on raw input: the object must not have ``key``, not even with a null value."""
    return Check(
        lambda members: ~map_contains_key(members, key),
        f"{key} must not be sent",
        "forbidden_key",
        key,
    )


def edit_strings(edits: Mapping[str, Expression]) -> Rewrite:
    """A rule on raw input: edit the values of the given keys, where those are strings."""

    def edited(key: Column, value: Column) -> Column:
        text = documents.text(value)
        is_string = documents.kind(value) == "string"
        changes = [
            when((key == name) & is_string, edit(text)) for name, edit in edits.items()
        ]
        return coalesce(let(coalesce(*changes), documents.string), value)

    return Rewrite(lambda members: transform_values(members, edited))
