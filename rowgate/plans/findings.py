"""Column expressions that evaluate rules and convert their failures into faults.

A *finding* is ``struct<path, problem>``. Arrays of findings hold a null for each check that passed,
so they can be built unconditionally and compacted once at the end.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    flatten,
    isnotnull,
    lit,
    split,
    transform,
    when,
)

from rowgate.contracts import problems
from rowgate.contracts.rules import Check, Rewrite
from rowgate.functions.columns import struct_of
from rowgate.functions.faults import ROOT_PATH

Path = tuple[str | Column, ...]
"""Path segments: strings for field names and columns for list indexes."""


def first_refusal(rules: Sequence[Check | Rewrite], value: Column) -> Column:
    """Return the first failing check's problem. Each check runs after the preceding rewrites."""
    failures = []
    for rule in rules:
        if isinstance(rule, Rewrite):
            value = rule.apply(value)
        else:
            problem = problems.problem(rule.code, rule.message)
            failures.append(when(rule.test(value), None).otherwise(problem))
    return coalesce(*failures) if failures else lit(None).cast("string")


def apply_rewrites(rules: Sequence[Check | Rewrite], value: Column) -> Column:
    """Apply each rewrite rule to the value in order."""
    for rule in rules:
        if isinstance(rule, Rewrite):
            value = rule.apply(value)
    return value


def format_path(path: Path) -> Column:
    """Format a path as the dot-separated string used in faults."""
    if all(isinstance(segment, str) for segment in path):
        return lit(".".join(path) if path else ROOT_PATH)
    return concat_ws(".", *map(lit, path))


def make_finding(path: Path, problem: Column) -> Column:
    """Build a finding struct from a path and a problem."""
    return struct_of(path=format_path(path), problem=problem)


def if_any(path: Path, problem: Column) -> Column:
    """Return a single-element findings array, whose element is null if the problem is null."""
    return array(when(isnotnull(problem), make_finding(path, problem)))


def joined(arrays: Iterable[Column]) -> Column:
    """Concatenate arrays. Faster than ``concat`` in interpreted mode, such as inside lambdas."""
    return flatten(array(*arrays, array()))


def as_faults(findings: Column) -> Column:
    """Convert an array of findings into the ``faults`` column, dropping nulls."""

    def to_fault(finding: Column) -> Column:
        code_and_message = split(finding["problem"], problems.SEPARATOR, 2)
        return struct_of(
            path=finding["path"], code=code_and_message[0], message=code_and_message[1]
        )

    return transform(F.filter(findings, isnotnull), to_fault)
