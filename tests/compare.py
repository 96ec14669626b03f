"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import math
import re
from dataclasses import dataclass
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.sql import Row
from pyspark.sql.types import StructType

from tests.brute_force.reading import Number, parse


@dataclass
class AnyValueMatcher:
    """Matches any non-null value whose string form fully matches a regex pattern."""

    pattern: str = ".+"

    def matches(self, actual):
        return (
            actual is not None and re.fullmatch(self.pattern, str(actual)) is not None
        )


@dataclass
class JsonMatcher:
    """Matches any JSON encoding of a value, ignoring number format, escaping and whitespace."""

    value: Any
    ordered: bool = False

    def matches(self, actual):
        parsed = parse(actual)
        return _json_equal(parsed, self.value) and (
            not self.ordered or list(parsed) == list(self.value)
        )


def _json_equal(parsed, value):
    if isinstance(value, dict):
        same_keys = isinstance(parsed, dict) and parsed.keys() == value.keys()
        return same_keys and all(_json_equal(parsed[key], value[key]) for key in value)
    if isinstance(value, list):
        same_length = isinstance(parsed, list) and len(parsed) == len(value)
        return same_length and all(map(_json_equal, parsed, value))
    if isinstance(parsed, Number) and type(value) in (int, float):
        return type(value)(parsed.text) == value
    if isinstance(parsed, Number) and isinstance(value, Number):
        return Decimal(parsed.text) == Decimal(value.text)
    return parsed == value


def plain(value):
    """Recursively convert the Rows in a collected value to dicts."""
    if isinstance(value, Row):
        return {
            name: plain(item)
            for name, item in zip(value.__fields__, value, strict=True)
        }
    return [plain(item) for item in value] if isinstance(value, list) else value


def collect_rows(df):
    """Collect a DataFrame's rows as tuples of plain Python values."""
    return [tuple(map(plain, row)) for row in df.collect()]


def _values_match(actual, expected):
    if isinstance(expected, AnyValueMatcher | JsonMatcher):
        return expected.matches(actual)
    if isinstance(expected, float) and isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-15)
    return actual == expected and isinstance(actual, bool) == isinstance(expected, bool)


def assert_output_schema(df, job_name):
    """Assert that column names, types and order match the job's declared output schema."""
    lines = Path(__file__).with_name("job_columns.txt").read_text().splitlines()
    ddl_by_job = dict(line.split(": ", 1) for line in lines if not line.startswith("#"))
    assert (
        df.schema.simpleString()
        == StructType.fromDDL(ddl_by_job[job_name]).simpleString()
    )


def assert_same_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual, expected = collect_rows(df), list(map(tuple, expected))
    inexact_types = AnyValueMatcher | JsonMatcher | float | Decimal | list | dict
    col_indices = range(len(df.columns))
    sort_indices = [
        i
        for i in col_indices
        if not any(isinstance(row[i], inexact_types) for row in expected)
    ]
    actual.sort(key=lambda row: [repr(row[i]) for i in sort_indices])
    expected.sort(key=lambda row: [repr(row[i]) for i in sort_indices])
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row!r} != {expected_row!r}"
    assert len(actual) == len(expected)
