"""Tests for scalar type coercion and validation."""

import json
import math
import sys
import unicodedata
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DateType

from rowgate import validate_column
from rowgate.contracts import (
    BOOLEAN,
    DOUBLE,
    EMAIL,
    IDENTIFIER,
    INTEGER,
    TEXT,
    URL,
    Money,
    Native,
    ge,
    gt,
    le,
    lt,
    max_length,
    min_length,
    pattern,
)
from rowgate.functions.text import title_case
from tests import odd_tables
from tests.brute_force import reading
from tests.samples import outcomes, read_json

TYPES = {
    "int": INTEGER,
    "double": DOUBLE,
    "money": Money(10, 2),
    "bool": BOOLEAN,
    "text": TEXT,
    "id": IDENTIFIER,
    "email": EMAIL,
    "url": URL,
}


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("shape", TYPES)
def test_edge_cases_match_reference_implementation(spark, shape, strict):
    strings = (
        odd_tables.NUMERIC_TEXTS
        + odd_tables.EMAILS
        + odd_tables.URLS
        + odd_tables.WORDS
    )
    payloads = [
        *odd_tables.NUMBERS,
        *map(json.dumps, strings),
        "true",
        "false",
        "null",
        "[]",
        "{}",
    ]
    reference_results = [
        reading.read(reading.parse(raw), shape, strict) for raw in payloads
    ]
    expected = [(result.partial, result.errors) for result in reference_results]
    assert read_json(spark, TYPES[shape], *payloads, strict=strict) == expected


def test_types_are_coerced_only_in_lax_mode(spark):
    payloads = "42", '"42"', '" 42 "', "42.0", "4.2e1"
    assert read_json(spark, INTEGER, *payloads) == [(42, "")] * 5
    assert (
        read_json(spark, INTEGER, *payloads, strict=True)
        == [(42, "")] + [(None, "$:type")] * 4
    )


def test_integers_are_validated_without_precision_loss(spark):
    assert read_json(
        spark, INTEGER, "1.00000000000000000001e0", "92233720368547758.07e2", "1e19"
    ) == [
        (None, "$:fraction"),
        (2**63 - 1, ""),
        (None, "$:range"),
    ]


def test_money_is_never_rounded(spark):
    assert read_json(
        spark, Money(5, 2), "999.9900", '"2.5e2"', "1.005", "1000", '"1e9999999999"'
    ) == [
        (Decimal("999.99"), ""),
        (Decimal(250), ""),
        (None, "$:decimal_places"),
        (None, "$:decimal_digits"),
        (None, "$:decimal_digits"),
    ]


@pytest.mark.parametrize(
    "bound, passing",
    [(gt(1), [2.0]), (ge(1), [1.0, 2.0]), (lt(1), [0.0]), (le(1), [0.0, 1.0])],
)
def test_bounds_respect_inclusivity_and_reject_nan(spark, bound, passing):
    df = spark.createDataFrame(
        list(enumerate([0.0, 1.0, 2.0, math.nan])), "id int, x double"
    )
    results = outcomes(validate_column(df, DOUBLE.where(bound), "x"))
    assert [value for value, errors in results if not errors] == passing
    assert results[-1] == (None, f"$:{bound.code}")


def test_only_first_constraint_violation_is_reported(spark):
    contract = TEXT.where(min_length(3), max_length(4), pattern(r"^\w+$"))
    texts = ["-", "-----", "a-b", "née", "𝒜𝒜𝒜", "abc\n"]
    errors = [
        errors for _, errors in read_json(spark, contract, *map(json.dumps, texts))
    ]
    assert errors == ["$:min_length", "$:max_length", "$:pattern", "", "", "$:pattern"]


def test_dollar_anchors_end_of_input_unless_escaped_or_in_character_class(spark):
    contract = TEXT.where(pattern(r"^a$|^[$]b|5\$"))
    texts = ["a", "$b", "5$ off", "a\n", "5"]
    errors = [
        errors for _, errors in read_json(spark, contract, *map(json.dumps, texts))
    ]
    assert errors == ["", "", "", "$:pattern", "$:pattern"]


def test_emails_and_urls_are_normalized(spark):
    assert read_json(spark, EMAIL, '"Ann@Mail.Example"') == [("Ann@mail.example", "")]
    assert read_json(
        spark, URL, '"HTTPS://Shop.Example:0443?Q"', '"http://a.test:0081/P"'
    ) == [
        ("https://shop.example/?Q", ""),
        ("http://a.test:81/P", ""),
    ]


def test_native_spark_types_are_cast_from_strings(spark):
    contract = Native(DateType()).where(ge(date(2025, 1, 1)))
    assert read_json(
        spark, contract, '"2025-01-31"', '"2024-12-31"', '"soon"', "7"
    ) == [
        (date(2025, 1, 31), ""),
        (None, "$:ge"),
        (None, "$:parse"),
        (None, "$:type"),
    ]


def test_title_case_matches_python_for_all_cased_letters(spark):
    # Python, the JVM and Spark's ICU use different Unicode versions. Exclude letters unassigned in
    # the JVM's version, and the two that only gained an uppercase mapping in Unicode 16.
    cased = (
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) in "Lu Ll Lt"
    )
    texts = [
        f"{c}a a{c} a{c}a {c}{c}-{c}'{c}" for c in cased if c not in "ƛɤ"
    ] + odd_tables.WORDS
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    supported_df = df.where(~df.text.rlike(r"\p{Cn}"))
    results = supported_df.select("text", title_case(col("text"))).collect()
    assert len(results) > 3900
    assert [(text, title) for text, title in results if title != text.title()] == []
