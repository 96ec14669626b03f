"""Recipes for custom field-level and record-level rules."""

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_append, array_distinct, size

from rowgate import fault_summary, report, validate_column
from rowgate.contracts import TEXT, Check, ListOf, PythonRule, Rewrite, forbid_key
from rowgate.functions.text import title_case
from rowgate.jobs.people import SENSITIVE_KEYS, build_adult_contract
from rowgate.records import EMPLOYEE, PROFILE, RESTAURANT
from rowgate.sources.feeds import PEOPLE, RESTAURANTS, STAFF_LISTS, USERS
from rowgate.sources.tables import read_foods


def field_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Require a first and last name for every employee using a field-level check."""
    full_name = TEXT.where(Check(lambda name: name.contains(" "), "must hold a space"))
    contract = ListOf(EMPLOYEE.with_field("name", type=full_name))
    return report(STAFF_LISTS.validated(spark, data_dir, contract), "payload_id")


def field_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert food names to title case using a field-level rewrite."""
    contract = TEXT.where(Rewrite(title_case))
    return report(
        validate_column(read_foods(spark, data_dir), contract, "food_name"), "food_id"
    )


def record_rule_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject profiles whose raw input contains a sensitive key, without reading their fields."""
    contract = PROFILE.with_options(before=[forbid_key(key) for key in SENSITIVE_KEYS])
    return report(USERS.validated(spark, data_dir, contract), "payload_id")


def record_rule_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that normalized emails are unique across a restaurant's owner and employees."""

    def has_distinct_emails(restaurant: Column) -> Column:
        emails = array_append(
            restaurant["employees"]["email"], restaurant["owner"]["email"]
        )
        return size(array_distinct(emails)) == size(emails)

    contract = RESTAURANT.only("owner", "employees").where(
        Check(has_distinct_emails, "everybody needs an address of their own")
    )
    return report(RESTAURANTS.validated(spark, data_dir, contract), "payload_id")


def min_age_rule(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Apply a minimum age rule parameterized by ``year`` and summarize errors per producer."""
    return fault_summary(
        PEOPLE.validated(spark, data_dir, build_adult_contract(year)), "producer_id"
    )


def python_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip accents from food names for an ASCII-only point-of-sale system.

    Uses a Python rule because Spark has no built-in equivalent.
    """

    def strip_accents(name: str) -> str:
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFKD", name)
            if not unicodedata.combining(c)
        )
        if not unaccented.isascii():
            raise ValueError("has no ASCII spelling")
        return unaccented

    contract = TEXT.where(PythonRule(strip_accents))
    return report(
        validate_column(read_foods(spark, data_dir), contract, "food_name"), "food_id"
    )
