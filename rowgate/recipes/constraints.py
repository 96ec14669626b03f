"""Recipes that apply each built-in constraint to a single column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from rowgate import report, validate_column
from rowgate.contracts import (
    DOUBLE,
    EMAIL,
    POSITIVE_INTEGER,
    TEXT,
    URL,
    ListOf,
    Money,
    gt,
    le,
    max_length,
    min_items,
    min_length,
    pattern,
)
from rowgate.jobs.settings import DEPLOYMENT_KEY, SETTINGS, read_layers
from rowgate.sources.tables import read_foods, read_table


def check_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that zip codes are five digits."""
    outlets_df = read_table(spark, data_dir, "outlets").select(
        "outlet_id", "address.zip_code"
    )
    contract = TEXT.where(pattern(r"^[0-9]{5}$"))
    return report(validate_column(outlets_df, contract, "zip_code"), "outlet_id")


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that food names are non-empty and fit a printed line of 24 characters."""
    contract = TEXT.where(min_length(1), max_length(24))
    return report(
        validate_column(read_foods(spark, data_dir), contract, "food_name"), "food_id"
    )


def check_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that prices are greater than 0 and at most 100."""
    contract = DOUBLE.where(gt(0), le(100))
    return report(
        validate_column(read_foods(spark, data_dir), contract, "price"), "food_id"
    )


def check_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each outlet's seat count is a positive integer."""
    outlets_df = read_table(spark, data_dir, "outlets")
    return report(
        validate_column(outlets_df, POSITIVE_INTEGER, "number_of_seats"), "outlet_id"
    )


def check_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that customer balances, stored as doubles, fit precision 5 and scale 2 exactly."""
    df = read_table(spark, data_dir, "customer")
    return report(
        validate_column(df, Money(digits=5, places=2), "c_acctbal"), "c_custkey"
    )


def check_min_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each food lists at least two ingredients."""
    contract = ListOf(TEXT).where(min_items(2))
    return report(
        validate_column(read_foods(spark, data_dir), contract, "ingredients"), "food_id"
    )


def check_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each outlet's owner has a valid email address."""
    outlets_df = read_table(spark, data_dir, "outlets").select(
        "outlet_id", "owner_contact.email"
    )
    return report(validate_column(outlets_df, EMAIL, "email"), "outlet_id")


def check_http_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each deployment's endpoint variables contain HTTP(S) URLs."""
    endpoints_df = read_layers(spark, data_dir).variables(SETTINGS["url"].input_keys)
    validated_df = validate_column(
        endpoints_df.where(isnotnull("var_value")), URL, "var_value"
    )
    return report(validated_df, DEPLOYMENT_KEY, "var_name")
