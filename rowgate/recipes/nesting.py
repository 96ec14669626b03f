"""Recipes for nested records and lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowgate import accepted, fault_rows, report, validate_table
from rowgate.operators import nesting
from rowgate.records import FOOD, PROFILE, RESTAURANT
from rowgate.sources.feeds import USERS
from rowgate.sources.tables import read_foods, read_table


def nested_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a struct column as a nested record. Errors have paths like ``address.city``."""
    outlets_df = read_table(spark, data_dir, "outlets")
    return report(validate_table(outlets_df, RESTAURANT.only("address")), "outlet_id")


def nested_record_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the errors in each outlet's employee records, with paths like ``employees.1.email``."""
    df = validate_table(
        read_table(spark, data_dir, "outlets"), RESTAURANT.only("employees")
    )
    return fault_rows(df, "outlet_id")


def scalar_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert and validate each element of a profile's list of friends."""
    return report(
        USERS.validated(spark, data_dir, PROFILE.only("friends")), "payload_id"
    )


def nest_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest valid prices under their outlets, sorted by ``food_id`` and paginated."""
    validated_df = validate_table(read_foods(spark, data_dir), FOOD.only("price"))
    outlets_df = read_table(spark, data_dir, "outlets").select(
        "outlet_id", "outlet_name"
    )
    prices_df = accepted(validated_df, "outlet_id", "food_id")
    return nesting.nest_children(
        outlets_df, prices_df, "outlet_id", "prices", [col("food_id")]
    )
