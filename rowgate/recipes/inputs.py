"""Recipes that apply a contract to each supported input format."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rowgate import report
from rowgate.contracts import (
    INTEGER,
    TEXT,
    Field,
    Record,
    from_annotation,
    from_dataclass,
    gt,
)
from rowgate.jobs.settings import DEPLOYMENT_KEY, read_layers
from rowgate.operators import validate
from rowgate.operators.settings import SettingsLayers, strip_prefix
from rowgate.records import FOOD, OWNER
from rowgate.sources.feeds import PEOPLE
from rowgate.sources.tables import read_foods, read_table


@dataclass
class Customer:
    """Schema for a customer with a non-negative account balance."""

    c_name: str = field(metadata={"min_length": 1})
    c_acctbal: float = field(metadata={"ge": 0})
    c_nationkey: int | None = field(default=None, metadata={"ge": 0, "le": 24})
    c_mktsegment: str = "UNKNOWN"


def validate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the typed columns of each food row against the ``FOOD`` contract."""
    foods_df = read_foods(spark, data_dir).withColumnRenamed("food_name", "name")
    return report(validate.validate_table(foods_df, FOOD), "food_id")


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate JSON person payloads as typed owner records."""
    return report(
        validate.validate_json(PEOPLE.read(spark, data_dir), OWNER), "payload_id"
    )


def validate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ingredients column against a type annotation, rejecting null lists and items."""
    contract = from_annotation(list[str])
    validated_df = validate.validate_column(
        read_foods(spark, data_dir), contract, "ingredients"
    )
    return report(validated_df, "food_id")


def validate_with_dataclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the customer table using the types, defaults and bounds of a dataclass."""
    customers_df = read_table(spark, data_dir, "customer")
    return report(
        validate.validate_table(customers_df, from_dataclass(Customer)), "c_custkey"
    )


def kv_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each deployment's runtime options from key/value rows, parsing the worker count."""
    contract = Record(
        "Runtime",
        [
            Field("zone", TEXT),
            Field("workers", INTEGER.where(gt(0)), default=1),
            Field("log_level", TEXT, default="info"),
        ],
    )
    return report(read_layers(spark, data_dir).load(contract), DEPLOYMENT_KEY)


def kv_merge_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge layers by precedence: production variables, shared ones, then the settings file."""
    base = read_layers(spark, data_dir).layers
    layers = SettingsLayers(
        DEPLOYMENT_KEY, production=strip_prefix(base["process"], "production_"), **base
    )
    variables_df = layers.variables(["service_name", "auth_key", "my_api_key"])
    return variables_df.select(
        DEPLOYMENT_KEY, "var_name", "var_value", "origin"
    ).dropna()
