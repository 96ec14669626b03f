"""Recipes for type checks, coercion, missing values and computed fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_min, col, md5, size

from rowgate import accepted, dump_json, is_valid, report, validate_table
from rowgate.contracts import (
    BOOLEAN,
    IDENTIFIER,
    INTEGER,
    TEXT,
    Computed,
    Field,
    ListOf,
    Record,
)
from rowgate.operators.inspection import mistyped
from rowgate.records import MENU, PROFILE, RESTAURANT
from rowgate.sources.feeds import ACCOUNTS, MENUS, PEOPLE, RESTAURANTS, USERS
from rowgate.sources.tables import read_foods, read_table


def type_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first top-level field with the wrong JSON type in each restaurant payload."""
    return mistyped(RESTAURANTS.read(spark, data_dir), RESTAURANT, "payload_id")


def coerce_lax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Losslessly coerce seat counts from doubles and delivery flags from strings like ``yes``."""
    contract = Record(
        "Service", [Field("number_of_seats", INTEGER), Field("delivery", BOOLEAN)]
    )
    return report(
        validate_table(read_table(spark, data_dir, "outlets"), contract), "outlet_id"
    )


def coerce_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate account messages without coercion, rejecting numbers sent as strings."""
    return ACCOUNTS.once(
        report(ACCOUNTS.validated(spark, data_dir, strict=True), "message_id")
    )


def required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that outlets have the fields a listing needs. Fields without a default are required."""
    contract = Record(
        "Listing",
        [Field(n, TEXT) for n in ("outlet_name", "outlet_location", "website")],
    )
    return report(
        validate_table(read_table(spark, data_dir, "outlets"), contract), "outlet_id"
    )


def default_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in food rows with constant defaults."""
    contract = Record(
        "Filled",
        [
            Field("line_no", INTEGER, default=0),
            Field("ingredients", ListOf(TEXT), default=[]),
        ],
    )
    return report(validate_table(read_foods(spark, data_dir), contract), "food_id")


def default_generated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default missing person IDs to a hash of ``payload_id``, so reruns are deterministic."""
    id_ = Field(
        "id", IDENTIFIER, default_factory=lambda: md5(col("payload_id").cast("string"))
    )
    return report(
        PEOPLE.validated(spark, data_dir, Record("Known", [id_])), "payload_id"
    )


def nullable_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept explicit nulls only in nullable fields: a profile's age, but not its name."""
    return report(
        USERS.validated(spark, data_dir, PROFILE.only("name", "age")), "payload_id"
    )


def fields_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid profiles by their set of explicitly supplied fields."""
    valid_df = USERS.validated(spark, data_dir, supplied=True).where(is_valid())
    return valid_df.groupBy(array_join("supplied", ",").alias("supplied")).count()


def computed_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add seats per employee as a computed field.

    It is evaluated only for valid records, which have employees, so it cannot divide by zero.
    """
    ratio = Computed(
        "seats_per_employee", lambda r: r["number_of_seats"] / size(r["employees"])
    )
    validated_df = RESTAURANTS.validated(
        spark, data_dir, RESTAURANT.with_options(computed=[ratio])
    )
    return accepted(validated_df, "payload_id").select("payload_id", "name", ratio.name)


def helper_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each menu's lowest price for queries, but exclude it from the serialized JSON."""
    lowest_price = Computed(
        "lowest_price", lambda menu: array_min(menu["foods"]["price"]), stored=False
    )
    contract = MENU.with_options(computed=[lowest_price])
    valid_df = MENUS.validated(spark, data_dir, contract).where(is_valid())
    document = dump_json(valid_df.record, contract).alias("document")
    return valid_df.select("payload_id", "record.lowest_price", document)
