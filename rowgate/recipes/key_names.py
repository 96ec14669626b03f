"""Recipes for field aliases and undeclared keys."""

from pyspark.sql import DataFrame, SparkSession

from rowgate import accepted, dump, dump_json, report, validate_table
from rowgate.contracts import INTEGER, TEXT, Field, ListOf, Record
from rowgate.records import EMPLOYEE, FOOD, OWNER, PROFILE
from rowgate.sources.feeds import PEOPLE, STAFF_LISTS, USERS
from rowgate.sources.tables import read_foods, read_table


def alias_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use ``birth_year`` as both the input and output alias of the ``born`` field."""
    contract = Record("Birth", [Field("born", INTEGER, alias="birth_year")])
    validated_df = PEOPLE.validated(spark, data_dir, contract)
    aliased_json = dump_json(validated_df.record, contract, by_alias=True).alias(
        "external"
    )
    return report(validated_df, "payload_id", aliased_json)


def alias_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``owner`` field from the ``owner_contact`` column using an input-only alias."""
    contract = Record("Owned", [Field("owner", OWNER, reads="owner_contact")])
    return report(
        validate_table(read_table(spark, data_dir, "outlets"), contract), "outlet_id"
    )


def alias_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the price of valid foods as ``unit_price`` using an output-only alias."""
    contract = FOOD.only("price", "ingredients").with_field(
        "price", writes="unit_price"
    )
    df = validate_table(read_foods(spark, data_dir), contract)
    renamed_df = df.withColumn("record", dump(df.record, contract, by_alias=True))
    return accepted(renamed_df, "food_id")


def alias_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each user's label from the first alias present: ``username``, then ``name``."""
    contract = Record("Labelled", [Field("label", TEXT, reads=("username", "name"))])
    return report(USERS.validated(spark, data_dir, contract), "payload_id")


def keys_with_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a record's fields from the columns prefixed with ``outlet_``."""
    contract = Record(
        "Place", [Field("name", TEXT), Field("location", TEXT)], key_prefix="outlet_"
    )
    return report(
        validate_table(read_table(spark, data_dir, "outlets"), contract), "outlet_id"
    )


def extra_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop undeclared keys, such as email, from staff lists. This is the default behavior."""
    contract = ListOf(EMPLOYEE.only("name", "position"))
    return report(STAFF_LISTS.validated(spark, data_dir, contract), "payload_id")


def extra_forbid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject profiles with undeclared keys, reporting one error per key."""
    return report(
        USERS.validated(spark, data_dir, PROFILE.with_options(extra="forbid")),
        "payload_id",
    )


def extra_allow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the undeclared keys of valid owners and list them with their JSON types."""
    df = PEOPLE.validated(spark, data_dir, OWNER.with_options(extra="allow"))
    return accepted(df, "payload_id").select(
        "payload_id", "name", "extras.key", "extras.kind"
    )
