"""Recipes for exporting valid rows and handling invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

import rowgate
from rowgate import (
    Store,
    accepted,
    report,
    require_valid,
    store_verdicts,
    validate_table,
)
from rowgate.contracts import INTEGER, TEXT, Computed, Field, Record
from rowgate.jobs.restaurants import EXPORTED_RESTAURANT
from rowgate.records import MENU, PROFILE
from rowgate.sources.feeds import MENUS, RESTAURANTS, STAFF_LISTS, USERS
from rowgate.sources.tables import read_table


def dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid menus as columns, preserving nested fields and adding a computed field."""
    contract = MENU.with_options(
        computed=[Computed("dishes", lambda menu: size(menu["foods"]))]
    )
    return accepted(MENUS.validated(spark, data_dir, contract), "payload_id")


def dump_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize valid profiles to JSON with converted values, defaults and explicit nulls."""
    df = USERS.validated(spark, data_dir).where(rowgate.is_valid())
    return df.select(
        "payload_id", rowgate.dump_json(df.record, PROFILE).alias("document")
    )


def dump_by_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize valid restaurants to JSON, once by field name and once by output alias."""
    contract = EXPORTED_RESTAURANT
    valid_df = RESTAURANTS.validated(spark, data_dir, contract).where(
        rowgate.is_valid()
    )
    return valid_df.select(
        "payload_id",
        rowgate.dump_json(valid_df.record, contract).alias("declared"),
        rowgate.dump_json(valid_df.record, contract, by_alias=True).alias("external"),
    )


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staff lists to accepted and quarantine tables in one pass, then read both back."""
    stored_df = store_verdicts(
        Store(spark), STAFF_LISTS.validated(spark, data_dir), ["payload_id"]
    )
    return report(stored_df, "payload_id")


def fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ``env_vars``, failing the job if a row lacks its deployment ID or variable name."""
    contract = Record(
        "Assignment", [Field("deployment_id", INTEGER), Field("var_name", TEXT)]
    )
    validated_df = validate_table(read_table(spark, data_dir, "env_vars"), contract)
    return require_valid(validated_df, "assignment_id").select(
        "assignment_id", "record.*"
    )
