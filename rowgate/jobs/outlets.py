"""Validate typed tables by applying the same contracts to columns instead of JSON payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    format_string,
    inline,
    isnotnull,
    lit,
    transform,
)

from rowgate.contracts import EMAIL, URL, Money
from rowgate.functions.columns import alias_columns, struct_of
from rowgate.functions.faults import fault_list, first_error_code, is_valid
from rowgate.jobs import job
from rowgate.operators.validate import validate_column, validate_table
from rowgate.records import RESTAURANT
from rowgate.sources.tables import read_table, repartition_if_small

PRICE = Money(digits=10, places=2)


@job
def validate_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the outlet table, including structs and arrays, against the restaurant contract."""
    outlets = repartition_if_small(read_table(spark, data_dir, "outlets"))
    renamed = outlets.withColumnsRenamed(
        {"outlet_name": "name", "owner_contact": "owner"}
    )
    return validate_table(renamed, RESTAURANT).select(
        "outlet_id",
        *alias_columns(is_valid=is_valid(), errors=fault_list()),
        "record.name",
        col("record.owner.email").alias("owner_email"),
        "record.number_of_seats",
        "record.delivery",
        "record.website",
        array_size("record.employees").alias("employee_count"),
    )


@job
def email_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate owner and employee emails in the outlet table and lowercase their domains."""
    owner_email = struct_of(
        email_path=lit("owner.email"), sent=col("owner_contact.email")
    )
    employee_emails = transform(
        "employees.email",
        lambda email, i: struct_of(
            email_path=format_string("employees.%d.email", i), sent=email
        ),
    )
    emails = (
        read_table(spark, data_dir, "outlets")
        .select(
            "outlet_id",
            inline(concat(array(owner_email), coalesce(employee_emails, array()))),
        )
        .where(isnotnull("sent"))
    )
    return validate_column(emails, EMAIL, "sent").select(
        "outlet_id",
        "email_path",
        *alias_columns(is_valid=is_valid(), email=col("record")),
    )


@job
def url_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate outlet websites as HTTP(S) URLs and normalize them to a canonical form."""
    validated = validate_column(read_table(spark, data_dir, "outlets"), URL, "website")
    return validated.select(
        "outlet_id", *alias_columns(code=first_error_code(), website=col("record"))
    )


@job
def price_decimal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse manually entered prices as decimals, rejecting any that need rounding or overflow."""
    foods = repartition_if_small(read_table(spark, data_dir, "food_rows"))
    validated = validate_column(
        foods.select("food_id", "price").distinct(), PRICE, "price"
    )
    return validated.select(
        "food_id", *alias_columns(code=first_error_code(), amount=col("record"))
    )
