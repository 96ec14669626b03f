"""Validate account messages with undeclared or differently cased keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, size, to_json, when

from rowgate.functions.columns import alias_columns
from rowgate.functions.faults import fault_list, is_valid
from rowgate.jobs import job
from rowgate.operators.verdicts import accepted, report
from rowgate.records import ACCOUNT
from rowgate.sources.feeds import ACCOUNTS
from rowgate.sources.store import Store

ACCOUNT_FORBID_EXTRA = ACCOUNT.with_options(extra="forbid")
ACCOUNT_ALLOW_EXTRA = ACCOUNT.with_options(extra="allow")
CASE_INSENSITIVE_ACCOUNT = ACCOUNT.with_options(ignore_case=True)


@job
def extra_keys_forbid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject account messages that contain undeclared keys, reporting one error per key."""
    extra_key_count = size(F.filter("faults.code", lambda code: code == "extra_key"))
    results = ACCOUNTS.validated(spark, data_dir, ACCOUNT_FORBID_EXTRA).select(
        "message_id",
        *alias_columns(
            is_valid=is_valid(), unknown_keys=extra_key_count, errors=fault_list()
        ),
    )
    return ACCOUNTS.once(results)


@job
def extra_keys_allow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store valid accounts, passing undeclared keys through without validation or type coercion.

    Returns one row per message and undeclared key.
    """
    accounts = accepted(
        ACCOUNTS.validated(spark, data_dir, ACCOUNT_ALLOW_EXTRA), "message_id"
    )
    stored = Store(spark, output_dir).replace("accounts", ACCOUNTS.once(accounts))
    string_value = when(col("kind") == "string", col("text"))
    return stored.select("message_id", "username", inline("extras")).select(
        "message_id",
        col("key").alias("extra_key"),
        "username",
        "kind",
        *alias_columns(
            value_text=string_value,
            value_json=coalesce(to_json(string_value.cast("variant")), "text"),
        ),
    )


@job
def keys_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate account messages with case-insensitive keys, without guessing on ambiguous ones."""
    results = report(
        ACCOUNTS.validated(spark, data_dir, CASE_INSENSITIVE_ACCOUNT), "message_id"
    )
    return ACCOUNTS.once(results.drop("is_valid", "favorite_numbers"))
