"""Handle undeclared keys at any nesting depth in restaurant and menu documents."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from rowgate.functions.columns import alias_columns
from rowgate.functions.faults import fault_list, is_valid
from rowgate.functions.text import join_sorted
from rowgate.jobs import job
from rowgate.operators.dump import dump_json, extra_paths
from rowgate.operators.validate import validate_json
from rowgate.operators.verdicts import require_valid
from rowgate.records import MENU, RESTAURANT
from rowgate.sources.feeds import (
    MENUS,
    PARTNER_FEEDS,
    RESTAURANTS,
    Feed,
    union_feed_results,
)
from rowgate.sources.store import Store

_FORBID_EXTRA_CONTRACTS = {
    contract: contract.with_extra("forbid") for contract in (RESTAURANT, MENU)
}
_ALLOW_EXTRA_CONTRACTS = {
    contract: contract.with_extra("allow") for contract in (RESTAURANT, MENU)
}


@job
def nested_extra_keys_forbid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject first-party and partner documents that contain an undeclared key at any depth.

    Each such key is reported as an error with its full path, alongside errors in declared fields.
    """

    def validate_feed(feed: Feed, df: DataFrame) -> DataFrame:
        extra_key_count = size(
            F.filter("faults.code", lambda code: code == "extra_key")
        )
        return validate_json(df, _FORBID_EXTRA_CONTRACTS[feed.contract]).select(
            col("record_id").alias("payload_id"),
            "outlet_id",
            *alias_columns(
                is_valid=is_valid(), unknown_keys=extra_key_count, errors=fault_list()
            ),
        )

    feeds = (RESTAURANTS, MENUS, *PARTNER_FEEDS)
    return union_feed_results(spark, data_dir, validate_feed, feeds).withColumnRenamed(
        "feed", "source"
    )


@job
def extras_passthrough_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export valid partner documents as JSON, preserving undeclared keys at their original paths.

    Only declared fields are type-coerced. Each source is written to a table of the same name.
    The result is read back with strict validation to verify that the round trip is lossless.
    """
    store = Store(spark, output_dir)
    with store.commit() as commit:
        for feed in PARTNER_FEEDS:
            contract = _ALLOW_EXTRA_CONTRACTS[feed.contract]
            valid_df = feed.validated(spark, data_dir, contract).where(is_valid())
            record_json = dump_json(col("record"), contract).alias("record_json")
            source = lit(feed.table).alias("source")
            commit.write(feed.table, valid_df.select(source, "payload_id", record_json))

    def read_and_validate(feed: Feed) -> DataFrame:
        contract = _ALLOW_EXTRA_CONTRACTS[feed.contract]
        validated = validate_json(
            store.read(feed.table), contract, "record_json", strict=True
        )
        paths = join_sorted(extra_paths(col("record"), contract)).alias("extra_paths")
        return require_valid(validated, "payload_id").select(
            "source", "payload_id", "record.name", paths, "record_json"
        )

    return reduce(DataFrame.unionByName, map(read_and_validate, PARTNER_FEEDS))
