"""Routing, redaction and repair jobs for the raw payloads of all feeds."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrays_overlap,
    col,
    isnull,
    lit,
    size,
    when,
)

from rowgate import records
from rowgate.contracts import Record, Type
from rowgate.functions.columns import alias_columns
from rowgate.functions.faults import fault_list, first_error_code, is_valid
from rowgate.functions.text import join_matching_names, join_sorted
from rowgate.jobs import job
from rowgate.jobs.people import SENSITIVE_KEYS
from rowgate.operators.dump import dump_json, json_members, json_object
from rowgate.operators.redaction import redact
from rowgate.operators.repair import CUT_OFF, NOT_A_NUMBER, needs_repair, repair
from rowgate.operators.routing import route
from rowgate.operators.validate import validate_json
from rowgate.operators.verdicts import QUARANTINE
from rowgate.sources.feeds import (
    FEEDS,
    OBJECT_FEEDS,
    Feed,
    union_feed_results,
    read_all_payloads,
)
from rowgate.sources.scratch import materialize
from rowgate.sources.store import Store

# Contracts are tried in order, from most to least restrictive.
ROUTES = {
    "Restaurant": records.RESTAURANT,
    "Menu": records.MENU,
    "Account": records.ACCOUNT,
    "Owner": records.OWNER,
    "Profile": records.PROFILE,
    "Staff": records.STAFF,
}

_RECORD_KEY = ("feed", "record_id")


@job
def mixed_feed_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route each unlabelled payload to a typed table based on the first contract it matches.

    Each record type has its own table, with the record stored in a column named after the type.
    Malformed and unmatched payloads are quarantined.
    """
    routing_cols = [*_RECORD_KEY, "routed_to", "matches"]
    tables = {name: [*routing_cols, name] for name in ROUTES} | {
        QUARANTINE: [*routing_cols, "payload"]
    }
    target_table = when(col("matches") > 0, col("routed_to")).otherwise(QUARANTINE)

    def route_feeds(redelivers: bool) -> DataFrame:
        payloads_df = read_all_payloads(
            spark, data_dir, [feed for feed in FEEDS if feed.redelivers == redelivers]
        )
        unmatched_payload = when(col("matches") == 0, col("payload"))
        return route(payloads_df, ROUTES).withColumn("payload", unmatched_payload)

    routed_df = (
        route_feeds(redelivers=True)
        .distinct()
        .unionByName(route_feeds(redelivers=False))
    )
    store = Store(spark, output_dir)
    with store.commit() as commit:
        commit.split(routed_df, target_table, tables)
    results_df = store.read(QUARANTINE).select(*routing_cols)
    for name in ROUTES:
        results_df = results_df.unionByName(store.read(name).select(*routing_cols))
    return results_df


@job
def sensitive_key_redaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all payloads with passwords and card numbers removed at any nesting depth.

    Payloads that cannot be scanned are excluded from the ``archive`` table, and only their ids are
    written to the ``withheld`` table. Returns the redacted and withheld records.
    """

    def redact_feed(_: Feed, df: DataFrame) -> DataFrame:
        return redact(df.select("record_id", "payload"), SENSITIVE_KEYS)

    store = Store(spark, output_dir)
    with store.commit() as commit:
        commit.split(
            union_feed_results(spark, data_dir, redact_feed),
            when(isnull("payload"), "withheld").otherwise("archive"),
            {
                "archive": [*_RECORD_KEY, "payload", "removed_paths"],
                "withheld": _RECORD_KEY,
            },
        )
    redacted_df = (
        store.read("archive")
        .where(size("removed_paths") > 0)
        .select(
            *_RECORD_KEY,
            lit("redacted").alias("action"),
            join_sorted(col("removed_paths")).alias("removed_paths"),
            col("payload").alias("clean_payload"),
        )
    )
    withheld_df = store.read("withheld").withColumn("action", lit("withheld"))
    return redacted_df.unionByName(withheld_df, allowMissingColumns=True)


@job
def malformed_payload_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair truncated, incorrectly quoted and double-encoded payloads, then validate them.

    Writes and returns one row per malformed payload, with its ``repairs`` and an ``outcome``:

    - ``recovered``: the full record was restored, is valid, and is stored in ``record_json``;
    - ``partial``: the payload was truncated or had a non-JSON number, and the rest is valid.
      ``record_json`` contains only fully received fields, never defaults. The other fields are
      listed in ``unknown_fields``, where ``*`` means a root list may be missing elements;
    - ``invalid``: the payload now parses as JSON, but has the validation errors in ``errors``;
    - ``unrepairable``: the payload still does not parse as JSON.
    """
    malformed_df = (
        read_all_payloads(spark, data_dir)
        .where(needs_repair(col("payload")))
        .distinct()
    )
    repaired_df = materialize(repair(malformed_df))

    def validate_repaired_feed(feed: Feed) -> DataFrame:
        feed_df = repaired_df.where(col("feed") == feed.table)
        outcome = (
            when(first_error_code() == "json", "unrepairable")
            .when(~is_valid(), "invalid")
            .when(arrays_overlap("repairs", lit([CUT_OFF, NOT_A_NUMBER])), "partial")
            .otherwise("recovered")
        )
        return validate_json(
            feed_df, feed.contract, supplied=feed in OBJECT_FEEDS
        ).select(
            *_RECORD_KEY,
            "producer_id",
            *alias_columns(
                repairs=array_join("repairs", ","), outcome=outcome, errors=fault_list()
            ),
            *_valid_record_columns(feed.contract),
        )

    results_df = reduce(DataFrame.unionByName, map(validate_repaired_feed, FEEDS))
    return Store(spark, output_dir).replace("repairs", results_df)


def _valid_record_columns(contract: Type) -> list[Column]:
    """Build ``record_json`` and ``unknown_fields`` for a repaired row; both are null if invalid."""
    record = col("record")
    is_truncated = array_contains("repairs", CUT_OFF)
    if isinstance(contract, Record):
        members = json_members(record, contract)
        is_unknown = {
            name: array_contains("nulled_keys", name)
            | (is_truncated & ~array_contains("supplied", name))
            for name in members
        }
        record_json = json_object(
            *(when(~is_unknown[name], text) for name, text in members.items())
        )
        unknown_fields = join_matching_names(is_unknown)
    else:
        record_json = dump_json(record, contract)
        unknown_fields = when(is_truncated, "*").otherwise("")
    return alias_columns(
        record_json=when(is_valid(), record_json),
        unknown_fields=when(is_valid(), unknown_fields),
    )
