"""Profile payloads, detect schema drift and infer schemas to compare with declared contracts."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    inline,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    map_from_entries,
    map_keys,
    min_by,
    posexplode_outer,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    when,
    zeroifnull,
)

from rowgate.contracts import Type, from_json_schema
from rowgate.contracts.json_schema import JSON_TYPES
from rowgate.functions import documents
from rowgate.functions.columns import lookup, alias_columns, struct_of
from rowgate.functions.faults import error_labels, is_valid
from rowgate.functions.text import ascii_lower
from rowgate.functions.times import hours
from rowgate.jobs import job
from rowgate.operators.groups import least, total
from rowgate.operators.inspection import (
    objects,
    path_profile,
    unknown_keys,
    with_value_paths,
)
from rowgate.operators.ordered import Ordered
from rowgate.operators.validate import validate_column, validate_json
from rowgate.records import ACCOUNT
from rowgate.sources.feeds import (
    ACCOUNTS,
    OBJECT_FEEDS,
    Feed,
    union_feed_results,
    with_document,
)
from rowgate.sources.scratch import materialize
from rowgate.sources.store import Store

_ALL_OPTIONAL_ACCOUNT = ACCOUNT.all_optional()


@job
def payload_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every path and JSON type that occurs in each feed, at any depth."""

    def extract_paths(_: Feed, df: DataFrame) -> DataFrame:
        return with_value_paths(df).select("record_id", "value_paths")

    return path_profile(union_feed_results(spark, data_dir, extract_paths), "feed")


@job
def unknown_key_drift(
    spark: SparkSession, data_dir: str, settling_hours: int = 168
) -> DataFrame:
    """Detect undeclared keys a producer has started sending, so they are not silently dropped.

    ``share_since`` is the fraction of the producer's messages containing the key since it first
    appeared. ``is_new`` is true if it first appeared more than ``settling_hours`` after the
    producer's first message.
    """
    keys = unknown_keys(col("members"), ACCOUNT).alias("keys")
    parsed = objects(ACCOUNTS.read(spark, data_dir))
    messages = ACCOUNTS.once(
        parsed.select("producer_id", "received_at", "message_id", keys)
    )
    # Each timestamp gets one row per key, followed by a null-key row with its total message count.
    keys_with_sentinel = array_append("keys", lit(None).cast("string"))
    counts = (
        messages.withColumn("unknown_key", explode(keys_with_sentinel))
        .groupBy("producer_id", "received_at", "unknown_key")
        .count()
        .withColumn("is_total", isnull("unknown_key"))
    )
    timeline = Ordered.of(
        counts, ["producer_id"], ["received_at", "is_total", "unknown_key"]
    ).scan(
        before={"began_at": least(col("received_at"))},
        after={"sent_since": total(when(col("is_total"), col("count")))},
    )
    message_count = F.sum("count")
    first_seen = F.min("received_at")
    producer_first_seen = F.least(F.min("began_at"), first_seen)
    return (
        timeline.where(~col("is_total"))
        .groupBy("producer_id", "unknown_key")
        .agg(
            message_count.alias("messages"),
            first_seen.alias("first_seen"),
            F.max("received_at").alias("last_seen"),
            (message_count / F.max("sent_since")).alias("share_since"),
            (first_seen > producer_first_seen + hours(settling_hours)).alias("is_new"),
        )
    )


@job
def alias_suggestions(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest aliases by fuzzy matching undeclared keys to fields missing from the same message.

    ``fitting`` counts the messages in which the key's value is also valid for the suggested field.
    """
    members = col("members")
    key = col("unknown_key")
    field = col("field_name")
    missing_fields = array_except(lit(ACCOUNT.field_names), map_keys(members))
    unknown_entries = F.filter(
        documents.entries(members), lambda entry: ~entry.key.isin(ACCOUNT.field_names)
    )
    candidates = (
        objects(ACCOUNTS.read(spark, data_dir))
        .select("message_id", "producer_id", "members", missing_fields.alias("absent"))
        .select("*", inline(unknown_entries).alias("unknown_key", "value"))
        .withColumn("field_name", explode("absent"))
        .withColumn(
            "distance", levenshtein(_normalize_name(key), _normalize_name(field))
        )
        .where(col("distance") <= max_distance)
        .withColumn("trial", create_map(field, col("value")))
    )
    group_cols = ["producer_id", "unknown_key", "field_name", "distance"]
    validated = validate_column(candidates, _ALL_OPTIONAL_ACCOUNT, "trial")
    return (
        ACCOUNTS.once(
            validated.select("message_id", *group_cols, is_valid().alias("fits"))
        )
        .groupBy(*group_cols)
        .agg(*alias_columns(messages=count("*"), fitting=count_if("fits")))
    )


@job
def contract_draft(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    usual_pct: int = 5,
    required_pct: int = 95,
    nullable_pct: int = 2,
) -> DataFrame:
    """Infer a draft contract for each feed from its frequent keys and their most common types.

    Writes one JSON Schema per feed to the ``drafts`` table; use :func:`load_draft` to load one as
    a contract. Returns the supporting statistics for each inferred field.
    """

    def extract_key_types(_: Feed, df: DataFrame) -> DataFrame:
        entries = documents.entries(col("members"))
        key_types = transform(
            entries, lambda e: e.withField("value", documents.kind(e.value))
        )
        return objects(df).select("record_id", key_types.alias("kinds"))

    # Each object explodes to one row per key (one row if empty), so count only its first row.
    counts = materialize(
        union_feed_results(spark, data_dir, extract_key_types, OBJECT_FEEDS)
        .select("feed", posexplode_outer("kinds"))
        .groupBy(
            "feed", *alias_columns(field_name=col("col.key"), kind=col("col.value"))
        )
        .agg(
            *alias_columns(
                values=count("col"), objects=count_if(zeroifnull("pos") == 0)
            )
        )
    )
    feed_totals = counts.groupBy("feed").agg(F.sum("objects").alias("objects"))
    is_null = col("kind") == "null"
    present_count = col("present")
    object_count = col("objects")
    field_stats = (
        counts.where(isnotnull("field_name"))
        .groupBy("feed", "field_name")
        .agg(
            F.sum("values").alias("present"),
            min_by("kind", when(~is_null, struct(-col("values"), "kind"))).alias(
                "kind"
            ),
            F.max(when(is_null, 0).otherwise(col("values"))).alias("kind_count"),
            F.sum(when(is_null, col("values")).otherwise(0)).alias("nulls"),
        )
        .join(broadcast(feed_totals), "feed")
        .where(100 * present_count >= usual_pct * object_count)
        .withColumn("is_required", 100 * present_count >= required_pct * object_count)
        .withColumn("is_nullable", 100 * col("nulls") >= nullable_pct * present_count)
        .drop("nulls", "objects")
    )
    drafts = field_stats.groupBy("feed").agg(
        _aggregate_json_schema().alias("json_schema")
    )
    Store(spark, output_dir).replace("drafts", drafts)
    return field_stats


@job
def contract_draft_trial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer each feed's contract and compare its validation results with the declared contract's.

    Returns the record count and lowest record ID per feed and ``outcome``. Where the contracts
    disagree, ``top_fault`` is the most common error from the contract that rejected the records.
    """
    store = Store(spark, output_dir)
    contract_draft(spark, data_dir, str(store.root))
    drafts = dict(store.read("drafts").collect())

    def compare_contracts(feed: Feed, df: DataFrame) -> DataFrame:
        # A feed with no frequent keys has no draft, so fall back to accepting any object.
        draft = from_json_schema(
            json.loads(drafts.get(feed.table, '{"type": "object"}'))
        )
        validated = validate_json(with_document(df), feed.contract, "document")
        validated = validate_json(validated, draft, "document", prefix="draft_")
        draft_labels = transform(
            "draft_faults", lambda e: concat_ws(":", e["path"], e["code"])
        )
        outcome = (
            when(is_valid() & is_valid("draft_faults"), "both_valid")
            .when(is_valid(), "only_declared_valid")
            .when(is_valid("draft_faults"), "only_draft_valid")
            .otherwise("both_rejected")
        )
        labels = when(is_valid(), draft_labels).when(
            is_valid("draft_faults"), error_labels()
        )
        return validated.select(
            "record_id", *alias_columns(outcome=outcome, labels=labels)
        )

    # Each record explodes to one row per label (one row if none), so count only its first row.
    counts_by_error = (
        union_feed_results(spark, data_dir, compare_contracts, OBJECT_FEEDS)
        .select("feed", "outcome", "record_id", posexplode_outer("labels"))
        .groupBy("feed", "outcome", "col")
        .agg(
            count_if(zeroifnull("pos") == 0).alias("records"),
            F.min("record_id").alias("first_id"),
            count("col").alias("carriers"),
        )
    )
    return counts_by_error.groupBy("feed", "outcome").agg(
        F.sum("records").alias("records"),
        F.min("first_id").alias("example_record_id"),
        min_by("col", struct(-col("carriers"), "col")).alias("top_fault"),
        F.max("carriers").alias("top_fault_records"),
    )


def load_draft(spark: SparkSession, output_dir: str, feed: str) -> Type:
    """Load the contract that :func:`contract_draft` inferred for a feed."""
    draft = Store(spark, output_dir).read("drafts").where(col("feed") == feed).first()
    if draft is None:
        raise LookupError(f"{output_dir} has no draft for {feed}")
    return from_json_schema(json.loads(draft.json_schema))


def _normalize_name(name: Column) -> Column:
    return translate(ascii_lower(name), "_-", "")


def _aggregate_json_schema() -> Column:
    """Aggregate a feed's inferred fields into a JSON Schema, kept small by the frequency cutoff."""
    allowed_types = array(
        lookup(JSON_TYPES, col("kind")), when(col("is_nullable"), "null")
    )
    # A key that is always null gets no type constraint, so it accepts any value.
    types = when(isnotnull("kind"), array_compact(allowed_types))
    properties = sort_array(collect_list(struct("field_name", struct_of(type=types))))
    required = sort_array(collect_list(when(col("is_required"), col("field_name"))))
    return to_json(
        struct_of(
            title=col("feed"),
            type=lit("object"),
            properties=map_from_entries(properties),
            required=required,
        )
    )
