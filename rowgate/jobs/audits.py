"""Audit jobs that inform contract changes: type coercions, rejections and impact analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode_outer,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from rowgate.contracts import INTEGER, Check, ListOf, Type, ge, le, max_length
from rowgate.functions.columns import alias_columns, struct_of
from rowgate.functions.faults import field_path, is_valid
from rowgate.jobs import job
from rowgate.operators.validate import validate_json
from rowgate.records import ACCOUNT, USERNAME
from rowgate.sources.feeds import (
    ACCOUNTS,
    Feed,
    union_feed_results,
    received_day,
    with_document,
)

UNCHECKED_ACCOUNT = ACCOUNT.without_rules()
_COERCIBLE_FIELDS = UNCHECKED_ACCOUNT.only(
    "age", "height", "is_active", "favorite_numbers"
)
PROPOSED_ACCOUNT = (
    ACCOUNT.with_field("username", type=USERNAME.replacing(max_length(20)))
    .with_field("age", type=INTEGER.where(ge(18), le(120)))
    .with_field("favorite_numbers", type=ListOf(INTEGER), default=[])
)


@job
def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count account values whose JSON kind strict mode would reject, by producer and field.

    ``converted`` counts the values that lax mode silently coerces to the declared type.
    """
    validated_df = ACCOUNTS.validated(
        spark, data_dir, _COERCIBLE_FIELDS, conversions=True
    )
    conversions_df = validated_df.select(
        "message_id", "producer_id", inline("conversions")
    )
    converted = count_if("is_converted")
    return (
        ACCOUNTS.once(conversions_df)
        .groupBy("producer_id", field_path(col("path")).alias("field_path"), "kind")
        .agg(
            *alias_columns(
                seen=count("*"), converted=converted, refused=count("*") - converted
            )
        )
    )


@job
def constraint_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account constraint's daily pass rate separately, so no failure masks another.

    A constraint is evaluated whenever its field has the declared type, regardless of other errors.
    """
    check_results = {}
    for field in ACCOUNT.fields:
        value = col("record")[field.name]
        for rule in field.type.rules:
            if isinstance(rule, Check):
                check_results[f"{field.name}:{rule.code}"] = when(
                    isnotnull(value), rule.test(value)
                )
    messages_df = ACCOUNTS.validated(spark, data_dir, UNCHECKED_ACCOUNT, partial=True)
    results_df = messages_df.where(isnotnull("record")).select(
        "message_id", received_day(), *alias_columns(**check_results)
    )
    counts = [
        struct_of(
            check_name=lit(name), checked=count(name), failed=count_if(~col(name))
        )
        for name in check_results
    ]
    return (
        ACCOUNTS.once(results_df)
        .groupBy("received_day")
        .agg(array(*counts).alias("counts"))
        .select("received_day", inline("counts"))
        .withColumn("pass_rate", try_divide(col("checked") - col("failed"), "checked"))
    )


@job
def strict_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records strict mode would newly reject, with the top failing path, by feed and producer.

    One lax pass is enough: a valid record fails strict mode exactly where a value was coerced.
    """

    def get_strict_failures(feed: Feed, df: DataFrame) -> DataFrame:
        coerced_paths = array_distinct(transform("conversions.path", field_path))
        return validate_json(df, feed.contract, conversions=True).select(
            "record_id",
            "producer_id",
            when(is_valid(), coerced_paths).alias("broken_at"),
        )

    # Each record explodes to one row per failing path (at least one), so count only its first row.
    is_first = zeroifnull("pos") == 0
    path_counts_df = (
        union_feed_results(spark, data_dir, get_strict_failures)
        .select(
            "feed",
            "producer_id",
            isnotnull("broken_at").alias("is_valid"),
            posexplode_outer("broken_at").alias("pos", "path"),
        )
        .groupBy("feed", "producer_id", "is_valid", "path")
        .agg(*alias_columns(hits=count("path"), records=count_if(is_first)))
    )

    def count_records_if(condition: Column) -> Column:
        return F.sum(when(condition, col("records")).otherwise(0))

    return path_counts_df.groupBy("feed", "producer_id").agg(
        F.sum("records").alias("records"),
        count_records_if(col("is_valid")).alias("lax_valid"),
        count_records_if(col("is_valid") & isnull("path")).alias("strict_valid"),
        count_records_if(isnotnull("path")).alias("would_break"),
        min_by("path", struct(-col("hits"), "path")).alias("worst_path"),
        F.max("hits").alias("worst_records"),
    )


@job
def contract_change_impact(
    spark: SparkSession, data_dir: str, proposed: Type = PROPOSED_ACCOUNT
) -> DataFrame:
    """Validate historical messages against a proposed account contract and count the outcomes."""
    messages_df = with_document(ACCOUNTS.read(spark, data_dir))
    baseline_df = validate_json(messages_df, ACCOUNT, "document", prefix="current_")
    was_valid = is_valid("current_faults")
    outcome = (
        when(was_valid & is_valid(), "still_valid")
        .when(was_valid, "newly_rejected")
        .when(is_valid(), "newly_valid")
        .otherwise("still_rejected")
    )
    outcomes_df = validate_json(baseline_df, proposed, "document").select(
        "message_id", "account_id", "producer_id", outcome.alias("outcome")
    )
    return (
        ACCOUNTS.once(outcomes_df)
        .groupBy("producer_id", "outcome")
        .agg(
            count("*").alias("messages"),
            count_distinct("account_id").alias("accounts"),
            F.min("message_id").alias("example_message_id"),
        )
    )
