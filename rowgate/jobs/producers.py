"""Jobs that validate account messages using each producer's registered configuration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_keys,
    when,
)

from rowgate.functions.columns import alias_columns
from rowgate.functions.faults import fault_list, is_valid
from rowgate.functions.text import join_sorted
from rowgate.jobs import job
from rowgate.jobs.keys import ACCOUNT_ALLOW_EXTRA
from rowgate.operators.groups import join_lookup
from rowgate.operators.policies import apply_extra_policy, validate_with_aliases
from rowgate.operators.validate import validate_json
from rowgate.operators.verdicts import report
from rowgate.records import ACCOUNT
from rowgate.sources.feeds import ACCOUNTS, received_day
from rowgate.sources.scratch import materialize
from rowgate.sources.store import Store
from rowgate.sources.tables import read_table


@job
def producer_alias_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate account messages using each producer's field aliases.

    ``aliased_fields`` lists the fields that a message supplied under an alias.
    """
    validated_df = validate_with_aliases(
        _read_accounts_with_producers(spark, data_dir), ACCOUNT, col("aliases")
    )
    aliased_names = map_keys(map_filter("sent_as", lambda field, key: field != key))
    aliased_fields = coalesce(join_sorted(aliased_names), lit("")).alias(
        "aliased_fields"
    )
    return ACCOUNTS.once(
        report(validated_df, "message_id", aliased_fields).drop(
            "is_valid", "favorite_numbers"
        )
    )


@job
def producer_policy_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate account messages using each producer's validation mode and unknown-key policy.

    The options are columns, so a single pass handles every combination. Unconfigured and
    unregistered producers default to lax mode with unknown keys ignored.
    """
    mode = col("validation_mode")
    policy = col("extra_policy")
    messages_df = _read_accounts_with_producers(spark, data_dir).withColumns(
        {
            "is_strict": mode == "strict",
            "read_mode": when(mode == "strict", mode).otherwise("lax"),
            "extra_policy": when(policy.isin("forbid", "allow"), policy).otherwise(
                "ignore"
            ),
        }
    )
    validated_df = validate_json(
        messages_df, ACCOUNT_ALLOW_EXTRA, strict="is_strict", partial=True
    )
    extra_keys = join_sorted(col("record.extras.key"))
    results_df = apply_extra_policy(validated_df, policy).select(
        "message_id",
        "producer_id",
        "read_mode",
        "extra_policy",
        *alias_columns(is_valid=is_valid(), errors=fault_list(), kept_keys=extra_keys),
    )
    return ACCOUNTS.once(results_df)


@job
def producer_day_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    default_budget_pct: int = 10,
) -> DataFrame:
    """Publish a producer's daily accounts only if its reject rate is within its error budget.

    A high reject rate also makes that day's valid messages unreliable, so they are written to
    ``held`` instead of ``published``. Returns each decision with its row counts in both tables.
    """
    group_keys = ["producer_id", "received_day"]
    validated_df = ACCOUNTS.validated(spark, data_dir)
    messages_df = materialize(
        ACCOUNTS.once(
            validated_df.select("message_id", "producer_id", received_day(), "record")
        )
    )
    message_count = col("messages")
    reject_count = col("rejected")
    budget_pct = coalesce("reject_budget_pct", lit(default_budget_pct))
    decisions_df = materialize(
        messages_df.groupBy(*group_keys)
        .agg(*alias_columns(messages=count("*"), rejected=count_if(isnull("record"))))
        .join(read_table(spark, data_dir, "producers"), "producer_id", "left")
        .select(
            *group_keys,
            "producer_name",
            budget_pct.alias("budget_pct"),
            message_count,
            reject_count,
            *alias_columns(
                reject_rate=reject_count / message_count,
                passed=100 * reject_count <= budget_pct * message_count,
            ),
        )
    )

    store = Store(spark, output_dir)
    valid_df = messages_df.where(isnotnull("record")).select(
        "message_id", *group_keys, "record.*"
    )
    with store.commit() as commit:
        commit.split(
            join_lookup(
                valid_df,
                decisions_df.select(*group_keys, "passed"),
                group_keys,
                salt_by="message_id",
            ),
            when(col("passed"), "published").otherwise("held"),
            {"published": valid_df.columns, "held": valid_df.columns},
        )
    for table in ("published", "held"):
        counts_df = store.read(table).groupBy(*group_keys).agg(count("*").alias(table))
        decisions_df = decisions_df.join(counts_df, group_keys, "left").fillna(
            0, [table]
        )
    return decisions_df


def _read_accounts_with_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    producers_df = read_table(spark, data_dir, "producers")
    return join_lookup(
        ACCOUNTS.read(spark, data_dir),
        producers_df,
        ["producer_id"],
        salt_by="message_id",
    )
