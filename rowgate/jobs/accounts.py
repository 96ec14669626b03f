"""Jobs that load, export and maintain the account table."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, isnotnull, lit, struct, translate, when

from rowgate.contracts import INTEGER, Field, edit_strings
from rowgate.functions.columns import alias_columns
from rowgate.functions.faults import fault_list, is_valid
from rowgate.functions.times import Period, is_in_period
from rowgate.jobs import job
from rowgate.operators.dump import dump_json
from rowgate.operators.groups import latest, least, total, with_group_aggregates
from rowgate.operators.merging import MergedTable
from rowgate.operators.ordered import Ordered
from rowgate.operators.validate import validate_json
from rowgate.operators.verdicts import (
    ACCEPTED,
    QUARANTINE,
    accepted,
    report,
    require_valid,
    store_verdicts,
    select_verdict_columns,
    write_verdicts,
)
from rowgate.records import ACCOUNT
from rowgate.sources.csv_lines import validate_csv
from rowgate.sources.feeds import ACCOUNTS, event_time
from rowgate.sources.scratch import materialize
from rowgate.sources.store import Store
from rowgate.sources.tables import read_table, repartition_if_small

MESSAGE_KEY = ("message_id", "account_id")
EVENT_ORDER = ("event_time", "message_id")

EXPORTED_ACCOUNT = ACCOUNT.with_options(
    fields=[Field("message_id", INTEGER), *ACCOUNT.fields]
)

REPAIRED_ACCOUNT = ACCOUNT.with_options(
    before=[
        edit_strings(
            {
                "username": lambda text: btrim(text, lit(" \n")),
                "email": lambda text: btrim(text, lit(" \n")),
                "balance": lambda text: translate(text, "$,", ""),
                "height": lambda text: translate(text, ",", "."),
            }
        )
    ]
)

# Three arrival periods, with the second repeated to simulate a scheduler retry.
_HOLIDAYS = (date(2024, 12, 20), date(2025, 1, 10))
_UPSERT_PERIODS = ((None, _HOLIDAYS[0]), _HOLIDAYS, (_HOLIDAYS[1], None), _HOLIDAYS)


@job
def account_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid account messages into a typed table and quarantine the rest with their errors.

    Returns one row per message, with redeliveries deduplicated.
    """
    messages_df = ACCOUNTS.once(
        select_verdict_columns(ACCOUNTS.validated(spark, data_dir), *MESSAGE_KEY)
    )
    return report(
        store_verdicts(Store(spark, output_dir), messages_df, MESSAGE_KEY), *MESSAGE_KEY
    )


@job
def account_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load legacy CSV export lines, in which every value is a string, as typed accounts.

    Rejected lines are quarantined with their file name, line number, raw text and errors.
    """
    lines_df = repartition_if_small(read_table(spark, data_dir, "account_csv_lines"))
    validated_df = validate_csv(lines_df, ACCOUNT, "line_text")
    lineage_cols = ("line_id", "file_name", "line_no")
    stored_df = store_verdicts(
        Store(spark, output_dir), validated_df, lineage_cols, evidence=["line_text"]
    )
    return report(stored_df, "line_id", "file_name").drop("is_valid")


@job
def account_json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export valid accounts as JSON Lines and verify the round trip in strict mode.

    Only declared fields are written, so extra fields such as passwords are never exported.
    """
    accounts_df = ACCOUNTS.once(
        accepted(ACCOUNTS.validated(spark, data_dir), "message_id")
    )
    lines_df = accounts_df.select(
        dump_json(struct("*"), EXPORTED_ACCOUNT).alias("payload")
    )
    exported_df = Store(spark, output_dir).replace(
        "accounts", lines_df, file_format="text"
    )
    with_file_df = exported_df.select(
        "payload", col("_metadata.file_name").alias("file")
    )
    validated_df = validate_json(with_file_df, EXPORTED_ACCOUNT, strict=True)
    return require_valid(validated_df, "file").select("record.*")


@job
def account_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Sequence[Period] = _UPSERT_PERIODS,
) -> DataFrame:
    """Upsert each account's latest valid state, merging one batch per arrival period.

    Records are ordered by event time, then message ID, so late or duplicate messages never
    overwrite newer ones. The result is independent of batch boundaries and batch order.
    """
    get_latest = partial(latest, keys=["account_id"], order=EVENT_ORDER)
    table = MergedTable(
        Store(spark, output_dir), "accounts", ["account_id"], get_latest
    )
    messages_df = ACCOUNTS.read(spark, data_dir)
    for period in periods:
        table.merge(
            get_account_states(
                messages_df.where(is_in_period(col("received_at"), period))
            )
        )
    return table.read()


@job
def account_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each account's username, email and active flag.

    A new version starts when the validated values change, so formatting differences in the input
    do not create one. The current version of each account has a null ``valid_to``.
    """
    tracked_cols = ["username", "email", "is_active"]
    states_df = get_account_states(ACCOUNTS.read(spark, data_dir))
    messages_df = ACCOUNTS.once(
        states_df.select("account_id", *EVENT_ORDER, *tracked_cols)
    )
    history_df = (
        Ordered.of(messages_df, ["account_id"], EVENT_ORDER)
        .runs(tracked_cols)
        .select(
            "account_id",
            col("run_no").alias("version_no"),
            *tracked_cols,
            col("event_time").alias("valid_from"),
            col("next.event_time").alias("valid_to"),
            col("run_length").alias("messages"),
        )
    )
    return Store(spark, output_dir).replace("history", history_df)


@job
def duplicate_email_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that share the same current email, and identify which claimed it first.

    Emails are compared after normalization, so domains are matched case-insensitively.
    """
    claims_df = (
        get_account_states(ACCOUNTS.read(spark, data_dir))
        .groupBy("account_id", "email")
        .agg(
            *alias_columns(
                claimed_at=F.min("event_time"), last_used=F.max(struct(*EVENT_ORDER))
            )
        )
    )
    current_df = materialize(
        latest(claims_df, ["account_id"], ["last_used"]).drop("last_used")
    )
    duplicates_df = with_group_aggregates(
        current_df,
        ["email"],
        salt_by="account_id",
        claimants=total(lit(1)),
        keeper=least(struct("claimed_at", "account_id")),
    ).where(col("claimants") > 1)
    first_claimant_id = col("keeper.account_id").alias("keeper_account_id")
    return duplicates_df.select(
        "account_id", "email", "claimants", "claimed_at", first_claimant_id
    )


@job
def quarantine_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest account messages, then repair and revalidate the quarantined ones.

    The repair trims usernames and emails, strips ``$`` and thousands separators from balances, and
    converts decimal commas in heights. Returns each quarantined message's errors before and after.
    """
    store = Store(spark, output_dir)
    account_ingest(spark, data_dir, str(store.root))
    return replay_quarantine(store).select(
        "message_id",
        *alias_columns(
            errors_before=fault_list("faults_before"),
            errors_after=fault_list(),
            recovered=is_valid(),
        ),
        *(f"record.{name}" for name in ("username", "email", "height", "balance")),
    )


def replay_quarantine(store: Store) -> DataFrame:
    """Move quarantined messages that are valid after repair to the accepted table in one commit.

    Messages that still fail keep their original payload and errors, so replay is idempotent.
    """
    quarantined_df = store.read(QUARANTINE).withColumnRenamed("faults", "faults_before")
    replayed_df = materialize(validate_json(quarantined_df, REPAIRED_ACCOUNT))
    errors = when(is_valid(), col("faults")).otherwise(col("faults_before"))
    with store.commit() as commit:
        write_verdicts(
            commit,
            replayed_df.withColumn("faults", errors),
            MESSAGE_KEY,
            append=[ACCEPTED],
        )
    return replayed_df


def get_account_states(messages_df: DataFrame) -> DataFrame:
    """Return valid messages that have an account ID, with their event time and typed fields."""
    validated_df = validate_json(messages_df.where(isnotnull("account_id")), ACCOUNT)
    return accepted(validated_df, "account_id", "message_id", event_time())
