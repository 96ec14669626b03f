"""Migrate a stored table to a new contract version without the raw payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from rowgate.contracts import DOUBLE, Field, Record, ge
from rowgate.functions.text import join_sorted
from rowgate.jobs import job
from rowgate.jobs.keys import ACCOUNT_ALLOW_EXTRA
from rowgate.operators.dump import dump_json
from rowgate.operators.validate import validate_json
from rowgate.operators.verdicts import accepted, report, store_verdicts
from rowgate.records import USERNAME
from rowgate.sources.feeds import ACCOUNTS
from rowgate.sources.store import Store

_ADULT = ACCOUNT_ALLOW_EXTRA.with_field(
    "age", type=ACCOUNT_ALLOW_EXTRA["age"].type.where(ge(18))
)
ACCOUNT_V2 = _ADULT.with_options(
    fields=[
        Field("name", USERNAME, reads="username"),
        *(field for field in _ADULT.fields if field.name != "username"),
        Field("weight", DOUBLE, default=None, nullable=True),
    ]
)


@job
def account_table_migration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate valid accounts and their extra keys to version 2, creating version 1 if missing.

    Version 2 renames ``username`` to ``name``, requires ``age >= 18``, and promotes the extra key
    ``weight`` to a field. The stores are ``v1`` and ``v2``; an existing ``v1`` is never modified.
    Returns one row per stored account, whether or not it was migrated.
    """
    root = Store(spark, output_dir).root
    v1_store = Store(spark, f"{root}/v1")
    v2_store = Store(spark, f"{root}/v2")
    if not v1_store.has_table("accounts"):
        accounts = accepted(
            ACCOUNTS.validated(spark, data_dir, ACCOUNT_ALLOW_EXTRA), "message_id"
        )
        v1_store.replace("accounts", ACCOUNTS.once(accounts))
    validated = migrate(
        v1_store.read("accounts"), ACCOUNT_ALLOW_EXTRA, ACCOUNT_V2, "message_id"
    )
    stored = store_verdicts(
        v2_store, validated, ["message_id"], evidence=["old_record"]
    )
    return (
        report(stored, "message_id")
        .withColumn("extras", when(col("is_valid"), join_sorted(col("extras.key"))))
        .withColumnsRenamed({"is_valid": "is_migrated", "extras": "extra_keys"})
    )


def migrate(
    df: DataFrame, old_contract: Record, new_contract: Record, *passthrough_cols: str
) -> DataFrame:
    """Revalidate stored records, including their extra keys, against a new contract.

    Returns validated rows with an ``old_record`` column. An extra key whose name collides with a
    new field is dropped unless it is that field's source key.
    """
    old_records = df.select(
        *passthrough_cols,
        struct(*df.drop(*passthrough_cols).columns).alias("old_record"),
    )
    serialized = old_records.withColumn(
        "payload", dump_json(col("old_record"), old_contract)
    )
    validated = validate_json(serialized, new_contract).drop("payload")
    if new_contract.extra != "allow":
        return validated
    extras = F.filter(
        "record.extras", lambda extra: ~extra["key"].isin(new_contract.field_names)
    )
    return validated.withColumn("record", col("record").withField("extras", extras))
