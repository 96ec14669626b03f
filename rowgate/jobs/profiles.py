"""Jobs for user profiles, using a contract derived from the application's dataclass."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    col,
    count_if,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from rowgate.functions import documents
from rowgate.functions.columns import alias_columns, struct_of
from rowgate.functions.faults import is_valid
from rowgate.functions.text import join_matching_names
from rowgate.functions.times import split_into_periods, is_in_period
from rowgate.jobs import job
from rowgate.operators.cascade import cascade
from rowgate.operators.groups import latest
from rowgate.operators.merging import MergedTable
from rowgate.operators.validate import validate_json
from rowgate.operators.verdicts import accepted, report
from rowgate.records import PROFILE
from rowgate.sources.feeds import ARRIVAL_ORDER, USERS, with_document
from rowgate.sources.store import Store

_PATCHABLE_FIELDS = [name for name in PROFILE.field_names if name != "id"]
_NO_FRIEND = 0


@job
def profile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate user payloads against the ``Profile`` dataclass, with its defaults and bounds."""
    return report(USERS.validated(spark, data_dir), "payload_id")


@job
def profile_patch_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[date] = (date(2025, 1, 1),),
) -> DataFrame:
    """Upsert valid profile payloads as patches, in batches split at the dates in ``cuts``.

    Supplied fields overwrite stored values, explicit nulls clear them, and defaults never overwrite
    them. Processed payload ids are committed with the profiles, so no payload is ever applied
    twice.
    """
    store = Store(spark, output_dir)
    table = MergedTable(store, "profiles", ["id"], combine_patches)
    payloads_df = USERS.read(spark, data_dir)
    for period in split_into_periods(cuts):
        in_period = is_in_period(col("received_at"), period)
        batch_df = payloads_df.where(in_period)
        if store.has_table("taken"):
            batch_df = batch_df.join(
                store.read("taken").where(in_period), "payload_id", "left_anti"
            )
        with store.commit() as commit:
            table.merge_in(commit, to_patches(batch_df))
            commit.write("taken", batch_df.select(*ARRIVAL_ORDER), append=True)
    return table.read().drop("supplied_at")


def to_patches(payloads_df: DataFrame) -> DataFrame:
    """Convert valid payloads to profile rows with a per-field version in ``supplied_at``.

    This lets a late-arriving batch update one field without overwriting a newer value in another.
    """
    valid_df = validate_json(payloads_df, PROFILE, supplied=True).where(is_valid())
    version = struct(*ARRIVAL_ORDER)
    field_versions = {
        name: when(array_contains("supplied", name), version)
        for name in _PATCHABLE_FIELDS
    }
    history_cols = _history_columns(
        field_versions, patches=lit(1).cast("bigint"), updated_at=col("received_at")
    )
    return valid_df.select("record.*", *history_cols)


def combine_patches(patches: DataFrame) -> DataFrame:
    """Merge patches into one row per user, using each field's latest supplied value or default."""
    supplied_at = col("supplied_at")
    # Defaults have a null version, which sorts before that of any supplied value.
    latest_by_field = {
        name: F.max(struct_of(at=supplied_at[name], value=col(name)))
        for name in _PATCHABLE_FIELDS
    }
    field_versions = {name: update["at"] for name, update in latest_by_field.items()}
    return patches.groupBy("id").agg(
        *(update["value"].alias(name) for name, update in latest_by_field.items()),
        *_history_columns(
            field_versions, patches=F.sum("patches"), updated_at=F.max("updated_at")
        ),
    )


def _history_columns(
    field_versions: dict[str, Column], **summary_cols: Column
) -> list[Column]:
    fields_set = join_matching_names(
        {name: isnotnull(version) for name, version in field_versions.items()}
    )
    return alias_columns(
        fields_set=fields_set, **summary_cols, supplied_at=struct_of(**field_versions)
    )


@job
def field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count absent, null and non-null values per producer and profile field.

    ``defaulted`` counts absent keys in valid payloads, where the default is actually applied.
    """
    users_df = with_document(USERS.read(spark, data_dir))
    members = col("members")
    field_structs = [
        struct_of(
            field_name=lit(name),
            is_absent=isnull(members[name]),
            is_null=is_variant_null(members[name]),
        )
        for name in PROFILE.field_names
    ]
    is_absent = col("is_absent")
    is_null = col("is_null")
    return (
        validate_json(users_df, PROFILE, "document")
        .withColumn("members", documents.members(col("document")))
        .select(
            "producer_id",
            "faults",
            inline(when(isnotnull(members), array(*field_structs))),
        )
        .groupBy("producer_id", "field_name")
        .agg(
            count_if(is_absent).alias("key_absent"),
            count_if(is_null).alias("key_null"),
            count_if(~is_absent & ~is_null).alias("key_given"),
            count_if(is_absent & is_valid()).alias("defaulted"),
        )
    )


@job
def friend_reference_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the largest set of valid profiles whose friends are all in the set.

    Users who reference an unknown id are removed, and removals cascade to users who reference them.
    """
    profiles_df = accepted(USERS.validated(spark, data_dir), *ARRIVAL_ORDER)
    latest_df = latest(
        profiles_df.select("id", "friends", *ARRIVAL_ORDER), ["id"], ARRIVAL_ORDER
    )
    references_df = latest_df.withColumn("friends", array_remove("friends", _NO_FRIEND))
    return cascade(references_df, "id", "friends").select(
        "id",
        *alias_columns(
            is_kept=isnull("wave"), removed_in_round=col("wave").cast("int")
        ),
        "blocked_by",
    )
