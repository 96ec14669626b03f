"""Jobs for restaurant documents with nested owner, address and employee records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from rowgate.contracts import ListOf
from rowgate.functions.columns import alias_columns, struct_of
from rowgate.functions.faults import fault_list, is_valid
from rowgate.functions.times import split_into_periods, is_in_period
from rowgate.jobs import job
from rowgate.operators.dump import dump, flatten_leaves
from rowgate.operators.groups import latest
from rowgate.operators.merging import replace_keys
from rowgate.operators.validate import validate_json
from rowgate.operators.verdicts import accepted, report, store_verdicts
from rowgate.records import ADDRESS, EMPLOYEE, RESTAURANT
from rowgate.sources.feeds import (
    ARRIVAL_ORDER,
    DOCUMENT_KEY,
    MENUS,
    RESTAURANTS,
    STAFF_LISTS,
)
from rowgate.sources.scratch import materialize
from rowgate.sources.store import Store
from rowgate.sources.tables import read_table

_EXPORTED_STAFF = ListOf(
    EMPLOYEE.with_field("position", writes="role"),
    rules=RESTAURANT["employees"].type.rules,
)
EXPORTED_RESTAURANT = (
    RESTAURANT.with_field("number_of_seats", writes="seats")
    .with_field("employees", writes="staff", type=_EXPORTED_STAFF)
    .with_field("address", type=ADDRESS.with_field("zip_code", writes="postal_code"))
)


@job
def restaurant_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate restaurant documents recursively and store the valid ones with a nested schema."""
    validated_df = RESTAURANTS.validated(spark, data_dir)
    return report(
        store_verdicts(Store(spark, output_dir), validated_df, DOCUMENT_KEY),
        *DOCUMENT_KEY,
    )


@job
def validate_list_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate uploads with a root-level employee list. Any invalid element rejects the upload."""
    return STAFF_LISTS.validated(spark, data_dir).select(
        *DOCUMENT_KEY,
        *alias_columns(
            is_valid=is_valid(), errors=fault_list(), employees=col("record")
        ),
    )


@job
def export_output_aliases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export valid restaurants as JSON using output aliases, including for nested fields.

    Input still uses the declared field names. Returns one row per leaf of each exported document.
    """
    validated_df = RESTAURANTS.validated(spark, data_dir, EXPORTED_RESTAURANT)
    aliased_df = validated_df.withColumn(
        "record", dump(col("record"), EXPORTED_RESTAURANT, by_alias=True)
    )
    store = Store(spark, output_dir)
    exported_df = store.replace(
        "restaurants", accepted(aliased_df, "payload_id"), file_format="json"
    )
    schema = aliased_df.schema["record"].dataType
    return exported_df.select(
        "payload_id", inline(flatten_leaves(struct(*schema.names), schema))
    )


@job
def restaurant_table_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[date] = (date(2025, 1, 1),),
) -> DataFrame:
    """Sync the flat restaurant and employee tables with each outlet's latest valid document.

    Documents are merged in batches split at the dates in ``cuts``. Returns the two tables joined.
    """
    store = Store(spark, output_dir)
    payloads_df = RESTAURANTS.read(spark, data_dir)
    for period in split_into_periods(cuts):
        sync_restaurants(
            store, payloads_df.where(is_in_period(col("received_at"), period))
        )
    return (
        store.read("employees")
        .join(store.read("restaurants"), "outlet_id")
        .select(
            "outlet_id",
            "employee_index",
            "payload_id",
            "restaurant_name",
            "city",
            "number_of_seats",
            *(f"employee_{name}" for name in EMPLOYEE.field_names),
        )
    )


def sync_restaurants(store: Store, payloads_df: DataFrame) -> None:
    """Upsert a batch of documents into the restaurant and employee tables in a single commit.

    A document newer than the stored version replaces its outlet's restaurant row and all of its
    employee rows. Older and duplicate documents are ignored. Only files that contain an updated
    outlet are rewritten.
    """
    validated_df = validate_json(payloads_df.where(isnotnull("outlet_id")), RESTAURANT)
    updates_df = latest(
        accepted(validated_df, "outlet_id", *ARRIVAL_ORDER),
        ["outlet_id"],
        ARRIVAL_ORDER,
    )
    if store.has_table("restaurants"):
        version = struct(*ARRIVAL_ORDER)
        stored_df = store.read("restaurants").select(
            "outlet_id", version.alias("stored")
        )
        is_newer = isnull("stored") | (version > col("stored"))
        updates_df = updates_df.join(stored_df, "outlet_id", "left").where(is_newer)
    updates_df = materialize(updates_df)

    restaurants_df = updates_df.select(
        "outlet_id",
        *ARRIVAL_ORDER,
        col("name").alias("restaurant_name"),
        *alias_columns(owner_name=col("owner.name"), owner_email=col("owner.email")),
        "address.*",
        "number_of_seats",
        "delivery",
        "website",
    )
    employees_df = updates_df.select("outlet_id", posexplode("employees")).select(
        "outlet_id",
        col("pos").alias("employee_index"),
        *(col("col")[name].alias(f"employee_{name}") for name in EMPLOYEE.field_names),
    )
    with store.commit() as commit:
        for table, df in {
            "restaurants": restaurants_df,
            "employees": employees_df,
        }.items():
            replace_keys(commit, table, updates_df.select("outlet_id"), df)


@job
def outlet_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine each outlet's latest valid restaurant and menu documents into one catalog row.

    Each document type has a status: ``current`` if the latest document is valid, ``stale`` if only
    an older one is, ``rejected`` if none is, and ``absent`` if the outlet has sent none.
    """
    restaurants_df = _get_latest_valid_records(
        RESTAURANTS.validated(spark, data_dir),
        "restaurant_status",
        struct_of(name=col("record.name"), website=col("record.website")),
    )
    prices = col("record.foods.price")
    menus_df = _get_latest_valid_records(
        MENUS.validated(spark, data_dir),
        "menu_status",
        struct_of(food_count=array_size(prices), lowest_price=array_min(prices)),
    )
    registered_df = read_table(spark, data_dir, "outlets").select(
        "outlet_id", lit(True).alias("is_registered")
    )
    combined_df = registered_df
    for documents_df in (restaurants_df, menus_df):
        combined_df = combined_df.unionByName(documents_df, allowMissingColumns=True)
    defaults = {
        "is_registered": False,
        "restaurant_status": "absent",
        "menu_status": "absent",
    }
    attribute_cols = ["name", "website", "food_count", "lowest_price"]
    catalog_df = (
        combined_df.groupBy("outlet_id")
        .agg(*(F.max(name).alias(name) for name in [*defaults, *attribute_cols]))
        .fillna(defaults)
    )
    return Store(spark, output_dir).replace("catalog", catalog_df)


def _get_latest_valid_records(
    validated_df: DataFrame, status_col: str, attributes: Column
) -> DataFrame:
    version = struct(*ARRIVAL_ORDER)
    valid_version = when(is_valid(), version)
    status = (
        when(F.max(valid_version) == F.max(version), "current")
        .when(isnotnull(F.max(valid_version)), "stale")
        .otherwise("rejected")
    )
    return (
        validated_df.where(isnotnull("outlet_id"))
        .groupBy("outlet_id")
        .agg(status.alias(status_col), max_by(attributes, valid_version).alias("facts"))
        .select("outlet_id", status_col, "facts.*")
    )
