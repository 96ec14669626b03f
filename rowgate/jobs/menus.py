"""Build menus with nested food lists from JSON documents or flat rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    transform,
    when,
    zeroifnull,
)

from rowgate.functions import documents
from rowgate.functions.columns import let, alias_columns
from rowgate.functions.faults import fault_list, is_valid
from rowgate.jobs import job
from rowgate.operators.nesting import collect_sorted_list, drop_invalid_items
from rowgate.operators.validate import validate_table
from rowgate.operators.verdicts import ACCEPTED, QUARANTINE, report, store_verdicts
from rowgate.records import FOOD, MENU
from rowgate.sources.feeds import DOCUMENT_KEY, MENUS
from rowgate.sources.scratch import materialize
from rowgate.sources.store import Store
from rowgate.sources.tables import read_foods, read_table

DROPPED_FOODS = "dropped_foods"


@job
def menu_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load menu documents into a nested table, rejecting any with an invalid food or ingredient."""
    validated = MENUS.validated(spark, data_dir)
    return report(
        store_verdicts(Store(spark, output_dir), validated, DOCUMENT_KEY), *DOCUMENT_KEY
    )


@job
def menu_assemble(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate flat food rows individually, then nest the valid ones under their outlets.

    Orphan foods are dropped first, in a semi join whose skewed partitions AQE can split, and
    invalid foods are only counted. A task therefore collects only the foods in the final menu.
    """
    foods = validate_table(
        read_foods(spark, data_dir).withColumnRenamed("food_name", "name"), FOOD
    )
    outlets = (
        read_table(spark, data_dir, "outlets")
        .select(
            "outlet_id",
            *alias_columns(name=col("outlet_name"), location=col("outlet_location"))
        )
        .dropna()
    )
    sort_keys = [isnull("line_no"), col("line_no"), col("food_id")]
    food_records = foods.select("outlet_id", "food_id", "line_no", "record")
    foods_by_outlet = (
        materialize(food_records.join(outlets, "outlet_id", "semi"))
        .groupBy("outlet_id")
        .agg(
            collect_sorted_list(col("record"), sort_keys).alias("foods"),
            (count("food_id") - count("record")).alias("rejected_foods"),
        )
    )
    menus = outlets.join(foods_by_outlet, "outlet_id", "left").withColumns(
        {
            "foods": coalesce("foods", array()),
            "rejected_foods": zeroifnull("rejected_foods"),
        }
    )
    return Store(spark, output_dir).replace("menus", menus)


@job
def menu_salvage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop invalid foods from each menu instead of rejecting the whole menu.

    Writes usable menus to ``accepted``, their raw invalid foods to ``dropped_foods``, and menus
    with errors outside their foods to ``quarantine``. Returns one row per food of a usable menu.
    """
    menus = drop_invalid_items(MENUS.validated(spark, data_dir, partial=True), "foods")
    has_dropped = array_size("dropped") > 0
    destinations = array(
        when(is_valid(), ACCEPTED).otherwise(QUARANTINE),
        when(has_dropped, DROPPED_FOODS),
    )
    df = menus.withColumn(
        "dropped", when(has_dropped, _attach_raw_food(col("dropped")))
    )
    store = Store(spark, output_dir)
    with store.commit() as commit:
        commit.split(
            df.select(
                "*",
                "record.*",
                explode(array_compact(destinations)).alias("destination"),
            ),
            col("destination"),
            {
                ACCEPTED: [*DOCUMENT_KEY, *MENU.field_names, "kept"],
                DROPPED_FOODS: [*DOCUMENT_KEY, "dropped"],
                QUARANTINE: [*DOCUMENT_KEY, "payload", "faults"],
            },
        )

    return _get_food_validation_results(store)


def _get_food_validation_results(store: Store) -> DataFrame:
    valid_foods = store.read(ACCEPTED).select(
        "payload_id", posexplode(arrays_zip("kept", "foods"))
    )
    valid_results = valid_foods.select(
        "payload_id",
        col("col.kept").alias("food_index"),
        lit(True).alias("is_kept"),
        lit("").alias("errors"),
        col("pos").alias("kept_index"),
        col("col.foods.name").alias("food_name"),
        "col.foods.price",
    )
    invalid_foods = store.read(DROPPED_FOODS).select("payload_id", inline("dropped"))
    invalid_results = invalid_foods.select(
        "payload_id",
        *alias_columns(food_index=col("index"), is_kept=lit(False), errors=fault_list())
    )
    return valid_results.unionByName(invalid_results, allowMissingColumns=True)


def _attach_raw_food(dropped_foods: Column) -> Column:
    def attach_raw_json(raw_foods: Column) -> Column:
        return transform(
            dropped_foods,
            lambda d: d.withField(
                "sent", documents.serialize(get(raw_foods, d["index"]))
            ),
        )

    menu = documents.members(documents.parse(col("payload")))
    return let(documents.items(menu["foods"]), attach_raw_json)
