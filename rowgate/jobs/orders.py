"""Denormalize three flat tables into nested orders and validate each order as a whole."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    forall,
    least,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampNTZType

from rowgate.contracts import (
    DOUBLE,
    Check,
    Field,
    ListOf,
    Native,
    Record,
    gt,
    le,
    min_items,
)
from rowgate.functions.columns import alias_columns, struct_of
from rowgate.functions.faults import fault_list, field_path, is_valid
from rowgate.jobs import job
from rowgate.operators.nesting import nest_children
from rowgate.operators.validate import validate_table
from rowgate.operators.verdicts import ACCEPTED, QUARANTINE
from rowgate.sources.scratch import materialize
from rowgate.sources.store import Store
from rowgate.sources.tables import read_table, repartition_if_small

_INSTANT = Native(TimestampNTZType())


def ships_after_ordering(order: Column) -> Column:
    """Check that every line has a ship date on or after the order date."""
    return forall(
        order["lines"], lambda line: line["l_shipdate"] >= order["o_orderdate"]
    )


LINE = Record(
    "Line",
    [
        Field("l_quantity", DOUBLE.where(le(45))),
        Field("l_shipdate", _INSTANT, default=None),
    ],
)
ORDER = Record(
    "Order",
    [
        Field(
            "customer", Record("Customer", [Field("c_acctbal", DOUBLE.where(gt(0)))])
        ),
        Field("lines", ListOf(LINE).where(min_items(2))),
        Field("o_orderdate", _INSTANT, default=None),
    ],
).where(Check(ships_after_ordering, "every line must ship on or after the order date"))


@job
def order_document_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lines_per_page: int = 10_000,
) -> DataFrame:
    """Validate each order with its customer and lines, and store the valid ones as nested records.

    Each order is validated using a summary of its lines, partially aggregated before the shuffle,
    so only the lines of valid orders are nested. Lines are sorted and stored in pages of
    ``lines_per_page``; each row has its ``page`` and the order's total number of ``pages``.
    """
    join_key = "o_orderkey"
    count_cols = ["line_count", "bad_lines"]
    orders = repartition_if_small(read_table(spark, data_dir, "orders"))
    lines = read_table(spark, data_dir, "lineitem").withColumnRenamed(
        "l_orderkey", join_key
    )
    customers = read_table(spark, data_dir, "customer").select(
        *alias_columns(o_custkey=col("c_custkey"), customer=struct("*"))
    )
    enriched_orders = (
        orders.join(customers, "o_custkey", "left")
        .join(_summarize_order_lines(lines), join_key, "left")
        .withColumn("lines", coalesce("lines", array()))
        .fillna(0, count_cols)
    )
    header_cols = [*orders.columns, "customer"]
    field_errors = transform(
        "faults", lambda e: e.withField("path", field_path(e["path"]))
    )
    errors = array_distinct(field_errors).alias("faults")
    validated = materialize(
        validate_table(enriched_orders, ORDER).select(*header_cols, *count_cols, errors)
    )

    # Lines can be exact duplicates, so break ties using the source file path and row index.
    sort_keys = [
        col("l_linenumber"),
        xxhash64("_metadata.file_path", "_metadata.row_index"),
    ]
    valid_orders = validated.where(is_valid()).select(*header_cols)
    with Store(spark, output_dir).commit() as commit:
        commit.write(
            ACCEPTED,
            nest_children(
                valid_orders, lines, join_key, "lines", sort_keys, lines_per_page
            ),
        )
        commit.write(QUARANTINE, validated.where(~is_valid()))
    return validated.select(
        join_key, *count_cols, *alias_columns(errors=fault_list(), is_valid=is_valid())
    )


def _summarize_order_lines(lines: DataFrame) -> DataFrame:
    """Reduce each order's lines to at most two synthetic lines with the same contract violations.

    The first holds the worst-case values. The second is null in each field where any line is null.
    """
    worst_case = {"l_quantity": F.max("l_quantity"), "l_shipdate": F.min("l_shipdate")}
    with_nulls = {
        name: when(count(name) == count("*"), value)
        for name, value in worst_case.items()
    }
    synthetic_lines = array(struct_of(**worst_case), struct_of(**with_nulls))
    return (
        validate_table(lines, LINE)
        .groupBy("o_orderkey")
        .agg(
            count("*").alias("line_count"),
            count_if(~is_valid()).alias("bad_lines"),
            F.slice(synthetic_lines, 1, least(count("*"), lit(2)).cast("int")).alias(
                "lines"
            ),
        )
    )
