"""Publish feed contracts as JSON Schema, with a data dictionary of per-field quality metrics."""

import json
from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    count_if,
    from_json,
    inline,
    inline_outer,
    isnotnull,
    lit,
    transform,
    zeroifnull,
)

from rowgate.contracts import to_json_schema
from rowgate.functions.columns import struct_of
from rowgate.functions.faults import field_path
from rowgate.jobs import job
from rowgate.operators.validate import validate_json
from rowgate.sources.feeds import FEEDS, Feed, union_feed_results
from rowgate.sources.store import Store

_DIALECT = "https://json-schema.org/draft/2020-12/schema"
# JSON Schema keywords for bounds, and the corresponding validation error codes.
_LOWER_BOUND_KEYWORDS = ("exclusiveMinimum", "minimum", "minLength", "minItems")
_UPPER_BOUND_KEYWORDS = ("exclusiveMaximum", "maximum", "maxLength", "maxItems")
_LIMIT_CODES = (
    "gt",
    "ge",
    "min_length",
    "min_items",
    "lt",
    "le",
    "max_length",
    "max_items",
)

_COUNTS = ("valid_values", "rejected_records", "out_of_limits")
_CONSTRAINTS_SCHEMA = """array<struct<
    feed string, field_path string, json_type string, is_required boolean, is_nullable boolean,
    lower_limit bigint, upper_limit bigint>>"""


@job
def contract_catalog_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``schemas`` table (one JSON Schema per feed) and the ``dictionary`` table.

    The data dictionary is derived from the schemas. For each record, list and scalar path, it lists
    the constraints, the number of non-null values in valid records, the number of records with an
    error at that path, and how many of those violate a bound. Returns the data dictionary.
    """
    schemas = {
        feed.table: {"$schema": _DIALECT} | to_json_schema(feed.contract)
        for feed in FEEDS
    }
    constraints = {
        feed: list(_iter_constraints(schema)) for feed, schema in schemas.items()
    }

    def compute_field_metrics(feed: Feed, df: DataFrame) -> DataFrame:
        paths = [constraint["field_path"] for constraint in constraints[feed.table]]
        value_counts = [
            struct_of(
                field_path=lit(path),
                found=_count_values_at_path(col("record"), path.split(".")),
            )
            for path in paths
        ]
        bound_errors = F.filter(
            "faults", lambda error: error["code"].isin(*_LIMIT_CODES)
        )
        return validate_json(df, feed.contract).select(
            "record_id",
            array(*value_counts).alias("values"),
            transform("faults.path", field_path).alias("faulty"),
            transform(bound_errors["path"], field_path).alias("beyond"),
        )

    path = col("field_path")
    counts = (
        union_feed_results(spark, data_dir, compute_field_metrics)
        .select("feed", "faulty", "beyond", inline_outer("values"))
        .groupBy("feed", path)
        .agg(
            F.sum("found").alias("valid_values"),
            count_if(array_contains("faulty", path)).alias("rejected_records"),
            count_if(array_contains("beyond", path)).alias("out_of_limits"),
        )
    )
    constraint_rows = [
        {"feed": feed} | row for feed, rows in constraints.items() for row in rows
    ]
    single_row_df = spark.range(1, numPartitions=1)
    constraints_df = single_row_df.select(
        inline(from_json(lit(json.dumps(constraint_rows)), _CONSTRAINTS_SCHEMA))
    )
    schema_structs = [
        struct_of(feed=lit(f), json_schema=lit(json.dumps(s)))
        for f, s in schemas.items()
    ]
    dictionary = constraints_df.join(counts, ["feed", "field_path"], "left").fillna(
        0, _COUNTS
    )
    store = Store(spark, output_dir)
    with store.commit() as commit:
        commit.write("schemas", single_row_df.select(inline(array(*schema_structs))))
        commit.write("dictionary", dictionary)
    return store.read("dictionary")


def _iter_constraints(
    schema: dict[str, Any], prefix: str = ""
) -> Iterator[dict[str, Any]]:
    """Recursively yield the constraints for each path below the root of a JSON Schema."""
    children = (
        {"*": schema["items"]} if "items" in schema else schema.get("properties", {})
    )
    for segment, child in children.items():
        types = [child["type"]] if isinstance(child["type"], str) else child["type"]
        yield {
            "field_path": prefix + segment,
            "json_type": types[0],
            "is_required": segment in schema.get("required", "*"),
            "is_nullable": "null" in types,
            "lower_limit": next(
                (child[key] for key in _LOWER_BOUND_KEYWORDS if key in child), None
            ),
            "upper_limit": next(
                (child[key] for key in _UPPER_BOUND_KEYWORDS if key in child), None
            ),
        }
        yield from _iter_constraints(child, f"{prefix}{segment}.")


def _count_values_at_path(value: Column, segments: list[str]) -> Column:
    """Count the non-null values at a path, where ``*`` matches every array element."""
    if not segments:
        return isnotnull(value).cast("int")
    if segments[0] != "*":
        return _count_values_at_path(value[segments[0]], segments[1:])
    count = aggregate(
        value, lit(0), lambda acc, item: acc + _count_values_at_path(item, segments[1:])
    )
    return zeroifnull(count)
