"""Building nested records from flat tables and dropping invalid list items."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rowgate.functions.columns import let, alias_columns, struct_of
from rowgate.functions.text import regexp_extract_or_null
from rowgate.operators.groups import total
from rowgate.operators.ordered import Ordered

_INDEXES = "_rowgate_indexes"


def collect_sorted_list(item: Column, order: Sequence[Column]) -> Column:
    """Aggregate a group's non-null items into a list sorted by ``order``, empty if there are none.

    The whole list must fit in one row. Use this when the group represents a single document, and
    :func:`nest_children` when the group size is unbounded.
    """
    entries = collect_list(
        when(isnotnull(item), struct_of(place=struct(*order), item=item))
    )
    return sort_array(entries)["item"]


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    join_key: str,
    output_column: str,
    order: Sequence[Column],
    page_size: int = 10_000,
) -> DataFrame:
    """Nest each parent's children in ``output_column`` as a paginated list sorted by ``order``.

    Each row has a 0-based ``page`` and its parent's total number of ``pages``. Page ``p`` starts at
    offset ``p * page_size``, so concatenating the pages gives the full sorted list. A parent
    without children has one empty page. No single task has to sort or collect all children of a
    parent.
    """
    child = struct(*(column for column in children.columns if column != join_key))
    child_rows = children.select(
        join_key, *alias_columns(child=child, place=struct(*order))
    )
    ordered = Ordered.of(
        child_rows.join(parents, join_key, "semi"), [join_key], ["place"]
    )
    child_pages = (
        ordered.scan(before={"earlier": total(lit(1))})
        .groupBy(
            join_key, call_function("div", col("earlier"), lit(page_size)).alias("page")
        )
        .agg(collect_sorted_list(col("child"), [col("place")]).alias("children"))
    )
    page_counts = ordered.rows.groupBy(join_key).agg(
        ceil(count("*") / page_size).alias("pages")
    )
    return (
        parents.select(join_key, struct(*parents.columns).alias("parent"))
        .join(page_counts, join_key, "left")
        .fillna(1, ["pages"])
        .withColumn("page", explode(sequence(lit(0), col("pages") - 1)))
        .join(child_pages, [join_key, "page"], "left")
        .select(
            "parent.*",
            "page",
            "pages",
            coalesce("children", array()).alias(output_column),
        )
    )


def drop_invalid_items(validated: DataFrame, list_field: str) -> DataFrame:
    """Drop invalid items from a top-level list instead of rejecting the whole record.

    The rows must have been validated with ``partial=True``. If all of a row's errors belong to list
    items, those items are removed and the row becomes valid. Two columns are added, both null for
    rows that remain invalid: ``kept``, the original indexes of the remaining items, and
    ``dropped``, an ``array<struct<index, faults>>``.
    """

    def extract_item_index(path: Column) -> Column:
        return regexp_extract_or_null(
            path, rf"^{re.escape(list_field)}\.([0-9]+)"
        ).try_cast("int")

    faults = col("faults")
    indexes = col(_INDEXES)
    items = col("record")[list_field]
    is_recoverable = forall(indexes, isnotnull)
    record = col("record").withField(
        list_field, transform("kept", lambda i: get(items, i))
    )
    return (
        validated.withColumn(_INDEXES, transform(faults["path"], extract_item_index))
        .withColumns(
            {
                "kept": when(is_recoverable, array_except(_places(items), indexes)),
                "dropped": when(
                    is_recoverable, _group_faults_by_index(faults, indexes)
                ),
            }
        )
        .withColumns(
            {
                "record": when(is_recoverable, record),
                "faults": when(is_recoverable, array()).otherwise(faults),
            }
        )
        .drop(_INDEXES)
    )


def _places(values: Column) -> Column:
    return transform(values, lambda _, index: index)


def _group_faults_by_index(faults: Column, indexes: Column) -> Column:
    """Group errors by item index. They are in item order, so each group is a contiguous slice."""
    group_starts = F.filter(
        _places(indexes), lambda i: ~get(indexes, i - 1).eqNullSafe(get(indexes, i))
    )

    def build_groups(offsets: Column) -> Column:
        def build_group(start: Column, group_index: Column) -> Column:
            end = coalesce(get(offsets, group_index + 1), size(faults))
            item_faults = transform(sequence(start, end - 1), lambda i: get(faults, i))
            return struct_of(index=get(indexes, start), faults=item_faults)

        return transform(offsets, build_group)

    return let(group_starts, build_groups)
