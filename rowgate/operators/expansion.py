"""Expanding ``${NAME}`` references in variables, through chains of any length.

A value is parsed into segments (the ``pieces`` column), one per reference: prefix, target, suffix.
Each iteration joins unresolved segments to their targets and substitutes the resolved ones. A
target with exactly one unresolved reference is inlined with that reference, which halves every
chain. A chain of n references thus takes about log n iterations, without grouping by entity alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rowgate.functions.columns import let, alias_columns, struct_of
from rowgate.functions.text import ascii_lower
from rowgate.sources.scratch import LoopState, materialize
from rowgate.sources.variables import NAME_PATTERN

_REFERENCE_PATTERN = rf"\$\{{({NAME_PATTERN})\}}"


def expand_variables(variables: DataFrame, entity_column: str) -> DataFrame:
    """Return the ``status``, ``expanded`` value and ``depth`` of each variable with references.

    The status is ``circular`` if the references lead to a cycle, otherwise ``undefined`` if they
    reach an unset variable, otherwise ``resolved``. The other two columns are null unless the
    variable is resolved. The depth is the length of the longest reference chain.

    Args:
        variables: one row per ``entity_column`` and lowercase ``var_name``, with a ``var_value``.
    """
    variables = materialize(variables.select(entity_column, "var_name", "var_value"))
    value = col("var_value")
    state = variables.where(value.rlike(_REFERENCE_PATTERN)).select(
        entity_column,
        "var_name",
        _parse_segments(value).alias("pieces"),
        *_initial_state_columns(waiting=lit(1)),
    )
    # Most values are literals, which are only needed in the first iteration.
    targets = variables.select(
        entity_column,
        *alias_columns(target=col("var_name"), next=_initial_summary(value)),
    )
    pending_count, loop_state = None, LoopState()
    while True:
        state = loop_state.save(_substitute_references(state, targets, entity_column))
        previous_count = pending_count
        pending_count = state.where(_is_open()).count()
        if pending_count in (0, previous_count):
            break
        targets = state.select(
            entity_column, *alias_columns(target=col("var_name"), next=_summary())
        )

    # Once an iteration resolves nothing, all pending variables depend on a cycle.
    is_circular = col("circular") | _is_open()
    status = when(is_circular, "circular").when(col("undefined"), "undefined")
    text = array_join(
        transform("pieces", lambda s: concat(s["before"], s["after"])), ""
    )
    return state.select(
        entity_column,
        "var_name",
        *alias_columns(
            status=coalesce(status, lit("resolved")),
            expanded=when(isnull(status), text),
            depth=when(isnull(status), col("depth")),
        ),
    )


def _parse_segments(value: Column) -> Column:
    def build_segment(literals: Column, name: Column, index: Column) -> Column:
        link = struct_of(target=ascii_lower(name), hops=lit(1), least=ascii_lower(name))
        prefix = when(index == 0, literals[0]).otherwise("")
        return struct_of(before=prefix, link=link, after=get(literals, index + 1))

    names = regexp_extract_all(value, lit(_REFERENCE_PATTERN))
    return let(
        split(value, _REFERENCE_PATTERN),
        lambda literals: transform(
            names, lambda name, index: build_segment(literals, name, index)
        ),
    )


def _is_open() -> Column:
    return (col("waiting") > 0) & ~col("circular")


def _null_link() -> Column:
    return lit(None).cast("struct<target:string,hops:int,least:string>")


def _summary() -> Column:
    """Summarize a variable for substitution, splitting it at its first unresolved reference."""
    literals = flatten(transform("pieces", lambda s: array(s["before"], s["after"])))
    first_pending = array_position(transform("pieces.link", isnotnull), True).cast(
        "int"
    )
    split_at = when(first_pending > 0, 2 * first_pending - 1).otherwise(
        2 * size("pieces")
    )
    segment_fields = alias_columns(
        before=array_join(F.slice(literals, 1, split_at), ""),
        link=get("pieces.link", first_pending - 1),
        after=array_join(F.slice(literals, split_at + 1, 2 * size("pieces")), ""),
    )
    return struct(*segment_fields, "waiting", "depth", "undefined", "circular")


def _initial_summary(value: Column) -> Column:
    """Build the :func:`_summary` for the first iteration, which only substitutes literal values."""
    segment_fields = alias_columns(before=value, link=_null_link(), after=lit(""))
    return struct(
        *segment_fields,
        *_initial_state_columns(
            waiting=when(value.rlike(_REFERENCE_PATTERN), 2).otherwise(0)
        ),
    )


def _initial_state_columns(waiting: Column) -> list[Column]:
    return alias_columns(
        waiting=waiting, depth=lit(0), undefined=lit(False), circular=lit(False)
    )


def _substitute_references(
    state: DataFrame, targets: DataFrame, entity_column: str
) -> DataFrame:
    """Run one substitution iteration and return the updated state."""
    segment, next_ = col("piece"), col("next")
    link, next_link = segment["link"], next_["link"]
    is_dangling = isnotnull(link) & isnull(next_)
    shortcut = struct_of(
        target=next_link["target"],
        hops=link["hops"] + next_link["hops"],
        least=least(link["least"], next_link["least"]),
    )

    def concat_if_defined(left: Column, right: Column) -> Column:
        return when(next_["undefined"], "").otherwise(concat(left, right))

    substituted = struct_of(
        before=concat_if_defined(segment["before"], next_["before"]),
        link=when(isnotnull(next_link), shortcut),
        after=concat_if_defined(next_["after"], segment["after"]),
    )
    new_segment = (
        when(is_dangling, segment.withField("link", _null_link()))
        .when(next_["waiting"] <= 1, substituted)
        .otherwise(segment)
    )
    # Each link tracks the smallest name on its path. Reaching that name again indicates a cycle.
    is_circular = next_["circular"] | (link["least"] == next_link["least"])
    sorted_segments = sort_array(collect_list(struct("at", new_segment.alias("piece"))))
    updated = (
        state.where(_is_open())
        .select("*", posexplode("pieces").alias("at", "piece"))
        .withColumn("target", link["target"])
        .join(targets, [entity_column, "target"], "left")
        .groupBy(entity_column, "var_name")
        .agg(
            sorted_segments["piece"].alias("pieces"),
            F.max(greatest("depth", link["hops"] + next_["depth"])).alias("depth"),
            (count_if(col("undefined") | is_dangling | next_["undefined"]) > 0).alias(
                "undefined"
            ),
            (count_if(is_circular) > 0).alias("circular"),
            count(new_segment["link"]).cast("int").alias("waiting"),
        )
    )
    return updated.unionByName(state.where(~_is_open()))
