"""Load typed settings for many entities from layered key/value rows."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    map_from_entries,
    sort_array,
    struct,
    substr,
    when,
)

from rowgate.contracts import Record
from rowgate.functions.columns import alias_columns
from rowgate.functions.text import fold_case
from rowgate.operators.validate import validate_column


class SettingsLayers:
    """Variable sources for many entities, ordered from highest to lowest precedence.

    Each layer has the ``entity`` column, a lowercase ``var_name``, ``var_value`` and ``position``.
    Within a layer, the last assignment to a variable takes precedence. A null value unsets the
    variable in that layer, so it falls back to the next one.
    """

    def __init__(self, entity: str, **layers: DataFrame) -> None:
        self.entity, self.layers = entity, layers

    def variables(
        self, names: Sequence[str] | None = None, unfiltered_layer: str | None = None
    ) -> DataFrame:
        """Return each layer's value, the resolved ``var_value`` and ``origin`` per entity and name.

        If ``names`` is given, all other variables are nulled out before the shuffle, except in
        ``unfiltered_layer``. They collapse into one row with a null name, which keeps the entity in
        the result.
        """
        assignments_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            (
                self._assignments(layer, None if layer == unfiltered_layer else names)
                for layer in self.layers
            ),
        )
        latest_values = {layer: F.max(layer)["var_value"] for layer in self.layers}
        origin = coalesce(*(when(isnotnull(layer), layer) for layer in self.layers))
        return (
            assignments_df.groupBy(self.entity, "var_name")
            .agg(*alias_columns(**latest_values))
            .withColumns({"var_value": coalesce(*self.layers), "origin": origin})
        )

    def load(
        self, contract: Record, extras_from: str | None = None, **options: bool
    ) -> DataFrame:
        """Return one validated row per entity. Values are strings, so lax type coercion applies.

        Only variables from the ``extras_from`` layer can count as undeclared keys, since a process
        environment has many variables unrelated to the application.
        """
        contract = lower_case_keys(contract)
        names = variable_names(contract)
        value = when(col("var_name").isin(names), col("var_value"))
        if extras_from is not None:
            value = value.otherwise(col(extras_from))
        # Bounded per entity: one entry per declared key, plus at most one settings file's entries.
        entries = collect_list(when(isnotnull(value), struct("var_name", value)))
        variables_df = (
            self.variables(names, extras_from)
            .groupBy(self.entity)
            .agg(map_from_entries(sort_array(entries)).alias("variables"))
        )
        return validate_column(variables_df, contract, "variables", **options).drop(
            "variables"
        )

    def _assignments(self, layer: str, names: Sequence[str] | None) -> DataFrame:
        name: Column = col("var_name")
        is_selected = isnotnull(name) if names is None else name.isin(list(names))
        return self.layers[layer].select(
            self.entity,
            when(is_selected, name).alias("var_name"),
            when(is_selected, struct("position", "var_value")).alias(layer),
        )


def strip_prefix(assignments_df: DataFrame, prefix: str) -> DataFrame:
    """Filter assignments by name prefix and strip it, for use as a separate layer."""
    name = col("var_name")
    prefixed_df = assignments_df.where(name.startswith(fold_case(prefix)))
    return prefixed_df.withColumn("var_name", substr(name, lit(len(prefix) + 1)))


def last_assignments(names: Sequence[str]) -> list[Column]:
    """Return one aggregate per name: its last ``(position, var_value)``, or null if unassigned."""
    assignment = struct("position", "var_value")
    return [
        F.max(when(col("var_name") == name, assignment)).alias(name) for name in names
    ]


def lower_case_keys(contract: Record) -> Record:
    """Return the contract with its prefix prepended to each input key, all in ASCII lowercase."""
    normalized = contract.with_options(key_prefix="", ignore_case=False)
    for field in contract.fields:
        keys = [fold_case(key) for key in contract.keys_of(field)]
        normalized = normalized.with_field(field.name, reads=keys)
    return normalized


def variable_names(contract: Record) -> list[str]:
    """Return the lowercase names of all variables that the contract reads."""
    return [fold_case(key) for key in contract.known_keys]
