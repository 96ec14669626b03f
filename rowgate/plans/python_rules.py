"""Run a ``PythonRule`` on values nested in lists at any depth.

Spark does not allow Python UDFs inside higher-order function lambdas. The values are therefore
extracted into a (nested) array and passed to a single UDF call, and the results are written back to
their original positions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import transform, udf, zip_with
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from rowgate.plans.state import (
    Changes,
    State,
    apply_item_changes,
    apply_row_changes,
    prefix_changes,
)


@dataclass(frozen=True)
class PythonCall:
    """A UDF call that applies Python rules to one value.

    ``take`` extracts the value from the state and ``put`` writes the result back. A result is
    ``struct<value, refusal>``, or null if ``take`` returned null.
    """

    functions: Sequence[Callable[[Any], Any]]
    take: Callable[[State], Column]
    put: Callable[[State, Column], Changes]
    list_depth: int = 0

    def in_part(self, key: str) -> "PythonCall":
        """Adapt this call to the parent record, which holds the value under ``key``."""
        return replace(
            self,
            take=lambda state: self.take(state.part(key)),
            put=lambda state, result: prefix_changes(
                key, self.put(state.part(key), result)
            ),
        )

    def in_items(self) -> "PythonCall":
        """Adapt this call to the parent list, applying it to each element of ``items``."""

        def update_item(item: Column, result: Column) -> Column:
            return apply_item_changes(item, self.put(State(item), result))

        return replace(
            self,
            take=lambda state: transform(
                state["items"], lambda item: self.take(State(item))
            ),
            put=lambda state, results: {
                "items": zip_with(state["items"], results, update_item)
            },
            list_depth=self.list_depth + 1,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Run the UDF and write its results into each row's state."""
        state = State()
        df = apply_row_changes(df, {"taken": self.take(state)})
        rule_udf = self._udf(df.select(state["taken"]).schema[0].dataType)
        df = apply_row_changes(df, {"returned": rule_udf(state["taken"])})
        return apply_row_changes(df, self.put(state, state["returned"]))

    def _udf(self, input_type: DataType) -> Callable[[Column], Column]:
        functions, depth = self.functions, self.list_depth

        @udf(returnType=_result_type(input_type, depth), useArrow=True)
        def python_rule(value):
            return _apply_rules(functions, value, depth)

        return python_rule


def _result_type(input_type: DataType, depth: int) -> DataType:
    if depth:
        return ArrayType(_result_type(input_type.elementType, depth - 1))
    return (
        StructType().add("value", input_type).add("refusal", StringType()).toNullable()
    )


def _apply_rules(
    functions: Sequence[Callable[[Any], Any]], value: Any, depth: int
) -> Any:
    if value is None:
        return None
    if depth:
        return [_apply_rules(functions, item, depth - 1) for item in value]
    try:
        for function in functions:
            value = function(value)
    except ValueError as error:
        return {"value": None, "refusal": str(error) or "is refused"}
    return {"value": value, "refusal": None}
