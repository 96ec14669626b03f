"""The projections that validate one column, built once per contract and reused."""

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, inline, lit, when
from pyspark.sql.types import DataType

from rowgate.contracts.types import Record, Type
from rowgate.functions.columns import column_named, struct_of
from rowgate.plans.findings import as_faults
from rowgate.plans.python_rules import PythonCall
from rowgate.plans.readers import RecordReader, Slot, reader_for
from rowgate.plans.state import Changes, State, apply_row_changes

_CONVERSIONS_TYPE = "array<struct<path:string,kind:string,is_converted:boolean>>"


@dataclass(frozen=True)
class Options:
    """Validation options. See :func:`rowgate.validate_json` for details."""

    strict: bool | str = False
    partial: bool = False
    supplied: bool = False
    conversions: bool = False
    prefix: str = ""


@dataclass(frozen=True)
class Validation:
    """A validation plan: all steps from the raw input to the output columns."""

    reading: list[Changes]
    python_calls: list[PythonCall]
    concluding: list[Changes]
    outputs: list[str]

    def apply(self, df: DataFrame, raw: Column) -> DataFrame:
        """Add the output columns to ``df``, replacing existing columns of the same name."""
        passthrough_cols = [
            column_named(name) for name in df.columns if name not in self.outputs
        ]
        for changes in ({"raw": raw}, *self.reading):
            df = apply_row_changes(df, changes)
        for call in self.python_calls:
            df = call.apply(df)
        for changes in self.concluding:
            df = apply_row_changes(df, changes)
        # Predicate pushdown inlines a projection's expressions into the filter, which would repeat
        # the whole validation. The generator acts as a pushdown barrier.
        return df.select(*passthrough_cols, inline(array(State()["outputs"])))


def validation_for(
    contract: Type, input_type: DataType, root: Slot, options: Options
) -> Validation:
    """Return the validation plan for a column of ``input_type``.

    Building a plan takes thousands of JVM calls, so plans are cached across batches. Contracts with
    a default factory bypass the cache: a cached ``uuid()`` would reuse its seed and repeat values.
    """
    fields = (
        f for node in contract.walk() if isinstance(node, Record) for f in node.fields
    )
    build = _build if any(field.default_factory for field in fields) else _build_cached
    return build(contract, input_type, root, options)


def _build(
    contract: Type, input_type: DataType, root: Slot, options: Options
) -> Validation:
    strict = options.strict
    if isinstance(strict, str):
        strict = coalesce(column_named(strict), lit(False))
    reader = reader_for(contract, input_type, root, strict)
    if options.supplied and not isinstance(reader, RecordReader):
        raise TypeError("only a record has supplied fields")

    state = State()
    value = reader.value(state)
    errors = as_faults(reader.findings(state, ()))
    outputs = {
        "record": value if options.partial else when(state["is_clean"], value),
        "faults": when(state["is_clean"], array()).otherwise(errors),
    }
    if options.supplied:
        outputs["supplied"] = reader.supplied(state)
    if options.conversions:
        outputs["conversions"] = array_compact(
            reader.conversions(state, ()).cast(_CONVERSIONS_TYPE)
        )
    outputs = {options.prefix + name: column for name, column in outputs.items()}
    return Validation(
        reading=[reader.start(state["raw"]), *(step(state) for step in reader.steps)],
        python_calls=reader.python_calls,
        concluding=[
            {"is_clean": reader.is_clean(state)},
            {"outputs": struct_of(**outputs)},
        ],
        outputs=list(outputs),
    )


_build_cached = lru_cache(maxsize=128)(_build)
