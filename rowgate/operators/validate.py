"""Validate a batch or streaming DataFrame against a contract.

Each function returns one row per input row, with two added columns:

- ``record``: the typed value, null if the row has any fault;
- ``faults``: ``array<struct<path, code, message>>``, never null, and empty for a valid row.

Invalid input never fails the job, there is no shuffle, and only a ``PythonRule`` runs outside the
JVM.
"""

from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import BinaryType, StringType, VariantType

from rowgate.contracts import problems
from rowgate.contracts.types import Record, Type
from rowgate.functions import documents
from rowgate.functions.columns import column_named
from rowgate.plans.inputs import VARIANT
from rowgate.plans.members import StructMemberResolver
from rowgate.plans.readers import Slot
from rowgate.plans.validation import Options, validation_for

_DOCUMENT_ROOT = Slot(
    problems.MALFORMED_JSON, problems.wrong_type("a value other than null")
)
_COLUMN_ROOT = Slot(problems.MISSING, problems.NULL)


def validate_json(
    rows: DataFrame,
    contract: Type,
    column: str = "payload",
    *,
    strict: bool | str = False,
    partial: bool = False,
    supplied: bool = False,
    conversions: bool = False,
    prefix: str = "",
) -> DataFrame:
    """Validate a column of JSON documents.

    Args:
        column: JSON as text or UTF-8 bytes, or a variant from ``functions.documents.parse``, which
            lets several contracts share one parse.
        strict: reject values that require type coercion. Pass the name of a boolean column to set
            the mode per row.
        partial: keep the record of a rejected row, with each invalid part set to null.
        supplied: also add ``supplied``, the sorted names of the fields whose key was present.
        conversions: also add ``conversions``, with the ``path``, ``kind`` and ``is_converted`` flag
            of each number or boolean that arrived as a different JSON type.
        prefix: prefix for the names of the added columns.
    """
    column_type = rows.schema[column].dataType
    if not isinstance(column_type, StringType | BinaryType | VariantType):
        raise TypeError(
            f"{column} is {column_type.simpleString()}, not JSON; use validate_column"
        )
    document = (
        column_named(column) if column_type == VARIANT else _parse_json_column(column)
    )
    options = Options(strict, partial, supplied, conversions, prefix)
    return validation_for(contract, VARIANT, _DOCUMENT_ROOT, options).apply(
        rows, document
    )


def validate_column(
    rows: DataFrame, contract: Type, column: str, **options: Any
) -> DataFrame:
    """Validate one column of any Spark type. SQL null is treated as missing at every nesting level.

    Accepts the same keyword options as :func:`validate_json`.
    """
    return _validate_typed(rows, contract, column_named(column), Options(**options))


def validate_table(rows: DataFrame, contract: Record, **options: Any) -> DataFrame:
    """Validate a table whose columns are the record's keys. SQL null is treated as missing.

    Only the columns that the contract needs are read. Accepts the same keyword options as
    :func:`validate_json`.
    """
    names = rows.columns
    if contract.extra == "ignore" and not contract.before:
        resolver = StructMemberResolver(contract, rows.schema)
        source_columns = {
            name for field in contract.fields for name in resolver.sources(field)
        }
        names = [name for name in names if name in source_columns]
    row = struct(*map(column_named, names))
    return _validate_typed(rows, contract, row, Options(**options))


def _validate_typed(
    rows: DataFrame, contract: Type, raw: Column, options: Options
) -> DataFrame:
    input_type = rows.select(raw).schema[0].dataType
    return validation_for(contract, input_type, _COLUMN_ROOT, options).apply(rows, raw)


@lru_cache(maxsize=16)
def _parse_json_column(column: str) -> Column:
    return documents.parse(column_named(column).cast("string"))
