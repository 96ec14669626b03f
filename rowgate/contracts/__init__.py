"""Public API for defining data contracts."""

from rowgate.contracts.classes import declare, from_annotation, from_dataclass
from rowgate.contracts.json_schema import from_json_schema, to_json_schema
from rowgate.contracts.rules import (
    Check,
    PythonRule,
    Rewrite,
    edit_strings,
    forbid_key,
    ge,
    gt,
    le,
    lt,
    max_items,
    max_length,
    min_items,
    min_length,
    pattern,
)
from rowgate.contracts.scalars import (
    BOOLEAN,
    DOUBLE,
    EMAIL,
    IDENTIFIER,
    INTEGER,
    POSITIVE_INTEGER,
    RAW,
    TEXT,
    URL,
    Money,
    Native,
    Scalar,
)
from rowgate.contracts.types import Computed, Field, Json, ListOf, Record, Type

__all__ = [
    "BOOLEAN",
    "DOUBLE",
    "EMAIL",
    "IDENTIFIER",
    "INTEGER",
    "POSITIVE_INTEGER",
    "RAW",
    "TEXT",
    "URL",
    "Check",
    "Computed",
    "Field",
    "Json",
    "ListOf",
    "Money",
    "Native",
    "PythonRule",
    "Record",
    "Rewrite",
    "Scalar",
    "Type",
    "declare",
    "edit_strings",
    "forbid_key",
    "from_annotation",
    "from_dataclass",
    "from_json_schema",
    "ge",
    "gt",
    "le",
    "lt",
    "max_items",
    "max_length",
    "min_items",
    "min_length",
    "pattern",
    "to_json_schema",
]
