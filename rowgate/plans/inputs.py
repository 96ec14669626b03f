"""Map input values of any Spark type to the JSON data model.

A variant's JSON type (its *kind*) is determined per row. Any other column has a single kind, known
from the schema, so Catalyst optimizes away the unreachable branches. In typed input, SQL null means
*missing*.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, is_variant_null, isnotnull, lit, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    MapType,
    StructType,
    VariantType,
)

from rowgate.functions import documents

VARIANT = VariantType()
VARIANT_LIST = ArrayType(VARIANT)

_KIND_BY_TYPE = (
    (BooleanType, "boolean"),
    (IntegralType, "integer"),
    (FractionalType, "float"),
    (ArrayType, "array"),
    ((StructType, MapType), "object"),
    (DataType, "string"),
)


def static_kind(data_type: DataType) -> str:
    """Return the JSON kind of a non-variant Spark type."""
    return next(kind for types, kind in _KIND_BY_TYPE if isinstance(data_type, types))


def kind_of(raw: Column, data_type: DataType) -> Column:
    """Return the JSON kind of a value, or SQL null if it is missing."""
    if data_type == VARIANT:
        return documents.kind(raw)
    return when(isnotnull(raw), static_kind(data_type))


def presence_of(raw: Column, data_type: DataType) -> Column:
    """Classify a value only as missing, ``null`` or ``given``. Cheaper than :func:`kind_of`."""
    presence = when(isnotnull(raw), "given")
    if data_type == VARIANT:
        return coalesce(when(is_variant_null(raw), "null"), presence)
    return presence


def text_of(raw: Column, data_type: DataType) -> Column:
    """Return the string representation of a scalar."""
    if data_type == VARIANT:
        return documents.text(raw)
    if isinstance(data_type, DoubleType | FloatType):
        # A large integral double is formatted with only 17 digits, which loses its exact value.
        as_bigint = when((raw % 1 == 0) & (raw < 2.0**63), raw.try_cast("bigint"))
        return coalesce(as_bigint.cast("string"), raw.cast("string"))
    return raw.cast("string")


def list_type(data_type: DataType) -> ArrayType:
    """Return the result type of :func:`as_list`."""
    return data_type if isinstance(data_type, ArrayType) else VARIANT_LIST


def as_list(raw: Column, data_type: DataType) -> Column:
    """Return the value as an array, or null if it is not a list."""
    if isinstance(data_type, ArrayType):
        return raw
    return documents.items(raw if data_type == VARIANT else lit(None))
