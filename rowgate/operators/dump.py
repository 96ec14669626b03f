"""Serializing validated records back to documents."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    flatten,
    isnotnull,
    length,
    lit,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from rowgate.contracts.types import EXTRAS, Json, ListOf, Record, Type
from rowgate.functions.columns import let, struct_of

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def dump(value: Column, contract: Type, *, by_alias: bool = False) -> Column:
    """Convert a validated value for storage: declared fields in order, then stored computed fields.

    With ``by_alias``, fields at every nesting level use their external names.
    """
    match contract:
        case Json():
            return dump(value, contract.content, by_alias=by_alias)
        case ListOf():
            return transform(
                value, lambda item: dump(item, contract.item, by_alias=by_alias)
            )
        case Record():
            columns = {}
            for field in contract.fields:
                name = field.output_name if by_alias else field.name
                columns[name] = dump(value[field.name], field.type, by_alias=by_alias)
            columns |= {
                field.name: value[field.name]
                for field in contract.computed
                if field.stored
            }
            if contract.extra == "allow":
                columns[EXTRAS] = value[EXTRAS]
            return when(isnotnull(value), struct_of(**columns))
    return value


def dump_json(value: Column, contract: Type, *, by_alias: bool = False) -> Column:
    """Serialize the :func:`dump` of a record or list as single-line JSON, preserving null fields.

    Extra fields are merged back into their record, unless their key collides with an output field.
    """
    if _allows_extras(contract):
        return when(isnotnull(value), _build_json(value, contract, by_alias))
    return F.to_json(dump(value, contract, by_alias=by_alias), _KEEP_NULLS_OPTIONS)


def json_members(
    value: Column, contract: Record, *, by_alias: bool = False
) -> dict[str, Column]:
    """Map the key of each stored field in a record to its serialized ``"key":value`` string."""
    members = {
        field.output_name if by_alias else field.name: _build_json(
            value[field.name], field.type, by_alias
        )
        for field in contract.fields
    }
    members |= {
        field.name: to_json(value[field.name])
        for field in contract.computed
        if field.stored
    }
    return {
        key: concat(lit(f"{json.dumps(key)}:"), text) for key, text in members.items()
    }


def json_object(*members: Column) -> Column:
    """Build a JSON object from ``"key":value`` strings or arrays of them, skipping nulls."""
    return concat(lit("{"), concat_ws(",", *members), lit("}"))


def to_json(value: Column) -> Column:
    """Serialize any value as JSON, including scalars and nulls."""
    array_json = F.to_json(array(value), _KEEP_NULLS_OPTIONS)
    return let(array_json, lambda text: substring(text, 2, length(text) - 2))


def extra_json(extra: Column) -> Column:
    """Serialize the value of an extra field as JSON."""
    return when(extra["kind"] == "string", to_json(extra["text"])).otherwise(
        extra["text"]
    )


def extra_paths(value: Column, contract: Type, path: tuple[Column, ...] = ()) -> Column:
    """Return the full paths of all extra fields in a value, at any depth."""
    path_arrays = [array().cast("array<string>")]
    match contract:
        case Json():
            path_arrays.append(extra_paths(value, contract.content, path))
        case ListOf():
            item_paths = transform(
                value, lambda item, i: extra_paths(item, contract.item, (*path, i))
            )
            path_arrays.append(flatten(item_paths))
        case Record():
            nested = [field for field in contract.fields if _allows_extras(field.type)]
            path_arrays += [
                extra_paths(value[f.name], f.type, (*path, lit(f.name))) for f in nested
            ]
            if contract.extra == "allow":
                path_arrays.append(
                    transform(value[EXTRAS], lambda e: concat_ws(".", *path, e["key"]))
                )
    return coalesce(concat(*path_arrays), path_arrays[0])


def flatten_leaves(
    value: Column, data_type: DataType, path: tuple[Column, ...] = ()
) -> Column:
    """Flatten a nested value to ``array<struct<leaf_path, leaf_value>>``, with values as strings."""
    if isinstance(data_type, StructType):
        fields = [
            flatten_leaves(value[f.name], f.dataType, (*path, lit(f.name)))
            for f in data_type
        ]
        return flatten(array(*fields))
    if isinstance(data_type, ArrayType):
        items = transform(
            value,
            lambda item, i: flatten_leaves(item, data_type.elementType, (*path, i)),
        )
        return coalesce(flatten(items), array())
    return array(
        struct_of(leaf_path=concat_ws(".", *path), leaf_value=value.cast("string"))
    )


def _allows_extras(contract: Type) -> bool:
    return any(
        isinstance(node, Record) and node.extra == "allow" for node in contract.walk()
    )


def _build_json(value: Column, contract: Type, by_alias: bool) -> Column:
    """Serialize a value as JSON, concatenating manually only down to records that allow extras."""
    if not _allows_extras(contract):
        return to_json(dump(value, contract, by_alias=by_alias))
    if isinstance(contract, Json):
        return _build_json(value, contract.content, by_alias)
    if isinstance(contract, ListOf):
        items = transform(
            value, lambda item: _build_json(item, contract.item, by_alias)
        )
        return coalesce(concat(lit("["), array_join(items, ","), lit("]")), lit("null"))
    declared = json_members(value, contract, by_alias=by_alias)

    def serialize_extra(extra: Column, index: Column) -> Column:
        key = extra["key"]
        # Lone surrogates are decoded as `?`, which can turn distinct keys into duplicates.
        is_first = ~key.contains("?") | (
            array_position(value[EXTRAS]["key"], key) == index + 1
        )
        text = concat(to_json(key), lit(":"), extra_json(extra))
        return when(~key.isin(list(declared)) & is_first, text)

    record_json = json_object(
        *declared.values(), transform(value[EXTRAS], serialize_extra)
    )
    return when(isnotnull(value), record_json).otherwise("null")
