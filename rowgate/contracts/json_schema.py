"""Convert contracts to and from JSON Schema, for sharing with producers or saving to a file.

Structure, defaults, external names and built-in constraints are preserved in both directions.
Custom rules have no JSON Schema equivalent and are omitted. Exact decimals use two custom
keywords, ``digits`` (precision) and ``places`` (scale).
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql.types import DateType, TimestampNTZType

from rowgate.contracts import scalars
from rowgate.contracts.rules import CONSTRAINTS, Check
from rowgate.contracts.types import REQUIRED, Field, Json, ListOf, Record, Type

# The JSON Schema type for each JSON kind.
JSON_TYPES = {
    "string": "string",
    "integer": "integer",
    "float": "number",
    "boolean": "boolean",
    "array": "array",
    "object": "object",
}

# The JSON Schema keyword for each built-in constraint.
_CONSTRAINT_KEYWORDS = {
    "gt": "exclusiveMinimum",
    "ge": "minimum",
    "lt": "exclusiveMaximum",
    "le": "maximum",
    "min_length": "minLength",
    "max_length": "maxLength",
    "pattern": "pattern",
    "min_items": "minItems",
    "max_items": "maxItems",
}
_FORMAT_BY_CODE = {"email": "email", "url": "uri"}
_FORMAT_BY_TYPE = {DateType(): "date", TimestampNTZType(): "date-time"}
_TYPE_BY_FORMAT = {
    "email": scalars.EMAIL,
    "uri": scalars.URL,
    **{name: scalars.Native(data_type) for data_type, name in _FORMAT_BY_TYPE.items()},
}
_SCALAR_TYPES = {
    (): scalars.RAW,
    ("string",): scalars.TEXT,
    ("integer", "string"): scalars.IDENTIFIER,
    ("integer",): scalars.INTEGER,
    ("number",): scalars.DOUBLE,
    ("boolean",): scalars.BOOLEAN,
}
_ANNOTATION_KEYWORDS = {"$schema", "title", "description"}
_VALUE_KEYWORDS = {
    "type",
    "default",
    "format",
    "digits",
    "places",
    "contentMediaType",
    "contentSchema",
}
_CONTAINER_KEYWORDS = {"items", "properties", "required", "additionalProperties"}
_SUPPORTED_KEYWORDS = {
    *_CONSTRAINT_KEYWORDS.values(),
    *_ANNOTATION_KEYWORDS,
    *_VALUE_KEYWORDS,
    *_CONTAINER_KEYWORDS,
}


def to_json_schema(contract: Type) -> dict[str, Any]:
    """Return the JSON Schema for the input a contract accepts in strict mode."""
    schema = _build_base_schema(contract)
    for rule in contract.rules:
        if isinstance(rule, Check) and rule.code in _FORMAT_BY_CODE:
            schema["format"] = _FORMAT_BY_CODE[rule.code]
        elif (
            isinstance(rule, Check)
            and rule.code in _CONSTRAINT_KEYWORDS
            and rule.limit is not None
        ):
            schema[_CONSTRAINT_KEYWORDS[rule.code]] = rule.limit
    return schema


def from_json_schema(schema: Mapping[str, Any]) -> Type:
    """Build a contract from a JSON Schema, raising ``ValueError`` on unsupported keywords."""
    if unsupported := set(schema) - _SUPPORTED_KEYWORDS:
        raise ValueError(f"unsupported JSON Schema keywords: {sorted(unsupported)}")
    limits = {
        code: schema[keyword]
        for code, keyword in _CONSTRAINT_KEYWORDS.items()
        if keyword in schema
    }
    return _parse_type(schema).where(
        *(CONSTRAINTS[code](limit) for code, limit in limits.items())
    )


def _build_base_schema(contract: Type) -> dict[str, Any]:
    match contract:
        case Record():
            fields = {contract.keys_of(field)[0]: field for field in contract.fields}
            schema = {
                "title": contract.name,
                "type": "object",
                "properties": {
                    key: _build_property_schema(field) for key, field in fields.items()
                },
                "required": [key for key, field in fields.items() if field.is_required],
            }
            if contract.extra != "ignore":
                schema["additionalProperties"] = contract.extra == "allow"
            return schema
        case ListOf():
            return {
                "type": "array",
                "items": _build_nullable_schema(contract.item, contract.nullable_items),
            }
        case Json():
            content_schema = to_json_schema(contract.content)
            return {
                "type": "string",
                "contentMediaType": "application/json",
                "contentSchema": content_schema,
            }
        case scalars.Money():
            return {
                "type": ["number", "string"],
                "digits": contract.digits,
                "places": contract.places,
            }
        case scalars.Native():
            format_name = _FORMAT_BY_TYPE.get(contract.data_type)
            return (
                {"type": "string", "format": format_name}
                if format_name
                else {"type": "string"}
            )
    for types, scalar in _SCALAR_TYPES.items():
        if type(scalar) is type(contract):
            return (
                {"type": types[0] if len(types) == 1 else list(types)} if types else {}
            )
    raise TypeError(f"no JSON Schema for {contract!r}")


def _build_nullable_schema(contract: Type, nullable: bool) -> dict[str, Any]:
    schema = to_json_schema(contract)
    if nullable and "type" in schema:
        schema["type"] = [*_get_declared_types(schema), "null"]
    return schema


def _build_property_schema(field: Field) -> dict[str, Any]:
    metadata = {"title": field.title, "description": field.description}
    schema = _build_nullable_schema(field.type, field.nullable) | {
        k: v for k, v in metadata.items() if v
    }
    if field.default is not REQUIRED:
        schema["default"] = field.default
    return schema


def _get_declared_types(schema: Mapping[str, Any]) -> list[str]:
    declared = schema.get("type", [])
    return [declared] if isinstance(declared, str) else list(declared)


def _is_nullable(schema: Mapping[str, Any]) -> bool:
    return "type" not in schema or "null" in _get_declared_types(schema)


def _parse_type(schema: Mapping[str, Any]) -> Type:
    types = tuple(sorted(set(_get_declared_types(schema)) - {"null"}))
    if types == ("object",):
        return _record(schema)
    if types == ("array",):
        item_schema = schema.get("items", {})
        return ListOf(from_json_schema(item_schema), _is_nullable(item_schema))
    if "contentSchema" in schema:
        return Json(from_json_schema(schema["contentSchema"]))
    if "digits" in schema:
        return scalars.Money(schema["digits"], schema.get("places", 0))
    if schema.get("format") in _TYPE_BY_FORMAT:
        return _TYPE_BY_FORMAT[schema["format"]]
    if types not in _SCALAR_TYPES:
        raise ValueError(f"unsupported JSON Schema type: {list(types)}")
    return _SCALAR_TYPES[types]


def _record(schema: Mapping[str, Any]) -> Record:
    required = schema.get("required", ())
    properties = dict(schema.get("properties", {}))
    properties |= {name: {} for name in required if name not in properties}
    fields = [
        _parse_field(name, prop, name in required) for name, prop in properties.items()
    ]
    additional_properties = schema.get("additionalProperties")
    if additional_properties is None:
        extra = "ignore" if fields else "allow"
    elif isinstance(additional_properties, bool):
        extra = "allow" if additional_properties else "forbid"
    else:
        raise ValueError("additionalProperties must be true or false")
    return Record(schema.get("title", "Record"), fields, extra=extra)


def _parse_field(name: str, schema: Mapping[str, Any], is_required: bool) -> Field:
    return Field(
        name,
        from_json_schema(schema),
        default=REQUIRED if is_required else schema.get("default"),
        nullable=_is_nullable(schema),
        title=None if "properties" in schema else schema.get("title"),
        description=schema.get("description"),
    )
