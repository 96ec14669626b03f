"""Build contracts from Python dataclasses and type annotations."""

import dataclasses
from datetime import date, datetime
from decimal import Decimal
from types import NoneType, UnionType
from typing import Annotated, Any, Union, get_args, get_origin, get_type_hints

from pyspark.sql.types import DateType, TimestampNTZType

from rowgate.contracts.rules import CONSTRAINTS, Rule
from rowgate.contracts.scalars import BOOLEAN, DOUBLE, INTEGER, TEXT, Money, Native
from rowgate.contracts.types import Field, ListOf, Record, Type

_SCALAR_TYPES = {
    str: TEXT,
    int: INTEGER,
    float: DOUBLE,
    bool: BOOLEAN,
    Decimal: Money(38, 18),
    date: Native(DateType()),
    datetime: Native(TimestampNTZType()),
}
_FIELD_OPTIONS = ("alias", "reads", "writes", "title", "description", "default_factory")


def from_dataclass(cls: type, **options: Any) -> Record:
    """Build a record contract from a dataclass, passing ``options`` to :class:`Record`.

    A field's ``metadata`` may contain named constraints (``ge``, ``max_length``, ``pattern``, ...)
    and the :class:`Field` options ``alias``, ``reads``, ``writes``, ``title``, ``description`` and
    ``default_factory``; :func:`declare` builds this metadata for you. If the default is a
    :class:`Field`, it is used as the full field definition, renamed to match the attribute.
    """
    hints = get_type_hints(cls, include_extras=True)
    fields = [
        _convert_field(field, hints[field.name]) for field in dataclasses.fields(cls)
    ]
    return Record(cls.__name__, fields, **options)


def declare(default: Any = dataclasses.MISSING, **metadata: Any) -> Any:
    """Create a dataclass field with constraints and options: ``age: int = declare(30, ge=18)``.

    The class remains a regular dataclass, and its instances use ``default`` as usual.
    """
    if unknown_keys := metadata.keys() - {*CONSTRAINTS, *_FIELD_OPTIONS}:
        raise TypeError(f"no such constraint or option: {sorted(unknown_keys)}")
    if isinstance(default, list):
        return dataclasses.field(default_factory=default.copy, metadata=metadata)
    return dataclasses.field(default=default, metadata=metadata)


def from_annotation(hint: Any) -> Type:
    """Convert a type annotation, such as ``list[Employee]``, to a contract type.

    Use ``Annotated`` to add rules or specify a narrower type: ``Annotated[str, EMAIL]``.
    """
    origin = get_origin(hint)
    type_args = get_args(hint)
    if origin is Annotated:
        base, *metadata = type_args
        type_overrides = [entry for entry in metadata if isinstance(entry, Type)]
        type_ = type_overrides[-1] if type_overrides else from_annotation(base)
        return type_.where(*(entry for entry in metadata if isinstance(entry, Rule)))
    if origin is list:
        item_hint, nullable = _unwrap_optional(type_args[0])
        return ListOf(from_annotation(item_hint), nullable)
    if dataclasses.is_dataclass(hint):
        return from_dataclass(hint)
    if hint in _SCALAR_TYPES:
        return _SCALAR_TYPES[hint]
    raise TypeError(f"no contract type for the annotation {hint!r}")


def _convert_field(field: dataclasses.Field, hint: Any) -> Field:
    hint, nullable = _unwrap_optional(hint)
    if isinstance(spec := field.default, Field):
        return dataclasses.replace(
            spec, name=field.name, nullable=nullable or spec.nullable
        )
    metadata = field.metadata
    constraints = [
        build(metadata[name]) for name, build in CONSTRAINTS.items() if name in metadata
    ]
    options = {name: metadata[name] for name in _FIELD_OPTIONS if name in metadata}
    if field.default is not dataclasses.MISSING:
        options["default"] = field.default
    elif (
        field.default_factory is not dataclasses.MISSING
        and "default_factory" not in options
    ):
        options["default"] = _resolve_constant_default(field)
    type_ = from_annotation(hint).where(*constraints)
    return Field(field.name, type_, nullable=nullable, **options)


def _resolve_constant_default(field: dataclasses.Field) -> Any:
    """Return the default factory's value, raising ``TypeError`` if two calls differ."""
    default = field.default_factory()
    if default != field.default_factory():
        raise TypeError(
            f"the default of {field.name} changes from call to call; give a function that"
            " returns a column as metadata['default_factory'], so that each row gets its own value"
        )
    return default


def _unwrap_optional(hint: Any) -> tuple[Any, bool]:
    """Return ``(X, True)`` for ``X | None``, and ``(hint, False)`` otherwise."""
    origin = get_origin(hint)
    type_args = get_args(hint)
    if origin is Annotated:
        base, nullable = _unwrap_optional(type_args[0])
        return Annotated[base, *type_args[1:]], nullable
    if origin in (Union, UnionType) and len(type_args) == 2 and NoneType in type_args:
        return next(arg for arg in type_args if arg is not NoneType), True
    return hint, False
