"""Core contract types: records, fields, lists and embedded JSON.

All types are immutable. Methods such as :meth:`Type.where` return a modified copy, so one contract
can be derived from another.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import KW_ONLY, dataclass, field, replace
from enum import Enum
from typing import Any, Self

from pyspark.sql import Column
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from rowgate.contracts.rules import Check, Expression, Rewrite, Rule

EXTRA_POLICIES = ("ignore", "forbid", "allow")
EXTRAS = "extras"


class _Default(Enum):
    REQUIRED = "required"


REQUIRED = _Default.REQUIRED


@dataclass(frozen=True, eq=False)
class Type(ABC):
    """Base class for contract types. Any type can be used as a top-level contract."""

    rules: Sequence[Rule] = field(default=(), kw_only=True)

    def where(self, *rules: Rule) -> Self:
        """Return a copy with ``rules`` added. Rules run in order; the first failure is reported."""
        return replace(self, rules=(*self.rules, *rules))

    def replacing(self, check: Check) -> Self:
        """Return a copy where ``check`` replaces the existing check with the same error code."""
        codes = [rule.code if isinstance(rule, Check) else None for rule in self.rules]
        rules = list(self.rules)
        rules[codes.index(check.code)] = check
        return replace(self, rules=tuple(rules))

    def without_rules(self) -> Self:
        """Return a copy with all rules removed recursively. Type conversion still applies."""
        return replace(self, rules=())

    def with_extra(self, policy: str) -> Self:
        """Return this type with the undeclared-key policy set recursively on every record."""
        return self

    def walk(self) -> Iterator["Type"]:
        """Yield this type and all nested types."""
        yield self

    @property
    @abstractmethod
    def data_type(self) -> DataType:
        """The Spark data type of the declared content."""


@dataclass(frozen=True, eq=False)
class ListOf(Type):
    """A list with a single element type."""

    item: Type
    nullable_items: bool = False

    def without_rules(self) -> Self:
        return replace(self, item=self.item.without_rules(), rules=())

    def with_extra(self, policy: str) -> Self:
        return replace(self, item=self.item.with_extra(policy))

    def walk(self) -> Iterator[Type]:
        yield self
        yield from self.item.walk()

    @property
    def data_type(self) -> DataType:
        return ArrayType(self.item.data_type)


@dataclass(frozen=True, eq=False)
class Json(Type):
    """A JSON-encoded string, such as a properties column in a typed table."""

    content: Type

    def where(self, *rules: Rule) -> Self:
        return replace(self, content=self.content.where(*rules))

    def without_rules(self) -> Self:
        return replace(self, content=self.content.without_rules())

    def with_extra(self, policy: str) -> Self:
        return replace(self, content=self.content.with_extra(policy))

    def walk(self) -> Iterator[Type]:
        yield self
        yield from self.content.walk()

    @property
    def data_type(self) -> DataType:
        return self.content.data_type


@dataclass(frozen=True, eq=False)
class Field:
    """A named field of a record.

    Args:
        default: value used for a missing key, never for an explicit null. Bypasses the rules.
        default_factory: like ``default``, but returns a column, so each row can get its own value.
        nullable: whether an explicit null is accepted. Accepted nulls also bypass the rules.
        alias: the external name, for input and output.
        reads: input keys that override the name and alias; the first key present is used.
        writes: the external name for output only.
    """

    name: str
    type: Type
    _: KW_ONLY
    default: Any = REQUIRED
    default_factory: Callable[[], Column] | None = None
    nullable: bool = False
    alias: str | None = None
    reads: str | Sequence[str] = ()
    writes: str | None = None
    title: str | None = None
    description: str | None = None

    @property
    def is_required(self) -> bool:
        """Whether a missing key is a validation error."""
        return self.default is REQUIRED and self.default_factory is None

    @property
    def input_keys(self) -> tuple[str, ...]:
        """The input keys for this field, in order of precedence."""
        if isinstance(self.reads, str):
            return (self.reads,)
        return tuple(self.reads) or (self.alias or self.name,)

    @property
    def output_name(self) -> str:
        """The field name used when serializing by alias."""
        return self.writes or self.alias or self.name


@dataclass(frozen=True, eq=False)
class Computed:
    """A field derived from a valid record. Always queryable, but serialized only if ``stored``."""

    name: str
    derive: Expression
    stored: bool = True


@dataclass(frozen=True, eq=False)
class Record(Type):
    """An object with declared fields.

    Record-level rules (see :meth:`Type.where`) receive the typed struct and run only if all fields
    are valid.

    Args:
        before: rules on the raw ``map<string, variant>``. A failure skips field validation.
        computed: fields to derive after all validation passes.
        extra: policy for undeclared keys. ``ignore`` drops them, ``forbid`` reports an error for
            each, and ``allow`` keeps them in a trailing ``extras`` field as ``(key, kind, text)``,
            where ``text`` is the value itself for strings and JSON-encoded for other types.
        ignore_case: match keys ignoring ASCII case. Multiple matches for one field are an error.
        key_prefix: prefix for every input key. Keys without it are outside this record's namespace
            and do not count as undeclared.
    """

    name: str
    fields: Sequence[Field]
    _: KW_ONLY
    before: Sequence[Check | Rewrite] = ()
    computed: Sequence[Computed] = ()
    extra: str = "ignore"
    ignore_case: bool = False
    key_prefix: str = ""

    def __post_init__(self) -> None:
        # Validations are cached per contract, so copy to tuples in case the caller mutates a list.
        for name in ("fields", "before", "computed"):
            object.__setattr__(self, name, tuple(getattr(self, name)))
        if self.extra not in EXTRA_POLICIES:
            raise ValueError(
                f"extra must be one of {EXTRA_POLICIES}, not {self.extra!r}"
            )
        names = [f.name for f in (*self.fields, *self.computed)]
        if self.extra == "allow":
            names.append(EXTRAS)
        if len(set(names)) < len(names):
            raise ValueError(f"{self.name} uses a field name twice: {names}")

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def field_names(self) -> list[str]:
        """The field names, in declaration order."""
        return [field.name for field in self.fields]

    @property
    def known_keys(self) -> list[str]:
        """The input keys of all declared fields."""
        return [key for field in self.fields for key in self.keys_of(field)]

    def keys_of(self, field: Field) -> list[str]:
        """Return a field's input keys with the record's prefix applied."""
        return [self.key_prefix + key for key in field.input_keys]

    def with_options(self, **options: Any) -> Self:
        """Return a copy with the given constructor arguments overridden."""
        return replace(self, **options)

    def with_field(self, name: str, **options: Any) -> Self:
        """Return a copy with the given options overridden on the named field."""
        updated = replace(self[name], **options)
        return replace(
            self, fields=[updated if f.name == name else f for f in self.fields]
        )

    def only(self, *names: str) -> Self:
        """Return a copy containing only the named fields."""
        return replace(self, fields=[self[name] for name in names])

    def all_optional(self) -> Self:
        """Return a copy where every field defaults to null, e.g. for partial updates."""
        fields = [
            replace(field, default=None, default_factory=None) for field in self.fields
        ]
        return replace(self, fields=fields)

    def without_rules(self) -> Self:
        fields = [
            replace(field, type=field.type.without_rules()) for field in self.fields
        ]
        return replace(self, fields=fields, before=(), rules=())

    def with_extra(self, policy: str) -> Self:
        fields = [
            replace(field, type=field.type.with_extra(policy)) for field in self.fields
        ]
        return replace(self, fields=fields, extra=policy)

    def walk(self) -> Iterator[Type]:
        yield self
        for f in self.fields:
            yield from f.type.walk()

    @property
    def data_type(self) -> DataType:
        return StructType([StructField(f.name, f.type.data_type) for f in self.fields])
