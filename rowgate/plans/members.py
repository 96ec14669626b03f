"""Resolve a record's fields and undeclared keys in JSON objects, maps and structs."""

from abc import ABC, abstractmethod
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_remove,
    array_size,
    coalesce,
    isnotnull,
    lit,
    map_entries,
    map_filter,
    map_keys,
    map_values,
    nullifzero,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, MapType, StringType, StructType

from rowgate.contracts.types import Field, Record
from rowgate.functions import documents
from rowgate.functions.columns import struct_of
from rowgate.functions.text import ascii_lower, fold_case
from rowgate.plans.inputs import VARIANT, kind_of, static_kind, text_of

_EXTRAS_TYPE = "array<struct<key:string,kind:string,text:string>>"


class MemberResolver(ABC):
    """Resolves a record's fields against the members of an input object."""

    def __init__(self, record: Record) -> None:
        self.record = record
        self.prefix = self.fold(record.key_prefix)

    def fold(self, key: str) -> str:
        """Normalize a key for comparison, case-folding it if the record ignores case."""
        return fold_case(key) if self.record.ignore_case else key

    def keys(self, field: Field) -> list[str]:
        """Return a field's normalized input keys in priority order."""
        return [self.fold(key) for key in self.record.keys_of(field)]

    def indexed(self, members: Column) -> Column:
        """Prepare the result of :meth:`open` for case-insensitive lookups."""
        return members

    def spellings(self, members: Column, key: str) -> Column:
        """Count the members matching a normalized key. Defaults to 1 where keys cannot collide."""
        return lit(1)

    def is_ambiguous(self, members: Column, field: Field) -> Column:
        """Return whether a field's source key appears more than once with different casing."""
        counts = [nullifzero(self.spellings(members, key)) for key in self.keys(field)]
        return coalesce(*counts, lit(0)) > 1

    @abstractmethod
    def open(self, raw: Column) -> Column:
        """Return the members of a value, or null if it is not an object."""

    @abstractmethod
    def value_type(self, field: Field) -> DataType:
        """Return the result type of :meth:`find`."""

    @abstractmethod
    def find(self, members: Column, field: Field) -> Column:
        """Return the raw value of a field, or SQL null if none of its keys is present."""

    @abstractmethod
    def unknown_keys(self, members: Column) -> Column:
        """Return the keys that do not map to any field."""

    @abstractmethod
    def extras(self, members: Column) -> Column:
        """Return the undeclared members as ``array<struct<key, kind, text>>``."""


class MapMemberResolver(MemberResolver):
    """Resolves members whose keys vary by row, as in a JSON object or a map column."""

    def __init__(self, record: Record, data_type: DataType) -> None:
        super().__init__(record)
        self.data_type = data_type
        self.is_plain_map = isinstance(data_type, MapType) and not record.before
        self.member_type = data_type.valueType if self.is_plain_map else VARIANT

    def open(self, raw: Column) -> Column:
        if self.is_plain_map:
            return map_filter(raw, lambda _, value: isnotnull(value))
        if static_kind(self.data_type) == "object":
            # Convert to parsed JSON so rules on raw input get every object in the same format.
            return documents.members(
                documents.parse(to_json(raw, {"ignoreNullFields": "true"}))
            )
        return documents.members(raw if self.data_type == VARIANT else lit(None))

    def value_type(self, field: Field) -> DataType:
        return self.member_type

    def find(self, members: Column, field: Field) -> Column:
        return coalesce(
            *(try_element_at(members, lit(key)) for key in self.keys(field))
        )

    def unknown_keys(self, members: Column) -> Column:
        return self._unknown(members)["key"]

    def extras(self, members: Column) -> Column:
        unknown = self._unknown(members)
        return transform(
            unknown, lambda m: _extra_entry(m["key"], m["value"], self.member_type)
        )

    def _unknown(self, members: Column) -> Column:
        entries = (
            map_entries(members) if self.is_plain_map else documents.entries(members)
        )
        return F.filter(entries, lambda member: self._is_unknown(member["key"]))

    def _is_unknown(self, key: Column) -> Column:
        known_keys = [self.fold(key) for key in self.record.known_keys]
        normalized_key = ascii_lower(key) if self.record.ignore_case else key
        return ~normalized_key.isin(known_keys) & normalized_key.startswith(self.prefix)


class CaseInsensitiveMapMemberResolver(MapMemberResolver):
    """A :class:`MapMemberResolver` that lowercases the keys once and stores them with the map.

    The map's own keys cannot be lowercased, because that could produce duplicate keys.
    """

    def indexed(self, members: Column) -> Column:
        normalized_keys = transform(map_keys(members), ascii_lower)
        return when(isnotnull(members), struct_of(sent=members, folded=normalized_keys))

    def find(self, members: Column, field: Field) -> Column:
        positions = [array_position(members["folded"], key) for key in self.keys(field)]
        match_position = coalesce(*map(nullifzero, positions)).cast("int")
        return try_element_at(map_values(members["sent"]), match_position)

    def spellings(self, members: Column, key: str) -> Column:
        normalized_keys = members["folded"]
        return array_size(normalized_keys) - array_size(
            array_remove(normalized_keys, key)
        )

    def unknown_keys(self, members: Column) -> Column:
        return super().unknown_keys(members["sent"])

    def extras(self, members: Column) -> Column:
        return super().extras(members["sent"])


class StructMemberResolver(MemberResolver):
    """Resolves struct fields or table columns. Keys are matched once, against the schema."""

    def __init__(self, record: Record, data_type: StructType) -> None:
        super().__init__(record)
        self.types = {column.name: column.dataType for column in data_type}

    def open(self, raw: Column) -> Column:
        return raw

    def value_type(self, field: Field) -> DataType:
        types = {self.types[name] for name in self.sources(field)}
        return types.pop() if len(types) == 1 else VARIANT

    def find(self, members: Column, field: Field) -> Column:
        def to_variant(name: str) -> Column:
            is_string = isinstance(self.types[name], StringType)
            return (
                documents.string(members[name])
                if is_string
                else members[name].cast("variant")
            )

        if self.value_type(field) == VARIANT:
            return coalesce(
                *map(to_variant, self.sources(field)), lit(None).cast("variant")
            )
        return coalesce(*(members[name] for name in self.sources(field)))

    def spellings(self, members: Column, key: str) -> Column:
        presence_flags = (
            members[name].isNotNull().cast("int") for name in self._matching(key)
        )
        return reduce(add, presence_flags, lit(0))

    def unknown_keys(self, members: Column) -> Column:
        return self.extras(members)["key"]

    def extras(self, members: Column) -> Column:
        entries = [
            when(
                members[name].isNotNull(),
                _extra_entry(lit(name), members[name], self.types[name]),
            )
            for name in self.unknown_names()
        ]
        return array_compact(array(*entries).cast(_EXTRAS_TYPE))

    def sources(self, field: Field) -> list[str]:
        """Return a field's source column names in priority order."""
        return [name for key in self.keys(field) for name in self._matching(key)]

    def unknown_names(self) -> list[str]:
        """Return the column names with the record's key prefix that do not map to any field."""
        mapped = {name for field in self.record.fields for name in self.sources(field)}
        return [
            n
            for n in self.types
            if n not in mapped and self.fold(n).startswith(self.prefix)
        ]

    def _matching(self, key: str) -> list[str]:
        return [name for name in self.types if self.fold(name) == key]


def member_resolver_for(record: Record, data_type: DataType) -> MemberResolver:
    """Create the member resolver for a record and input type."""
    if isinstance(data_type, StructType) and not record.before:
        return StructMemberResolver(record, data_type)
    return (
        CaseInsensitiveMapMemberResolver if record.ignore_case else MapMemberResolver
    )(record, data_type)


def _extra_entry(key: Column, raw: Column, data_type: DataType) -> Column:
    """Build the ``(key, kind, text)`` struct for an undeclared member."""
    kind = kind_of(raw, data_type)
    if data_type == VARIANT:
        text = when(kind == "string", documents.text(raw)).otherwise(
            documents.serialize(raw)
        )
    elif static_kind(data_type) in ("array", "object"):
        text = to_json(raw)
    else:
        text = text_of(raw, data_type)
    return struct_of(key=key, kind=kind, text=text)
