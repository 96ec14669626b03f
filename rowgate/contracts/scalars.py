"""Scalar types and their coercion rules.

A scalar receives its input as two columns, the JSON ``kind`` and the ``text``, whether the source
is a payload, a CSV field or a typed column.
"""

from abc import abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql.functions import lit, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
)

from rowgate.contracts import problems
from rowgate.contracts.rules import Check, Rewrite, gt
from rowgate.contracts.types import Type
from rowgate.functions import addresses, numbers

# Boolean literals accepted in lax mode (ASCII case-insensitive).
_TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
_FALSE_WORDS = ("false", "f", "no", "n", "off", "0")


class Scalar(Type):
    """Base class for scalar types. Subclass it to add a custom conversion."""

    expected: ClassVar[str]
    """Description of the type used in error messages."""
    strict_kinds: ClassVar[tuple[str, ...]]
    """JSON kinds accepted in both strict and lax mode."""
    lax_kinds: ClassVar[tuple[str, ...]] = ()
    """Additional JSON kinds accepted in lax mode."""

    def holds(self, column_type: DataType) -> bool:
        """Return whether all values of ``column_type`` fit this type, so a plain cast suffices."""
        return column_type == self.data_type

    @abstractmethod
    def convert(self, kind: Column, text: Column) -> Column:
        """Convert an input of an accepted kind, returning null on failure."""

    def failure(self, kind: Column, text: Column) -> Column:
        """Return the error for an input where :meth:`convert` returned null."""
        return lit(problems.unparsable(self.expected))


class Text(Scalar):
    """A string, passed through unchanged. Numbers are not coerced to strings in either mode."""

    expected = "text"
    strict_kinds = ("string",)
    data_type = StringType()

    def convert(self, kind: Column, text: Column) -> Column:
        return text


class Identifier(Text):
    """An ID sent as a string or an integer of any size, stored as a string."""

    expected = "text or an integer"
    strict_kinds = ("string", "integer")


class Raw(Text):
    """Any value, for data with no schema yet. Strings are kept as is, other values as JSON."""

    expected = "any value"
    strict_kinds = ("string", "integer", "float", "boolean", "array", "object")


class Integer(Scalar):
    """A 64-bit integer. Lax mode also accepts ``42.0`` and ``"42"``."""

    expected = "an integer"
    strict_kinds = ("integer",)
    lax_kinds = ("float", "string")
    data_type = LongType()

    def holds(self, column_type: DataType) -> bool:
        return isinstance(column_type, IntegralType)

    def convert(self, kind: Column, text: Column) -> Column:
        exact_int = numbers.exact_decimal(text, digits=19, places=0).try_cast("bigint")
        is_int_literal = (kind == "integer") | numbers.is_digits(text)
        return when(is_int_literal, text.try_cast("bigint")).when(
            kind == "float", exact_int
        )

    def failure(self, kind: Column, text: Column) -> Column:
        return (
            when(numbers.is_digits(text), problems.OUT_OF_RANGE)
            .when(kind == "string", problems.unparsable(self.expected))
            .when(numbers.decimal_places(text) <= 0, problems.OUT_OF_RANGE)
            .otherwise(problems.NOT_WHOLE_NUMBER)
        )


class Double(Scalar):
    """A number converted to the nearest finite double. Lax mode also accepts numeric strings."""

    expected = "a number"
    strict_kinds = ("integer", "float")
    lax_kinds = ("string",)
    data_type = DoubleType()

    def convert(self, kind: Column, text: Column) -> Column:
        return when(
            (kind != "string") | numbers.is_numeric(text), numbers.finite_double(text)
        )

    def failure(self, kind: Column, text: Column) -> Column:
        parse_error = problems.unparsable(self.expected)
        return when(numbers.is_numeric(text), problems.OUT_OF_RANGE).otherwise(
            parse_error
        )


@dataclass(frozen=True, eq=False)
class Money(Scalar):
    """An exact decimal, never rounded. JSON has no decimal type, so both modes accept strings."""

    digits: int = 10
    places: int = 2

    expected = "an amount"
    strict_kinds = ("integer", "float", "string")

    @property
    def data_type(self) -> DataType:
        return DecimalType(self.digits, self.places)

    def convert(self, kind: Column, text: Column) -> Column:
        amount = numbers.exact_decimal(text, self.digits, self.places)
        return when((kind != "string") | numbers.is_numeric(text), amount)

    def failure(self, kind: Column, text: Column) -> Column:
        scale_message = f"must have at most {self.places} decimal places"
        overflow_message = f"must have at most {self.digits - self.places} whole digits"
        return (
            when(~numbers.is_numeric(text), problems.unparsable(self.expected))
            .when(
                numbers.decimal_places(text) > self.places,
                problems.problem("decimal_places", scale_message),
            )
            .otherwise(problems.problem("decimal_digits", overflow_message))
        )


class Boolean(Scalar):
    """A boolean. Lax mode also accepts the integers 1 and 0, and strings such as ``yes``."""

    expected = "a boolean"
    strict_kinds = ("boolean",)
    lax_kinds = ("integer", "string")
    data_type = BooleanType()

    def convert(self, kind: Column, text: Column) -> Column:
        is_true, is_false = (
            text.rlike(rf"^(?i:{'|'.join(words)})\z")
            for words in (_TRUE_WORDS, _FALSE_WORDS)
        )
        return (
            when(kind == "boolean", text == "true")
            .when(is_true, True)
            .when(is_false, False)
        )

    def failure(self, kind: Column, text: Column) -> Column:
        parse_error = problems.unparsable(self.expected)
        return when(kind == "string", parse_error).otherwise(
            problems.wrong_type(self.expected)
        )


@dataclass(frozen=True, eq=False)
class Native(Scalar):
    """Any other Spark type, e.g. a timestamp. Matching columns pass through; strings are cast."""

    spark_type: DataType

    expected = "a value of the declared type"
    strict_kinds = ("string",)

    @property
    def data_type(self) -> DataType:
        return self.spark_type

    def convert(self, kind: Column, text: Column) -> Column:
        return text.try_cast(self.spark_type)


TEXT = Text()
IDENTIFIER = Identifier()
RAW = Raw()
INTEGER = Integer()
DOUBLE = Double()
BOOLEAN = Boolean()
POSITIVE_INTEGER = INTEGER.where(gt(0))
EMAIL = TEXT.where(
    Check(addresses.is_email, "must be an email address", "email"),
    Rewrite(addresses.normalize_email),
)
URL = TEXT.where(
    Check(addresses.is_url, "must be an HTTP or HTTPS address", "url"),
    Rewrite(addresses.normalize_url),
)
