"""Reference implementation of payload schema validation, favoring clarity over speed.

A schema (``FieldSpec.shape``) is a scalar type name, a list containing a single element
schema, or a dict mapping field names to :class:`FieldSpec`.
"""

import json
import math
import re
import string
from dataclasses import dataclass
from decimal import MAX_EMAX, MAX_PREC, MIN_EMIN, Context, Decimal
from typing import Any

MALFORMED = object()
ABSENT = object()

_EXACT_CONTEXT = Context(prec=MAX_PREC, Emax=MAX_EMAX, Emin=MIN_EMIN)
_NUMERIC_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_DOMAIN_LABEL_PATTERN = r"[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?"
_MAILBOX_CHARACTERS = set(string.ascii_letters + string.digits + "!#$%&'*+-/=?^_`{|}~")
_BOOLEAN_STRINGS = dict.fromkeys("true t yes y on 1".split(), True)
_BOOLEAN_STRINGS |= dict.fromkeys("false f no n off 0".split(), False)


@dataclass(frozen=True)
class Number:
    """A JSON number stored as its original text."""

    text: str


@dataclass(frozen=True)
class FieldSpec:
    """A field's schema, ``(error_code, predicate)`` checks, default value and nullability."""

    shape: Any
    checks: tuple = ()
    default: Any = ABSENT
    nullable: bool = False


class Fault(Exception):
    """Raised with an error code when a value fails validation."""


def parse(text):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            object_pairs_hook=reject_duplicate_keys,
            parse_int=Number,
            parse_float=Number,
            parse_constant=reject_constant,
        )
    except (ValueError, TypeError):
        return MALFORMED


def kind(value):
    if isinstance(value, Number):
        return "integer" if re.fullmatch(r"-?[0-9]+", value.text) else "float"
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return json_types.get(type(value), "malformed" if value is MALFORMED else "missing")


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def _to_exact_decimal(value):
    text = value.text if isinstance(value, Number) else value.strip(" ")
    return Decimal(text).normalize(_EXACT_CONTEXT)


def _parse_number(value, allowed_types, pattern=_NUMERIC_PATTERN):
    if kind(value) not in allowed_types:
        raise Fault("type")
    if isinstance(value, str) and not re.fullmatch(pattern, value):
        raise Fault("parse")
    return _to_exact_decimal(value)


def _int(value, strict):
    allowed_types = ["integer"] if strict else ["integer", "float", "string"]
    number = _parse_number(value, allowed_types, r" *[+-]?[0-9]+ *")
    if not number.is_finite() or number.as_tuple().exponent < 0:
        raise Fault("fraction")
    if not -(2**63) <= number < 2**63:
        raise Fault("range")
    return int(number)


def _double(value, strict):
    number = float(
        _parse_number(value, ["integer", "float"] + ["string"] * (not strict))
    )
    if math.isinf(number):
        raise Fault("range")
    return number


def _money(value, strict):
    number = _parse_number(value, ["integer", "float", "string"])
    if number.as_tuple().exponent < -2:
        raise Fault("decimal_places")
    if number.copy_abs() >= 10**8:
        raise Fault("decimal_digits")
    return number


def _bool(value, strict):
    if isinstance(value, bool):
        return value
    if not strict and kind(value) == "integer" and _to_exact_decimal(value) in (0, 1):
        return _to_exact_decimal(value) == 1
    if strict or not isinstance(value, str):
        raise Fault("type")
    if lower(value) not in _BOOLEAN_STRINGS:
        raise Fault("parse")
    return _BOOLEAN_STRINGS[lower(value)]


def _text(value, strict):
    if not isinstance(value, str):
        raise Fault("type")
    return value


def _id(value, strict):
    return str(int(value.text)) if kind(value) == "integer" else _text(value, strict)


def _email(value, strict):
    mailbox, _, domain = _text(value, strict).partition("@")
    is_valid_mailbox = all(
        segment and set(segment) <= _MAILBOX_CHARACTERS
        for segment in mailbox.split(".")
    )
    is_valid_domain = "." in domain and all(
        re.fullmatch(_DOMAIN_LABEL_PATTERN, label) for label in domain.split(".")
    )
    if not (is_valid_mailbox and is_valid_domain):
        raise Fault("email")
    return f"{mailbox}@{lower(domain)}"


def _url(value, strict):
    match = re.fullmatch(
        r"(\w+)://([^:/?#]*)(?::([0-9]+))?([/?#]\S*)?", _text(value, strict)
    )
    if not match:
        raise Fault("url")
    scheme = lower(match[1])
    host = lower(match[2])
    port = match[3]
    suffix = match[4] or ""
    default_port = {"http": 80, "https": 443}.get(scheme)
    is_valid_host = all(
        re.fullmatch(_DOMAIN_LABEL_PATTERN, label) for label in host.split(".")
    )
    if not default_port or not is_valid_host or int(port or 0) > 65535:
        raise Fault("url")
    port_segment = "" if port is None or int(port) == default_port else f":{int(port)}"
    return f"{scheme}://{host}{port_segment}{suffix if suffix.startswith('/') else '/' + suffix}"


_SCALAR_PARSERS = {
    f.__name__[1:]: f for f in (_int, _double, _money, _bool, _text, _id, _email, _url)
}


def parse_field(value, spec, path, errors, strict=False):
    """Return the typed value with invalid parts set to None, appending failures to ``errors``."""
    error_path = ".".join(map(str, path)) if path else "$"
    try:
        if value is ABSENT:
            if spec.default is ABSENT:
                raise Fault("missing")
            return spec.default
        if value is None:
            if spec.nullable:
                return None
            raise Fault("null")
        if isinstance(spec.shape, str):
            result = _SCALAR_PARSERS[spec.shape](value, strict)
        elif type(value) is not type(spec.shape):
            raise Fault("type")
        elif isinstance(value, list):
            item_spec = FieldSpec(spec.shape[0])
            result = [
                parse_field(v, item_spec, (*path, i), errors, strict)
                for i, v in enumerate(value)
            ]
        else:
            result = {
                name: parse_field(
                    value.get(name, ABSENT), field, (*path, name), errors, strict
                )
                for name, field in spec.shape.items()
            }
        for error_code, predicate in spec.checks:
            if not predicate(result):
                raise Fault(error_code)
        return result
    except Fault as exc:
        errors.append((error_path, exc.args[0]))
        return None


@dataclass
class ValidationResult:
    """A parsed value, which may be incomplete, and its validation errors."""

    partial: Any
    faults: list

    @property
    def valid(self):
        return not self.faults

    @property
    def errors(self):
        return format_errors(self.faults)

    def values(self, *names):
        return tuple(self.partial[name] if self.valid else None for name in names)


def format_errors(errors):
    return ",".join(sorted(f"{path}:{code}" for path, code in errors))


def validate_value(value, spec, strict=False):
    errors = []
    return ValidationResult(parse_field(value, spec, (), errors, strict), errors)


def read(document, schema, strict=False):
    if document is MALFORMED:
        return ValidationResult(None, [("$", "json")])
    if document is None:
        return ValidationResult(None, [("$", "type")])
    return validate_value(document, FieldSpec(schema), strict)


def field_path(path):
    return ".".join(
        "*" if segment.isdigit() else segment for segment in path.split(".")
    )
