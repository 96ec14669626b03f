"""Validation and normalization of email addresses and URLs.

All quantifiers in these patterns are possessive. Java matches them without recursion or
backtracking, so matching runs in linear time and cannot overflow the stack on long input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from rowgate.functions.text import ascii_lower, regexp_extract_or_null

_LABEL = r"[A-Za-z0-9]++(?:-++[A-Za-z0-9]++)*+"
_LOCAL_PART_ATOM = r"[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]++"
_EMAIL = rf"^{_LOCAL_PART_ATOM}(?:\.{_LOCAL_PART_ATOM})*+@{_LABEL}(?:\.{_LABEL})++\z"
_URL = rf"^(?i:https?)://{_LABEL}(?:\.{_LABEL})*+(?::[0-9]++)?+(?:[/?#]\P{{IsWhite_Space}}*+)?+\z"

_ORIGIN = r"^[^:]++://[^:/?#]++"
_PORT = rf"{_ORIGIN}:([0-9]++)"
_URL_PREFIX = rf"{_ORIGIN}(?::[0-9]++)?+/?"
_MAX_PORT = 65535


def is_email(text: Column) -> Column:
    """Check that the entire string is an ASCII ``local@domain`` with at least two domain labels."""
    return text.rlike(_EMAIL)


def normalize_email(email: Column) -> Column:
    """Lowercase the domain of a valid email address, preserving the case-sensitive local part."""
    local_part = substring_index(email, "@", 1)
    domain = substring_index(email, "@", -1)
    normalized = concat_ws("@", local_part, ascii_lower(domain))
    return when(email.rlike("^[^@]*+[^A-Z]*+[A-Z]"), normalized).otherwise(email)


def is_url(text: Column) -> Column:
    """Check that the entire string is an HTTP(S) URL with an ASCII host and valid port, if any."""
    return text.rlike(_URL) & coalesce(_extract_port(text) <= _MAX_PORT, lit(True))


def normalize_url(url: Column) -> Column:
    """Lowercase a valid URL's scheme and host, drop the default port, and ensure it has a path."""
    origin = ascii_lower(regexp_extract(url, _ORIGIN, 0))
    port = _extract_port(url).try_cast("int")
    default_port = when(origin.startswith("https"), 443).otherwise(80)
    port_suffix = when(port != default_port, format_string(":%d", port)).otherwise("")
    return concat(origin, port_suffix, regexp_replace(url, _URL_PREFIX, "/"))


def _extract_port(url: Column) -> Column:
    """Extract the port as a double to avoid integer overflow, or return null if absent."""
    return regexp_extract_or_null(url, _PORT).try_cast("double")
