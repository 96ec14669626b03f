"""Parsing, type and schema errors detected before any rules run.

A problem is a validation error (fault) without a field path. It is encoded as a single
``code: message`` string to keep the ``when`` chains that select an error small.
"""

SEPARATOR = ": "


def problem(code: str, message: str) -> str:
    """Format an error code and message as a single string."""
    return f"{code}{SEPARATOR}{message}"


def wrong_type(expected: str) -> str:
    """Return a type mismatch error."""
    return problem("type", f"must be {expected}")


def unparsable(expected: str) -> str:
    """Return the error for a string that cannot be parsed as the expected type."""
    return problem("parse", f"is text that does not spell {expected}")


MALFORMED_JSON = problem(
    "json", "must be standard JSON, without repeated keys or extreme nesting"
)
MISSING = problem("missing", "is required")
NULL = problem("null", "must not be null")
NOT_WHOLE_NUMBER = problem("fraction", "must be a whole number")
OUT_OF_RANGE = problem("range", "is too large for 64 bits")
AMBIGUOUS_KEY = problem("ambiguous_key", "is given under more than one spelling")
EXTRA_KEY = problem("extra_key", "is not a declared field")
