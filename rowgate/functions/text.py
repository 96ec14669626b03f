"""String helpers for case conversion and list formatting."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    get,
    initcap,
    lit,
    regexp_extract_all,
    sort_array,
    transform,
    translate,
    when,
)

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so that homoglyphs such as the Kelvin sign stay distinct."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def fold_case(text: str) -> str:
    """Lowercase only A-Z in a Python string, matching :func:`ascii_lower`."""
    return text.translate(_TO_LOWER)


def replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates in a Python string with ``?``, matching Spark's JSON parser."""
    return text.encode(errors="replace").decode()


def title_case(text: Column) -> Column:
    """Convert each run of cased letters to title case, as in ``O'Neil-Smith 3Rd``.

    ``initcap`` alone treats only spaces as word boundaries.
    """
    runs = regexp_extract_all(text, lit(f"[{_CASED}]++|[^{_CASED}]++"), 0)
    return array_join(transform(runs, initcap), "")


def regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if there is no match.

    ``regexp_extract`` returns an empty string instead, and casting that incurs a Java exception.
    """
    return get(regexp_extract_all(text, lit(pattern)), 0)


def join_sorted(values: Column) -> Column:
    """Sort an array's non-null strings by code point and join them with commas."""
    return array_join(sort_array(values), ",")


def join_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the names whose condition is true as a sorted, comma-separated string."""
    return concat_ws(
        ",", *[when(conditions[name], name) for name in sorted(conditions)]
    )
