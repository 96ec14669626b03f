"""Repair common types of malformed JSON.

Repairs never fabricate values. Duplicate keys are left unresolved, since either value could be the
intended one.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    from_json,
    isnull,
    left,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    transform,
    when,
)

from rowgate.functions import documents
from rowgate.functions.columns import struct_of
from rowgate.functions.marks import STRING_TOKEN

#: Lossy repairs, which cannot recover all of the original data.
CUT_OFF, NOT_A_NUMBER = "cut_off", "not_a_number"

_IN_SINGLE_QUOTES = r"(?:[^'\\]++|\\.|'(?!\s*+[:,}\]]|\z))*+"
_NON_FINITE_PATTERN = r"(?:NaN|-?Infinity)"
_REPAIRED = "_rowgate_mended"
_DOUBLE_ENCODED_PATTERN = r'^\s*+"(?:\s|\\++["nrt])*+[{\[]'


def needs_repair(text: Column) -> Column:
    """Return whether the text is malformed or double-encoded JSON."""
    return isnull(documents.parse(text)) | text.rlike(_DOUBLE_ENCODED_PATTERN)


def repair(df: DataFrame, column: str = "payload") -> DataFrame:
    """Apply each repair in order, listing those that changed the text in ``repairs``.

    Also adds ``nulled_keys``: the top-level keys whose values contained a NaN or Infinity that was
    replaced with null.
    """
    text, repaired = col(column), col(_REPAIRED)
    df = df.withColumn("repairs", array().cast("array<string>"))
    for name, repair_fn in _REPAIRS.items():
        if name == NOT_A_NUMBER:
            df = df.withColumn("nulled_keys", _find_non_finite_keys(text))
        applied = when(repaired != text, array_append("repairs", name)).otherwise(
            col("repairs")
        )
        df = df.withColumn(_REPAIRED, repair_fn(text)).withColumns(
            {"repairs": applied, column: repaired}
        )
    return df.drop(_REPAIRED)


def _unwrap_json_string(text: Column) -> Column:
    """Decode a document that was encoded as a JSON string one or more times.

    Each encoding doubles the backslashes, so a logarithmic number of passes is enough.
    """

    def unwrap(outer: Column, _: Column) -> Column:
        inner = when(
            outer.rlike(_DOUBLE_ENCODED_PATTERN), documents.text(documents.parse(outer))
        )
        return coalesce(inner, outer)

    passes = sequence(lit(0), log2(length(text) + 1).cast("int"))
    return aggregate(passes, text, unwrap)


def _normalize_quotes(text: Column) -> Column:
    """Convert single-quoted strings to double-quoted strings.

    An apostrophe closes a string only before a JSON delimiter or at the end of the text.
    """

    def requote(token: Column) -> Column:
        content = regexp_extract(token, f"(?s)^'({_IN_SINGLE_QUOTES})", 1)
        escaped = regexp_replace(content, r'(?s)\G((?:[^"\\]++|\\.)*+)"', r'$1\\"')
        normalized = regexp_replace(escaped, r"(?s)\G((?:[^\\]++|\\[^'])*+)\\'", "$1'")
        closing_quote = when(length(token) > length(content) + 1, '"')
        quoted = concat_ws("", lit('"'), normalized, closing_quote)
        return when(token.startswith("'"), quoted).otherwise(token)

    pattern = rf"""(?s){STRING_TOKEN}|".*|'{_IN_SINGLE_QUOTES}'?|[^"']++"""
    return array_join(transform(regexp_extract_all(text, lit(pattern), 0), requote), "")


def _replace_outside_strings(
    pattern: str, replacement: str
) -> Callable[[Column], Column]:
    next_match = rf'\G((?:{STRING_TOKEN}|(?!{pattern})[^"])*+){pattern}'
    return lambda text: regexp_replace(text, next_match, f"$1{replacement}")


def _find_non_finite_keys(text: Column) -> Column:
    def scan_token(acc: Column, token: Column) -> Column:
        is_top_level = acc["depth"] == 1
        key = when(is_top_level & token.startswith('"'), token).otherwise(acc["key"])
        is_non_finite = ~token.startswith('"') & token.rlike(_NON_FINITE_PATTERN)
        key_array = from_json(format_string("[%s]", key), "array<string>")
        found = when(is_non_finite, array_union(acc["found"], key_array)).otherwise(
            acc["found"]
        )
        return struct_of(
            depth=acc["depth"] + documents.depth_change(token), key=key, found=found
        )

    initial = struct_of(
        depth=lit(0), key=lit('""'), found=array().cast("array<string>")
    )
    return aggregate(documents.tokens(text), initial, scan_token)["found"]


def _close_truncated_json(text: Column) -> Column:
    """Trim truncated JSON to its last complete top-level member and close the root.

    Even a trailing ``"age": 6`` is dropped, since the original value could have been 64.
    """

    def scan_token(acc: Column, token: Column) -> Column:
        depth, offset = acc["depth"], acc["read"]
        depth_delta = documents.depth_change(token)
        valid_length = when((token == ",") & (depth == 1), offset).otherwise(
            acc["sound"]
        )
        return struct_of(
            depth=depth + depth_delta, read=offset + length(token), sound=valid_length
        )

    def close_root(acc: Column) -> Column:
        bracket = when(text.rlike(r"^\s*\["), "]").otherwise("}")
        is_truncated = (acc["depth"] > 0) & (acc["sound"] > 0)
        return when(is_truncated, concat(left(text, acc["sound"]), bracket)).otherwise(
            text
        )

    initial = struct_of(depth=lit(0), read=lit(0), sound=lit(0))
    return aggregate(documents.tokens(text), initial, scan_token, close_root)


_REPAIRS = {
    "encoded_twice": _unwrap_json_string,
    "single_quotes": _normalize_quotes,
    NOT_A_NUMBER: _replace_outside_strings(_NON_FINITE_PATTERN, "null"),
    "trailing_comma": _replace_outside_strings(r"(?<![{\[]),(?=\s*+[}\]])", ""),
    CUT_OFF: _close_truncated_json,
}
