"""Redacting sensitive fields from JSON text at any depth."""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_size, coalesce, col, isnotnull, udf, when

from rowgate.functions import documents
from rowgate.functions.columns import with_optimizer_barrier
from rowgate.functions.text import replace_lone_surrogates, fold_case
from rowgate.functions.walking import walk

_REDACTED = "_rowgate_redacted"


def redact(
    rows: DataFrame, keys: Collection[str], column: str = "payload"
) -> DataFrame:
    """Remove the members named in ``keys`` from a JSON column, ignoring ASCII case.

    Adds ``removed_paths``. Both columns are set to null for payloads that cannot be searched for
    keys: malformed JSON, and top-level strings, which may be double-encoded JSON.

    Only payloads that may contain a key, literally or escaped, are passed to the Python UDF.
    """
    sensitive_keys = frozenset(map(fold_case, keys))

    @udf(returnType="struct<text:string,removed:array<string>>", useArrow=True)
    def redact_udf(text):
        return None if text is None else _remove_members(text, sensitive_keys)

    payload = col(column)
    redacted = col(_REDACTED)
    is_searchable = isnotnull(documents.parse(payload)) & ~payload.rlike(r'^\s*"')
    removed_paths = when(isnotnull(payload), coalesce(redacted["removed"], array()))
    sanitized = when(array_size(removed_paths) > 0, redacted["text"]).otherwise(payload)
    return (
        rows.withColumn(column, with_optimizer_barrier(when(is_searchable, payload)))
        .withColumn(
            _REDACTED,
            redact_udf(when(_may_contain_keys(payload, sensitive_keys), payload)),
        )
        .withColumns({column: sanitized, "removed_paths": removed_paths})
        .drop(_REDACTED)
    )


def _may_contain_keys(payload: Column, keys: Collection[str]) -> Column:
    """Return false only if the payload contains none of the keys, either literally or escaped."""
    are_ascii_words = all(re.fullmatch(r"\w*", key, re.ASCII) for key in keys)
    escape_pattern = r"\\u00[3-7]" if are_ascii_words else r"\\"
    return payload.rlike(
        "(?i)" + "|".join([*map(re.escape, sorted(keys)), escape_pattern])
    )


def _remove_members(
    text: str, sensitive_keys: Collection[str]
) -> tuple[str, list[str]]:
    """Remove sensitive members from well-formed JSON, copying the remaining tokens verbatim."""
    output_tokens, removed_paths = [], []
    skip_depth = None
    for token, role, path in walk(text):
        if skip_depth == len(path) and role is None:
            skip_depth = None
            if token == ",":
                continue
            if output_tokens[-1] == ",":
                output_tokens.pop()
        if (
            skip_depth is None
            and role == "key"
            and fold_case(path[-1]) in sensitive_keys
        ):
            skip_depth = len(path)
            removed_paths.append(replace_lone_surrogates(".".join(map(str, path))))
        if skip_depth is None:
            output_tokens.append(token)
    return "".join(output_tokens), removed_paths
