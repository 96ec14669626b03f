"""Lossless JSON parsing on top of Spark's variant type.

Spark's parser is unsuitable for validation on its own. It stops after the first value, so it
accepts ``{"a": 1} junk``. It also loses numeric precision, rejects long keys and strings, and
overflows the stack on deep nesting. :func:`parse` works around these problems in the JVM, and the
other functions here are accessors for its result. Values that a variant cannot represent are
encoded as strings with a marker prefix; see :mod:`rowgate.functions.marks`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    isnotnull,
    lit,
    map_entries,
    regexp_extract_all,
    schema_of_variant,
    shiftrightunsigned,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from rowgate.functions import marks
from rowgate.functions.columns import let, lookup, struct_of
from rowgate.functions.marks import STRING_TOKEN

# Maps the prefix of a scalar type reported by ``schema_of_variant`` to its JSON kind.
_KINDS = {
    "STR": "string",
    "BIG": "integer",
    "DEC": "float",
    "BOO": "boolean",
    "VOI": "null",
    "DOU": "float",
    "FLO": "float",
    "DAT": "string",
    "TIM": "string",
    "BIN": "string",
}


def parse(payload: Column) -> Column:
    """Parse JSON into a variant, returning null for non-standard JSON or duplicate object keys.

    Lone surrogates are read as ``?``. A single scan routes most payloads to the fast path.
    """
    fast_path = when(marks.needs_no_markers(payload), try_parse_json(payload))
    return fast_path.otherwise(_parse_lossless(payload))


def string(value: Column) -> Column:
    """Convert text to a JSON string variant, using the same encoding as :func:`parse`."""
    escaped = when(value.startswith(marks.MARKER), concat(lit(marks.STRING), value))
    return coalesce(escaped, value).cast("variant")


def kind(value: Column) -> Column:
    """Return the kind (object, array, string, integer, float, boolean, null); SQL null if absent."""
    return exact_kind(stored_kind(value), stored_text(value))


def text(value: Column) -> Column:
    """Return the content of a string, or the exact text of a number or boolean."""
    return exact_text(stored_text(value))


def stored_kind(value: Column) -> Column:
    """Return the raw kind, treating marked numbers as strings (expensive step of :func:`kind`)."""
    # Check containers first: inferring their full nested schema can take quadratic time.
    return (
        when(isnotnull(members(value)), "object")
        .when(isnotnull(items(value)), "array")
        .otherwise(lookup(_KINDS, substring(schema_of_variant(value), 1, 3)))
    )


def stored_text(value: Column) -> Column:
    """Return the raw text, including any marker (expensive step of :func:`text`)."""
    return value.try_cast("string")


def exact_kind(raw_kind: Column, raw_text: Column) -> Column:
    """Resolve the raw kind of marked numbers to integer or float (cheap step of :func:`kind`)."""
    number_kind = when(raw_text.rlike("[.eE]"), "float").otherwise("integer")
    is_number = (raw_kind == "string") & raw_text.startswith(marks.NUMBER)
    return when(is_number, number_kind).otherwise(raw_kind)


def exact_text(raw_text: Column) -> Column:
    """Strip the marker prefix, if any, from raw text (cheap step of :func:`text`)."""
    unmarked = substr(raw_text, lit(len(marks.STRING) + 1))
    return when(raw_text.startswith(marks.MARKER), unmarked).otherwise(raw_text)


def content(raw_kind: Column, raw_text: Column) -> Column:
    """Return :func:`exact_text` for a scalar, or the JSON text for a container."""
    is_container = raw_kind.isin("array", "object")
    return when(is_container, marks.removed(raw_text)).otherwise(exact_text(raw_text))


def members(value: Column) -> Column:
    """Cast a JSON object to ``map<string, variant>``, returning null for any other kind.

    Use the map to look up declared keys. Use :func:`entries` to list the original keys.
    """
    return value.try_cast("map<string,variant>")


def entries(object_members: Column) -> Column:
    """Convert a :func:`members` map to ``array<struct<key, value>>`` with the original keys."""

    def decode_entry(member: Column) -> Column:
        key = member["key"]
        decoded_key = text(object_members[substring_index(key, marks.VALUE_SUFFIX, 1)])
        original_key = when(~key.startswith(marks.MARKER), key).when(
            key.endswith(marks.VALUE_SUFFIX), decoded_key
        )
        return struct_of(key=original_key, value=member["value"])

    return F.filter(
        transform(map_entries(object_members), decode_entry), lambda e: isnotnull(e.key)
    )


def items(value: Column) -> Column:
    """Cast a JSON array to ``array<variant>``, returning null for any other kind."""
    return value.try_cast("array<variant>")


def serialize(value: Column) -> Column:
    """Serialize a variant to compact JSON that round-trips through :func:`parse`."""
    return marks.removed(to_json(value))


def tokens(payload: Column) -> Column:
    """Tokenize arbitrary text so each bracket and comma outside a string is a separate token."""
    return regexp_extract_all(
        payload, lit(rf'(?s){STRING_TOKEN}|".*|[^"{{}}\[\],]++|.'), 0
    )


def depth_change(token: Column) -> Column:
    """Return 1 for a token that opens a container, -1 for one that closes it, and 0 otherwise."""
    return when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)


def _parse_lossless(payload: Column) -> Column:
    # Parse as [payload, sentinel] to detect trailing content: the sentinel is the second element
    # only if the payload is exactly one value. It is a hash of the payload, so the payload cannot
    # forge it, and it is short enough not to need a number marker.
    sentinel = shiftrightunsigned(xxhash64(payload), 8)
    wrapped = concat_ws("", lit("["), payload, lit(","), sentinel, lit("]"))
    return let(
        get(marks.parse_strict_json(marks.apply_markers(wrapped), "array<variant>"), 0),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            try_variant_get(pair, "$[0]", "variant"),
        ),
    )
