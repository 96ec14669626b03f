"""Encoding and decoding of JSON text for lossless storage in a variant.

A *marker* is U+FDD0, a Unicode noncharacter reserved for internal use, followed by a type letter:

- ``n``: the original text of a number that a variant might not represent exactly;
- ``s``: an escaped string that itself starts with U+FDD0, so that input cannot forge a marker;
- ``k``: the hash of a key that is too long, contains a lone surrogate, or starts with U+FDD0. The
  member with that name stores the original key, and the next, suffixed with ``=``, stores its value;
- ``d``: a hex-encoded container nested deeper than :data:`MAX_LAYER_DEPTH`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    flatten,
    floor,
    format_string,
    from_json,
    instr,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sha2,
    sort_array,
    split,
    substr,
    substring,
    substring_index,
    transform,
    unhex,
    upper,
    when,
)

from rowgate.functions.columns import let, struct_of

MARKER = chr(0xFDD0)
NUMBER, STRING, _KEY, _DEEP = (MARKER + letter for letter in "nskd")
VALUE_SUFFIX = "="
#: Maximum nesting depth of a variant, limited because Spark's variant functions are recursive.
MAX_LAYER_DEPTH = 200
STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'

_MAX_KEY_LENGTH = 49_000
_OPENING_QUOTE = r'(?<!\\)"'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_STARTS_WITH_MARKER = rf"(?:{MARKER}|\\u(?i:fdd0))"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_SAFE_DIGITS = r"[0-9.]{1,18}+(?![0-9.eE])"
_NEXT_UNSAFE_NUMBER = (
    rf'\G((?:[^"0-9-]++|{STRING_TOKEN}|-?{_SAFE_DIGITS})*+)({_NUMBER})(?=\s*+[,\]}}])'
)
_PLAIN_ESCAPE = r"\\(?!u[dD][89a-fA-F])."
_SURROGATE_PAIR = r"\\u[dD][89abAB]..\\u[dD][c-fC-F]"
_NEXT_LONE_SURROGATE = (
    rf"\G((?:[^\\]++|{_PLAIN_ESCAPE}|{_SURROGATE_PAIR})*+)\\u([dD]\p{{XDigit}}{{3}})"
)


def needs_no_markers(payload: Column) -> Column:
    """Return true only for a single container with no trailing content and nothing to encode."""
    is_plain = payload.rlike(rf"^{_build_plain_container_pattern(levels=5)}\s*+\z")
    return (octet_length(payload) <= _MAX_KEY_LENGTH) & is_plain


def apply_markers(container: Column) -> Column:
    """Encode a container with markers as the first item of an array. Invalid JSON stays invalid."""
    encodable = regexp_replace(
        let(container, _mark_strings), _NEXT_LONE_SURROGATE, "$1?"
    )
    return let(
        regexp_replace(encodable, _NEXT_UNSAFE_NUMBER, f'$1"{NUMBER}$2"'),
        _flatten_deep_nesting,
    )


def removed(marked_json: Column) -> Column:
    """Decode all markers in a variant's compact JSON text."""

    def decode_part(part: Column, index: Column) -> Column:
        container = unhex(substring_index(part, '"', 1)).cast("string")
        rest = substr(part, instr(part, '"') + 1)
        return when(index == 0, part).otherwise(concat(container, rest))

    expanded = array_join(
        transform(split(marked_json, _OPENING_QUOTE + _DEEP), decode_part), ""
    )
    return let(
        expanded,
        lambda text: when(text.contains(MARKER), _strip_markers(text)).otherwise(text),
    )


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse standard JSON as ``schema`` with no string length limit; return null on failure."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def _build_plain_container_pattern(levels: int) -> str:
    """Build a regex for a shallow container with no unsafe numbers, markers or surrogate escapes."""
    filler = r"[ \t\r\n,:truefalsn-]*"
    string = (
        rf'"(?!{_STARTS_WITH_MARKER})(?>[^"\\]*)(?:"|(?:{_PLAIN_ESCAPE}[^"\\]*+)++")'
    )
    alternatives = [string, _SAFE_DIGITS]
    if levels > 1:
        alternatives.append(_build_plain_container_pattern(levels - 1))
    return rf"[{{\[](?>{filler})(?:(?:{'|'.join(alternatives)}){filler})*+[}}\]]"


def _mark_strings(text: Column) -> Column:
    def mark_string(token: Column) -> Column:
        return concat(lit(f'"{STRING}'), substr(token, lit(2)))

    def mark_key(token: Column) -> Column:
        quoted = rtrim(token, lit(": \t\r\n"))

        def hash_if_unsafe(key: Column) -> Column:
            # key[1] keeps each lone surrogate's hex digits, so such keys get distinct hashes.
            digest = concat(sha2(key[0], 256), sha2(upper(key[1]), 256))
            name = concat(lit(f'"{_KEY}'), digest)
            is_unsafe = (octet_length(key[0]) > _MAX_KEY_LENGTH) | key[0].startswith(
                MARKER
            )
            encoded = format_string(
                f'%1$s":%2$s,%1$s{VALUE_SUFFIX}":', name, mark_string(quoted)
            )
            return when(is_unsafe | (key[0] != key[1]), encoded).otherwise(token)

        key_forms = [
            regexp_replace(quoted, _NEXT_LONE_SURROGATE, repl)
            for repl in ("$1?", "$1$2")
        ]
        return let(
            parse_strict_json(format_string("[%s,%s]", *key_forms), "array<string>"),
            hash_if_unsafe,
        )

    def mark_token(token: Column) -> Column:
        return (
            when(token.startswith('"') & token.endswith(":"), mark_key(token))
            .when(token.rlike(f'^"{_STARTS_WITH_MARKER}'), mark_string(token))
            .otherwise(token)
        )

    pattern = rf'(?s){STRING_TOKEN}(?:[ \t\r\n]*+:)?|".*|[^"]++'
    tokens = regexp_extract_all(text, lit(pattern), 0)
    has_unsafe_chars = text.rlike(rf"{_STARTS_WITH_MARKER}|{_NEXT_LONE_SURROGATE}")
    may_need_markers = (octet_length(text) > _MAX_KEY_LENGTH) | has_unsafe_chars
    return when(
        may_need_markers, array_join(transform(tokens, mark_token), "")
    ).otherwise(text)


def _flatten_deep_nesting(container: Column) -> Column:
    """Return ``[container]``, or ``[top levels, all layers]`` if it exceeds the depth limit.

    A layer spans :data:`MAX_LAYER_DEPTH` nesting levels of one container. Layers are included only
    so the parser can validate every token without exceeding that depth.
    """

    def encode_segment(segment: Column) -> Column:
        is_boundary = segment.level == MAX_LAYER_DEPTH + 1
        segment_text = concat(segment.bracket, segment.rest)
        return (
            when(segment.level <= MAX_LAYER_DEPTH, segment_text)
            .when(
                is_boundary & segment.closes,
                concat(F.hex(segment.bracket), lit('"'), segment.rest),
            )
            .otherwise(
                concat_ws("", when(is_boundary, f'"{_DEEP}'), F.hex(segment_text))
            )
        )

    def assign_layers(segment: Column) -> Column:
        layer = floor((segment.level - 1) / MAX_LAYER_DEPTH)
        ends_item = segment.closes & (segment.level % MAX_LAYER_DEPTH == 1)
        ends_layer = ends_item & (layer > 0)
        bracket = concat_ws("", segment.bracket, when(ends_item, ","))
        rest = concat_ws("", when(ends_layer, "[]"), segment.rest)
        return array(
            struct_of(layer=layer, place=2 * segment.place, text=bracket),
            struct_of(
                layer=layer - ends_layer.cast("int"),
                place=2 * segment.place + 1,
                text=rest,
            ),
        )

    def build_layers(segments: Column) -> Column:
        top = array_join(transform(sort_array(segments), encode_segment), "")
        layers = array_join(
            sort_array(flatten(transform(segments, assign_layers))).text, ""
        )
        return when(
            array_max(segments.level) > MAX_LAYER_DEPTH,
            format_string("%s,%s0", top, layers),
        )

    may_be_deep = regexp_count(container, lit(r"[\[{]")) > MAX_LAYER_DEPTH
    flattened = when(may_be_deep, let(_split_at_brackets(container), build_layers))
    return concat(lit("["), coalesce(flattened, container), lit("]"))


def _split_at_brackets(container: Column) -> Column:
    """Return one segment per bracket, unordered, with its index, depth and trailing text."""

    def parse_segment(text: Column, index: Column) -> Column:
        bracket = substring(text, 1, 1)
        rest = substr(text, lit(2))
        return struct_of(
            place=index, closes=bracket.isin("]", "}"), bracket=bracket, rest=rest
        )

    def with_level(segment: Column, rank: Column) -> Column:
        # `rank` counts earlier brackets of the same direction (open/close), avoiding a running sum.
        level = when(segment.closes, segment.place - 2 * rank).otherwise(
            2 * rank + 1 - segment.place
        )
        return segment.withField("level", level)

    def assign_levels(segments: Column) -> Column:
        closing = transform(F.filter(segments, lambda s: s.closes), with_level)
        return concat(
            transform(F.filter(segments, lambda s: ~s.closes), with_level), closing
        )

    pattern = rf'(?s)[\[\]{{}}](?:[^"\[\]{{}}]++|{STRING_TOKEN}|".*)*+'
    return let(
        transform(regexp_extract_all(container, lit(pattern), 0), parse_segment),
        assign_levels,
    )


def _strip_markers(text: Column) -> Column:
    hashed_key = rf"{_OPENING_QUOTE}{_KEY}\p{{XDigit}}++"
    keys_restored = regexp_replace(
        text, f'{hashed_key}":({STRING_TOKEN}),{hashed_key}{VALUE_SUFFIX}"', "$1"
    )
    numbers_restored = regexp_replace(
        keys_restored, f'{_OPENING_QUOTE}{NUMBER}({_NUMBER})"', "$1"
    )
    return regexp_replace(numbers_restored, _OPENING_QUOTE + STRING, '"')
