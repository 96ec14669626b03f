"""Iterative traversal of well-formed JSON in Python, avoiding stack overflow on deep nesting."""

import json
import re
from collections.abc import Iterator

from rowgate.functions.marks import STRING_TOKEN

_TOKEN = re.compile(rf"({STRING_TOKEN})\s*:|{STRING_TOKEN}|[\w.+-]+|\S")
_KIND_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def walk(text: str) -> Iterator[tuple[str, str | None, list[str | int]]]:
    """Yield each token with its kind and path of keys and indexes. The path is mutated in place.

    The kind is ``key`` for a key and its colon, the JSON kind at the start of a value, or None.
    """
    path: list[str | int] = []
    for match in _TOKEN.finditer(text):
        token = match[0]
        if match[1] is not None:
            path[-1] = json.loads(match[1])
            yield token, "key", path
        elif token in (",", "}", "]"):
            yield token, None, path
            if token != ",":
                path.pop()
            elif isinstance(path[-1], int):
                path[-1] += 1
        else:
            number_kind = "integer" if token.lstrip("-").isdigit() else "float"
            yield token, _KIND_BY_FIRST_CHAR.get(token[0], number_kind), path
            if token in ("{", "["):
                path.append(0)
