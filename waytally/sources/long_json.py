"""Fallback parser for the rare JSON lines that exceed Spark's limits on nesting depth, number length or name length."""

from __future__ import annotations

import json
import re
from collections.abc import Container

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_TOKEN = re.compile(
    rf"(?P<s>{_STRING})|(?P<v>{_NUMBER}|true|false|null)|(?P<mark>[\[\]{{}}:,])|[^ \t\r\n]"
)

# Valid token sequences for an array or object, where s is a string and v is any other value.
_CONTAINER = re.compile(r"\[(?:[sv](?:,[sv])*+)?\]|\{(?:s:[sv](?:,s:[sv])*+)?\}")

MAX_NUMBER_LENGTH = 400


def prune_json(text: str, field_names: Container[str]) -> str | None:
    """Return the JSON object `text` pruned to `field_names`, or None if `text` is not exactly one object.

    Nested arrays and objects are emptied, and overlong numbers are rounded to the nearest double.
    """
    # The (kind, text) tokens read so far: one list for the top level, plus one for each open array or object.
    stack: list[list[tuple[str, str]]] = [[]]
    container: list[tuple[str, str]] = []
    for token in _TOKEN.finditer(text):
        kind = token[0] if token.lastgroup == "mark" else token.lastgroup or "?"
        if kind in "[{":
            stack.append([])
        stack[-1].append((kind, token[0]))
        if kind in "]}":
            container = stack.pop()
            if not _CONTAINER.fullmatch("".join(kind for kind, _ in container)):
                return None
            stack[-1].append(("v", container[0][1] + token[0]))
    if stack != [[("v", "{}")]]:
        return None
    members = (
        (name, value)
        for (_, name), (_, value) in zip(container[1::4], container[3::4])
        if json.loads(name) in field_names
    )
    return (
        "{"
        + ",".join(f"{name}:{_shorten_number(value)}" for name, value in members)
        + "}"
    )


def _shorten_number(value: str) -> str:
    if len(value) <= MAX_NUMBER_LENGTH or value.startswith('"'):
        return value
    return f"{float(value):.17e}".replace("inf", "1e999")
