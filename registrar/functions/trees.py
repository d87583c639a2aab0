"""JSON trees of any depth, read, pruned and written without recursion."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from json.decoder import scanstring

_TOKEN = re.compile(r'[ \t\n\r]*(?:([{}\[\],:"])|(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][-+]?\d+)?|true|false|null)|\Z)')


def parse(text: str):
    """The value of a JSON text; ValueError if it isn't one."""
    open_, keys, at = [], [], 0
    expected = "value"

    def next_token() -> tuple[str, str]:
        nonlocal at
        found = _TOKEN.match(text, at)
        if not found:
            raise ValueError(f"unexpected character at {at}")
        at = found.end()
        return found[1] or "", found[2] or ""

    while True:
        mark, scalar = next_token()
        if mark == "}" and expected in ("first key", "more") and isinstance(open_[-1], dict):
            value = open_.pop()
        elif mark == "]" and expected in ("first value", "more") and isinstance(open_[-1], list):
            value = open_.pop()
        elif expected == "more" and mark == ",":
            expected = "key" if isinstance(open_[-1], dict) else "value"
            continue
        elif expected in ("first key", "key") and mark == '"':
            key, at = scanstring(text, at)
            keys.append(key)
            if next_token()[0] != ":":
                raise ValueError(f"no colon at {at}")
            expected = "value"
            continue
        elif expected in ("value", "first value") and mark in ("{", "["):
            open_.append({} if mark == "{" else [])
            expected = "first key" if mark == "{" else "first value"
            continue
        elif expected in ("value", "first value") and mark == '"':
            value, at = scanstring(text, at)
        elif expected in ("value", "first value") and scalar:
            value = json.loads(scalar)
        else:
            raise ValueError(f"unexpected text before {at}")
        if not open_:
            if next_token() != ("", "") or at != len(text):
                raise ValueError(f"more text at {at}")
            return value
        if isinstance(open_[-1], dict):
            open_[-1][keys.pop()] = value
        else:
            open_[-1].append(value)
        expected = "more"


def prune(tree: dict, drop: Callable[[dict], bool]) -> dict | None:
    """The tree without the leaves to ``drop`` and without operators that lose all their terms."""
    order, todo = [], [tree]
    while todo:
        node = todo.pop()
        order.append(node)
        todo += node.get("terms", [])
    left: dict[int, dict | None] = {}
    for node in reversed(order):  # terms come before their operator
        if "terms" in node:
            terms = [t for t in (left[id(term)] for term in node["terms"]) if t]
            left[id(node)] = {**node, "terms": terms} if terms else None
        else:
            left[id(node)] = None if drop(node) else node
    return left[id(tree)]


def dump(tree: dict) -> str:
    """JSON text of a tree whose only nested values are its nodes' ``terms``."""
    out, todo = [], [tree]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            out.append(part)
            continue
        fields = ", ".join(f"{json.dumps(k, ensure_ascii=False)}: {json.dumps(v, ensure_ascii=False)}"
                           for k, v in part.items() if k != "terms")
        if "terms" not in part:
            out.append("{" + fields + "}")
            continue
        out.append("{" + fields + (", " if fields else "") + '"terms": [')
        todo.append("]}")
        for i, term in reversed(list(enumerate(part["terms"]))):
            todo += [term, ", "] if i else [term]
    return "".join(out)
