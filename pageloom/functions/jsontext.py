"""Exact JSON text handling for records: order, duplicate keys and number text kept.

Spark's JSON readers re-print numbers (``1e5`` becomes ``100000.0``), turn a bare
``NaN`` into the string ``"NaN"`` and ``parse_json`` refuses duplicate keys.  The
reports contain all three, and the flattening rules depend on them, so these
small per-value helpers parse with Python's C decoder while keeping every object
member in document order, and every number as the text it was written with.
They run inside Arrow-batched pandas UDFs (see ``jsonudf``); all grouping,
joining and aggregation around them stays in Spark.
"""

from __future__ import annotations

import json
import re
from json.decoder import scanstring


class Number(str):
    """A JSON number kept as its source text (``1.0`` stays ``1.0``, ``NaN`` stays ``NaN``)."""


class Members(list):
    """A JSON object as its list of (key, value) members, duplicates and order kept."""


_DECODER = json.JSONDecoder(object_pairs_hook=Members, parse_float=Number, parse_int=Number, parse_constant=Number)


def loads(text: str):
    """Parse JSON text; objects become ``Members``, numbers ``Number``."""
    return _DECODER.decode(text)


def try_loads(text):
    """``loads`` that returns ``(ok, value)`` instead of raising."""
    if text is None:
        return False, None
    try:
        return True, loads(text)
    except (ValueError, RecursionError):
        return False, None


def _quote(text: str) -> str:
    return json.dumps(text, ensure_ascii=False)


class _Text(str):
    """Text that is printed as it stands."""


def dumps(value) -> str:
    """Print a parsed value back as compact JSON text, non-ASCII unescaped, however deep it is."""
    parts: list[str] = []
    waiting = [value]
    while waiting:
        node = waiting.pop()
        if isinstance(node, (_Text, Number)):
            parts.append(node)
        elif isinstance(node, str):
            parts.append(_quote(node))
        elif isinstance(node, list):
            is_object = isinstance(node, Members)
            opened, closed = "{}" if is_object else "[]"
            parts.append(opened)
            waiting.append(_Text(closed))
            for i in range(len(node) - 1, -1, -1):
                if is_object:
                    waiting += node[i][1], _Text(_quote(node[i][0]) + ":")
                else:
                    waiting.append(node[i])
                if i:
                    waiting.append(_Text(","))
        else:
            parts.append("null" if node is None else "true" if node else "false")
    return "".join(parts)


# Tells valid text from other text without building what ``loads`` returns.
_CHECKER = json.JSONDecoder(parse_float=str, parse_int=str, parse_constant=str)


def is_valid(text) -> bool:
    """Whether ``try_loads`` can parse the text."""
    if text is None:
        return False
    try:
        _CHECKER.decode(text)
    except (ValueError, RecursionError):
        return False
    return True


# Text without escapes, and without white space outside its strings.
_PLAIN = re.compile(r'[^"\s]*(?:"[^"\\]*"[^"\s]*)*')


def compact(text):
    """Valid JSON text as ``dumps`` prints it, None for any other; text that is so already is kept."""
    if not is_valid(text):
        return None
    return text if _PLAIN.fullmatch(text) else dumps(loads(text))


_KINDS = {Members: "object", list: "array", Number: "number", str: "string", bool: "boolean", type(None): "null"}
_SCALARS = {kind: name for kind, name in _KINDS.items() if not issubclass(kind, list)}


def kind_of(value) -> str:
    """JSON kind of a parsed value: object, array, string, number, boolean or null."""
    return _KINDS[type(value)]


def scalar_text(value):
    """Leaf text of a scalar: strings unquoted, numbers as written, true/false, null as None."""
    if value is None:
        return None
    if value is True:
        return "true"
    if value is False:
        return "false"
    return str(value)


def member(value, key: str):
    """Last member named ``key`` of an object (a repeated key: the later one wins)."""
    found = None
    if isinstance(value, Members):
        for k, v in value:
            if k == key:
                found = (v,)
    return found


def get_path(value, path: tuple[str, ...]):
    """Value at a key path as a 1-tuple, or None when some step is missing."""
    current = (value,)
    for key in path:
        current = member(current[0], key)
        if current is None:
            return None
    return current


def _children(container):
    """An iterator over an object's keys or an array's positions, with their values."""
    return iter(container) if type(container) is Members else enumerate(container)


def leaves_indexed(value) -> dict:
    """Flatten with array positions in the names.

    Object members append ``key_``, array elements ``pos_``; a scalar is a leaf
    named by the accumulated text minus the final ``_``.  Empty containers give
    nothing.  The later leaf with a name wins, and the result maps each name to
    ``[value_text, kind, candidates]`` where candidates counts the leaves that
    produced the name.
    """
    if type(value) in _SCALARS:
        return {"": [scalar_text(value), kind_of(value), 1]}
    out: dict = {}
    # Depth-first in document order: an outer container goes on where its inner one interrupted it.
    open_containers = [(_children(value), "")]
    while open_containers:
        children, prefix = open_containers[-1]
        for key, item in children:
            kind = _SCALARS.get(type(item))
            if kind is None:
                open_containers.append((_children(item), f"{prefix}{key}_"))
                break
            name = f"{prefix}{key}"
            seen = out.get(name)
            out[name] = [item if kind == "string" else scalar_text(item), kind, seen[2] + 1 if seen else 1]
        else:
            open_containers.pop()
    return out


def leaves_collapsed(value) -> dict:
    """Flatten without positions: objects in arrays merge, scalar arrays stay whole.

    A member is named by the keys that lead to it, joined with ``_``.  An array hands its own
    name to the objects and arrays in it.  Its other elements together form one ``array`` leaf
    under the last key alone, which is set after everything else in that array.  Later leaves
    override earlier ones.  Returns name -> [value_text, kind].
    """
    if type(value) in _SCALARS:
        return {"": [scalar_text(value), kind_of(value)]}
    found: dict = {}
    # Depth-first in document order: an outer container goes on where its inner one interrupted it.
    open_containers = [_collapsed_container(value, "", "")]
    while open_containers:
        children, scalars, name, last_key = open_containers[-1]
        for key, item in children:
            kind = _SCALARS.get(type(item))
            if kind is None:
                inner = (name, last_key) if key is None else (f"{name}{key}", key)
                open_containers.append(_collapsed_container(item, *inner))
                break
            found[f"{name}{key}"] = [item if kind == "string" else scalar_text(item), kind]
        else:
            if scalars:
                found[last_key] = [dumps(scalars), "array"]
            open_containers.pop()
    return found


def _collapsed_container(value, name: str, key: str):
    """An object's members, or an array's containers without keys and its scalars; then its names."""
    if type(value) is Members:
        return iter(value), None, name and name + "_", key
    scalars = [item for item in value if type(item) in _SCALARS]
    return iter([(None, item) for item in value if type(item) not in _SCALARS]), scalars, name, key


def array_widths(value) -> list[tuple[str, int]]:
    """Every array in a value as (name, length), names by the indexed flattening rules."""
    found: list[tuple[str, int]] = []
    stack = [(value, "")]
    while stack:
        node, prefix = stack.pop()
        if isinstance(node, Members):
            stack.extend((item, prefix + key + "_") for key, item in node)
        elif isinstance(node, list):
            found.append((prefix[:-1], len(node)))
            stack.extend((node[i], prefix + str(i) + "_") for i in range(len(node)))
    return found


def _escaped(key: str) -> str:
    return key.replace("~", "~0").replace("/", "~1")


def table_rows(value) -> list[tuple[str, str, str]]:
    """Rows of one table per array: (object keys leading to it, positions, scalars as JSON).

    An element that is no array is a row of its array's table, as is the value itself of the
    table without a name.  A row holds the scalars outside deeper arrays by their indexed
    names; of a repeated key the last member counts.
    """
    rows = []
    elements = [(value, "", "")]
    while elements:
        element, table, position = elements.pop()
        if isinstance(element, list) and not isinstance(element, Members):
            before = position and position + "."
            elements.extend((item, table, f"{before}{i}") for i, item in enumerate(element))
            continue
        fields: dict[str, object] = {}
        nodes = [(element, "", table)]
        while nodes:
            node, name, path = nodes.pop()
            if isinstance(node, Members):
                last: dict[str, object] = {}
                for key, item in reversed(node):
                    last.setdefault(key, item)
                nodes.extend((item, f"{name}{key}_", f"{path}/{_escaped(key)}") for key, item in last.items())
            elif isinstance(node, list):
                elements.append((node, path, position))
            else:
                fields[name[:-1]] = node
        rows.append((table, position, dumps(Members(fields.items()))))
    return rows


_WS = re.compile(r"[ \t\n\r]*")
_SCAN = json.JSONDecoder().scan_once


def _skip(text: str, idx: int) -> int:
    return _WS.match(text, idx).end()


def member_spans(text: str, key: str):
    """Exact source texts of the elements of the array at top-level member ``key``.

    Validates the whole text with Python's C scanner while recording where each
    element of the wanted array starts and ends, so elements come back exactly as
    written, without re-printing.  Returns ``(ok, spans)``: ``ok`` is False when
    the text is not a valid JSON object; ``spans`` is None when the member is
    missing or not an array (a repeated key: the last one counts).
    """
    try:
        idx = _skip(text, 0)
        if text[idx:idx + 1] != "{":
            return False, None
        idx = _skip(text, idx + 1)
        spans = None
        if text[idx:idx + 1] == "}":
            idx += 1
        else:
            while True:
                if text[idx:idx + 1] != '"':
                    return False, None
                name, idx = scanstring(text, idx + 1)
                idx = _skip(text, idx)
                if text[idx:idx + 1] != ":":
                    return False, None
                idx = _skip(text, idx + 1)
                if name == key and text[idx:idx + 1] == "[":
                    found = []
                    idx = _skip(text, idx + 1)
                    if text[idx:idx + 1] == "]":
                        idx += 1
                    else:
                        while True:
                            _, end = _SCAN(text, idx)
                            found.append(text[idx:end])
                            idx = _skip(text, end)
                            sep = text[idx:idx + 1]
                            idx = _skip(text, idx + 1)
                            if sep == "]":
                                break
                            if sep != ",":
                                return False, None
                    spans = found
                else:
                    _, idx = _SCAN(text, idx)
                    if name == key:
                        spans = None
                idx = _skip(text, idx)
                sep = text[idx:idx + 1]
                idx += 1
                if sep == "}":
                    break
                if sep != ",":
                    return False, None
                idx = _skip(text, idx)
        idx = _skip(text, idx)
        return idx == len(text), spans
    except (StopIteration, ValueError, RecursionError):
        return False, None


def _members_at(text: str, idx: int):
    """Members of the object starting at ``idx``: (key, start, end, value) with source spans.

    Raises ``ValueError`` on malformed input; returns the index after the object
    as the generator's return value.
    """
    idx = _skip(text, idx + 1)
    if text[idx:idx + 1] == "}":
        return idx + 1
    while True:
        if text[idx:idx + 1] != '"':
            raise ValueError("expected a key")
        name, idx = scanstring(text, idx + 1)
        idx = _skip(text, idx)
        if text[idx:idx + 1] != ":":
            raise ValueError("expected ':'")
        start = _skip(text, idx + 1)
        try:
            value, end = _SCAN(text, start)
        except StopIteration as exc:
            raise ValueError("bad value") from exc
        yield name, start, end, value
        idx = _skip(text, end)
        sep = text[idx:idx + 1]
        if sep == "}":
            return idx + 1
        if sep != ",":
            raise ValueError("expected ',' or '}'")
        idx = _skip(text, idx + 1)


def _kind_of_plain(value) -> str:
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    return "null"


def _text_of(text: str, start: int, end: int, value, kind: str):
    if kind == "string":
        return value
    if kind == "null":
        return None
    return text[start:end]


def _walk_object(text: str, idx: int, wanted: dict, prefix: tuple, out: dict) -> int:
    """Record values at wanted paths below the object at ``idx``; return its end."""
    members = _members_at(text, idx)
    while True:
        try:
            name, start, end, value = next(members)
        except StopIteration as stop:
            return stop.value
        path = prefix + (name,)
        kind = _kind_of_plain(value)
        if path in wanted:
            out[path] = (_text_of(text, start, end, value, kind), kind)
        if path in wanted["__prefixes__"]:
            # A later member with the same key replaces everything found below it.
            for p in list(out):
                if p[:len(path)] == path and len(p) > len(path):
                    del out[p]
            if kind == "object":
                _walk_object(text, start, wanted, path, out)


def pick_paths(text, paths: tuple[tuple[str, ...], ...]):
    """Values at key paths of a JSON object: ``(ok, {path: (text, kind)})``.

    Text is the source text (strings decoded, numbers exactly as written,
    containers as written); a repeated key resolves to its last occurrence.
    ``ok`` is False when the text is not a valid JSON object.
    """
    if text is None:
        return False, {}
    wanted = {p: True for p in paths}
    wanted["__prefixes__"] = {p[:i] for p in paths for i in range(1, len(p))}
    out: dict = {}
    try:
        idx = _skip(text, 0)
        if text[idx:idx + 1] != "{":
            return False, {}
        end = _walk_object(text, idx, wanted, (), out)
        return _skip(text, end) == len(text), out
    except (ValueError, RecursionError):
        return False, {}


def top_members(text):
    """All top-level members as {key: (text, kind)}, or None when not a JSON object."""
    if text is None:
        return None
    out = {}
    try:
        idx = _skip(text, 0)
        if text[idx:idx + 1] != "{":
            return None
        members = _members_at(text, idx)
        while True:
            try:
                name, start, end, value = next(members)
            except StopIteration as stop:
                end_all = stop.value
                break
            kind = _kind_of_plain(value)
            out[name] = (_text_of(text, start, end, value, kind), kind)
        return out if _skip(text, end_all) == len(text) else None
    except (ValueError, RecursionError):
        return None
