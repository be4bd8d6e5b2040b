"""Executor-side helpers that flatten a JSON document and split large record arrays into blocks."""

import json
import re
from collections.abc import Iterator
from itertools import chain, repeat
from typing import Any

# Maps each dot-separated column name to its value's type and text.
FlatRecord = dict[str, tuple[str, str | None]]

BLOCK_CHARACTERS = 256 << 10

_CLOSING_BRACKETS = {"[": "]", "{": "}"}
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")
_LIST_DELIMITER_PATTERN = re.compile(r"[ \t\n\r]*([\[,\]])[ \t\n\r]*")
_SURROGATE_PATTERN = re.compile("[\ud800-\udfff]")


def split_json_array(body: str) -> Iterator[tuple[int, str]]:
    """Split a large array of objects into smaller arrays, each with its first record number.

    Any other input is yielded unchanged for `flatten_document` to validate.
    """
    spans = _block_spans(body) if len(body) > BLOCK_CHARACTERS else []
    if not spans:
        yield 1, body
    for first_record_no, start, end in spans:
        yield first_record_no, f"[{body[start:end]}]"


def flatten_document(body: str) -> tuple[list[FlatRecord], str | None]:
    """Flatten a JSON object or array of objects and return ``(records, error)``.

    Any other input returns no records and an error message.
    """
    try:
        document, end = _decode(body, _skip_whitespace(body, 0))
        if _skip_whitespace(body, end) < len(body):
            raise json.JSONDecodeError("Extra data", body, end)
        objects = document if isinstance(document, list) else [document]
        if all(isinstance(value, dict) for value in objects):
            return [_flatten(value) for value in objects], None
        return [], "neither an object nor a list of objects"
    except ValueError as error:
        return [], f"invalid JSON: {error}"


def _block_spans(body: str) -> list[list[int]]:
    """Return the first record number, start offset and end offset of each block.

    The result is empty unless the entire body is a valid array of objects.
    """
    spans, record_count, end = [], 0, 0
    while (delimiter := _LIST_DELIMITER_PATTERN.match(body, end)) and delimiter[1] == (
        "," if record_count else "["
    ):
        try:
            value, end = _decode(body, delimiter.end())
        except ValueError:
            return []
        if not isinstance(value, dict):
            return []
        record_count += 1
        if not spans or end - spans[-1][1] > BLOCK_CHARACTERS:
            spans.append([record_count, delimiter.end(), end])
        spans[-1][2] = end
    return (
        spans
        if delimiter and delimiter[1] == "]" and delimiter.end() == len(body)
        else []
    )


class _RawNumber(str):
    """A JSON number kept as its source text, so no precision is lost when writing CSV."""


def _decode(text: str, start: int) -> tuple[Any, int]:
    """Decode the value at `start`, however deeply nested, and return it with its end offset."""
    decoder = json.JSONDecoder(
        object_pairs_hook=_deduplicate_keys,
        parse_int=_RawNumber,
        parse_float=_RawNumber,
        parse_constant=_reject_constant,
    )
    try:
        return decoder.raw_decode(text, start)
    except RecursionError:
        return _decode_with_stack(decoder, text, start)


def _decode_with_stack(
    decoder: json.JSONDecoder, text: str, pos: int
) -> tuple[Any, int]:
    """Decode with an explicit stack, using `decoder` only for scalars and empty containers."""
    stack: list[tuple[str, list]] = []
    while True:
        pos = _skip_whitespace(text, pos)
        expects_key = stack and stack[-1][0] == "}" and len(stack[-1][1]) % 2 == 0
        if expects_key and not text.startswith('"', pos):
            raise json.JSONDecodeError("Expecting property name", text, pos)
        closing_bracket = _CLOSING_BRACKETS.get(text[pos : pos + 1])
        if closing_bracket and not text.startswith(
            closing_bracket, _skip_whitespace(text, pos + 1)
        ):
            stack.append((closing_bracket, []))
            pos += 1
            continue
        value, pos = decoder.raw_decode(text, pos)
        while stack:
            closing_bracket, items = stack[-1]
            items.append(value)
            pos = _skip_whitespace(text, pos) + 1
            delimiter = text[pos - 1 : pos]
            after_key = closing_bracket == "}" and len(items) % 2
            if delimiter == (":" if after_key else ","):
                break
            if after_key or delimiter != closing_bracket:
                raise json.JSONDecodeError("Expecting delimiter", text, pos - 1)
            stack.pop()
            pairs = zip(items[::2], items[1::2])
            value = items if closing_bracket == "]" else _deduplicate_keys(list(pairs))
        else:
            return value, pos


def _skip_whitespace(text: str, pos: int) -> int:
    return _WHITESPACE_PATTERN.match(text, pos).end()


def _flatten(root: dict) -> FlatRecord:
    record, stack = {}, [("", iter(root.items()))]
    while stack:
        prefix, entries = stack[-1]
        for key, value in entries:
            if isinstance(value, dict):
                stack.append((f"{prefix}{key}.", iter(value.items())))
                break
            record[_replace_lone_surrogates(prefix + key)] = _to_cell(value)
        else:
            stack.pop()
    return record


def _to_cell(value: Any) -> tuple[str, str | None]:
    if isinstance(value, _RawNumber):
        return "number", value
    if isinstance(value, str):
        return "string", _replace_lone_surrogates(value)
    if isinstance(value, list):
        return "list", _to_json(value)
    return ("null", None) if value is None else ("boolean", json.dumps(value))


def _to_json(root: list) -> str:
    """Serialize like ``json.dumps``, but with no depth limit and preserving each number's text."""
    parts, stack = [], [(iter([("", root)]), "")]
    while stack:
        for prefix, value in stack[-1][0]:
            commas = chain([""], repeat(","))
            if isinstance(value, list):
                parts.append(prefix + "[")
                stack.append((zip(commas, value), "]"))
                break
            if isinstance(value, dict):
                parts.append(prefix + "{")
                keys = (
                    f"{comma}{json.dumps(key)}:" for comma, key in zip(commas, value)
                )
                stack.append((zip(keys, value.values()), "}"))
                break
            parts.append(
                prefix + (value if isinstance(value, _RawNumber) else json.dumps(value))
            )
        else:
            parts.append(stack.pop()[1])
    return "".join(parts)


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with U+FFFD, since JSON allows them but UTF-8 cannot encode them."""
    return text if text.isascii() else _SURROGATE_PATTERN.sub("\ufffd", text)


def _deduplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
    entries = dict(pairs)
    if len(entries) < len(pairs):
        for key, _ in pairs:
            entries[key] = entries.pop(key)
    return entries


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not a JSON value")
