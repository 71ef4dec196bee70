"""Pure Python reference implementations of the parsing rules, favoring clarity over speed."""

import json
import re
from datetime import datetime, timedelta, timezone
from math import isfinite

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_EPOCH = datetime.fromtimestamp(0, timezone.utc)


def parse_integer(text: str | None, bits: int = 32) -> int | None:
    """Parse a signed integer of the given bit width; return None if invalid or out of range."""
    if text is None or not re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return None
    return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def parse_decimal(text: str | None) -> float | None:
    """Parse a decimal number; return None if invalid or not finite."""
    if text is None or set(text) - set(" +-.0123456789eE"):
        return None
    try:
        return float(text) if isfinite(float(text)) else None
    except ValueError:
        return None


def instant(text: str | None) -> int | None:
    """Parse an ISO-8601 timestamp with a zone to epoch milliseconds; return None if invalid."""
    shape = re.sub("[0-9]", "9", text or "")
    if not re.fullmatch(r"9999-99-99T99:99:99(\.9{1,6})?(Z|[+-]99:99)", shape):
        return None
    pattern = "%Y-%m-%dT%H:%M:%S.%f%z" if "." in text else "%Y-%m-%dT%H:%M:%S%z"
    try:
        return (datetime.strptime(text, pattern) - _EPOCH) // timedelta(milliseconds=1)
    except ValueError:
        return None


def members(payload: str | None) -> dict[str, tuple[object, str]] | None:
    """Map each top-level key to (value, raw text); return None if not a strict JSON object."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    def skip_whitespace(pos: int) -> int:
        return _WHITESPACE.match(payload, pos).end()

    decode = json.JSONDecoder(parse_constant=reject_constant).raw_decode
    try:
        if payload is None or not isinstance(
            decode(payload, skip_whitespace(0))[0], dict
        ):
            return None
    except ValueError:
        return None
    fields, pos = {}, skip_whitespace(0)
    while payload[pos] != "}" and payload[skip_whitespace(pos + 1)] != "}":
        name, pos = decode(payload, skip_whitespace(pos + 1))
        start = skip_whitespace(skip_whitespace(pos) + 1)
        value, end = decode(payload, start)
        fields[name] = value, payload[start:end]
        pos = skip_whitespace(end)
    return fields
