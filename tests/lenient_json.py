"""A slow, independent reading of metric payloads, used to check the Spark parser.

It follows the payload rules directly in Python: one JSON object, single
quotes and unquoted field names allowed, exact field names, numbers given as
integers, fractions (truncated toward zero) or numeric strings, and missing
or null numbers read as 0. It returns None for a malformed payload.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

INT64 = (-(2**63), 2**63 - 1)
INT32 = (-(2**31), 2**31 - 1)

_SINGLE_QUOTED = re.compile(r"'((?:[^'\\]|\\.)*)'")
_BARE_KEY = re.compile(r"([{,]\s*)([A-Za-z_$][A-Za-z0-9_$]*)\s*:")


def _load_object(text: str):
    try:
        return json.loads(text)
    except ValueError:
        pass
    relaxed = _SINGLE_QUOTED.sub(lambda m: json.dumps(m.group(1)), text)
    relaxed = _BARE_KEY.sub(lambda m: f'{m.group(1)}"{m.group(2)}":', relaxed)
    return json.loads(relaxed)


def _integral(raw, bounds):
    if raw is None:
        return 0
    if isinstance(raw, bool):
        raise ValueError("boolean is not a number")
    if isinstance(raw, int):
        number = raw
    elif isinstance(raw, float):
        number = int(raw)
    elif isinstance(raw, str):
        try:
            number = int(Decimal(raw.strip()))
        except (InvalidOperation, ValueError):
            raise ValueError("not numeric") from None
    else:
        raise ValueError("not a number")
    if not bounds[0] <= number <= bounds[1]:
        raise ValueError("out of range")
    return number


def read_metric(payload: bytes | None):
    """``(name, timestamp, value)`` for a valid payload, or None."""
    if payload is None:
        return None
    text = payload.decode("utf-8", "replace")
    try:
        obj = _load_object(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    name = obj.get("name")
    if isinstance(name, bool) or isinstance(name, (dict, list)):
        return None
    if isinstance(name, (int, float)):
        name = str(name)
    try:
        ts = _integral(obj.get("timestamp"), INT64)
        value = _integral(obj.get("value"), INT32)
    except ValueError:
        return None
    return (name, ts, value)
