"""Plain-Python restatements of operators, used as brute-force references.

They loop over collected rows, so they are only for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$")


class _Dup(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup("repeated key")
    return dict(pairs)


def _no_constant(name):
    raise ValueError(name)


def strict_json_object(text):
    """The text as a dict when it is one RFC 8259 JSON object, else None."""
    if text is None:
        return None
    try:
        obj = json.loads(text, object_pairs_hook=_pairs, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def parse_ts(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    s = text.replace(" ", "T")
    if s.endswith("Z"):
        s = s[:-1] + "+00:00"
    try:
        t = dt.datetime.fromisoformat(s)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def kind(obj, key):
    if key not in obj:
        return "absent"
    v = obj[key]
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "other"


def decode_body(body):
    """(sensor_id, timestamp, value_kind, value_num, value_bool, decode_error)."""
    obj = strict_json_object(body)
    if obj is None:
        return (None, None, None, None, None, "Unreadable record")
    sid = obj.get("sensor_id") if isinstance(obj.get("sensor_id"), str) else None
    k = kind(obj, "value")
    v = obj.get("value")
    num = float(v) if k in ("number", "boolean") else None
    b = v if k == "boolean" else None
    ts = parse_ts(obj.get("timestamp"))
    bad = "timestamp" in obj and obj["timestamp"] is not None and ts is None
    return (sid, ts, k, num, b, "Bad timestamp" if bad else None)


def sensor_type(sid):
    if sid is None:
        return None
    for marker, t in (("temp_sensor", "temperature"), ("humidity_sensor", "humidity"), ("motion_sensor", "motion")):
        if marker in sid:
            return t
    return None


def validate(decoded):
    sid, ts, k, num, b, err = decoded
    st = sensor_type(sid)
    if err:
        return st, err
    if st is None:
        return st, "Invalid sensor type"
    if ts is None or k == "absent":
        return st, "Missing required fields"
    if k not in ("number", "boolean"):
        return st, "Invalid value type"
    if st == "temperature" and not (15.0 <= num <= 30.0):
        return st, "Value out of range [15.0, 30.0]"
    if st == "humidity" and not (30.0 <= num <= 70.0):
        return st, "Value out of range [30.0, 70.0]"
    return st, None


def runs(rows, flag, minimum):
    """Maximal runs of consecutive flagged rows in one ordered list; each run
    as (first_row, last_row, count, rows) when minimum(first, last) holds."""
    out, cur = [], []
    for r in rows + [None]:
        if r is not None and flag(r):
            cur.append(r)
            continue
        if cur and minimum(cur[0], cur[-1]):
            out.append((cur[0], cur[-1], len(cur), list(cur)))
        cur = []
    return out


def decode_message(value):
    """(sensor_id, declared_type, timestamp, value_kind, value_num, value_bool, value_text, error)."""
    none = (None,) * 7
    if value is None:
        return none + ("Empty message",)
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return none + ("Not UTF-8",)
    obj = strict_json_object(text)
    if obj is None:
        return none + ("Unreadable record",)
    sid = obj.get("sensor_id") if isinstance(obj.get("sensor_id"), str) else None
    typ = obj.get("type") if isinstance(obj.get("type"), str) else None
    k = kind(obj, "value")
    v = obj.get("value")
    num = float(v) if k in ("number", "boolean") else None
    b = v if k == "boolean" else None
    vtext = v if k == "string" else None
    ts = parse_ts(obj.get("timestamp"))
    fields = (sid, typ, ts, k, num, b, vtext)
    if any(key not in obj for key in ("sensor_id", "type", "value", "timestamp")) or sid is None or typ is None:
        return fields + ("Missing required fields",)
    if ts is None:
        return fields + ("Bad timestamp",)
    return fields + (None,)


PLAIN = re.compile(r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$")


def round_half_away(x):
    """Two places, half away from zero, on the shortest decimal text of x."""
    import decimal
    if x != x or x in (float("inf"), float("-inf")):
        return x
    d = decimal.Decimal(repr(x)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return float(d)


def message_verdict(decoded, registered):
    """(outcome, error, stored_value) of one decoded message."""
    sid, typ, ts, k, num, b, vtext, err = decoded
    if err:
        return "quarantined", err, None
    if typ not in ("temperature", "humidity", "motion"):
        return "point_only", None, None
    if len(sid) > 50:
        return "quarantined", "Value too long", None
    if typ == "motion":
        if k != "boolean":
            return "quarantined", "Invalid boolean", None
        value = 1.0 if b else 0.0
    else:
        if k == "number":
            n = num
        elif k == "string" and PLAIN.match(vtext):
            n = float(vtext.strip())
        else:
            return "quarantined", "Invalid value type", None
        value = round_half_away(n)
        if not abs(value) < 1000:
            return "quarantined", "Numeric overflow", None
    if sid not in registered:
        return "quarantined", "Unregistered sensor", None
    return typ, None, value


def reading_verdict(decoded, registered):
    """(outcome, error, stored_value) of one decoded batch reading."""
    sid, ts, k, num, b, derr = decoded
    st, err = validate(decoded)
    if err:
        return "quarantined", err, None
    if len(sid) > 50:
        return "quarantined", "Value too long", None
    if st == "motion":
        if k != "boolean":
            return "quarantined", "Invalid boolean", None
        value = 1.0 if b else 0.0
    else:
        value = round_half_away(num)
        if not abs(value) < 1000:
            return "quarantined", "Numeric overflow", None
    if sid not in registered:
        return "quarantined", "Unregistered sensor", None
    return st, None, value
