"""Plain-Python implementations of the line rules, used as independent checks.

They follow the documented semantics row by row with the standard library and
are only ever run on small inputs in tests.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

RAW_FIELDS = [
    "event_id", "event_type", "timestamp", "user_id", "session_id", "page_url",
    "product_id", "product_name", "product_category", "product_price", "quantity",
    "device_type", "browser", "country", "city", "ip_address", "email",
]
TEXT = ["event_id", "event_type", "user_id", "session_id", "page_url", "product_id",
        "product_name", "product_category", "device_type", "browser", "country", "city"]
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$")
NUM = re.compile(r"^\s*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$")


def _reject_constant(name):
    raise ValueError(name)


class Number(str):
    """A JSON number's text as written."""


def loads(text):
    return json.loads(text, parse_constant=_reject_constant, parse_float=Number, parse_int=Number)


def kind(line: str) -> str:
    t = line.strip()
    if not t:
        return "blank"
    try:
        v = loads(t)
    except ValueError:
        return "not_json"
    return "object" if isinstance(v, dict) else "not_object"


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def parse_ts(text):
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        us = int((frac or ".0")[1:].ljust(6, "0"))
        if off == "Z":
            tz = dt.timezone.utc
        else:
            sign = 1 if off[0] == "+" else -1
            tz = dt.timezone(sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6])))
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), us, tzinfo=tz)
    except ValueError:
        return None
    return local.astimezone(dt.timezone.utc)


def to_double(v):
    t = as_text(v)
    if t is None or not NUM.match(t):
        return None
    return float(t)


def to_int(v):
    d = to_double(v)
    if d is None or math.isinf(d) or not -2**31 <= int(d) < 2**31:
        return None
    return int(d)


def curate(obj: dict) -> dict:
    row = {c: as_text(obj.get(c)) for c in TEXT}
    ts = parse_ts(obj.get("timestamp"))
    row["event_timestamp"] = ts
    row["product_price"] = to_double(obj.get("product_price"))
    row["quantity"] = to_int(obj.get("quantity"))
    if ts is None:
        cal = dict.fromkeys(["year", "month", "day", "hour", "day_of_week", "date"])
    else:
        cal = {"year": f"{ts.year:04d}", "month": f"{ts.month:02d}", "day": f"{ts.day:02d}",
               "hour": f"{ts.hour:02d}", "day_of_week": ts.strftime("%A"), "date": ts.strftime("%Y-%m-%d")}
    row.update(cal)
    if row["event_type"] == "purchase":
        p, q = row["product_price"], row["quantity"]
        row["revenue"] = None if p is None or q is None else p * q
    else:
        row["revenue"] = 0.0
    return row


def transform(lines):
    """(object_key, line_no, line) tuples → list of curated dicts with keys."""
    out = []
    for key, no, line in lines:
        if kind(line) != "object":
            continue
        r = curate(loads(line.strip()))
        r["object_key"], r["line_no"] = key, no
        out.append(r)
    return out
