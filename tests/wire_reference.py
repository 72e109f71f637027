"""Plain-Python statement of the wire-event rules, used to check the Spark expressions."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

from tallyspark.schema import (
    KNOWN_OS_TYPES, MAX_BATCH_EVENTS, REQUIRED_WIRE_FIELDS, WIRE_FIELDS, WIRE_INT_FIELDS, WIRE_LENGTHS)

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?([Zz]|[+-]\d{2}(:?\d{2})?)?$", re.ASCII)


def parse(endpoint: str, body: str):
    """(error, elements) of one request body."""
    try:
        doc = json.loads(body)
    except ValueError:
        return "malformed_body", None
    if not isinstance(doc, dict):
        return "malformed_body", None
    if endpoint == "event":
        return None, [doc]
    if endpoint != "batch" or not isinstance(doc.get("events"), list):
        return "malformed_body", None
    events = doc["events"]
    if not events:
        return "empty_batch", events
    if len(events) > MAX_BATCH_EVENTS:
        return "batch_too_large", events
    return None, events


def uuid_hex(s: str) -> str:
    s = re.sub(r"^urn:uuid:", "", s)
    s = re.sub(r"^[{}]+|[{}]+$", "", s)
    return s.replace("-", "")


def is_uuid(s) -> bool:
    return isinstance(s, str) and re.fullmatch(r"[0-9a-fA-F]{32}", uuid_hex(s)) is not None


def parse_ts(v):
    """The instant of an ISO-8601 date-time or date, or of Unix seconds (milliseconds beyond 2e10)."""
    if isinstance(v, bool) or not isinstance(v, (str, int, float)):
        return None
    if not isinstance(v, str) or re.fullmatch(r"[+-]?\d+(\.\d*)?", v, re.ASCII):
        seconds = float(v) / (1000 if abs(float(v)) > 2e10 else 1)
        try:
            return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)
        except OverflowError:
            return None
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", v, re.ASCII):
        v += "T00:00:00Z"
    if not ISO.match(v):
        return None
    t = v.replace(" ", "T").replace("z", "Z").replace("t", "T")
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    try:
        d = datetime.fromisoformat(t)
    except ValueError:
        return None
    return d if d.tzinfo else d.replace(tzinfo=timezone.utc)


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return None
    return str(v)


def validation_reasons(e) -> list[str]:
    e = e if isinstance(e, dict) else {}
    s = {k: as_text(e.get(k)) for k in WIRE_FIELDS if k != "extra_data"}
    out = set()
    if any(s[k] is None for k in REQUIRED_WIRE_FIELDS):
        out.add("missing_field")
    for k, (lo, hi) in WIRE_LENGTHS.items():
        if s[k] is not None and not (lo <= len(s[k]) <= hi):
            out.add("bad_length")
    for k, (lo, hi) in WIRE_INT_FIELDS.items():
        v = e.get(k)
        if v is None:
            continue
        try:
            d = float(v)
        except (TypeError, ValueError):
            out.add("bad_int")
            continue
        if not (d == int(d) and lo <= d <= hi):
            out.add("bad_int")
    pv = s["python_version"]
    if pv is not None and not (pv.count(".") >= 1 and all(part.isdigit() for part in pv.split("."))):
        out.add("bad_python_version")
    if s["session_id"] is not None and not is_uuid(s["session_id"]):
        out.add("bad_session_id")
    if s["event_timestamp"] is not None and parse_ts(e["event_timestamp"]) is None:
        out.add("bad_timestamp")
    return sorted(out)


def _depth_ok(obj, level=0, limit=5) -> bool:
    if level > limit:
        return False
    if isinstance(obj, dict) and obj:
        return all(_depth_ok(v, level + 1, limit) for v in obj.values())
    if isinstance(obj, list) and obj:
        return all(_depth_ok(v, level + 1, limit) for v in obj)
    return True


def fold(e):
    """(reasons, merged extra_data as a Python object or None)."""
    e = e if isinstance(e, dict) else {}
    custom = {k: v for k, v in e.items() if k not in WIRE_FIELDS}
    out = set()
    if custom:
        if len(custom) > 50:
            out.add("too_many_properties")
        if any(not re.fullmatch(r"[A-Za-z0-9_]{1,64}", k, re.ASCII) for k in custom):
            out.add("bad_property_name")
        if len(json.dumps(custom)) > 10240:
            out.add("properties_too_large")
        if not _depth_ok(custom):
            out.add("properties_too_deep")
        explicit = e.get("extra_data") if isinstance(e.get("extra_data"), dict) else {}
        return sorted(out), {**explicit, **custom}
    return [], e.get("extra_data")


def normalised_os(v):
    return v if v in KNOWN_OS_TYPES else "Other"
