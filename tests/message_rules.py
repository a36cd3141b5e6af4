"""A plain-Python statement of the message acceptance rules, used as a brute-force check."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

FIELDS = ("transaction_id", "timestamp", "amount", "merchant_id", "card_id", "source_ip", "status")
TEXT = ("transaction_id", "merchant_id", "card_id", "source_ip", "status")
TS = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})")


def _parse_ts(text: str):
    if not TS.fullmatch(text):
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def decode(data: bytes | None, attributes):
    """(fields dict or None, is_attack, error) for one message."""
    label = None
    if attributes:
        raw = dict(attributes).get("is_attack")
        label = True if raw == "true" else False if raw == "false" else None
    if not data:
        return None, label, "empty"
    try:
        text = bytes(data).decode("utf-8")
    except UnicodeDecodeError:
        return None, label, "not_utf8"
    try:
        obj = json.loads(text)
    except ValueError:
        return None, label, "not_json"
    if not isinstance(obj, dict):
        return None, label, "not_json"
    ts = obj.get("timestamp")
    parsed_ts = None
    if ts is not None:
        parsed_ts = _parse_ts(ts) if isinstance(ts, str) else None
        if parsed_ts is None:
            return None, label, "bad_timestamp"
    amount = obj.get("amount")
    if amount is not None:
        if isinstance(amount, bool) or not isinstance(amount, (int, float)) or not math.isfinite(amount):
            return None, label, "bad_amount"
        amount = float(amount) + 0.0
    for name in TEXT:
        if obj.get(name) is not None and not isinstance(obj[name], str):
            return None, label, "bad_field_type"
    if all(obj.get(name) is None for name in FIELDS):
        return None, label, "no_fields"
    fields = {name: obj.get(name) for name in TEXT}
    fields["timestamp"] = parsed_ts
    fields["amount"] = amount
    return fields, label, None
