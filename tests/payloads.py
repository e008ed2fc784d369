"""A plain-Python reading of the order-topic JSON rules, used as an independent check."""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

STATUSES = {"PLACED", "ACCEPTED", "PREPARING", "READY", "PICKED_UP", "DELIVERED", "CANCELLED", "DELIVERY_FAILED"}
FIELDS = {
    "food.orders.placed": ["orderId", "customerId", "restaurantId", "items", "totalAmount", "placedAt"],
    "food.orders.status-updated": ["orderId", "previousStatus", "newStatus", "updatedAt", "courierId"],
    "food.orders.cancelled": ["orderId", "reason", "cancelledAt"],
    "food.orders.order-request": ["orderId", "customerId", "restaurantId", "items", "totalAmount", "placedAt"],
}
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$")


def decode(topic: str, value: bytes | None) -> dict | None:
    """The payload as a dict when the record decodes under the topic's type, else None."""
    if value is None or len(value) == 0:
        return None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        obj = json.loads(text, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    for name in FIELDS[topic]:
        v = obj.get(name)
        if v is None:
            continue
        if name == "totalAmount":
            if isinstance(v, bool) or not isinstance(v, (Decimal, str)):
                return None
            try:
                d = Decimal(v)
            except InvalidOperation:
                return None
            if d != d.quantize(Decimal("0.01")) if d.is_finite() else True:
                return None
            if abs(d) >= Decimal("1e16"):
                return None
        elif name in ("placedAt", "updatedAt", "cancelledAt"):
            if not isinstance(v, str) or not ISO.match(v):
                return None
        elif name in ("previousStatus", "newStatus"):
            if v not in STATUSES:
                return None
        elif name == "items":
            if not isinstance(v, list) or any(isinstance(item, (dict, list)) for item in v):
                return None
        elif isinstance(v, (dict, list)):
            return None
    return obj
