"""The six documented validation rules for raw events, as column expressions.

Each rule yields its name when broken and NULL otherwise, so the list of
violations of a row is ``array_compact(array(rule1, ..., rule6))`` in the
documented order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.functions.numbers import JSON_NUMBER, is_whole, to_double
from clickflow.schema import DEVICE_TYPES, EVENT_TYPES

# Rule names in the order violations are listed.
RULES = ["event_id", "timestamp", "product_price", "quantity", "event_type", "device_type"]

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def _numeric_or_null(raw: Column) -> Column:
    return F.when(raw.rlike(JSON_NUMBER), to_double(raw))


def rule_columns(event_id: Column, event_ts: Column, price_raw: Column, quantity_raw: Column,
                 event_type: Column, device_type: Column) -> list[Column]:
    """Name of each broken rule, NULL where the rule holds; in :data:`RULES` order.

    ``price_raw`` and ``quantity_raw`` are the raw field texts (NULL when the
    field is absent or JSON null).
    """
    price = _numeric_or_null(price_raw)
    qty = _numeric_or_null(quantity_raw)
    price_ok = price_raw.isNull() | (price.isNotNull() & (price > 0) & ~F.isnan(price)
                                     & (price < F.lit(float("inf"))))
    qty_ok = quantity_raw.isNull() | (qty.isNotNull() & (qty > 0) & is_whole(qty)
                                      & (qty < F.lit(float("inf"))))
    checks = [
        ("event_id", F.coalesce(event_id.rlike(UUID_PATTERN), F.lit(False))),
        ("timestamp", event_ts.isNotNull()),
        ("product_price", price_ok),
        ("quantity", qty_ok),
        ("event_type", F.coalesce(event_type.isin(EVENT_TYPES), F.lit(False))),
        ("device_type", F.coalesce(device_type.isin(DEVICE_TYPES), F.lit(False))),
    ]
    return [F.when(~ok, F.lit(name)) for name, ok in checks]


def violations(*args: Column) -> Column:
    """Array of broken rule names in documented order (empty when valid)."""
    return F.array_compact(F.array(*rule_columns(*args)))
