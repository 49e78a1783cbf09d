"""The curation transform: raw event text fields → curated event rows.

One projection (no shuffle) shared by batch and streaming jobs:

* keep the 15 curated fields by allow-list, so ``ip_address``, ``email``,
  search fields and unknown keys can never leak;
* parse ``timestamp`` into ``event_timestamp`` (UTC instant);
* cast price to double and quantity to int (numeric strings accepted,
  quantities truncated toward zero);
* add calendar columns and ``revenue`` (price × quantity for type exactly
  ``purchase``, else 0.0).

Two behaviours are selectable: the default keeps NULL for missing values and
takes the calendar in UTC; ``compat=True`` fills defaults ('' / 0.0 / 0) and
takes the calendar from the clock as written, as older per-file loads did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.numbers import to_double, to_int_truncated
from clickflow.functions.timestamps import (
    parse_iso_timestamp,
    utc_calendar_ints,
    utc_calendar_strings,
    wall_clock_calendar_strings,
)
from clickflow.schema import CURATED_COLUMNS, CURATED_TEXT_FIELDS


def revenue(event_type: Column, price: Column, quantity: Column) -> Column:
    """price × quantity for type exactly 'purchase' (NULL if a factor is NULL), else 0.0."""
    return F.when(event_type == F.lit("purchase"), price * quantity).otherwise(F.lit(0.0))


def curate(raw: DataFrame, keep: list[str] | None = None, compat: bool = False) -> DataFrame:
    """Raw text fields → ``keep`` columns + the 22 curated columns in table order."""
    keep = list(keep or [])
    ts = parse_iso_timestamp(F.col("_ts_text"))
    price = to_double(F.col("product_price"))
    qty = to_int_truncated(F.col("quantity"))
    text = {c: F.col(c) for c in CURATED_TEXT_FIELDS}
    if compat:
        text = {c: F.coalesce(col, F.lit("")) for c, col in text.items()}
        price = F.coalesce(price, F.lit(0.0))
        qty = F.coalesce(qty, F.lit(0))
    staged = raw.select(*keep, *[col.alias(c) for c, col in text.items()],
                        F.col("timestamp").alias("_ts_text"),
                        price.alias("product_price"), qty.alias("quantity"))
    # The timestamp is parsed inside a one-row generator: filters on it or on
    # the calendar are then not pushed below it, so it is parsed once per row.
    staged = staged.select("*", F.inline(F.array(F.struct(ts.alias("event_timestamp")))))
    if compat:
        cal = wall_clock_calendar_strings(F.col("_ts_text"), F.col("event_timestamp"))
    else:
        cal = utc_calendar_strings(F.col("event_timestamp"))
    rev = revenue(F.col("event_type"), F.col("product_price"), F.col("quantity"))
    out = {**cal, "revenue": rev}
    return staged.select(*keep, *[out[c].alias(c) if c in out else F.col(c) for c in CURATED_COLUMNS])


def add_int_calendar(events: DataFrame, ts_col: str = "event_timestamp") -> DataFrame:
    """Add integer year, month, day, hour and the weekday name in UTC."""
    cal = utc_calendar_ints(F.col(ts_col))
    return events.select("*", *[v.alias(k) for k, v in cal.items()])


def fill_defaults(curated: DataFrame) -> DataFrame:
    """Replace NULL text with '', NULL price with 0.0 and NULL quantity with 0.

    Timestamp, revenue, calendar and partition columns are left as they are.
    """
    filled = {c: F.coalesce(F.col(c), F.lit("")) for c in CURATED_TEXT_FIELDS}
    filled["product_price"] = F.coalesce(F.col("product_price"), F.lit(0.0))
    filled["quantity"] = F.coalesce(F.col("quantity"), F.lit(0))
    return curated.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in CURATED_COLUMNS])


def unify_defaults(curated: DataFrame) -> DataFrame:
    """Turn placeholders of missing values ('' in text, price and quantity 0) into NULL; undoes :func:`fill_defaults`.

    The revenue of a purchase without price or quantity becomes NULL too; other
    columns stay as they are. Applying it again changes nothing.
    """
    unified = {c: F.when(F.col(c) != F.lit(""), F.col(c)) for c in CURATED_TEXT_FIELDS}
    unified |= {c: F.when(F.col(c) != 0, F.col(c)) for c in ("product_price", "quantity")}
    missing = (F.col("event_type") == "purchase") & (unified["product_price"].isNull() | unified["quantity"].isNull())
    unified["revenue"] = F.when(~F.coalesce(missing, F.lit(False)), F.col("revenue"))
    return curated.select(*[unified[c].alias(c) if c in unified else F.col(c) for c in CURATED_COLUMNS])
