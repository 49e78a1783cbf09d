"""Parse landed NDJSON lines into raw event records.

Input is any DataFrame with a text column of lines (for example the landed
line table, or files read by :mod:`clickflow.sources.landed`). The work is one
narrow projection per line; nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.json_lines import CORRUPT, MARK, exact_text, is_flat, line_kind_from, once, one_value, parse_object, trim_ws
from clickflow.schema import RAW_FIELDS

KIND = "line_kind"
RAW = "raw"


def classify_lines(lines: DataFrame, line_col: str = "line",
                   fields: list[str] | None = None) -> DataFrame:
    """Add ``line_kind`` (blank, object, not_object, not_json) and ``raw``.

    ``raw`` is a struct of the requested top-level keys as text (default: the
    17 declared raw fields), numbers as written; it is meaningful only for
    ``object`` lines.

    The parse runs inside a one-row ``inline`` generator. Catalyst never pushes
    a filter on generator output below the generator, so later filters (on the
    line kind, on the parsed timestamp) do not copy the JSON parse into the
    filter: every line is parsed exactly once.
    """
    fields = list(fields or RAW_FIELDS)
    # Each step is one function of the step before, so that no text is trimmed or parsed twice.
    judged = once(trim_ws(F.col(line_col)), lambda text: F.struct(text.alias("text"), is_flat(text).alias("flat")))
    parsed = once(judged, lambda t: F.struct(
        t["text"].alias("_trimmed"), parse_object(t["text"], fields, t["flat"]).alias("_parsed"),
        F.when(t["flat"], True).otherwise(one_value(t["text"])).alias("_one"),
        (t["flat"] & ~t["text"].contains(MARK)).alias("_unmarked")))
    exact = once(parsed, lambda p: F.struct(
        p["_trimmed"].alias("_trimmed"), F.struct(p["_parsed"][CORRUPT].alias(CORRUPT)).alias("_parsed"), p["_one"].alias("_one"),
        F.when(p["_unmarked"], F.struct(*[p["_parsed"][f].alias(f) for f in fields]))
        .otherwise(F.struct(*[exact_text(p["_parsed"][f]).alias(f) for f in fields])).alias("_exact")))
    staged = lines.select("*", F.inline(F.array(exact)))
    kind = line_kind_from(F.col("_trimmed"), F.col("_parsed"), F.col("_one"))
    return staged.select(*lines.columns, F.col("_exact").alias(RAW), kind.alias(KIND))


def raw_events(lines: DataFrame, keep: list[str], line_col: str = "line",
               fields: list[str] | None = None) -> DataFrame:
    """One row per line that is exactly one JSON object: ``keep`` columns + raw text fields."""
    fields = list(fields or RAW_FIELDS)
    classified = classify_lines(lines, line_col, fields)
    return (classified.where(F.col(KIND) == "object")
            .select(*keep, *[F.col(RAW)[f].alias(f) for f in fields]))


def rejected_lines(lines: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    """Non-blank lines that are not one JSON object, with ``reason`` not_object / not_json."""
    classified = classify_lines(lines, line_col, ["event_id"])
    return (classified.where(F.col(KIND).isin("not_object", "not_json"))
            .select(*keep, F.col(line_col), F.col(KIND).alias("reason")))
