"""Reports on what goes together: products in a basket, searches and later purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.json_lines import MARK, marked_strings, once, trim_ws
from clickflow.functions.timestamps import parse_iso_timestamp
from clickflow.operators.parse import KIND, RAW, classify_lines


def _given(column: str) -> Column:
    """Neither NULL nor empty."""
    return F.coalesce(F.col(column) != F.lit(""), F.lit(False))


def bought_together(events: DataFrame, block: int = 1000) -> DataFrame:
    """For every pair of products bought in one session: baskets with both and with each, and lift.

    A basket is the set of products of a session, so repeated rows don't matter. A
    large basket is cut into parts of about ``block`` products, and each two parts
    are paired by a task of their own; no pair is left out.
    """
    baskets = (events.where((F.col("event_type") == "purchase") & _given("session_id") & _given("product_id"))
               .select("session_id", "product_id").distinct())
    sizes = baskets.groupBy("session_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"))
    parted = baskets.join(sizes, "session_id").withColumn("part", F.pmod(F.xxhash64("product_id"), "parts"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1))
    first = parted.select("session_id", F.col("part").alias("a"), others.alias("b"), F.col("product_id").alias("product_a"))
    second = parted.select("session_id", F.col("part").alias("b"), others.alias("a"), F.col("product_id").alias("product_b"))
    pairs = (first.join(second, ["session_id", "a", "b"]).where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")))
    products = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(products.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}")), f"product_{side}")
    total = sizes.select(F.count(F.lit(1))).scalar()
    lift = F.col("baskets") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


def search_terms(lines: DataFrame) -> DataFrame:
    """Per search term: searches, those without results, sessions that searched it, and sessions that bought later.

    Events are counted by id and sessions by their earliest search and latest purchase,
    so a line that is delivered again changes nothing.
    """
    fields = ["event_id", "event_type", "timestamp", "session_id"]
    events = classify_lines(lines, fields=fields).where(F.col(KIND) == "object").select("line", *[F.col(RAW)[f].alias(f) for f in fields])
    # Strings are marked, so that a term is a string and a count a number.
    read = once(trim_ws(F.col("line")), lambda text: F.from_json(marked_strings(text), "search_query string, search_results_count string"))
    term, results = F.col("s.search_query"), F.col("s.search_results_count")
    searches = (events.where(F.col("event_type") == "search").select("*", read.alias("s"))
                .where(term.startswith(MARK) & (F.length(term) > 1))
                .select(F.substring(term, 2, 1 << 30).alias("search_query"), "event_id", "session_id", parse_iso_timestamp(F.col("timestamp")).alias("searched"),
                        F.coalesce(results.try_cast("double") == 0, F.lit(False)).alias("nothing_found")))
    event, session = F.when(_given("event_id"), F.col("event_id")), F.when(_given("session_id"), F.col("session_id"))
    terms = searches.groupBy("search_query").agg(
        F.count_distinct(event).alias("searches"), F.count_distinct(F.when(F.col("nothing_found"), event)).alias("no_results"),
        F.count_distinct(session).alias("sessions"))
    first = searches.where(_given("session_id")).groupBy("search_query", "session_id").agg(F.min("searched").alias("searched"))
    bought = (events.where((F.col("event_type") == "purchase") & _given("session_id"))
              .groupBy("session_id").agg(F.max(parse_iso_timestamp(F.col("timestamp"))).alias("bought")))
    buying = first.join(bought, "session_id").where(F.col("bought") > F.col("searched")).groupBy("search_query").agg(
        F.count(F.lit(1)).alias("buying_sessions"))
    return terms.join(buying, "search_query", "left").withColumn("buying_sessions", F.coalesce("buying_sessions", F.lit(0).cast("long")))
