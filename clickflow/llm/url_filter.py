"""URL filtering by the ratio of two character language models.

URLs that a rule decides train two smoothed variable-order Markov models, one of
accepted and one of rejected URLs. A URL without a rule is scored by the mean
difference of its characters' log-likelihoods; the threshold is calibrated on
decided URLs kept out of the models.

The models are a table of all n-grams that the URLs hold, with exact counts, and
grow with them. URLs are scored by joining their n-grams to it. Only built-in
functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.storage import stored, table

ALLOW = ("org/", "com/fr/")
BLOCK = ("example.org/es/", "example.org/en/1", "com/de/")
#: Characters of context at most, and the weight of the next shorter context.
ORDER = 4
SMOOTHING = 2.0
#: Copies of the table of n-grams, so that common ones are joined in several tasks.
COPIES = 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FOLDS = 5
_STEPS = 400


def host_of(url: Column) -> Column:
    """From the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[str, ...]) -> Column:
    """The longest rule, a host and the start of a path, that fits the host or a parent domain of it."""
    rule = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        domain, _, start = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        rule = F.when(fits, F.lit(text)).otherwise(rule)
    return rule


def _grams(url: Column, order: int) -> Column:
    """The order + 1 characters up to each position; first the marks before the URL, last what ends with the mark after it."""
    text = F.concat(F.lit("^" * (order + 1)), url, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(text) - order), lambda i: F.substring(text, i, F.lit(order + 1)))


def gram_ratios(urls: DataFrame, order: int = ORDER) -> DataFrame:
    """log P(accepted model) - log P(rejected model) of the last character of each n-gram of order + 1: gram, ratio.

    `urls` has `url` and a boolean `accepted`, null for URLs that don't train the
    models. The estimate from each context is smoothed towards that from the next
    shorter one, the first towards equal chances for 128 characters.
    """
    models = ("accepted", "rejected")
    longest = stored(urls.select("accepted", F.explode(_grams(F.col("url"), order)).alias("gram")).groupBy("gram").agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")))
    total = longest.agg(*(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in models)).first()
    shorter = None
    for n in range(1, order + 2):
        counts = longest.groupBy(F.substring("gram", order + 2 - n, n).alias("gram")).agg(*(F.sum(m).alias(m) for m in models))
        if shorter is None:
            counts = counts.withColumns({f"{m}_context": F.lit(total[m]) for m in models} | {f"{m}_chance": F.lit(1 / 128) for m in models})
        else:
            # An n-gram shares its context, or its end, with no more others than there are characters.
            context = shorter.select(F.col("gram").alias("context"), *(F.col(m).alias(f"{m}_context") for m in models))
            end = shorter.select(F.col("gram").alias("end"), *(F.col(f"{m}_chance") for m in models))
            counts = counts.withColumns({"context": F.substring("gram", 1, n - 1), "end": F.substring("gram", 2, n - 1)}).join(context, "context").join(end, "end")
        chances = [((F.col(m) + SMOOTHING * F.col(f"{m}_chance")) / (F.col(f"{m}_context") + SMOOTHING)).alias(f"{m}_chance") for m in models]
        shorter = stored(counts.select("gram", *models, *chances))
    return shorter.select("gram", (F.log("accepted_chance") - F.log("rejected_chance")).alias("ratio"))


def url_scores(urls: DataFrame, ratios: DataFrame, order: int = ORDER) -> DataFrame:
    """row, held_out and score, the mean ratio of the URL's characters, of every row."""
    grams = F.slice(_grams(F.col("url"), order), F.lit(2), F.length("url") + 1)
    asked = urls.select("row", "held_out", F.pmod("row", F.lit(COPIES)).cast("int").alias("copy"), F.explode(grams).alias("gram"))
    copies = ratios.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    # Rounded, as the order of a sum may differ between equal URLs.
    return asked.join(copies, ["gram", "copy"]).groupBy("row", "held_out").agg(F.round(F.avg("ratio"), 12).alias("score"))


def calibrated_threshold(scored: DataFrame) -> float:
    """The score that errs least on decided URLs, accepted and rejected ones weighing the same; 0 if one kind lacks.

    Only a histogram of fixed width reaches the driver.
    """
    bin_ = F.greatest(F.lit(-_STEPS), F.least(F.lit(_STEPS), F.floor(F.col("score") * _STEPS / 4))).alias("bin")
    histogram = sorted(scored.groupBy(bin_).agg(F.count_if("accepted"), F.count_if(~F.col("accepted"))).collect())
    accepted, rejected = sum(row[1] for row in histogram), sum(row[2] for row in histogram)
    if not accepted or not rejected:
        return 0.0
    best, threshold, lost, kept = 1.0, 0.0, 0, rejected
    for bin_no, good, bad in histogram:
        error = lost / accepted + kept / rejected
        if error < best:
            best, threshold = error, bin_no * 4 / _STEPS
        lost += good
        kept -= bad
    return threshold


def judge_urls(pages: DataFrame, allow: tuple[str, ...] = ALLOW, block: tuple[str, ...] = BLOCK, order: int = ORDER) -> DataFrame:
    """page_id, host, path, rule, verdict, score of every page.

    The longest fitting rule decides, else the models. `score` is null where a
    rule decided and where a null or malformed URL has no host; such URLs are
    blocked. Repeated rows are judged alike; other columns are ignored.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), (*allow, *block)))
    # The models see hosts as the rules do, in lower case.
    text = F.concat("host", "path")
    judged = stored(judged.withColumns({"row": F.monotonically_increasing_id(), "url": text}))
    accepted = F.when(F.col("rule").isNotNull(), F.col("rule").isin(*allow))
    kept_out = F.pmod(F.xxhash64("url"), F.lit(_FOLDS)) == 0
    urls = judged.where("host != ''").select(
        "row", "url", F.when(~kept_out, accepted).alias("accepted"), F.when(kept_out, accepted).alias("held_out"))
    asked = urls.where("accepted is null")
    scores = stored(url_scores(asked, gram_ratios(urls, order), order))
    threshold = calibrated_threshold(scores.where("held_out is not null").select(F.col("held_out").alias("accepted"), "score"))
    verdict = (
        F.when(F.col("rule").isNotNull(), F.when(F.col("rule").isin(*allow), "allow").otherwise("block"))
        .when(F.col("score") >= threshold, "allow").otherwise("block"))
    return judged.join(scores.where("held_out is null").select("row", "score"), "row", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(table(spark, tables_dir, "pages"))
