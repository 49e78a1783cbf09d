"""Secret scanning: known formats, and strings that pass a battery of randomness tests.

Known formats are assignments to names like `token`, access key ids and long
hexadecimal strings. Beyond them, every long string that mixes letters and digits
is tested for being drawn at random from its encoding's alphabet:

* chi-squared: are the alphabet's characters equally frequent?
* runs: do the upper and lower half of the alphabet alternate as often as by chance?
* serial correlation: does a character tell anything about the next one?

The smallest of the three p-values, times three, is the string's. Short strings
pass more easily by chance, so every length band needs a p-value of its own. Where
all strings of all texts show that more than `false_share` of a band's reported
strings are not random, the band needs a greater one. A key is thus found whether it
stands alone or among many. Only built-in functions run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.storage import table

_VALUE = "A-Za-z0-9+/_.=-"
#: By kind, in the order in which spans of equal start are listed: pattern, group that counts, least length of the group.
FORMATS = {
    "assign": (rf"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([{_VALUE}]+)", 2, 12),
    # A run of these characters is matched whole or not at all, so the least length can stand in the pattern.
    "access": ("(AKIA[A-Z0-9]{14,})", 1, 18),
    "hex": ("([0-9a-f]{16,})", 1, 16),
}
RANDOM = "random"
KINDS = (*FORMATS, RANDOM)
#: Maximal strings of an encoding's characters that hold a letter and a digit.
_TOKEN = "(?<![A-Za-z0-9+/_-])((?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,})"
_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
#: Alphabets from the narrowest; a string belongs to the first that holds all its characters.
ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF", _UPPER + "234567", _DIGITS + _LOWER, _DIGITS + _UPPER, _DIGITS + _LOWER + _UPPER, _DIGITS + _LOWER + _UPPER + "+/-_")
#: Least lengths of the bands.
BANDS = (20, 24, 32, 48, 64)
#: p-values that the bands need at least: under a twentieth of ordinary names of such lengths, words joined with a year, reach them.
LEAST_P = (0.3, 0.1, 0.04, 0.04, 0.04)
_STEPS = 50


def format_spans(text: Column, kind: str) -> Column:
    """Start and end of the kind's matches in code points, as an array of structs; leftmost, without overlap."""
    pattern, group, least = FORMATS[kind]
    return _spans(text, pattern, group, least, F.lit(KINDS.index(kind)))


def _spans(text: Column, pattern: str, group: int, least: int, kind: Column) -> Column:
    """Matches do not tell where they are; what lies between them does."""
    regex = F.lit(pattern)
    whole, value = F.regexp_extract_all(text, regex, F.lit(0)), F.regexp_extract_all(text, regex, F.lit(group))
    parts = F.arrays_zip(F.slice(F.split(text, pattern), F.lit(1), F.size(whole)).alias("gap"), whole.alias("whole"), value.alias("value"))
    item = "struct<start: int, kind: int, end: int, value: string>"

    def step(state: Column, part: Column) -> Column:
        start = state["end"] + F.length(part["gap"])
        end = start + F.length(part["whole"])
        span = F.struct(start.alias("start"), kind.alias("kind"), end.alias("end"), part["value"].alias("value"))
        found = F.when(F.length(part["value"]) >= least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("end"), found.alias("found"))

    none = F.array().cast(f"array<{item}>")
    found = F.aggregate(parts, F.struct(F.lit(0).alias("end"), none.alias("found")), step)["found"]
    return F.when(text.rlike(pattern), found.cast(f"array<{item}>")).otherwise(none)


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal variable, to about 1e-7 (Abramowitz and Stegun 26.2.17)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-z * z / 2) * 0.3989422804014327 * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value evaluated once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def randomness(value: Column) -> Column:
    """p-value of the string being random in its encoding; 0 if no alphabet holds it."""
    total = lambda array: F.aggregate(array, F.lit(0.0), lambda a, x: a + x)

    def tests(codes: Column, size: Column) -> Column:
        n = F.size(codes).cast("double")
        counts = F.transform(F.array_distinct(codes), lambda c: F.pow(F.size(F.filter(codes, lambda x: x == c)), F.lit(2.0)))
        # Wilson and Hilferty: the cube root of a chi-squared variable by its degrees of freedom is nearly normal.
        spread = 2 / (9 * (size - 1))
        uniform = (F.pow(F.greatest(total(counts) * size / n - n, F.lit(0.0)) / (size - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread)
        centred = F.transform(codes, lambda c: c - (size + 1) / 2)
        return _let(centred, lambda x: F.least(_upper_tail(uniform), 2 * _upper_tail(F.abs(runs(x, n))), 2 * _upper_tail(F.abs(serial(x, n)))))

    def pairs(x: Column) -> Column:
        return F.zip_with(F.slice(x, F.lit(1), F.size(x) - 1), F.slice(x, F.lit(2), F.size(x) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    def runs(x: Column, n: Column) -> Column:
        high = F.size(F.filter(x, lambda y: y > 0))
        changes = F.size(F.filter(pairs(x), lambda pair: (pair["a"] > 0) != (pair["b"] > 0)))
        expected = 2 * high * (n - high) / n
        variance = expected * (expected - 1) / (n - 1)
        return F.when(variance > 0, (changes - expected) / F.sqrt(variance)).otherwise(F.lit(9.0))

    def serial(x: Column, n: Column) -> Column:
        square = total(F.transform(x, lambda y: y * y))
        return F.when(square > 0, total(F.transform(pairs(x), lambda pair: pair["a"] * pair["b"])) / square * F.sqrt(n)).otherwise(F.lit(9.0))

    def in_alphabet(alphabet: Column) -> Column:
        codes = F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.position(F.substring(value, i, F.lit(1)), alphabet).cast("double"))
        return _let(codes, lambda codes: tests(codes, F.length(alphabet).cast("double")))

    alphabet = F.coalesce(*[F.when(F.translate(value, letters, "") == "", F.lit(letters)) for letters in ALPHABETS])
    return F.coalesce(F.least(F.lit(1.0), 3 * _let(alphabet, in_alphabet)), F.lit(0.0))


def _band(length: Column) -> Column:
    return F.greatest(*[F.when(length >= least, F.lit(i)).otherwise(F.lit(0)) for i, least in enumerate(BANDS)])


def needed_p_values(tested: DataFrame, false_share: float) -> list[float]:
    """For each length band, the p-value above which strings are reported; above 1 if no value serves.

    Only a histogram of fixed size reaches the driver.
    """
    step = F.least(F.floor(F.col("p") * _STEPS), F.lit(_STEPS - 1))
    counts = [[0] * _STEPS for _ in BANDS]
    for band, i, n in tested.groupBy(_band(F.length("value")).alias("band"), step.alias("step")).count().collect():
        counts[band][i] = n
    return [needed_p_value(histogram, least, false_share) for histogram, least in zip(counts, LEAST_P)]


def needed_p_value(histogram: list[int], least: float, false_share: float) -> float:
    """The first p-value from `least` on above which no more than `false_share` of the strings are shown not to be random.

    p-values of random strings are spread evenly, so twice those above one half
    estimate their number. What chance explains, two standard deviations, proves nothing.
    """
    random = 2 * sum(histogram[_STEPS // 2 :])
    for i in range(round(least * _STEPS), _STEPS):
        above = sum(histogram[i:])
        if above - random * (1 - i / _STEPS) <= false_share * above + 2 * above**0.5:
            return i / _STEPS
    return 2.0


def find_secrets(docs: DataFrame, keep: list[str] | None = None, false_share: float = 0.05) -> DataFrame:
    """Two columns: `row`, a struct of all or the columns to `keep`, and `secrets`, its spans by start, then kind.

    A span has start, kind (an index of KINDS), end and value; offsets count code
    points, ends are exclusive. Strings that overlap a known format are not
    reported again as random. A null or empty text has no secrets. Repeated rows
    are treated alike.
    """
    text = F.coalesce("text", F.lit(""))
    strings = _spans(text, _TOKEN, 1, BANDS[0], F.lit(KINDS.index(RANDOM)))
    # A string that many texts repeat counts once for the bands.
    distinct = docs.select(F.explode(strings).alias("span")).select("span.value").distinct()
    needed = F.array(*map(F.lit, needed_p_values(distinct.select("value", randomness(F.col("value")).alias("p")), false_share)))
    matched = docs.select(
        F.struct(*(keep or docs.columns)).alias("row"), F.concat(*[format_spans(text, kind) for kind in FORMATS]).alias("known"), strings.alias("strings"))
    free = F.filter("strings", lambda x: ~F.exists("known", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    random = F.filter(free, lambda x: randomness(x["value"]) >= F.get(needed, _band(F.length(x["value"]))))
    return matched.select("row", F.array_sort(F.concat("known", random)).alias("secrets"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The rows with every secret in `text` replaced; spans that overlap are replaced together."""
    found = find_secrets(docs)
    text = F.col("row.text")

    def step(state: Column, span: Column) -> Column:
        start = F.greatest(span["start"], state["end"])
        kept = F.substring(text, state["end"] + 1, start - state["end"])
        added = F.when(span["start"] >= state["end"], F.concat(state["text"], kept, F.lit(mask))).otherwise(state["text"])
        return F.struct(F.greatest(span["end"], state["end"]).alias("end"), added.alias("text"))

    masked = F.aggregate(
        "secrets", F.struct(F.lit(0).alias("end"), F.lit("").alias("text")), step,
        lambda state: F.concat(state["text"], F.substring(text, state["end"] + 1, F.length(text))))
    return found.withColumn("masked", F.when(F.size("secrets") > 0, masked).otherwise(text)).select(
        *[F.col("masked").alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by known format, a checksum of their spans, and all spans."""
    found = find_secrets(table(spark, tables_dir, "documents"), keep=["doc_id"])
    kinds = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"], x["end"])), ",")

    known = F.filter("secrets", lambda x: x["kind"] < len(FORMATS))
    counts = [F.size(F.filter("secrets", _of_kind(i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(FORMATS)]
    return found.select("row.doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def _of_kind(index: int) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == index
