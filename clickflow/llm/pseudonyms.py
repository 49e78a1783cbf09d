"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A value that passes its validation is replaced by another valid value of the same
format: a keyed Feistel network permutes all values of the format, and is applied
again until the result is valid. As it is a permutation, equal values get equal
pseudonyms in every document, different ones stay different, and whoever has the
key can turn them back. Separators stay where they are.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.storage import table

ROUNDS = 8
KEY_SETTING = "spark.clickflow.pseudonymKey"


def permute(value: int, size: int, key: bytes, label: str, back: bool = False) -> int:
    """A keyed permutation of range(size): alternating Feistel rounds on two near-equal parts."""
    left_size = isqrt(size - 1) + 1
    right_size = -(-size // left_size)

    def part(round_: int, other: int, modulus: int) -> int:
        digest = blake2b(f"{label}:{size}:{round_}:{other}".encode(), key=key, digest_size=16).digest()
        return int.from_bytes(digest, "big") % modulus

    while True:
        left, right = divmod(value, right_size)
        for round_ in reversed(range(ROUNDS)) if back else range(ROUNDS):
            sign = -1 if back else 1
            if round_ % 2:
                right = (right + sign * part(round_, left, right_size)) % right_size
            else:
                left = (left + sign * part(round_, right, left_size)) % left_size
        value = left * right_size + right
        if value < size:
            return value


def luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _card(digits: str) -> bool:
    return 13 <= len(digits) <= 19 and digits[0] in "3456" and luhn(digits)


def _phone(digits: str) -> bool:
    """Ten digits of a North American number: area and exchange start with 2 to 9."""
    return len(digits) == 10 and digits[0] > "1" and digits[3] > "1"


def _social(digits: str) -> bool:
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY
_LETTERS, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"


def _digits(value: str, valid: Callable[[str], bool], kind: str, key: bytes, back: bool) -> str | None:
    """The value with its digits exchanged, None if they aren't valid."""
    digits = re.sub(r"\D", "", value)
    if not valid(digits):
        return None
    while True:
        digits = f"{permute(int(digits), 10 ** len(digits), key, kind, back):0{len(digits)}d}"
        if valid(digits):
            break
    fresh = iter(digits)
    return re.sub(r"\d", lambda _: next(fresh), value)


def _address(value: str, key: bytes, back: bool) -> str | None:
    parts = [int(x) for x in value.split(".")]
    if max(parts) > 255:
        return None
    number = permute(int.from_bytes(bytes(parts), "big"), 2**32, key, "ip", back)
    return ".".join(map(str, number.to_bytes(4, "big")))


def _date(value: str, key: bytes, back: bool) -> str | None:
    """Year first, or year last with the day before the month unless that is no date."""
    numbers, separators = re.findall(r"\d+", value), re.findall(r"\D+", value)
    orders = [(0, 1, 2)] if len(numbers[0]) == 4 else [(2, 1, 0), (2, 0, 1)]
    # Slashes are written month first.
    for year, month, day in orders[::-1] if separators[0] == "/" else orders:
        try:
            date = datetime.date(*(int(numbers[i]) for i in (year, month, day)))
        except ValueError:
            continue
        if not 0 <= (index := date.toordinal() - _FIRST_DAY) < _DAYS:
            return None
        # Dates that could be read either way keep to such dates, so that the order of their parts stays known.
        either = year == 2 and date.day <= 12
        while True:
            index = permute(index, _DAYS, key, "date", back)
            fresh = datetime.date.fromordinal(_FIRST_DAY + index)
            if year == 0 or (fresh.day <= 12) == either:
                break
        parts = {year: f"{fresh.year:04d}", month: f"{fresh.month:02d}", day: f"{fresh.day:02d}"}
        return parts[0] + separators[0] + parts[1] + separators[1] + parts[2]
    return None


def _email(value: str, key: bytes, back: bool) -> str:
    """Letters and digits before the @ exchanged for others of their kind, lower case; the domain stays."""
    name, domain = value.rsplit("@", 1)
    name = name.lower()
    kinds = [_LETTERS if c in _LETTERS else _DIGITS if c in _DIGITS else "" for c in name]
    number, size = 0, 1
    for c, kind in zip(name, kinds):
        if kind:
            number, size = number * len(kind) + kind.index(c), size * len(kind)
    number = permute(number, size, key, "email", back) if size > 1 else number
    fresh = []
    for c, kind in zip(reversed(name), reversed(kinds)):
        if kind:
            number, index = divmod(number, len(kind))
            c = kind[index]
        fresh.append(c)
    return "".join(reversed(fresh)) + "@" + domain


#: Kinds and formats, in the order they are tried where several begin. Each begins at a character that ordinary words lack or seldom follow.
FORMATS = [(kind, re.compile(pattern, re.ASCII)) for kind, pattern in (
    ("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    ("ip", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"),
    ("date", r"(?<![\d-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\d-])"),
    ("social", r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"),
    ("phone", r"(?<!\d)(?:(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|(?<=\+1)\d{10})(?!\d)"),
    ("card", r"(?<!\d)(?:\d{13,19}|\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5}))(?!\d)"))]
PATTERN = re.compile("|".join(pattern.pattern for _, pattern in FORMATS), re.ASCII)
#: Cards in any groups of digits, looked for between the values of other formats, which they could cut into.
LOOSE_CARD = re.compile(r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)", re.ASCII)
KINDS = ("email", "ip", "date", "social", "card", "phone")


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, value: str, key: bytes, back: bool = False) -> str | None:
    """The value's pseudonym, or with `back` the value of a pseudonym; None if the value isn't valid."""
    if kind == "email":
        return _email(value, key, back)
    if kind == "ip":
        return _address(value, key, back)
    if kind == "date":
        return _date(value, key, back)
    return _digits(value, {"social": _social, "card": _card, "phone": _phone}[kind], kind, key, back)


def _values(text: str, start: int, end: int, key: bytes, pattern: re.Pattern, formats: list[tuple[str, re.Pattern]]) -> Iterator[tuple[int, int, str, str]]:
    """Start, end, kind and pseudonym of the valid values between two positions; `pattern` finds where any of the formats begins."""
    while begin := pattern.search(text, start, end):
        start = begin.start() + 1  # a valid value may begin inside one that isn't
        for kind, format_ in formats:
            match = format_.match(text, begin.start(), end)
            while match and (fresh := pseudonym(kind, match[0], key)) is None:
                # The last group of digits may belong to another number.
                match = format_.match(text, match.start(), match.start() + max(match[0].rfind(" "), match[0].rfind("-"), 0))
            if match:
                start = match.end()
                yield match.start(), start, kind, fresh
                break


def pseudonymize(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with pseudonyms, and kind, start and end of each value replaced."""
    if "@" not in text and not re.search(r"\d", text):
        return text, []
    values = list(_values(text, 0, len(text), key, PATTERN, FORMATS))
    gaps = zip([0, *(value[1] for value in values)], [*(value[0] for value in values), len(text)])
    values += [value for start, end in gaps for value in _values(text, start, end, key, LOOSE_CARD, [("card", LOOSE_CARD)])]
    spans, parts, done = [], [], 0
    for start, end, kind, fresh in sorted(values):
        spans.append((kind, start, end))
        parts += [text[done:start], fresh]
        done = end
    return "".join([*parts, text[done:]]), spans


def pseudonymize_documents(docs: DataFrame, key: bytes) -> DataFrame:
    """doc_id, text with pseudonyms, and `replaced`: kind, start and end of each replaced value in the old text.

    Offsets count code points; all formats but the number of digits in IPv4
    addresses keep their length. Invalid numbers and dates stay as they are. Null
    texts stay null with nothing replaced. Repeated rows are treated alike; other
    columns are ignored.
    """
    schema = "doc_id long, text string, replaced array<struct<kind: string, start: int, end: int>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, 1024):
                part = batch.slice(offset, 1024)
                done = [(None, []) if text is None else pseudonymize(text, key) for text in part.column(1).to_pylist()]
                spans = [[dict(zip(("kind", "start", "end"), span)) for span in spans] for _, spans in done]
                yield pa.record_batch({"doc_id": part.column(0), "text": pa.array([text for text, _ in done], pa.string()), "replaced": pa.array(spans, kind)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(replace, schema)


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced, and how many values of each kind.

    The key comes from the setting `spark.clickflow.pseudonymKey`. Without it a
    public one is used, which links values but protects nobody.
    """
    key = spark.conf.get(KEY_SETTING, "public").encode()
    done = pseudonymize_documents(table(spark, tables_dir, "documents"), key)
    kinds = F.col("replaced.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).alias(f"n_{kind}") for kind in KINDS]
    return done.select("doc_id", "text", *counts)
