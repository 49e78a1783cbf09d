"""Column expressions that classify and parse raw NDJSON lines.

A landed line is *blank* when nothing but white space is left after trimming,
an *object* when the trimmed text is exactly one RFC 8259 JSON object, and a
reject otherwise: ``not_object`` for valid JSON that is not an object (a
number, ``null``, an array ...) and ``not_json`` for everything else (broken,
truncated, single-quoted, several values on one line).

Everything here is a built-in Spark expression, so line classification runs
inside whole-stage code generation. Strictness comes from two checks:

* ``from_json`` with single quotes, unquoted control characters and NaN
  literals disabled, and a corrupt-record column that flags any syntax error
  inside the first JSON value;
* ``json_array_length`` over the text wrapped as ``[text]`` and ``[text,0]``:
  the first must hold exactly one element and the second exactly two, which
  holds only when nothing follows the first value (``{}{}`` or ``{...} x``
  fail).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space removed around a line before it is judged: the characters
# Python's str.strip() removes (ASCII white space, the information separators
# 0x1C-0x1F, NEL, NBSP and the Unicode space separators).
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")

CORRUPT = "_corrupt_record"

# Strict JSON reading options for from_json.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

#: A code point that Unicode keeps out of texts; tells apart what a JSON reader gives as plain text.
MARK = "\ufdd0"

# Possessive quantifiers: no part of a long line is tried twice.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# Short numbers that a reader gives back as written, and a key before any other number or an array.
_SHORT = r"(?:(?!-?0[0-9])-?[0-9]{1,18}|-?[1-9][0-9]{0,6}\.(?:0|[0-9]{0,7}[1-9])|-?0\.(?:0|[1-9]|[0-9]{0,7}[1-9](?<!0\.00[0-9]{0,7})))"
_REWRITTEN = rf'"\s*+:\s*+(?:\[|(?!{_SHORT}\s*+[,}}])-?[0-9])'
# A string again, in the form that is matched fastest where no match is looked for further on.
_WHOLE_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
# An object without inner objects, arrays and long numbers, up to the end of the text.
_FLAT = rf'\A\{{\s*+(?:{_WHOLE_STRING}\s*+:\s*+(?:{_WHOLE_STRING}|{_SHORT}(?=\s*+[,}}])|true|false|null)\s*+,?+\s*+)*+\}}\z'

LINE_KINDS = ["blank", "object", "not_object", "not_json"]


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), 0)


def trim_ws(line: Column) -> Column:
    """The line without leading and trailing white space (carriage returns included)."""
    # Trimming looks at every character; most lines need none.
    return F.when(line.startswith("{") & line.endswith("}"), line).otherwise(F.btrim(line, F.lit(WHITESPACE)))


def is_blank(line: Column) -> Column:
    return trim_ws(line) == F.lit("")


def one_value(trimmed: Column) -> Column:
    """True when the text is exactly one JSON value, with nothing after it."""
    n1 = F.json_array_length(F.concat(F.lit("["), trimmed, F.lit("]")))
    n2 = F.json_array_length(F.concat(F.lit("["), trimmed, F.lit(",0]")))
    return F.coalesce((n1 == 1) & (n2 == 2), F.lit(False))


def is_flat(trimmed: Column) -> Column:
    """True when the text can only be one object of strings, short numbers, booleans and nulls, or broken JSON.

    If a strict reader accepts such a text, nothing follows the object, and its
    numbers are read as written. So it needs neither :func:`one_value` nor marks.
    """
    return trimmed.rlike(_FLAT)


def text_schema(fields: list[str]) -> T.StructType:
    """Struct over the given JSON keys, read as text, plus the corrupt-record column."""
    return T.StructType([T.StructField(f, T.StringType()) for f in [*fields, CORRUPT]])


def parse_object(trimmed: Column, fields: list[str], flat: Column | None = None) -> Column:
    """Struct of the given top-level keys as text (exact key match, escapes decoded).

    A JSON string gives its decoded value, an absent key or ``null`` gives NULL.
    Other values give their JSON text, in which numbers may be marked: read fields
    with :func:`exact_text`. ``_corrupt_record`` is set when the first value of
    the text is not strict JSON. ``flat`` is :func:`is_flat` of the text, if known.
    """
    quoted = _quote_numbers(trimmed)
    text = quoted if flat is None else F.when(flat, trimmed).otherwise(quoted)
    return F.from_json(text, text_schema(fields), STRICT_JSON_OPTIONS)


def _quote_numbers(text: Column) -> Column:
    """The text with each number outside strings turned into a marked string.

    JSON readers rewrite numbers (29.90 becomes 29.9, 1e2 becomes 100.0) but not
    strings. Only well-formed numbers before a comma or closing bracket are
    quoted, where a string may stand as well, so broken JSON stays broken. Lines
    whose numbers readers give back unchanged are left as they are.
    """
    return F.when(~text.rlike(_REWRITTEN), text).otherwise(F.regexp_replace(text, rf'\G((?:[^"0-9-]++|{_STRING})*+)({_NUMBER})(?=\s*+[,\]}}])', f'$1"{MARK}$2"'))


def exact_text(value: Column) -> Column:
    """A field of :func:`parse_object` with its numbers as they were written."""
    nested = F.regexp_replace(value, f'"{MARK}([^"]*)"', "$1")
    return (F.when(~value.contains(MARK), value)
            .when(value.startswith(MARK), F.substring(value, 2, 1 << 30)).otherwise(nested))


def marked_strings(text: Column) -> Column:
    """The text with a mark at the start of each string that is the value of a key."""
    value = _STRING[1:]
    return F.regexp_replace(text, rf'\G((?:[^"]++|{_STRING}(?!\s*+:\s*+"))*+{_STRING}\s*+:\s*+")({value})', f"$1{MARK}$2")


def joined_objects(trimmed: Column) -> Column:
    """The JSON objects of a text that is two or more of them in a row, else an empty array.

    Inside valid JSON a comma must part an object from the next, so a closing brace
    followed by an opening one, outside strings, stands between two whole objects.
    """
    space = f"[{WHITESPACE}]*+"
    marked = F.regexp_replace(trimmed, rf'\G((?:[^"}}]++|{_STRING}|}}(?!{space}\{{))*+}}){space}(?=\{{)', f"$1{MARK}")
    whole = lambda part: line_kind(part, parse_object(part, ["event_id"])) == "object"
    return once(F.split(marked, MARK), lambda parts: F.when((F.size(parts) > 1) & F.forall(parts, whole), parts).otherwise(F.array().cast("array<string>")))


def string_field(trimmed: Column, field: str) -> Column:
    """The value of a top-level key when it is a JSON string, else NULL."""
    value = F.from_json(marked_strings(trimmed), T.StructType([T.StructField(field, T.StringType())]))[field]
    return F.when(value.startswith(MARK), F.substring(value, 2, 1 << 30))


def strict_value_ok(trimmed: Column) -> Column:
    """True when the text, taken as one JSON value of any kind, is strict JSON."""
    wrapped = F.concat(F.lit('{"v":'), trimmed, F.lit("}"))
    parsed = F.from_json(wrapped, text_schema(["v"]), STRICT_JSON_OPTIONS)
    return parsed[CORRUPT].isNull()


def line_kind(trimmed: Column, parsed: Column) -> Column:
    """One of ``blank``, ``object``, ``not_object``, ``not_json`` for a trimmed line.

    ``parsed`` is :func:`parse_object` over the same trimmed text.
    """
    return line_kind_from(trimmed, parsed, one_value(trimmed))


def line_kind_from(trimmed: Column, parsed: Column, one: Column) -> Column:
    """:func:`line_kind` from already computed parts (``one`` is :func:`one_value`)."""
    return (
        F.when(trimmed == F.lit(""), F.lit("blank"))
        .when(trimmed.startswith("{") & one & parsed[CORRUPT].isNull(), F.lit("object"))
        .when(~trimmed.startswith("{") & one & strict_value_ok(trimmed), F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )


def json_type(value: Column) -> Column:
    """JSON type name of a value read as text from :func:`marked_strings`."""
    first = F.substring(value, 1, 1)
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(first == MARK, F.lit("string"))
        .when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def json_type_of_variant(v: Column) -> Column:
    """JSON type name of a variant value: array, boolean, null, number, object or string."""
    s = F.schema_of_variant(v)
    return (
        F.when(F.is_variant_null(v), F.lit("null"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "STRING", F.lit("string"))
        .otherwise(F.lit("number"))
    )


def key_types(text: Column) -> Column:
    """Map of the top-level keys of a JSON object to the JSON types of their values.

    Variants tell types fastest, but refuse an object that repeats a key at any
    depth; such lines are read as text.
    """
    variants = F.from_json(text, "map<string,variant>")
    texts = F.from_json(marked_strings(text), "map<string,string>")
    return F.coalesce(F.transform_values(variants, lambda _, v: json_type_of_variant(v)),
                      F.transform_values(texts, lambda _, v: json_type(v)))
