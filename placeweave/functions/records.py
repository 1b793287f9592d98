"""Whole-record codecs: JSON records and URL-encoded ``key=value`` records.

All are column expressions, so a table of any size is encoded or decoded
inside the JVM, one row at a time within each task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placeweave.functions.text import form_decode, form_encode

ISO_DATE = "yyyy-MM-dd"
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def one_json_value(text: Column | str) -> Column:
    """Whether the text is one JSON value with nothing but white space around it.

    Spark's JSON functions ignore what follows the first value.  The text is
    put into a list before its own hash, which it cannot hold itself, so the
    hash is the second item only after a single whole value.
    """
    own = F.xxhash64(_col(text)).cast("string")
    second = F.get_json_object(F.concat(F.lit("["), _col(text), F.lit(","), own, F.lit("]")), "$[1]")
    return F.coalesce(second == own, F.lit(False))


# A number outside strings, with what lies between it and the number before.
_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?![0-9.eE+-]|\s*+:)"
)
# A number that may not be in its shortest form, between the marks that canonical_json puts around it.
_MARKED_NUMBER = r"[0-9A-F]{1,16}#([0-9-][^#\"]*[.eE][^#\"]*|-0)#"
# Escapes of a character in two halves, and of a half alone, after any escaped backslashes.
_HIGH, _LOW = r"\\u[dD][89abAB][0-9a-fA-F]{2}", r"\\u[dD][c-fC-F][0-9a-fA-F]{2}"
_ESCAPED = r"(?<!\\)((?:\\\\)*+)"
_WHOLE_PAIR = f"{_ESCAPED}({_HIGH}{_LOW})"
_HALF = f"{_ESCAPED}\\\\(?:(?={_HIGH[2:]}(?!{_LOW}))|(?<!{_HIGH}\\\\)(?={_LOW[2:]}))"
# What a variant may change: numbers with a fraction, an exponent, many digits or a negative zero, and characters that
# sort otherwise in bytes.  Some strings look like it too, which costs time and nothing else.
_DELICATE = [r"[0-9](?:\.[0-9]|[eE][+-]?[0-9]|[0-9]{15})", r"-0(?![0-9])", r"\\u[dDeEfF]", r"[\x{E000}-\x{10FFFF}]"]
# Written with an exponent beyond so many zeros.
_MOST_ZEROS = 400


def _shortest_number(text: Column) -> Column:
    """A JSON number as a plain decimal without needless zeros; very large or small ones keep an exponent."""
    parts = [F.regexp_extract(text, r"^(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?$", k) for k in range(1, 5)]
    sign, whole, fraction, exponent = parts
    digits = F.ltrim(F.concat(whole, fraction), F.lit("0"))
    kept = F.rtrim(digits, F.lit("0"))
    power = F.coalesce(exponent.try_cast("bigint"), F.lit(0)) - F.length(fraction) + F.length(digits) - F.length(kept)
    places = -power
    plain = (
        F.when(F.abs(power) > _MOST_ZEROS, F.concat(kept, F.lit("e"), power.cast("string")))
        .when(power >= 0, F.concat(kept, F.repeat(F.lit("0"), power.cast("int"))))
        .when(places < F.length(kept), F.concat(
            F.left(kept, F.length(kept) - places.cast("int")), F.lit("."), F.right(kept, places.cast("int"))
        ))
        .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), (places - F.length(kept)).cast("int")), kept))
    )
    too_long = (exponent != "") & exponent.try_cast("bigint").isNull()
    return F.when(too_long, text).when(kept == "", F.lit("0")).otherwise(F.concat(sign, plain))


def canonical_json(text: Column | str) -> Column:
    """The same JSON value in one form: no blanks, keys in byte order, numbers with all their digits.

    Whole numbers have neither fraction nor exponent, other than very large
    ones.  Null for text that is not one JSON value or repeats a key.

    A variant sorts the keys, but would round some numbers.  In texts that may
    have such, numbers pass through it as strings.
    """
    value = _col(text)
    found = F.when(reduce(or_, map(value.rlike, _DELICATE)), _exact_json(value)).otherwise(F.to_json(F.try_parse_json(value)))
    return F.when(one_json_value(value), found)


def _exact_json(value: Column) -> Column:
    """:func:`canonical_json` of one JSON value, whose numbers stand as strings between marks made of its own hash."""
    mark = F.hex(F.xxhash64(value))
    # Characters beyond the basic plane sort last in bytes, but not in a variant; a last character before them mends it.
    halves = F.when(value.rlike(_HIGH + "|" + _LOW), F.regexp_replace(
        F.regexp_replace(value, F.lit(_HALF), F.concat(F.lit("$1"), mark, F.lit("~"))), F.lit(_WHOLE_PAIR), F.lit("$1\uffff$2")
    )).otherwise(value)
    ordered = F.regexp_replace(halves, r"([\x{10000}-\x{10FFFF}])", "\uffff$1")
    quoted = F.concat(F.lit('$1"'), mark, F.lit("#$2#"), mark, F.lit('"'))
    parsed = F.to_json(F.try_parse_json(F.regexp_replace(ordered, F.lit(_NUMBER), quoted)))
    odd = F.array_distinct(F.regexp_extract_all(parsed, F.lit(_MARKED_NUMBER), F.lit(1)))
    shortened = F.aggregate(odd, parsed, lambda done, number: F.replace(
        done, F.concat(mark, F.lit("#"), number, F.lit("#")), F.concat(mark, F.lit("#"), _shortest_number(number), F.lit("#"))
    ))
    bare = F.replace(F.replace(shortened, F.concat(F.lit('"'), mark, F.lit("#")), F.lit("")), F.concat(F.lit("#"), mark, F.lit('"')), F.lit(""))
    whole = F.replace(bare, F.concat(mark, F.lit("~")), F.lit("\\"))
    return F.regexp_replace(whole, r"\x{FFFF}(?=[\x{10000}-\x{10FFFF}])", "")


def export_json_records(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One-line JSON object of the row: every column by name, nulls omitted, ISO-8601 dates."""
    columns = columns or df.columns
    return F.to_json(
        F.struct(*[F.col(c) for c in columns]),
        {"dateFormat": ISO_DATE, "timestampFormat": ISO_TIMESTAMP, "ignoreNullFields": "true"},
    )


def ingest_json_records(df: DataFrame, column: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Typed columns from a column of JSON records, and the lines that are not JSON objects.

    Unknown fields are ignored and dates are ISO-8601.  Returns
    ``(rows, rejects)``; ``rejects`` holds the other columns and the raw text.
    Input columns named like a declared field give way to the parsed field.
    """
    keep = [c for c in df.columns if c != column and c not in schema.fieldNames()]
    parsed = F.from_json(F.col(column), schema, {"dateFormat": ISO_DATE, "timestampFormat": ISO_TIMESTAMP})
    is_object = F.json_object_keys(F.col(column)).isNotNull() & one_json_value(column)
    flagged = df.withColumn("__is_object", is_object)
    rows = flagged.select(
        *keep, F.explode(F.when(F.col("__is_object"), F.array(parsed))).alias("__r")
    ).select(*keep, "__r.*")
    rejects = flagged.select(*keep, F.explode(F.when(~F.col("__is_object"), F.array(F.col(column)))).alias(column))
    return rows, rejects


def export_urlencoded_records(df: DataFrame, columns: list[str] | None = None) -> Column:
    """``name=value`` pairs of the non-null columns, in column order, joined by ``&``.

    Values are form-encoded from UTF-8; nothing is trimmed.  Dates use
    ISO-8601.
    """
    columns = columns or df.columns
    pairs = []
    for c in columns:
        dtype = df.schema[c].dataType.simpleString()
        text = F.date_format(F.col(c), ISO_TIMESTAMP) if dtype == "timestamp" else F.col(c).cast("string")
        pairs.append(F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c}="), form_encode(text))))
    return F.concat_ws("&", *pairs)


def _pairs(text: Column) -> Column:
    """``array<struct<k, v>>`` of the decoded pairs of a URL-encoded record, in order."""

    def pair(p: Column) -> Column:
        has_eq = F.instr(p, "=") > 0
        key = F.when(has_eq, F.substring_index(p, "=", 1)).otherwise(p)
        val = F.when(has_eq, F.substr(p, F.instr(p, "=") + 1))
        return F.struct(form_decode(key).alias("k"), form_decode(val).alias("v"))

    return F.transform(F.split(text, "&"), pair)


def urlencoded_field(text: Column | str, name: str) -> Column:
    """The decoded value of the first pair named ``name``; null when missing or undecodable."""
    matches = F.filter(_pairs(_col(text)), lambda kv: kv["k"] == F.lit(name))
    return F.get(matches, 0)["v"]


def ingest_urlencoded_records(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Typed columns from a column of URL-encoded records.

    The first occurrence of a repeated key wins, unknown keys are ignored, and
    a value that fails to decode or to cast gives null.
    """
    keep = [c for c in df.columns if c != column]
    pairs = df.select(*keep, _pairs(F.col(column)).alias("__pairs"))
    fields = [_first_value(F.col("__pairs"), f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    return pairs.select(*keep, *fields)


def _first_value(pairs: Column, name: str) -> Column:
    """The value of the first pair whose key is ``name``."""
    return F.get(F.filter(pairs, lambda kv: kv["k"] == F.lit(name)), 0)["v"]


def parse_urlencoded_args(text: str) -> dict[str, str]:
    """Command-line arguments given as ``k=v&k=v`` text; the first of a repeated key wins."""
    out: dict[str, str] = {}
    for part in text.split("&"):
        if not part:
            continue
        key, _, val = part.partition("=")
        key = unquote_plus(key)
        if key not in out:
            out[key] = unquote_plus(val)
    return out
