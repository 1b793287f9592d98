from pyspark.sql import functions as F

from placeweave.functions.codes import code_leaf, code_prefix, digits_to_int, dotted_key
from placeweave.functions.contacts import channel_id, list_to_text
from placeweave.functions.divisions import parse_division_id
from placeweave.functions.records import ingest_urlencoded_records, parse_urlencoded_args
from placeweave.functions.text import (
    form_encode,
    form_encode_text,
    register_sql_functions,
    strip_all_line_endings,
    strip_line_endings,
)
from placeweave.schemas import ddl


def one(spark, expr_col, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr_col).collect()]


def test_digits_to_int_keeps_only_ascii_digit_codes(spark):
    got = one(spark, digits_to_int("c"), [("00501",), ("A1",), ("1.5",), ("12345-A",), ("",), (None,), ("99999999999",)], "c string")
    assert got == [501, None, None, None, None, None, None]


def test_code_parts(spark):
    df = spark.createDataFrame([("US.TX.453",), ("GB",), (None,)], "c string")
    got = df.select(code_prefix("c").alias("p"), code_leaf("c").alias("l")).collect()
    assert [tuple(r) for r in got] == [("US", "453"), ("GB", "GB"), (None, None)]


def test_dotted_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("US", "TX"), ("US", None)], "a string, b string")
    assert [r[0] for r in df.select(dotted_key("a", "b")).collect()] == ["US.TX", None]


def test_division_levels_follow_the_unanchored_rule(spark):
    ids = [
        ("ocd-division/country:us/state:ak/county:o~brien",),
        ("ocd-division/country:us/district:dc",),
        ("OCD-DIVISION/COUNTRY:US/STATE:AK",),
        ("ocd-division/country:us/state:tx/place:el_paso",),
        ("country:us/state:~x",),
    ]
    df = spark.createDataFrame(ids, "id string").select(parse_division_id("id").alias("p")).select("p.*")
    assert [tuple(r) for r in df.collect()] == [
        ("us", "ak", "o", None),
        ("us", None, None, None),
        (None, None, None, None),
        ("us", "tx", None, "el_paso"),
        ("us", None, None, None),
    ]


def test_channel_types_are_case_sensitive_and_first_wins(spark):
    df = spark.createDataFrame(
        [([("twitter", "a"), ("Twitter", "b"), ("Twitter", "c")],), ([],), (None,)],
        "ch array<struct<type:string, id:string>>",
    )
    assert [r[0] for r in df.select(channel_id(F.col("ch"), "Twitter")).collect()] == ["b", None, None]


def test_lists_render_as_text(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],), (None,)], "l array<string>")
    assert [r[0] for r in df.select(list_to_text(F.col("l"))).collect()] == ["[a, b]", "[]", "[]"]


def test_strip_line_endings_replaces_only_lf_cr_pairs(spark):
    data = [("a\n\rb",), ("a\r\nb",), (None,), ("",), ("a\nb",), ("x\n\r\n\ry",), (" pad ",)]
    got = one(spark, strip_line_endings("t"), data, "t string")
    assert got == ["a b", "a\r\nb", "", "", "a\nb", "x  y", " pad "]


def test_strip_all_line_endings_replaces_every_run(spark):
    data = [("a\r\nb",), ("a\n\n\rb",), (None,), ("a\rb",), (" pad ",)]
    got = one(spark, strip_all_line_endings("t"), data, "t string")
    assert got == ["a b", "a b", "", "a b", " pad "]
    assert all("\r" not in g and "\n" not in g for g in got)


def test_sql_function_matches_column_function(spark):
    register_sql_functions(spark)
    got = spark.sql("SELECT stripLineEndings(x) FROM VALUES ('a\\n\\rb'), (NULL) AS t(x)").collect()
    assert [r[0] for r in got] == ["a b", ""]


def test_form_encoding_rules(spark):
    got = one(spark, form_encode("t"), [("a b/c:d~e*f_g.h-i&",), ("é",)], "t string")
    assert got == ["a+b%2Fc%3Ad%7Ee*f_g.h-i%26", "%C3%A9"]
    assert form_encode_text("a b/c:d~e*f_g.h-i&") == got[0]


def test_urlencoded_first_key_wins_and_bad_escapes_are_null(spark):
    df = spark.createDataFrame([("a=1&a=2&b=x+y&c=%zz",)], "value string")
    out = ingest_urlencoded_records(df, "value", ddl("a int, b string, c string, d string")).collect()[0]
    assert tuple(out) == (1, "x y", None, None)
    assert parse_urlencoded_args("a=1&a=2&b=x+y") == {"a": "1", "b": "x y"}
