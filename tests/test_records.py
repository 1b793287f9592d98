import json

import pytest
from pyspark.sql import functions as F

from placeweave.functions.records import export_urlencoded_records, one_json_value
from placeweave.operators.responses import archived_division_ids, classify_lines
from placeweave.plans.civic import compact_json_lines, reencode_responses
from placeweave.plans.records import ingest_address_records, ingest_place_records, json_records_export, urlencoded_export
from placeweave.sources.tables import read_table


def test_json_records_round_trip_the_places(spark, odd):
    places = read_table(spark, odd, "geo_places")
    lines = json_records_export(spark, odd)
    rows, rejects = ingest_place_records(lines)
    expected = places.select("geonameid", "name", "population", "latitude", "modification_date")
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    assert rejects.count() == 0
    first = json.loads(lines.first()["value"])
    assert list(first)[0] == "geonameid"


def test_json_ingest_rejects_non_objects(spark):
    df = spark.createDataFrame([('{"geonameid": 1, "x": 2}',), ("[1]",), ('{"geo',), ("",)], "value string")
    rows, rejects = ingest_place_records(df)
    assert [r["geonameid"] for r in rows.collect()] == [1]
    assert rejects.count() == 3


def test_urlencoded_round_trip_with_extra_keys(spark, odd):
    addresses = read_table(spark, odd, "lookup_addresses")
    lines = urlencoded_export(spark, odd).select(F.concat("value", F.lit("&zz=1&city=Other")).alias("value"))
    got = ingest_address_records(lines)
    # A null city is left out of the export, so the appended city is then
    # the first occurrence of the key and wins.
    expected = addresses.select("address_id", "line1", F.coalesce("city", F.lit("Other")).alias("city"), "state", "zip")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_urlencoded_export_escapes_line_breaks(spark):
    # Made-up address for the test.
    df = spark.createDataFrame([(1, "1 A St\r\n& Co", None)], "address_id bigint, line1 string, city string")
    assert df.select(export_urlencoded_records(df)).first()[0] == "address_id=1&line1=1+A+St%0D%0A%26+Co"


def test_text_after_a_json_value_is_not_json(spark):
    # Lines made up for this test; only the first two are one JSON value.
    texts = ['{"a": [1, {"b": "]"}]}', ' 5 ', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1}, 2', '{"a":1}]', '{"a":1}, 5] x', '{"a":1', "", " ", None]
    lines = spark.createDataFrame([(t,) for t in texts], "value string")
    assert [r[0] for r in lines.select(one_json_value("value")).collect()] == [True, True] + [False] * 9
    assert [r[0] for r in compact_json_lines(lines).collect()] == ['{"a":[1,{"b":"]"}]}', "5"] + [None] * 9
    usable = '{"divisions": {"country:us": {}}, "offices": [], "officials": []}'
    lines = spark.createDataFrame([(usable,), (usable + " x",)], "value string")
    assert [r["reason"] for r in classify_lines(lines).collect()] == [None, "not_json"]
    assert archived_division_ids(lines).count() == 1


def test_compact_json_is_idempotent_and_ignores_key_order(spark):
    df = spark.createDataFrame(
        [('{"b": 1, "a": {"d": [1, 2], "c": "é"}}',), ('{"a": {"c": "é", "d": [1,2]}, "b": 1}',), ('{"a":1,"a":2}',), ("",), ("{bad",)],
        "value string",
    )
    once = [r["value"] for r in compact_json_lines(df).collect()]
    assert once[0] == once[1] == '{"a":{"c":"é","d":[1,2]},"b":1}'
    assert once[2:] == [None, None, None]
    twice = [r["value"] for r in compact_json_lines(compact_json_lines(df)).collect()]
    assert twice == once


def test_compact_json_keeps_every_digit_and_sorts_keys_by_bytes(spark):
    # Lines made up for this test.
    long = "123456789012345678901234567890123456789012345"
    texts = {
        "[1e3, 1.50, -0.0, 12.0, 25e-4, -1E+2]": "[1000,1.5,0,12,0.0025,-100]",
        long: long,
        "1e999999999": "1e999999999",
        '{"\U0001f600": 1, "\uff21": 2}': '{"\uff21":2,"\U0001f600":1}',
        '["\\ud800", "\\u00e9\\n"]': '["\\ud800","é\\n"]',
        "[NaN]": None,
        "[01]": None, "[1.]": None, "[+1]": None, "[-]": None, "{1: 2}": None, "[1 2]": None, '["a" 1]': None,
        '{"1": "2.50", "b\\"1.0": [-0, 0.5e1, 10, 1e-500, 1200e500, true, null, "-0"]}':
            '{"1":"2.50","b\\"1.0":[0,5,10,1e-500,12e502,true,null,"-0"]}',
        '{"\\ud83d\\ude00": 1, "\uff21": 2, "\\\\ud800": "\\ude00\\ud83d"}': '{"\\\\ud800":"\\ude00\\ud83d","\uff21":2,"\U0001f600":1}',
    }
    lines = spark.createDataFrame([(t,) for t in texts], "value string")
    once = compact_json_lines(lines)
    assert [r[0] for r in once.collect()] == list(texts.values())
    assert [r[0] for r in compact_json_lines(once).collect()] == list(texts.values())


def test_reencode_keeps_declared_fields_and_is_stable(spark, sf0001):
    from placeweave import schemas

    lines = read_table(spark, sf0001, "response_archive").select("value")
    once = reencode_responses(lines)
    twice = reencode_responses(once)
    assert sorted(r["value"] for r in once.collect()) == sorted(r["value"] for r in twice.collect())
    decoded_in = lines.select(F.from_json("value", schemas.RESPONSE_DDL).alias("d")).where(
        F.col("d.divisions").isNotNull()
    )
    assert once.count() >= decoded_in.count()
    assert all("etag" not in r["value"] for r in once.collect())
