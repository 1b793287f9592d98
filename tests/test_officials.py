import json

import pytest
from pyspark.sql import functions as F

import civic_oracle
from placeweave.operators.responses import classify_lines

# Made-up response for the test: three officials, two offices, two divisions.
EXAMPLE = json.dumps({
    "divisions": {
        "ocd-division/country:us/state:zz/county:elm": {"name": "Elm County", "officeIndices": [0]},
        "ocd-division/country:us/state:zz": {"name": "Zed", "officeIndices": [1]},
    },
    "offices": [
        {"name": "Clerk", "divisionId": "ocd-division/country:us/state:zz/county:elm", "officialIndices": [0]},
        {"name": "Auditor", "divisionId": "ocd-division/country:us/state:zz", "officialIndices": [0, 1]},
    ],
    "officials": [
        {"name": "A. One", "party": "Blue", "phones": ["555-0100", "555-0101"],
         "channels": [{"type": "Twitter", "id": "one"}, {"type": "Twitter", "id": "uno"}]},
        {"name": "B. Two", "channels": [{"type": "twitter", "id": "two"}]},
        {"name": "C. Three"},
    ],
})

OK_DIV = '{"ocd-division/country:us/state:zz": {"name": "Zed"}}'
# Made-up archive lines, one per rule.
LINES = [
    ("", "not_json"),
    ('{"divisions": {"a', "not_json"),
    ("[1, 2]", "not_json"),
    ('{"error": {"code": 500}}', "no_divisions"),
    (f'{{"divisions": {OK_DIV}, "officials": []}}', "no_offices"),
    (f'{{"divisions": {OK_DIV}, "offices": []}}', "no_officials"),
    ('{"divisions": {}, "offices": [], "officials": []}', "empty_divisions"),
    (f'{{"divisions": {OK_DIV}, "offices": [{{"name": "x", "officialIndices": ["0"]}}], "officials": [{{"name": "a"}}]}}', "bad_type"),
    (f'{{"divisions": {OK_DIV}, "offices": [], "officials": [null]}}', "null_official"),
    ('{"divisions": {"ocd-division/state:zz": {"name": "Zed"}}, "offices": [], "officials": []}', "no_country"),
    (f'{{"divisions": {OK_DIV}, "offices": [], "officials": [{{"name": "a"}}], "etag": "x"}}', None),
]


def test_reject_reasons_in_order(spark):
    df = spark.createDataFrame([(v,) for v, _ in LINES], "value string")
    got = [r["reason"] for r in classify_lines(df).collect()]
    assert got == [r for _, r in LINES]
    assert [civic_oracle.reason(v) for v, _ in LINES] == [r for _, r in LINES]


def test_text_fields_of_another_type_make_a_line_unusable(spark):
    # Officials made up for this test.
    good = [{"name": "A", "party": None, "phones": [], "urls": ["u", None]}, {"channels": [{"type": "Twitter", "id": "a"}, None]}]
    bad = [{"name": 123}, {"phones": [5]}, {"phones": ["1", 5]}, {"phones": "1"}, {"party": {"a": 1}}, {"channels": [{"type": "Twitter", "id": 7}]}]
    lines = [json.dumps({"divisions": {"country:us": {}}, "offices": [], "officials": [o]}) for o in good + bad]
    lines.append('{"divisions": {"country:us": {"name": true}}, "offices": [], "officials": []}')
    lines.append('{"divisions": {"country:us": null}, "offices": [{"name": 1.5}], "officials": []}')
    found = classify_lines(spark.createDataFrame([(x,) for x in lines], "value string"))
    assert [r["reason"] for r in found.collect()] == [None] * 2 + ["bad_type"] * 8
    assert [civic_oracle.reason(x) for x in lines] == [None] * 2 + ["bad_type"] * 8
