import pytest
from pyspark.sql import functions as F

from placeweave import schemas
from placeweave.operators.responses import encode_responses
from placeweave.sources.files import scan_csv_inferred, scan_tsv_inferred
from placeweave.sources.tables import read_table


def test_inferred_scans_keep_na_as_text(spark, tmp_folder):
    with open(f"{tmp_folder}/continents.csv", "w") as fh:
        fh.write("Code,Name\nNA,North America\nEU,Europe \n")
    with open(f"{tmp_folder}/countries.tsv", "w") as fh:
        fh.write("ISO\tISO-Numeric\tPopulation\nNA\t516\t\nUS\t840\t331000000\n")
    continents = scan_csv_inferred(spark, f"{tmp_folder}/continents.csv")
    assert sorted(tuple(r) for r in continents.collect()) == [("EU", "Europe "), ("NA", "North America")]
    countries = scan_tsv_inferred(spark, f"{tmp_folder}/countries.tsv")
    assert countries.columns == ["ISO", "ISO-Numeric", "Population"]
    assert sorted(tuple(r) for r in countries.collect()) == [("NA", 516, None), ("US", 840, 331000000)]


def test_encoded_responses_decode_to_the_same_record(spark, sf0001):
    lines = read_table(spark, sf0001, "response_archive").select("value")
    docs = lines.select(F.from_json("value", schemas.RESPONSE_DDL).alias("doc")).where(F.col("doc.divisions").isNotNull())
    encoded = encode_responses(docs)
    again = encoded.select(F.from_json("value", schemas.RESPONSE_DDL).alias("doc"))
    assert sorted(map(str, docs.collect())) == sorted(map(str, again.collect()))


def test_empty_object_gives_no_ids_and_unknown_fields_are_accepted(spark):
    from placeweave.operators.responses import archived_division_ids, classify_lines

    lines = spark.createDataFrame(
        [("{}",), ('{"divisions": {"ocd-division/country:us": {"name": "U"}}, "offices": [], "officials": [], "etag": "x"}',)],
        "value string",
    )
    assert [r["id"] for r in archived_division_ids(lines).collect()] == ["ocd-division/country:us"]
    assert [r["reason"] for r in classify_lines(lines).collect()] == ["no_divisions", None]
