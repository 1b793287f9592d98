from pyspark.sql import functions as F

from placeweave import schemas
from placeweave.plans.matching import _held_pieces, closest_places, learned_share, match_place_names, name_key, place_names
from placeweave.plans.reports import division_place_link
from placeweave.sources.tables import read_table


def test_name_key_folds_accents_kind_words_and_punctuation(spark):
    df = spark.createDataFrame([("São Tomé City",), ("Sao Tome",), ("Saint-Éloi  town",), ("city",), ("",)], "n string")
    got = [r[0] for r in df.select(name_key(F.col("n"))).collect()]
    assert got == ["saotome", "saotome", "sainteloi", "city", None]


def test_matcher_finds_every_exact_slug_link(spark, data_root):
    root = f"{data_root}/sf0.01"
    exact = {(r["ocd_id"], r["geonameid"]) for r in division_place_link(spark, root).collect() if r["geonameid"] is not None}
    got = {(r["ocd_id"], r["geonameid"]) for r in match_place_names(
        read_table(spark, root, "division_ids"), read_table(spark, root, "geo_places")).collect()}
    assert exact and exact <= got


def test_matcher_tolerates_accents_suffixes_and_spelling(spark):
    # Made-up division ids and places for the test.
    ids = spark.createDataFrame(
        [
            ("ocd-division/country:us/state:zz/place:sao_tome", "São Tomé city"),
            ("ocd-division/country:us/state:zz/place:grenvile", None),
            ("ocd-division/country:us/state:zz/place:nowhere", "Nowhere"),
        ],
        schemas.DIVISION_IDS,
    )
    names = schemas.GEO_PLACES.fieldNames()

    def place(gid, name, ascii_name, alternates=None):
        row = dict.fromkeys(names)
        row.update(geonameid=gid, name=name, asciiname=ascii_name, alternatenames=alternates, country_code="US", admin1_code="ZZ")
        return tuple(row[n] for n in names)

    places = spark.createDataFrame(
        [place(1, "São Tomé", "Sao Tome"), place(2, "Greenville", "Greenville"), place(3, "Elsewhere", "Elsewhere")],
        schemas.GEO_PLACES,
    )
    got = {r["ocd_id"].rsplit(":", 1)[1]: (r["geonameid"], r["method"]) for r in match_place_names(ids, places).collect()}
    assert got == {"sao_tome": (1, "exact"), "grenvile": (2, "fuzzy"), "nowhere": (None, None)}


def test_reviewed_names_meet_their_places(spark, data_root):
    root = f"{data_root}/sf0.1"
    pairs, places = read_table(spark, root, "division_name_pairs"), read_table(spark, root, "geo_places")
    share = learned_share(pairs.where("pair_id % 2 = 0"), places)
    held_out = pairs.where("pair_id % 2 = 1 and geonameid is not null")
    names = held_out.select(F.col("pair_id").alias("name_id"), F.col("state_code").alias("state"), name_key(F.col("division_name")).alias("key"))
    found = closest_places(names, place_names(places), share).join(held_out.withColumnRenamed("pair_id", "name_id"), ["name_id", "geonameid"])
    assert found.select("name_id").distinct().count() >= 0.95 * held_out.count()


def test_kind_words_in_front_and_early_typing_errors_match(spark):
    # Made-up names for the test.
    names = spark.createDataFrame([(1, "Village of Greenville"), (2, "Rgeenville"), (3, "Greenville (city)")], "name_id long, name string")
    names = names.select("name_id", F.lit("ZZ").alias("state"), name_key(F.col("name")).alias("key"))
    known = spark.createDataFrame([(7, "ZZ", "Greenville", "greenville")], "geonameid long, state string, place_name string, key string")
    assert {(r["name_id"], r["distance"]) for r in closest_places(names, known, 0.25).collect()} == {(1, 0), (2, 2), (3, 0)}


def test_places_of_one_name_give_its_pieces_once(spark):
    known = spark.createDataFrame([("ZZ", "abcd", 1), ("ZZ", "abcd", 2), ("YY", "abcd", 3)], "state string, pkey string, geonameid long")
    pieces = _held_pieces(known)
    assert pieces.columns == ["state", "pkey", "at", "piece"]
    assert pieces.count() == pieces.distinct().count() == 2 * (4 + 3 + 2)
