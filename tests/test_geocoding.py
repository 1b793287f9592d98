"""Nearest places and named cities, compared with plain searches over made-up rows and whole tables."""

import math
import random
import unicodedata

import pytest

from placeweave import schemas
from placeweave.operators import nearest as nearest_module
from placeweave.plans.geocoding import address_geocoding, geocode_cities, link_nearest_places, postal_nearest_place
from placeweave.sources.tables import read_table


def km(a, b, c, d):
    a, c, turn = math.radians(a), math.radians(c), math.radians((d - b + 180) % 360 - 180)
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin(turn / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def usable(lat, lon):
    return lat is not None and lon is not None and math.isfinite(lat) and math.isfinite(lon) and abs(lat) <= 90


def check_nearest(got, postals, places):
    """Every row has a place as near as the nearest one, which a search through all places finds."""
    by_country = {}
    for country, id_, lat, lon in places:
        if usable(lat, lon):
            by_country.setdefault(country, {})[id_] = (lat, lon)
    assert len(got) == len(postals)
    for country, lat, lon, id_, distance in got:
        known = by_country.get(country)
        if not known or not usable(lat, lon):
            assert id_ is None and distance is None
            continue
        least = min(km(lat, lon, *at) for at in known.values())
        assert distance == pytest.approx(least, rel=1e-9, abs=1e-6)
        assert km(lat, lon, *known[id_]) == pytest.approx(least, rel=1e-9, abs=1e-6)


def tables(spark, postals, places):
    return (
        spark.createDataFrame(postals, "country_code string, latitude double, longitude double"),
        spark.createDataFrame(places, "country_code string, geonameid long, latitude double, longitude double"),
    )


def test_nearest_places_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest_module.nearest, "__defaults__", (2,))  # so that small tables need many levels
    pick = random.Random(4)
    spread = [(pick.uniform(-90, 90), pick.uniform(-180, 180)) for _ in range(150)]
    crowd = [(10 + pick.random() / 1000, 179.9999 + pick.random() / 5000) for _ in range(150)]
    odd = [(90.0, 5.0), (-90.0, 77.0), (0.0, 180.0), (0.0, -180.0), (None, 1.0), (float("nan"), 1.0), (91.0, 0.0), (1.0, None)]
    places = [(pick.choice("AB"), k, *at) for k, at in enumerate([*spread, *crowd, *odd])]
    queries = [(pick.uniform(-90, 90), pick.uniform(-180, 400)) for _ in range(150)]
    queries += [(10.0, -179.99995), (10.0, 180.00005), *odd]
    postals = [(pick.choice(["A", "B", "b", None]), *at) for at in queries for _ in range(2)]
    got = link_nearest_places(*tables(spark, postals, places)).collect()
    check_nearest(got, postals, places)


def test_equal_distances_go_to_the_smallest_id(spark):
    places = [("A", 9, 0.0, 11.0), ("A", 3, 0.0, 9.0), ("A", 5, 0.0, 369.0), ("B", 2, 90.0, 10.0), ("B", 1, 90.0, -70.0)]
    postals = [("A", 0.0, 10.0), ("B", 80.0, 10.0), ("C", 0.0, 0.0)]
    got = {r[0]: r[3] for r in link_nearest_places(*tables(spark, postals, places)).collect()}
    assert got == {"A": 3, "B": 1, "C": None}


def test_whole_tables(spark, sf0001):
    postals = read_table(spark, sf0001, "postal_codes")
    places = read_table(spark, sf0001, "geo_places").select("country_code", "geonameid", "latitude", "longitude")
    got = link_nearest_places(postals, places).select("country_code", "latitude", "longitude", "geonameid", "distance_km").collect()
    check_nearest(got, postals.collect(), places.collect())
    assert postal_nearest_place(spark, sf0001).count() == postals.count()


def test_cities_match_but_for_case_accents_and_blanks(spark):
    place = {f: None for f in schemas.GEO_PLACES.fieldNames()}
    named = [
        (1, "Łódź", "Lodz", None, "US", "TX", 5), (2, "Águila", "x", "Eagle, Adler ,,", "US", "TX", None), (3, "eagle", "x", None, "US", "TX", 0),
        (4, "Eagle", "x", None, "US", "ME", 9), (5, "eagle", "x", None, "us", "TX", 99), (7, "EAGLE", "x", None, "US", "TX", 0),
    ]
    keys = ("geonameid", "name", "asciiname", "alternatenames", "country_code", "admin1_code", "population")
    places = spark.createDataFrame([tuple({**place, **dict(zip(keys, r))}.values()) for r in named], schemas.GEO_PLACES)
    cities = [" łódz\n", "lódz", "LODZ", "aguila", unicodedata.normalize("NFD", "ÁGUILA"), "EÁGLE", "adler", "", " ", None, "nowhere"]
    addresses = spark.createDataFrame([(k, c, "tx") for k, c in enumerate(cities)], "address_id long, city string, state string")
    got = {r["address_id"]: r["geonameid"] for r in geocode_cities(addresses, places).collect()}
    assert list(map(got.get, range(len(cities)))) == [1, 1, 1, 2, 2, 3, 2, None, None, None, None]


def test_whole_addresses(spark, data_root):
    root = f"{data_root}/sf0.1"  # smaller tables hold no city of an address

    def plain(text):
        parted = unicodedata.normalize("NFD", text or "")
        return "".join(c for c in parted if unicodedata.category(c) != "Mn").lower().strip()

    best = {}
    for p in read_table(spark, root, "geo_places").where("country_code = 'US'").collect():
        rank = (p["population"] is None, -(p["population"] or 0), p["geonameid"])
        for name in {plain(n) for n in (p["name"], p["asciiname"], *(p["alternatenames"] or "").split(","))} - {""}:
            key = (p["admin1_code"], name)
            best[key] = min(best.get(key, (rank, p)), (rank, p), key=lambda x: x[0])
    expected = []
    for a in read_table(spark, root, "lookup_addresses").collect():
        _, p = best.get(((a["state"] or "").upper(), plain(a["city"])), (None, None))
        expected.append((a["address_id"], *((p["geonameid"], p["latitude"], p["longitude"], p["admin2_code"]) if p else [None] * 4)))
    got = address_geocoding(spark, root).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert any(r["geonameid"] for r in got)


def test_levels_carry_positions_once(spark, monkeypatch):
    carried, save = [], nearest_module.save_table_observed
    monkeypatch.setattr(nearest_module, "save_table_observed", lambda df, *a, **k: carried.append(df.columns) or save(df, *a, **k))
    rows = spark.createDataFrame([("ZZ", 1.0, 2.0, 7)], "grp string, lat double, lon double, id long")
    assert nearest_module.nearest(rows.drop("id"), rows).first()["id"] == 7
    assert carried == [["point", "grp", "lat", "lon", "bound", "ix", "iy", "iz", "last"]]


def test_all_levels_are_compared_in_one_pass_over_the_places(spark):
    # Crowds of places with gaps between them end on different levels; one has no group.
    places = [("A", k // 40 * 20.0 + k % 40 / 10 ** (k // 40), 5.0, k) for k in range(120)] + [("A", 70.0, 5.0, 500), (None, 70.0, 5.0, 1)]
    places += [("A", lat, lon, k + 1000) for _, lat, lon, k in places[:120]]  # equal positions with larger ids
    points = [("A", 0.01, 5.0), ("A", 40.002, 5.0), ("A", 65.0, 5.0), ("A", 0.05, 5.0), (None, 70.0, 5.0), ("B", 70.0, 5.0)]
    found = nearest_module.nearest(
        spark.createDataFrame(points, "grp string, lat double, lon double"),
        spark.createDataFrame(places, "grp string, lat double, lon double, id long"),
    )
    assert {(r["lat"], r["id"]) for r in found.collect()} == {(0.01, 0), (40.002, 80), (65.0, 500), (0.05, 0)}
    scans = found._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n").splitlines()
    assert sum(",id#" in s for s in scans) == 1
