import math
import re

from pyspark.sql import functions as F

import civic_oracle
from placeweave.plans import civic, geography, graphs, reports
from placeweave.sources.tables import read_table


def test_approximate_distinct_places_within_two_percent(spark, sf001):
    exact = {
        r["country_code"]: r["n"]
        for r in read_table(spark, sf001, "geo_places").groupBy("country_code").agg(F.count_distinct("geonameid").alias("n")).collect()
    }
    approx = {r["country_code"]: r["places"] for r in reports.approx_places_by_country(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.02 * exact[k] for k in exact)


def test_officials_meet_their_county(spark, sf001):
    lines = [(r["batch"], r["fetched_at"], r["value"]) for r in read_table(spark, sf001, "response_archive").collect()]
    officials = {}
    for _, _, value in civic_oracle.latest(lines).values():
        for ocd, country, state, county, place, _, office, name, party, *_ in civic_oracle.officials(value):
            if country == "us" and state and county and not place:
                officials.setdefault((state.upper(), county), []).append((ocd, office, name, party))
    expected, met = [], set()
    for c in {r["id"]: r for r in geography.counties_table(spark, sf001).collect()}.values():
        slug = re.sub(" (county|parish)$", "", (c["name"] or "").lower()).replace(" ", "_")
        key = (c["code"].split(".")[1], slug)
        met.add(key)
        expected += [(c["id"], c["code"], c["name"], c["fips"], *o) for o in officials.get(key, [(None,) * 4])]
    expected += [(None,) * 4 + o for key, found in officials.items() if key not in met for o in found]
    assert sorted(map(tuple, reports.officials_by_county(spark, sf001).collect()), key=repr) == sorted(expected, key=repr)


def test_approximate_quantiles_within_one_percent_of_rank(spark, sf001):
    pops = {}
    for r in read_table(spark, sf001, "geo_places").where("population > 0").select("country_code", "population").collect():
        pops.setdefault(r["country_code"], []).append(r["population"])
    got = {r["country_code"]: r for r in reports.approx_population_quantiles(spark, sf001).collect()}
    assert got.keys() == pops.keys()
    for k, values in pops.items():
        values.sort()
        n = len(values)
        tol = max(1, math.floor(0.01 * n))
        assert got[k]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[k][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_hot_divisions_are_reported_with_exact_counts(spark, sf001):
    counts = {}
    for r in read_table(spark, sf001, "response_archive").collect():
        doc = civic_oracle._load(r["value"])
        divisions = civic_oracle._get(doc, "divisions") if doc is not None else None
        if civic_oracle._obj(divisions) and divisions:
            counts[divisions[0][0]] = counts.get(divisions[0][0], 0) + 1
    total = sum(counts.values())
    got = {r["ocd_id"]: r["lines"] for r in civic.approx_hot_divisions(spark, sf001).collect()}
    assert got == {k: v for k, v in counts.items() if v >= total / 100}


def test_property_graph_and_rdf_exports_are_whole(spark, sf0001, tmp_folder):
    nodes, edges = graphs.all_graph(spark, sf0001)
    types = graphs.CIVIC_NODE_TYPES + graphs.PLACE_NODE_TYPES
    kinds = graphs.CIVIC_EDGE_TYPES + graphs.PLACE_EDGE_TYPES
    written = graphs.export_property_graph(nodes, edges, tmp_folder, types, kinds)
    counts = {(r["kind"], r["type"]): r["rows"] for r in written.collect()}
    node_counts = {r["type"]: r["count"] for r in nodes.groupBy("type").count().collect()}
    assert all(counts.get(("node", t), 0) == node_counts.get(t, 0) for t in types)
    assert all(rows > 0 for rows in counts.values())
    back_nodes = spark.read.option("header", "true").csv(f"{tmp_folder}/nodes")
    back_edges = spark.read.option("header", "true").csv(f"{tmp_folder}/edges")
    assert back_nodes.count() == nodes.count() and back_edges.count() == edges.count()
    ids = back_nodes.select("node_id")
    assert back_edges.join(ids.withColumnRenamed("node_id", "src"), "src", "left_anti").count() == 0
    assert back_edges.join(ids.withColumnRenamed("node_id", "dst"), "dst", "left_anti").count() == 0

    lines = graphs.export_rdf_triples(nodes, edges, "https://example.org/g/")
    n_named = nodes.where(F.col("name").isNotNull()).count()
    assert lines.count() == nodes.count() + n_named + edges.count()
    assert lines.where(~F.col("value").rlike(r'^<[^ >]+> (a|<[^ >]+>) (<[^ >]+>|"([^"\\\r\n]|\\.)*") \.$')).count() == 0
