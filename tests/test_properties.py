import re

import pytest
from placeweave.operators.responses import archived_division_ids
from placeweave.plans import civic, geography, graphs, records, reports
from placeweave.sources.tables import read_gazetteer, read_table


def test_every_parent_id_resolves(spark, sf001):
    t = geography.build_place_tables(read_gazetteer(spark, sf001))
    ids = {name: {r["id"] for r in t[name].select("id").collect()} for name in ("countries", "states", "counties")}
    for child, parents in {"states": ["country"], "counties": ["country", "state"], "cities": ["country", "state", "county"],
                           "postals": ["country", "state", "county"]}.items():
        for parent in parents:
            table = {"country": "countries", "state": "states", "county": "counties"}[parent]
            values = {r[0] for r in t[child].select(f"{parent}_id").collect() if r[0] is not None}
            assert values <= ids[table], (child, parent)


def test_row_uuids_are_distinct_version_four(spark, sf001):
    rows = records.row_uuids(spark, sf001).collect()
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pattern.match(r["uuid"]) for r in rows)
    assert len({r["uuid"] for r in rows}) == len(rows) == read_table(spark, sf001, "lookup_addresses").count()


PURE_QUERIES = [
    geography.top_cities_table, geography.postals_table, geography.orphan_counties,
    civic.pending_division_ids, civic.request_budget, civic.response_rejects, civic.decoded_responses,
    civic.current_officials, civic.officials_by_office_division, civic.official_office_links,
    civic.division_fetch_coverage, civic.wasted_refetches, civic.compact_json, civic.response_reencode,
    civic.official_changes, reports.gazetteer_quality_report, reports.continent_rollup,
    reports.top_places_per_country, reports.division_county_link, graphs.civic_entities,
    graphs.place_graph_edges,
]


@pytest.mark.parametrize("fn", PURE_QUERIES, ids=[f.__name__ for f in PURE_QUERIES])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf0001, fn):
    plan = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node
