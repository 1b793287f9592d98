import pytest

from duck import spark_rows, sql_rows
from placeweave.plans import civic, graphs, records, reports

CASES = [
    (civic.archived_division_ids, civic.ARCHIVED_IDS_SQL),
    (civic.pending_division_ids, civic.PENDING_IDS_SQL),
    (civic.request_budget, civic.REQUEST_BUDGET_SQL),
    (civic.division_geography, civic.DIVISION_GEOGRAPHY_SQL),
    (civic.reply_status_summary, civic.REPLY_STATUS_SQL),
    (civic.late_fetch_rows, civic.LATE_FETCH_SQL),
    (civic.division_fetch_coverage, civic.DIVISION_FETCH_COVERAGE_SQL),
    (records.strip_line_endings, records.STRIP_LINE_ENDINGS_SQL),
    (records.strip_all_line_endings, records.STRIP_ALL_LINE_ENDINGS_SQL),
    (records.sql_strip_line_endings, records.STRIP_LINE_ENDINGS_SQL),
    (reports.gazetteer_quality_report, reports.GAZETTEER_QUALITY_SQL),
    (reports.state_place_rollup, reports.STATE_PLACE_ROLLUP_SQL),
    (reports.county_place_rollup, reports.COUNTY_PLACE_ROLLUP_SQL),
    (reports.continent_rollup, reports.CONTINENT_ROLLUP_SQL),
    (reports.top_places_per_country, reports.TOP_PLACES_PER_COUNTRY_SQL),
    (reports.division_county_link, reports.DIVISION_COUNTY_LINK_SQL),
    (reports.division_place_link, reports.DIVISION_PLACE_LINK_SQL),
    (graphs.country_border_distance, graphs.BORDER_DISTANCE_SQL),
    (graphs.country_border_components, graphs.BORDER_COMPONENTS_SQL),
    (graphs.place_graph_nodes, graphs.PLACE_GRAPH_NODES_SQL),
    (graphs.place_graph_edges, graphs.PLACE_GRAPH_EDGES_SQL),
    (graphs.place_ancestors, graphs.PLACE_ANCESTORS_SQL),
    (reports.postal_code_places, reports.POSTAL_CODE_PLACES_SQL),
    (reports.division_id_defects, reports.DIVISION_ID_DEFECTS_SQL),
    (reports.unlinked_places, reports.UNLINKED_PLACES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, folder, fn, sql):
    root = f"{data_root}/{folder}"
    assert spark_rows(fn(spark, root)) == sql_rows(root, sql)
