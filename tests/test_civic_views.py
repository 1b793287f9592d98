import datetime as dt

import pytest

import civic_oracle
from placeweave.operators.responses import decode_responses, division_entries, office_entries
from placeweave.plans.civic import latest_usable, office_official_links
from placeweave.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def _lines(spark, data_root, folder):
    return read_table(spark, f"{data_root}/{folder}", "response_archive")


def _sorted(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_decoded_rows(spark, data_root, folder):
    lines = _lines(spark, data_root, folder)
    values = [r["value"] for r in lines.collect()]
    expected = _sorted(d for d in map(civic_oracle.decoded, values) if d is not None)
    decoded, rejects = decode_responses(lines)
    got = _sorted((tuple(r["division_ids"]), r["offices"], r["officials"], r["kind"]) for r in decoded.collect())
    assert got == expected
    assert decoded.count() + rejects.count() == len(values)


@pytest.mark.parametrize("folder", FOLDERS)
def test_division_and_office_entries(spark, data_root, folder):
    lines = _lines(spark, data_root, folder)
    values = [r["value"] for r in lines.collect()]
    got = _sorted(tuple(r) for r in division_entries(lines).select("id", "name", "position", "office_count").collect())
    assert got == _sorted(e for v in values for e in civic_oracle.division_entries(v))
    got = _sorted(
        (r["office_index"], r["name"], r["division_id"], tuple(r["levels"]), r["official_count"])
        for r in office_entries(lines).collect()
    )
    assert got == _sorted(e for v in values for e in civic_oracle.office_entries(v))


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_usable_fetch_per_division(spark, data_root, folder):
    lines = _lines(spark, data_root, folder)
    rows = [(r["batch"], r["fetched_at"], r["value"]) for r in lines.collect()]
    expected = civic_oracle.latest(rows)
    got = {r["ocd_id"]: (r["batch"], r["fetched_at"], r["value"]) for r in latest_usable(lines).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_office_links_follow_every_index(spark, data_root, folder):
    lines = _lines(spark, data_root, folder)
    values = [r["value"] for r in lines.collect()]
    got = _sorted(tuple(r) for r in office_official_links(lines).collect())
    assert got == _sorted(e for v in values for e in civic_oracle.office_links(v))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_identity_clusters_match_union_find(spark, data_root, folder):
    from placeweave.plans.graphs import official_identity_clusters_of

    lines = _lines(spark, data_root, folder).select("value")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    officials = set()
    for v in (r["value"] for r in lines.collect()):
        for oid, contacts in civic_oracle.official_contacts(v):
            officials.add(oid)
            find(oid)
            for c in contacts:
                a, b = find(oid), find(c)
                if a != b:
                    parent[a] = b
    members = {}
    for o in officials:
        members.setdefault(find(o), []).append(o)
    expected = {o: (min(m), len(m)) for m in members.values() for o in m}
    got = {r["official_id"]: (r["cluster"], r["size"]) for r in official_identity_clusters_of(lines).collect()}
    assert got == expected


def test_identity_clusters_join_numbers_rather_than_names(spark, data_root, monkeypatch):
    from placeweave.plans import graphs

    given, join = [], graphs.connected_components
    monkeypatch.setattr(graphs, "connected_components", lambda v, e: given.extend((v.dtypes, e.dtypes)) or join(v, e))
    graphs.official_identity_clusters_of(_lines(spark, data_root, "sf0.001").select("value"))
    assert given == [[("id", "bigint"), ("label", "bigint")], [("src", "bigint"), ("dst", "bigint")]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_civic_entities_and_relationships(spark, data_root, folder):
    from placeweave.plans.graphs import civic_graph

    lines = _lines(spark, data_root, folder)
    latest = latest_usable(lines).select("value")
    values = [r["value"] for r in latest.collect()]
    expected_entities, expected_edges = civic_oracle.civic_graph(values)
    entities, edges = civic_graph(latest)
    assert {r["id"]: (r["type"], r["name"]) for r in entities.collect()} == expected_entities
    assert {tuple(r) for r in edges.collect()} == expected_edges


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_official_changes_between_consecutive_fetches(spark, data_root, folder):
    from placeweave.plans.civic import official_changes_of

    lines = _lines(spark, data_root, folder)
    rows = [(r["batch"], r["fetched_at"], r["value"]) for r in lines.collect()]
    expected = _sorted(civic_oracle.official_changes(rows))
    got = _sorted(tuple(r) for r in official_changes_of(lines).collect())
    assert got == expected


def test_fetches_of_one_time_follow_the_order_of_their_bodies(spark):
    from placeweave.plans.civic import official_changes_of

    # Made-up fetches: two at the same time in one batch, one of them stored twice.
    body = '{{"divisions": {{"country:us": {{}}}}, "offices": [], "officials": [{{"name": "{}"}}, {{"party": "x"}}]}}'
    at = [dt.datetime(2026, 1, day) for day in (1, 2, 3)]
    rows = [("e", at[0], body.format("Ann")), ("e", at[1], body.format("Cy")), ("e", at[1], body.format("Bo")), ("e", at[1], body.format("Cy")), ("e", at[2], body.format("Cy"))]
    got = official_changes_of(spark.createDataFrame(rows, "batch string, fetched_at timestamp, value string")).collect()
    steps = [("Ann", "removed"), ("Bo", "added"), ("Bo", "removed"), ("Cy", "added")]
    assert _sorted(tuple(r) for r in got) == _sorted(("country:us", at[1], name, "none", change) for name, change in steps)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compact_json_is_canonical(spark, data_root, folder):
    from placeweave.plans.civic import compact_json_lines

    lines = _lines(spark, data_root, folder).select("value")
    got = _sorted((r["value"],) for r in compact_json_lines(lines).collect())
    expected = _sorted((civic_oracle.canonical(r["value"]),) for r in lines.collect())
    assert got == expected
