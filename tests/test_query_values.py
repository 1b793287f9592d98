"""Values of whole queries over the tables, compared with plain Python over the same rows."""

import collections
import json
import urllib.parse

import pytest

import civic_oracle as plain
from placeweave.plans import civic, graphs, officials
from placeweave.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def root(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def archive(spark, root):
    return [(r["batch"], r["fetched_at"], r["value"]) for r in read_table(spark, root, "response_archive").collect()]


@pytest.fixture(scope="module")
def latest(archive):
    return [value for _, _, value in plain.latest(archive).values()]


def listed(rows):
    return sorted((tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in rows), key=repr)


def test_officials_by_state_party(spark, root, latest):
    counts = collections.Counter((o[2], o[8]) for value in latest for o in plain.officials(value))
    got = civic.officials_by_state_party(spark, root).collect()
    assert listed(got) == listed((*key, n) for key, n in counts.items())


def test_contact_coverage_by_state(spark, root, latest):
    states = collections.defaultdict(list)
    for value in latest:
        for o in plain.officials(value):
            states[o[2]].append([o[10] != "[]", o[11] != "[]", o[12] != "[]", o[13] is not None])
    expected = [
        (state, len(has), *map(sum, zip(*has)), sum(map(any, has)) / len(has)) for state, has in states.items()
    ]
    assert listed(civic.contact_coverage_by_state(spark, root).collect()) == listed(expected)


def test_offices_by_level(spark, root, latest):
    found = collections.defaultdict(set)
    for value in latest:
        for office in json.loads(value)["offices"]:
            division = (office or {}).get("divisionId")
            for level in ((office or {}).get("levels") or [None]) if office else []:
                found[division and plain._level(division, "state"), level].add((office.get("name"), division))
    got = civic.offices_by_level(spark, root).collect()
    assert listed(got) == listed((*key, len(offices)) for key, offices in found.items())


def test_official_channels(spark, root, archive):
    expected = []
    for _, _, value in archive:
        if plain.reason(value) is None:
            for position, person in enumerate(json.loads(value)["officials"]):
                for channel in person.get("channels") or []:
                    kind, handle = (channel or {}).get("type"), (channel or {}).get("id")
                    expected.append((plain.first_key(value), person.get("name"), position, kind, kind and kind.lower(), handle))
    assert listed(civic.official_channels(spark, root).collect()) == listed(expected)


def test_precincts(spark, root, archive):
    levels = ("country", "state", "county", "place")
    expected = [
        (key, name, *(plain._level(key, level) for level in levels))
        for _, _, value in archive for key, name, _, _ in plain.division_entries(value)
    ]
    assert listed(civic.precincts(spark, root).collect()) == listed(expected)


def test_stage_counts(spark, root, archive):
    usable = sum(plain.reason(value) is None for _, _, value in archive)
    rows = sum(len(plain.officials(value)) for _, _, value in archive)
    got = dict(map(tuple, officials.stage_counts(spark, root).collect()))
    assert got == {"lines": len(archive), "usable": usable, "rejected": len(archive) - usable, "officials": rows}


def test_entity_degrees(spark, root, latest):
    entities, edges = plain.civic_graph(latest)
    leaving, reaching = (collections.Counter(e[k] for e in edges) for k in (0, 1))
    expected = [(id_, kind, leaving[id_], reaching[id_]) for id_, (kind, _) in entities.items()]
    assert listed(graphs.entity_degrees(spark, root).collect()) == listed(expected)


def pending(wanted, answered):
    return sorted((i for i in wanted if i not in answered), key=str.encode)


def keys_of(values):
    return {key for value in values for key, *_ in plain.division_entries(value)}


def chosen_replies(spark, root, kind):
    """Each key's reply of least latency, then status, then body, nulls first."""
    best = {}
    for r in read_table(spark, root, "api_replies").where(f"kind = '{kind}'").collect():
        rank = tuple((x is not None, x) for x in (r["latency_ms"], r["status"], r["body"]))
        if r["request_key"] not in best or rank < best[r["request_key"]][0]:
            best[r["request_key"]] = (rank, r["status"], r["body"])
    return {key: reply[1:] for key, reply in best.items()}


def accepts(status, body):
    document = plain._load(body)
    return status == 200 and document is not None and plain._has(document, "divisions")


def test_extract_requests(spark, root, archive):
    wanted = [r["id"] for r in read_table(spark, root, "division_ids").collect()]
    ids = pending(wanted, keys_of(value for _, _, value in archive))[:10000]
    urls = [(i, "https://api/" + urllib.parse.quote_plus(i, safe="*").replace("~", "%7E"), False) for i in ids]
    assert listed(civic.extract_requests(spark, root, "https://api/").collect()) == listed(urls)
