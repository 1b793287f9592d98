import random

from placeweave.operators.graph import bfs_hops, connected_components, shortest_ancestors


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(200)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(150)]
    edges += [(nodes[i], nodes[i + 1]) for i in range(100, 160)]  # a long path
    edges += [("n000", n) for n in nodes[1:40]]  # a hot vertex
    v = spark.createDataFrame([(n, n) for n in nodes], "id string, label string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r["id"]: r["label"] for r in connected_components(v, e).collect()}
    assert got == _union_find(nodes, edges)


def test_bfs_matches_python(spark):
    rng = random.Random(3)
    nodes = [f"c{i}" for i in range(60)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(80)]
    adj = {n: set() for n in nodes}
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    dist, frontier = {"c0": 0}, ["c0"]
    while frontier:
        nxt = []
        for x in frontier:
            for y in adj[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    nxt.append(y)
        frontier = nxt
    got = {r["id"]: r["hops"] for r in bfs_hops(spark.createDataFrame(edges, "src string, dst string"), "c0").collect()}
    assert got == dist


def test_ancestors_take_the_shortest_depth(spark):
    edges = [("city", "county"), ("county", "state"), ("state", "country"), ("city", "state"), ("city", "country"), ("country", "continent")]
    got = {(r["node_id"], r["ancestor_id"]): r["depth"] for r in shortest_ancestors(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got[("city", "country")] == 1
    assert got[("city", "continent")] == 2
    assert got[("county", "continent")] == 3
    assert ("city", "city") not in got
    assert len(got) == 10
