"""Civic and place graphs: entities, relationships, reachability and exports.

Civic entities come from the current responses (the latest usable response
of each division).  Ids are deterministic text:

``division:<division id>``
``office:<divisionId>|<office name>``
``official:<first division key>|<name>|<party or empty>``

so namesakes with one party in one division merge into one official.  Place
nodes are ``<type>:<id>`` over the six place tables, and containment edges
point from each place to every parent id it carries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions.text import form_encode
from placeweave.operators.graph import bfs_hops, connected_components, shortest_ancestors
from placeweave.operators.responses import classify_lines, first_division_key
from placeweave.plans.civic import latest_usable
from placeweave.plans.geography import build_place_tables
from placeweave.session import save_table, scratch_path
from placeweave.sources.tables import read_gazetteer, read_table

CIVIC_NODE_TYPES = ["division", "office", "official"]
PLACE_NODE_TYPES = ["continent", "country", "state", "county", "city", "postal"]
CIVIC_EDGE_TYPES = ["has_office", "held_by"]
PLACE_EDGE_TYPES = ["in_continent", "in_country", "in_state", "in_county"]


def _docs(lines: DataFrame) -> DataFrame:
    """The decoded usable documents of ``lines``."""
    classified = classify_lines(lines, keep=["value"])
    return classified.select(F.explode(F.when(F.col("reason").isNull(), F.array("doc"))).alias("doc"))


def office_id(division_id: Column, name: Column) -> Column:
    return F.concat(F.lit("office:"), division_id, F.lit("|"), name)


def official_id(first_key: Column, name: Column, party: Column) -> Column:
    return F.concat(F.lit("official:"), first_key, F.lit("|"), name, F.lit("|"), F.coalesce(party, F.lit("")))


def civic_graph(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(entities, relationships)`` of the usable lines given.

    Entities: one row per distinct id with its type and the smallest
    non-null name seen.  Relationships: distinct ``(src, dst, type)`` edges
    whose two ends are both entities.
    """
    docs = _docs(lines).withColumn("first_key", first_division_key(F.col("doc")))
    divisions = docs.select(F.explode("doc.divisions").alias("key", "d")).select(
        F.concat(F.lit("division:"), "key").alias("id"), F.lit("division").alias("type"), F.col("d.name").alias("name")
    )
    offices = docs.select("first_key", "doc.officials", F.explode("doc.offices").alias("o")).where(F.col("o").isNotNull())
    office_rows = offices.select(
        office_id(F.col("o.divisionId"), F.col("o.name")).alias("id"), F.lit("office").alias("type"), F.col("o.name").alias("name")
    )
    officials = docs.select("first_key", F.explode("doc.officials").alias("p")).select(
        official_id(F.col("first_key"), F.col("p.name"), F.col("p.party")).alias("id"),
        F.lit("official").alias("type"),
        F.col("p.name").alias("name"),
    )
    entities = (
        divisions.unionByName(office_rows).unionByName(officials)
        .where(F.col("id").isNotNull())
        .groupBy("id", "type")
        .agg(F.min("name").alias("name"))
    )
    oid = office_id(F.col("o.divisionId"), F.col("o.name"))
    has_office = offices.select(
        F.concat(F.lit("division:"), F.col("o.divisionId")).alias("src"), oid.alias("dst"), F.lit("has_office").alias("type")
    )
    n = F.size("officials")
    valid = F.array_distinct(F.filter(F.col("o.officialIndices"), lambda p: p.isNotNull() & (p >= 0) & (p < n)))
    held = offices.select("first_key", "officials", "o", F.explode(valid).alias("p")).select(
        oid.alias("src"),
        official_id(
            F.col("first_key"), F.get(F.col("officials"), F.col("p"))["name"], F.get(F.col("officials"), F.col("p"))["party"]
        ).alias("dst"),
        F.lit("held_by").alias("type"),
    )
    edges = has_office.unionByName(held).where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    ids = entities.select("id")
    edges = edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("id", "dst"), "dst", "left_semi"
    )
    return entities, edges.select("src", "dst", "type")


def _current_civic_graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    latest = latest_usable(read_table(spark, root, "response_archive")).select("value")
    return civic_graph(latest)


def civic_entities(spark: SparkSession, root: str) -> DataFrame:
    """Division, office and official entities of the current responses."""
    return _current_civic_graph(spark, root)[0]


def civic_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Division-to-office and office-to-official edges of the current responses."""
    return _current_civic_graph(spark, root)[1]


def entity_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Out- and in-degree of every civic entity."""
    entities, edges = _current_civic_graph(spark, root)
    out_deg = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return entities.join(out_deg, "id", "left").join(in_deg, "id", "left").select(
        "id", "type",
        F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
    )


# ---------------------------------------------------------------- identity clusters


def official_identity_clusters_of(lines: DataFrame) -> DataFrame:
    """Cluster officials that share a phone, an email (any case) or a social handle.

    Each contact shared by several officials is first contracted to a star
    around its smallest official id: that keeps every component as it is,
    halves the path lengths and leaves a graph of officials only.  The
    (official, contact) pairs are decoded once and saved.  Officials are
    numbered, so that no round moves their long ids.  Returns
    ``official_id, cluster, size`` with ``cluster`` the smallest official id
    of the component.
    """
    docs = _docs(lines).withColumn("first_key", first_division_key(F.col("doc")))
    people = docs.select("first_key", F.explode("doc.officials").alias("p")).select(
        official_id(F.col("first_key"), F.col("p.name"), F.col("p.party")).alias("official"), "p"
    ).where(F.col("official").isNotNull())
    contacts = F.concat(
        F.transform(F.coalesce("p.phones", F.array().cast("array<string>")), lambda c: F.concat(F.lit("phone:"), c)),
        F.transform(F.coalesce("p.emails", F.array().cast("array<string>")), lambda c: F.concat(F.lit("email:"), F.lower(c))),
        F.transform(
            F.coalesce("p.channels", F.array().cast("array<struct<type:string,id:string>>")),
            lambda c: F.concat(F.lit("channel:"), F.lower(c["type"]), F.lit("|"), c["id"]),
        ),
    )
    pairs = save_table(people.select("official", F.explode_outer(contacts).alias("contact")).distinct(), "contacts")
    # Saved, so that every official keeps its number.
    officials = save_table(pairs.select("official").distinct().withColumn("id", F.monotonically_increasing_id()), "officials")
    links = save_table(pairs.where(F.col("contact").isNotNull()).join(officials, "official").select("contact", "id"), "contact-links")
    hubs = links.groupBy("contact").agg(F.min("id").alias("hub"))
    stars = links.join(hubs, "contact").select(F.col("id").alias("src"), F.col("hub").alias("dst")).where(F.col("src") != F.col("dst"))
    # Only officials with a shared contact take part in the rounds.
    ends = stars.select(F.explode(F.array("src", "dst")).alias("id")).distinct().withColumn("label", F.col("id"))
    labels = connected_components(ends, stars)
    named = officials.join(labels, "id", "left").select("official", F.coalesce("label", "id").alias("label"))
    clusters = named.groupBy("label").agg(F.min("official").alias("cluster"), F.count(F.lit(1)).alias("size"))
    return named.join(clusters, "label").select(F.col("official").alias("official_id"), "cluster", "size")


def official_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Officials of every usable line clustered by shared contacts."""
    return official_identity_clusters_of(read_table(spark, root, "response_archive").select("value"))


# ---------------------------------------------------------------- place graph


def _node(type_name: str, id_col: Column) -> Column:
    return F.concat(F.lit(f"{type_name}:"), id_col.cast("string"))


_NAME_COLUMN = {"city": "city"}
_TABLE_OF_TYPE = {
    "continent": "continents", "country": "countries", "state": "states",
    "county": "counties", "city": "cities", "postal": "postals",
}


def place_graph(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)`` of the six place tables."""
    nodes = None
    for type_name in PLACE_NODE_TYPES:
        t = tables[_TABLE_OF_TYPE[type_name]]
        part = t.where(F.col("id").isNotNull()).select(
            _node(type_name, F.col("id")).alias("node_id"),
            F.lit(type_name).alias("type"),
            F.col(_NAME_COLUMN.get(type_name, "name")).alias("name"),
        )
        nodes = part if nodes is None else nodes.unionByName(part)
    nodes = nodes.groupBy("node_id", "type").agg(F.min("name").alias("name"))

    continents = tables["continents"].select(F.col("id").alias("continent_id")).where(F.col("continent_id").isNotNull())
    edges = (
        tables["countries"].where(F.col("id").isNotNull())
        .join(continents.distinct(), "continent_id", "left_semi")
        .select(_node("country", F.col("id")).alias("src"), _node("continent", F.col("continent_id")).alias("dst"),
                F.lit("in_continent").alias("type"))
    )
    parents = {
        "state": ["country_id"],
        "county": ["country_id", "state_id"],
        "city": ["country_id", "state_id", "county_id"],
        "postal": ["country_id", "state_id", "county_id"],
    }
    for child, cols in parents.items():
        t = tables[_TABLE_OF_TYPE[child]].where(F.col("id").isNotNull())
        for c in cols:
            parent = c.removesuffix("_id")
            edges = edges.unionByName(
                t.where(F.col(c).isNotNull()).select(
                    _node(child, F.col("id")).alias("src"),
                    _node(parent, F.col(c)).alias("dst"),
                    F.lit(f"in_{parent}").alias("type"),
                )
            )
    return nodes, edges.distinct()


def _place_graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return place_graph(build_place_tables(read_gazetteer(spark, root)))


def place_graph_nodes(spark: SparkSession, root: str) -> DataFrame:
    """The six place tables as typed graph nodes."""
    return _place_graph(spark, root)[0]


def place_graph_edges(spark: SparkSession, root: str) -> DataFrame:
    """Containment edges from every place to each parent it links to."""
    return _place_graph(spark, root)[1]


def place_ancestors(spark: SparkSession, root: str) -> DataFrame:
    """Every place with each place containing it, directly or not, at the shortest depth."""
    return shortest_ancestors(_place_graph(spark, root)[1])


# ---------------------------------------------------------------- land borders


def border_edges(country_info: DataFrame) -> DataFrame:
    """Land borders between listed countries, from the ``neighbours`` lists."""
    listed = country_info.select(F.col("iso").alias("nb")).where(F.col("nb").isNotNull())
    pairs = country_info.select("iso", F.explode(F.split("neighbours", ",")).alias("nb")).select(
        F.col("iso").alias("src"), F.trim("nb").alias("nb")
    )
    pairs = pairs.where((F.col("nb") != "") & (F.col("nb") != F.col("src"))).join(listed, "nb", "left_semi")
    return pairs.select("src", F.col("nb").alias("dst"))


def country_border_distance(spark: SparkSession, root: str, source: str = "US") -> DataFrame:
    """Land-border crossings from ``source`` to every reachable country."""
    hops = bfs_hops(border_edges(read_table(spark, root, "country_info")), source)
    return hops.select(F.col("id").alias("iso"), F.col("hops").cast("int").alias("hops"))


def country_border_components(spark: SparkSession, root: str) -> DataFrame:
    """Each country with the smallest iso code of its land-connected block."""
    ci = read_table(spark, root, "country_info")
    vertices = ci.select(F.col("iso").alias("id")).where(F.col("id").isNotNull()).distinct().withColumn("label", F.col("id"))
    labels = connected_components(vertices, border_edges(ci))
    return ci.select("iso").join(labels.select(F.col("id").alias("iso"), F.col("label").alias("component")), "iso", "left").select(
        "iso", F.coalesce("component", "iso").alias("component")
    )


# ---------------------------------------------------------------- exports


def all_graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Civic and place nodes (``node_id, type, name``) and edges (``src, dst, type``) together."""
    entities, rels = _current_civic_graph(spark, root)
    pnodes, pedges = _place_graph(spark, root)
    nodes = entities.select(F.col("id").alias("node_id"), "type", "name").unionByName(pnodes)
    return nodes, rels.unionByName(pedges)


def export_property_graph(
    nodes: DataFrame, edges: DataFrame, root: str, node_types: list[str], edge_types: list[str]
) -> DataFrame:
    """Node and edge CSV folders, one per type, for a graph database's bulk import.

    Folders are ``<root>/nodes/type=<t>`` and ``<root>/edges/type=<t>``, each
    with a header.  Rows per type are counted during the writes.  Returns
    ``(kind, type, rows)`` for every folder written, that is every requested
    type with at least one row.
    """
    from pyspark.sql import Observation

    spark = nodes.sparkSession
    root = root.rstrip("/")
    out = []
    for kind, df, types in (("node", nodes, node_types), ("edge", edges, edge_types)):
        obs = Observation()
        metrics = [F.count_if(F.col("type") == t).alias(t) for t in types]
        df.observe(obs, *metrics).write.mode("errorifexists").partitionBy("type").option("header", "true").csv(
            f"{root}/{kind}s"
        )
        got = obs.get
        out.extend((kind, t, int(got[t])) for t in types if int(got[t]) > 0)
    return spark.createDataFrame(out, "kind string, type string, rows bigint")


def property_graph_export(spark: SparkSession, root: str) -> DataFrame:
    """Write civic and place nodes and edges as per-type CSV folders into a new folder."""
    nodes, edges = all_graph(spark, root)
    return export_property_graph(
        nodes, edges, scratch_path(spark, "property-graph"),
        CIVIC_NODE_TYPES + PLACE_NODE_TYPES, CIVIC_EDGE_TYPES + PLACE_EDGE_TYPES,
    )


def turtle_literal(c: Column) -> Column:
    """A Turtle string literal: backslash, double quote, CR and LF escaped."""
    escaped = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    for raw, esc in (('"', '\\"'), ("\r", "\\r"), ("\n", "\\n")):
        escaped = F.replace(escaped, F.lit(raw), F.lit(esc))
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def export_rdf_triples(nodes: DataFrame, edges: DataFrame, base: str) -> DataFrame:
    """Turtle lines, one whole triple each, so every output file parses on its own.

    Ids are form-encoded into IRIs under ``base``, for node subjects and edge
    ends alike, so an edge names the same IRIs as its nodes.
    """
    def iri(c: Column) -> Column:
        return F.concat(F.lit("<" + base), c, F.lit(">"))

    subject = iri(form_encode(F.col("node_id")))
    typed = F.concat(subject, F.lit(" a "), iri(form_encode(F.col("type"))), F.lit(" ."))
    named = F.when(
        F.col("name").isNotNull(),
        F.concat(subject, F.lit(" "), iri(F.lit("name")), F.lit(" "), turtle_literal(F.col("name")), F.lit(" .")),
    )
    # Both node triples come from one pass over the nodes.
    node_lines = nodes.select(F.explode(F.array(typed, named)).alias("value")).where(F.col("value").isNotNull())
    linked = edges.select(
        F.concat(
            iri(form_encode(F.col("src"))), F.lit(" "), iri(form_encode(F.col("type"))), F.lit(" "),
            iri(form_encode(F.col("dst"))), F.lit(" ."),
        ).alias("value")
    )
    return node_lines.unionByName(linked)


DEFAULT_RDF_BASE = "https://example.org/placeweave/"


def rdf_export(spark: SparkSession, root: str, base: str = DEFAULT_RDF_BASE) -> DataFrame:
    """The civic and place graphs as Turtle lines, written as text files into a new folder."""
    nodes, edges = all_graph(spark, root)
    lines = export_rdf_triples(nodes, edges, base)
    path = scratch_path(spark, "rdf")
    lines.write.text(path)
    return spark.read.text(path)


def load_entities_jdbc(
    entities: DataFrame,
    relationships: DataFrame,
    url: str,
    entity_table: str = "entities",
    relationship_table: str = "relationships",
    driver: str | None = None,
    user: str | None = None,
    password: str | None = None,
) -> DataFrame:
    """Append entities, then relationships, to two database tables.

    Connection settings come from the caller.  A rerun appends again.
    Returns ``(table, rows)`` with the rows appended, counted while writing.
    """
    from placeweave.sinks.jdbc import write_jdbc_counted

    spark = entities.sparkSession
    n_entities = write_jdbc_counted(entities, url, entity_table, driver=driver, user=user, password=password)
    n_rels = write_jdbc_counted(relationships, url, relationship_table, driver=driver, user=user, password=password)
    return spark.createDataFrame([("entities", n_entities), ("relationships", n_rels)], "table string, rows bigint")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_BORDER_CTES = """listed AS (SELECT iso FROM country_info WHERE iso IS NOT NULL),
pairs AS (SELECT c.iso AS src, trim(n.nb) AS dst FROM country_info c, unnest(string_split(c.neighbours, ',')) AS n(nb)),
e0 AS (SELECT src, dst FROM pairs WHERE dst <> '' AND dst <> src AND dst IN (SELECT iso FROM listed)),
e AS (SELECT src, dst FROM e0 UNION SELECT dst, src FROM e0)"""

BORDER_DISTANCE_SQL = f"""WITH RECURSIVE {_BORDER_CTES},
walk(iso, hops) AS (SELECT 'US', 0 UNION SELECT e.dst, w.hops + 1 FROM walk w JOIN e ON e.src = w.iso WHERE w.hops < 300)
SELECT iso, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY iso"""

BORDER_COMPONENTS_SQL = f"""WITH RECURSIVE {_BORDER_CTES},
reach(a, b) AS (SELECT iso, iso FROM listed UNION SELECT r.a, e.dst FROM reach r JOIN e ON e.src = r.b)
SELECT c.iso, coalesce(min(r.b), c.iso) AS component FROM country_info c LEFT JOIN reach r ON r.a = c.iso GROUP BY c.iso"""

_PLACE_NODE_SQL = " UNION ALL ".join(
    f"SELECT '{t}:' || CAST(id AS VARCHAR) AS node_id, '{t}' AS type, {col} AS name FROM {table} WHERE id IS NOT NULL"
    for t, table, col in (
        ("continent", "continents", "name"), ("country", "countries", "name"), ("state", "states", "name"),
        ("county", "counties", "name"), ("city", "cities", "city"), ("postal", "postals", "name"),
    )
)


def _edge_sql(child: str, table: str, column: str) -> str:
    parent = column.removesuffix("_id")
    return (
        f"SELECT '{child}:' || CAST(id AS VARCHAR) AS src, '{parent}:' || CAST({column} AS VARCHAR) AS dst, "
        f"'in_{parent}' AS type FROM {table} WHERE id IS NOT NULL AND {column} IS NOT NULL"
    )


_PLACE_EDGE_SQL = " UNION ALL ".join(
    [
        "SELECT 'country:' || CAST(id AS VARCHAR) AS src, 'continent:' || continent_id AS dst, 'in_continent' AS type "
        "FROM countries WHERE id IS NOT NULL AND continent_id IN (SELECT id FROM continents)"
    ]
    + [_edge_sql("state", "states", "country_id")]
    + [_edge_sql("county", "counties", c) for c in ("country_id", "state_id")]
    + [_edge_sql("city", "cities", c) for c in ("country_id", "state_id", "county_id")]
    + [_edge_sql("postal", "postals", c) for c in ("country_id", "state_id", "county_id")]
)


def _place_sql(select: str, recursive: str = "") -> str:
    from placeweave.plans.geography import ALL_PLACE_CTES

    ctes = f"{ALL_PLACE_CTES}, nodes AS ({_PLACE_NODE_SQL}), edges AS ({_PLACE_EDGE_SQL})"
    if recursive:
        ctes = ctes.replace("WITH ", "WITH RECURSIVE ", 1) + f", {recursive}"
    return f"{ctes} {select}"


PLACE_GRAPH_NODES_SQL = _place_sql("SELECT node_id, type, min(name) AS name FROM nodes GROUP BY node_id, type")
PLACE_GRAPH_EDGES_SQL = _place_sql("SELECT DISTINCT src, dst, type FROM edges")
PLACE_ANCESTORS_SQL = _place_sql(
    "SELECT node_id, ancestor_id, CAST(min(depth) AS INTEGER) AS depth FROM walk WHERE node_id <> ancestor_id "
    "GROUP BY node_id, ancestor_id",
    recursive="walk(node_id, ancestor_id, depth) AS (SELECT src, dst, 1 FROM edges UNION "
    "SELECT w.node_id, e.dst, w.depth + 1 FROM walk w JOIN edges e ON e.src = w.ancestor_id WHERE w.depth < 50)",
)
