import pytest
from pyspark.sql import functions as F

from duck import spark_rows, sql_rows
from placeweave import schemas
from placeweave.plans import geography as g

CASES = [
    ("continents_table", g.CONTINENTS_SQL),
    ("countries_table", g.COUNTRIES_SQL),
    ("states_table", g.STATES_SQL),
    ("counties_table", g.US_COUNTIES_SQL),
    ("postals_table", g.US_POSTALS_SQL),
    ("top_cities_table", g.TOP_CITIES_SQL),
    ("orphan_counties", g.ORPHAN_COUNTIES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_place_tables_match_reference_sql(spark, sf001, name, sql):
    assert spark_rows(getattr(g, name)(spark, sf001)) == sql_rows(sf001, sql)


@pytest.mark.parametrize("name,sql", CASES)
def test_place_tables_on_odd_rows(spark, odd, name, sql):
    assert spark_rows(getattr(g, name)(spark, odd)) == sql_rows(odd, sql)


def _raw(spark, **tables):
    out = {}
    for name, schema in schemas.RAW_GAZETTEER.items():
        out[name] = spark.createDataFrame(tables.get(name, []), schema)
    return out


def _country(iso, gid, continent="NA", population=None):
    row = [None] * len(schemas.COUNTRY_INFO.fields)
    names = schemas.COUNTRY_INFO.fieldNames()
    row[names.index("iso")] = iso
    row[names.index("geonameid")] = gid
    row[names.index("country")] = f"Country {iso}"
    row[names.index("continent")] = continent
    row[names.index("population")] = population
    return tuple(row)


def _place(gid, cc, a1, a2, population, name=None):
    row = [None] * len(schemas.GEO_PLACES.fields)
    names = schemas.GEO_PLACES.fieldNames()
    for k, v in dict(geonameid=gid, name=name or f"p{gid}", asciiname=f"p{gid}", country_code=cc, admin1_code=a1,
                     admin2_code=a2, population=population, latitude=1.0, longitude=2.0).items():
        row[names.index(k)] = v
    return tuple(row)


def test_edge_cases_of_the_linking_rules(spark):
    raw = _raw(
        spark,
        continent_codes=[("NA", "North America "), ("EU", "Europe")],
        country_info=[_country("US", 1), _country("NA", 2, continent="AF")],  # NA is a real code; no population
        admin1_codes=[("US.TX", "Texas", "Texas", 10), ("US.TX", "Texas again", "Texas", 11), ("ZZ.01", "z", "z", 12)],
        admin2_codes=[
            ("US.TX.00501", "US", "TX", "Elm", "Elm County", 100),
            ("US.QQ.12", "US", "QQ", "Orphan", "Orphan County", 101),  # unknown state
            ("US.TX.X12", "US", "TX", "Letters", "Letters County", 102),
            (None, "US", "TX", "No code", "No code", 103),
        ],
        geo_places=[
            _place(1000, "US", None, None, 900),  # largest, but no state
            _place(1001, "US", "TX", "00501", 800),
            _place(1002, "US", "TX", "99999", 800),
        ],
    )
    t = g.build_place_tables(raw, k=2)
    assert sorted(tuple(r) for r in t["continents"].collect()) == [("EU", "Europe"), ("NA", "North America ")]
    assert t["countries"].where("code = 'NA'").count() == 1
    # Two states with one code: each child appears once per state.
    counties = t["counties"].collect()
    elm = [r for r in counties if r["code"] == "US.TX.00501"]
    assert len(elm) == 2 and {r["state_id"] for r in elm} == {10, 11} and elm[0]["fips"] == 501
    orphan = [r for r in counties if r["code"] == "US.QQ.12"]
    assert len(orphan) == 1 and orphan[0]["state_id"] is None and orphan[0]["country_id"] == 1
    assert [r["fips"] for r in counties if r["code"] == "US.TX.X12"] == [None, None]
    assert not [r for r in counties if r["code"] is None]
    # k = 2 keeps places 1000 and 1001 (tie broken on the smaller id); 1000 has no state.
    cities = t["cities"].collect()
    assert {r["id"] for r in cities} == {1001}
    # Doubled by the repeated state code, and again by the county row that
    # the repeated state code doubled.
    assert len(cities) == 4
    assert t["states"].where("code = 'ZZ.01'").count() == 0


def test_transform_writes_csv_that_reloads_with_declared_types(spark, sf0001, tmp_folder):
    raw = {n: df for n, df in __import__("placeweave.sources.tables", fromlist=["x"]).read_gazetteer(spark, sf0001).items()}
    out = f"{tmp_folder}/geo"
    counts = {r["table"]: r["rows"] for r in g.run_geography_transform(spark, raw, out).collect()}
    tables = g.build_place_tables(raw)
    assert counts == {n: tables[n].count() for n in schemas.PLACE_TABLE_ORDER}
    reloaded = g.read_place_tables(spark, out)
    assert dict(reloaded["states"].dtypes)["country_id"] == "bigint"
    assert reloaded["states"].count() == counts["states"]
    with pytest.raises(FileExistsError):
        g.run_geography_transform(spark, raw, out)


def test_release_publishes_stable_names_and_postals(spark, sf0001, tmp_folder):
    from placeweave.sources.tables import read_gazetteer

    tables = g.build_place_tables(read_gazetteer(spark, sf0001))
    manifest = {r["table"]: (r["file"], r["rows"]) for r in g.export_release(spark, tables, tmp_folder).collect()}
    assert manifest["postals"][0] == "postals.csv"
    back = spark.read.option("header", "true").csv(f"{tmp_folder}/postals.csv")
    assert back.columns == schemas.POSTALS.fieldNames()
    assert back.count() == manifest["postals"][1] == tables["postals"].count()


def test_headerless_tsv_loses_first_row_with_header_on(spark, tmp_folder):
    from placeweave.sources.files import scan_delimited

    path = f"{tmp_folder}/two.tsv"
    with open(path, "w") as fh:
        fh.write("a\t1\nb\tzz\n")
    schema = schemas.ddl("k string, n int")
    assert scan_delimited(spark, path, schema, header=True).count() == 1
    got = sorted(tuple(r) for r in scan_delimited(spark, path, schema, header=False).collect())
    assert got == [("a", 1), ("b", None)]


def test_short_and_long_rows_are_padded_and_cut(spark, tmp_folder):
    from placeweave.sources.files import scan_tsv_declared

    path = f"{tmp_folder}/rows.tsv"
    with open(path, "w") as fh:
        fh.write("NA\n" "EU\tEurope\textra\n")
    got = sorted(tuple(r) for r in scan_tsv_declared(spark, path, schemas.ddl("code string, name string")).collect())
    assert got == [("EU", "Europe"), ("NA", None)]


def test_whole_job_from_raw_published_files(spark, sf0001, tmp_folder):
    from pyspark.sql import functions as F

    from placeweave.sources.files import read_gazetteer_files
    from placeweave.sources.tables import read_gazetteer

    raw = read_gazetteer(spark, sf0001)
    paths = {}

    def as_text(df, sep):
        return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])

    # Publish each table the way the gazetteer files come: two with a header, the rest without.
    for name, df in raw.items():
        path = f"{tmp_folder}/raw/{name}"
        sep = "," if name == "continent_codes" else "\t"
        header = {"continent_codes": "Code,Name", "country_info": "\t".join(c.upper() for c in df.columns),
                  "postal_codes": "\t".join(df.columns)}.get(name)
        lines = df.select(as_text(df, sep).alias("value"))
        if header is not None:
            lines = spark.createDataFrame([(header,)], "value string").unionByName(lines).coalesce(1)
        lines.write.text(path)
        paths[name] = path
    files = read_gazetteer_files(spark, paths)
    from_files = {r["table"]: r["rows"] for r in g.run_geography_transform(spark, files, f"{tmp_folder}/a").collect()}
    from_tables = {r["table"]: r["rows"] for r in g.run_geography_transform(spark, raw, f"{tmp_folder}/b").collect()}
    assert from_files == from_tables
