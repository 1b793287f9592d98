"""The gazetteer job: six raw files in, six linked place tables out.

Dependencies run countries -> states -> counties -> {cities, postals};
continents stand alone.  Each builder is a plain DataFrame function, so the
tables can be composed, cached or written independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave import schemas
from placeweave.functions.codes import code_leaf, digits_to_int, dotted_key
from placeweave.operators.filters import filter_code_prefix, filter_country, filter_required
from placeweave.operators.hierarchy import ParentLevel, bounded_broadcast, join_prefix_parent, link_parents
from placeweave.operators.topk import top_by_population
from placeweave.session import scratch_path
from placeweave.sinks.files import path_exists, write_csv_counted
from placeweave.sources.files import scan_csv_declared
from placeweave.sources.tables import conform_schema, read_gazetteer, read_table

# ---------------------------------------------------------------- builders


def build_continents(continent_codes: DataFrame) -> DataFrame:
    """``id = code, name = name``, both exactly as given (``NA`` is a code)."""
    return continent_codes.select(F.col("code").alias("id"), F.col("name"))


def build_countries(country_info: DataFrame) -> DataFrame:
    """One row per country; the continent code is passed on without a lookup.

    Only the four needed columns are read, so nulls elsewhere cannot fail a row.
    """
    return country_info.select(
        F.col("geonameid").alias("id"),
        F.col("iso").alias("code"),
        F.col("country").alias("name"),
        F.col("continent").alias("continent_id"),
    )


def build_states(admin1_codes: DataFrame, countries: DataFrame) -> DataFrame:
    """First-level divisions joined to the country named by the code's first two characters."""
    c = bounded_broadcast(countries.select(F.col("code").alias("country_code"), F.col("id").alias("country_id")))
    joined = join_prefix_parent(admin1_codes, "code", c, "country_code")
    return joined.select(
        F.col("geonameid").alias("id"),
        F.col("code"),
        code_leaf("code").alias("state_code"),
        F.col("country_code"),
        F.col("country_id"),
        F.col("asciiname").alias("name"),
    )


def us_counties_input(admin2_codes: DataFrame, prefix: str = "US") -> DataFrame:
    """Second-level divisions whose dotted code is present and starts with ``prefix``."""
    return filter_code_prefix(filter_required(admin2_codes, ["concatenated"]), "concatenated", prefix)


def _county_links(admin2: DataFrame, countries: DataFrame, states: DataFrame) -> DataFrame:
    return link_parents(
        admin2,
        [
            ParentLevel(countries, "code", F.col("country_code"), "country_id", required=False),
            ParentLevel(states, "code", dotted_key("country_code", "state_code"), "state_id", required=False),
        ],
    )


def build_counties(admin2_codes: DataFrame, countries: DataFrame, states: DataFrame, prefix: str = "US") -> DataFrame:
    """US counties with their country and state ids and the numeric county code.

    Parents come from the ``country_code`` and ``state_code`` columns; an
    unknown parent leaves a null id and keeps the row.
    """
    linked = _county_links(us_counties_input(admin2_codes, prefix), countries, states)
    return linked.select(
        F.col("geonameid").alias("id"),
        F.col("concatenated").alias("code"),
        "country_id",
        "state_id",
        F.col("asciiname").alias("name"),
        digits_to_int(code_leaf("concatenated")).alias("fips"),
    )


def build_postals(
    postal_codes: DataFrame, countries: DataFrame, states: DataFrame, counties: DataFrame, country: str = "US"
) -> DataFrame:
    """Postal codes of one country that resolve to a country, a state and a county."""
    rows = filter_required(filter_country(postal_codes, "country_code", country), ["admin_code1", "admin_code2"])
    linked = link_parents(
        rows,
        [
            ParentLevel(countries, "code", F.col("country_code"), "country_id"),
            ParentLevel(states, "code", dotted_key("country_code", "admin_code1"), "state_id"),
            ParentLevel(counties, "code", dotted_key("country_code", "admin_code1", "admin_code2"), "county_id"),
        ],
    )
    return linked.select(
        digits_to_int("postal_code").alias("id"),
        F.col("place_name").alias("name"),
        "country_id",
        "state_id",
        "county_id",
        "latitude",
        "longitude",
    )


def build_cities(
    geo_places: DataFrame, countries: DataFrame, states: DataFrame, counties: DataFrame, k: int = 5000
) -> DataFrame:
    """The ``k`` most populous places, then their parents.

    The top k is taken first, so places without a country or state drop out
    afterwards and fewer than k rows may remain.  The county is optional.
    """
    top = top_by_population(geo_places, k)
    linked = link_parents(
        top,
        [
            ParentLevel(countries, "code", F.col("country_code"), "country_id"),
            ParentLevel(states, "code", dotted_key("country_code", "admin1_code"), "state_id"),
            ParentLevel(
                counties, "code", dotted_key("country_code", "admin1_code", "admin2_code"), "county_id",
                required=False,
            ),
        ],
    )
    return linked.select(
        F.col("geonameid").alias("id"),
        F.col("name").alias("city"),
        "country_id",
        "state_id",
        "county_id",
        "latitude",
        "longitude",
    )


def build_place_tables(raw: dict[str, DataFrame], k: int = 5000) -> dict[str, DataFrame]:
    """All six place tables from the six raw gazetteer tables."""
    countries = build_countries(raw["country_info"])
    states = build_states(raw["admin1_codes"], countries)
    counties = build_counties(raw["admin2_codes"], countries, states)
    return {
        "continents": build_continents(raw["continent_codes"]),
        "countries": countries,
        "states": states,
        "counties": counties,
        "cities": build_cities(raw["geo_places"], countries, states, counties, k),
        "postals": build_postals(raw["postal_codes"], countries, states, counties),
    }


# ---------------------------------------------------------------- jobs


def run_geography_transform(
    spark: SparkSession, raw: dict[str, DataFrame], out_root: str, files: int | None = None, k: int = 5000
) -> DataFrame:
    """Build the six place tables and write each as a CSV folder named after it.

    The parent tables are cached while their children are written and
    released afterwards.  If any table folder already exists the job fails
    before writing anything.  Returns ``(table, rows)`` with the rows written,
    counted during the write itself.
    """
    out_root = out_root.rstrip("/")
    existing = [n for n in schemas.PLACE_TABLE_ORDER if path_exists(spark, f"{out_root}/{n}")]
    if existing:
        raise FileExistsError(f"table folders already exist under {out_root}: {existing}")
    raw = {name: conform_schema(df, schemas.RAW_GAZETTEER[name]) for name, df in raw.items()}
    countries = build_countries(raw["country_info"]).cache()
    states = build_states(raw["admin1_codes"], countries).cache()
    counties = build_counties(raw["admin2_codes"], countries, states).cache()
    tables = {
        "continents": build_continents(raw["continent_codes"]),
        "countries": countries,
        "states": states,
        "counties": counties,
        "cities": build_cities(raw["geo_places"], countries, states, counties, k),
        "postals": build_postals(raw["postal_codes"], countries, states, counties),
    }
    counts = []
    try:
        for name in schemas.PLACE_TABLE_ORDER:
            rows = write_csv_counted(tables[name], f"{out_root}/{name}", files=files, mode="errorifexists")
            counts.append((name, rows))
    finally:
        for df in (counties, states, countries):
            df.unpersist()
    return spark.createDataFrame(counts, "table string, rows bigint")


def read_place_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Reload the six CSV folders written by :func:`run_geography_transform`."""
    root = root.rstrip("/")
    return {
        name: scan_csv_declared(spark, f"{root}/{name}", schemas.PLACE_TABLES[name])
        for name in schemas.PLACE_TABLE_ORDER
    }


def run_geography_load(
    spark: SparkSession,
    root: str,
    url: str,
    tables: dict[str, str] | None = None,
    driver: str | None = None,
    user: str | None = None,
    password: str | None = None,
    mode: str = "append",
) -> DataFrame:
    """Append the six written place tables to database tables, parents first.

    Each CSV folder is reloaded with its declared types.  Appending is not
    idempotent: a rerun inserts every row again, and a failure leaves the
    tables loaded before it in place.  Connection settings come from the
    caller.  Returns ``(table, rows)``.
    """
    from placeweave.sinks.jdbc import write_jdbc_counted

    names = tables or {n: n for n in schemas.PLACE_TABLE_ORDER}
    loaded = read_place_tables(spark, root)
    counts = []
    for name in schemas.PLACE_TABLE_ORDER:
        rows = write_jdbc_counted(loaded[name], url, names[name], driver=driver, user=user, password=password, mode=mode)
        counts.append((name, rows))
    return spark.createDataFrame(counts, "table string, rows bigint")


RELEASE_FILES = {name: f"{name}.csv" for name in schemas.PLACE_TABLE_ORDER}


def export_release(spark: SparkSession, tables: dict[str, DataFrame], root: str, files: int | None = None) -> DataFrame:
    """Publish each place table as the folder ``<table>.csv`` under ``root``.

    Works on any Hadoop-compatible file system.  Rows are counted while they
    are written, so the manifest needs no second pass over the data.  Each
    release goes to a new root; an existing table folder is an error.
    Returns the manifest ``(table, file, rows)``.
    """
    root = root.rstrip("/")
    manifest = []
    for name in schemas.PLACE_TABLE_ORDER:
        rows = write_csv_counted(tables[name], f"{root}/{RELEASE_FILES[name]}", files=files, mode="errorifexists")
        manifest.append((name, RELEASE_FILES[name], rows))
    return spark.createDataFrame(manifest, "table string, file string, rows bigint")


# ---------------------------------------------------------------- queries over a table folder


def _places(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return build_place_tables(read_gazetteer(spark, root))


def continents_table(spark: SparkSession, root: str) -> DataFrame:
    """The continents table built from the continent list under ``root``."""
    return build_continents(read_table(spark, root, "continent_codes"))


def countries_table(spark: SparkSession, root: str) -> DataFrame:
    """The countries table built from the country file under ``root``."""
    return build_countries(read_table(spark, root, "country_info"))


def states_table(spark: SparkSession, root: str) -> DataFrame:
    """The worldwide states table: first-level divisions linked to their country."""
    countries = countries_table(spark, root)
    return build_states(read_table(spark, root, "admin1_codes"), countries)


def counties_table(spark: SparkSession, root: str) -> DataFrame:
    """The US counties table with country, state and numeric county code."""
    countries = countries_table(spark, root)
    states = build_states(read_table(spark, root, "admin1_codes"), countries)
    return build_counties(read_table(spark, root, "admin2_codes"), countries, states)


def postals_table(spark: SparkSession, root: str) -> DataFrame:
    """The US postal-code table with country, state and county ids."""
    t = _places(spark, root)
    return t["postals"]


def top_cities_table(spark: SparkSession, root: str) -> DataFrame:
    """The 5000 most populous places with their country, state and US county."""
    t = _places(spark, root)
    return t["cities"]


def geography_transform(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole gazetteer job on the raw tables under ``root`` into a new output folder."""
    out = scratch_path(spark, "geography")
    return run_geography_transform(spark, read_gazetteer(spark, root), out)


def geography_release(spark: SparkSession, root: str) -> DataFrame:
    """Publish the six place tables under stable names into a new release folder."""
    out = scratch_path(spark, "release")
    return export_release(spark, _places(spark, root), out)


def orphan_counties(spark: SparkSession, root: str) -> DataFrame:
    """US counties left with a null state because their state code is unknown."""
    countries = countries_table(spark, root)
    states = build_states(read_table(spark, root, "admin1_codes"), countries)
    linked = _county_links(us_counties_input(read_table(spark, root, "admin2_codes")), countries, states)
    return linked.where(F.col("state_id").isNull()).select(
        F.col("geonameid").alias("id"),
        F.col("concatenated").alias("code"),
        "country_code",
        "state_code",
        "country_id",
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement states what the query of the same subject returns, over the
# raw tables registered as views under their own names.

_COUNTRIES_CTE = "countries AS (SELECT geonameid AS id, iso AS code, country AS name, continent AS continent_id FROM country_info)"
_STATES_CTE = (
    "states AS (SELECT a.geonameid AS id, a.code, string_split(a.code, '.')[-1] AS state_code, "
    "c.code AS country_code, c.id AS country_id, a.asciiname AS name "
    "FROM admin1_codes a JOIN countries c ON substr(a.code, 1, 2) = c.code)"
)
_COUNTIES_CTE = (
    "counties AS (SELECT a.geonameid AS id, a.concatenated AS code, c.id AS country_id, s.id AS state_id, "
    "a.asciiname AS name, CASE WHEN regexp_full_match(string_split(a.concatenated, '.')[-1], '[0-9]+') "
    "THEN TRY_CAST(string_split(a.concatenated, '.')[-1] AS INTEGER) END AS fips "
    "FROM admin2_codes a LEFT JOIN countries c ON c.code = a.country_code "
    "LEFT JOIN states s ON s.code = a.country_code || '.' || a.state_code "
    "WHERE a.concatenated IS NOT NULL AND starts_with(a.concatenated, 'US'))"
)
PLACE_CTES = f"WITH {_COUNTRIES_CTE}, {_STATES_CTE}, {_COUNTIES_CTE}"

CONTINENTS_SQL = "SELECT code AS id, name FROM continent_codes"
COUNTRIES_SQL = f"WITH {_COUNTRIES_CTE} SELECT * FROM countries"
STATES_SQL = f"WITH {_COUNTRIES_CTE}, {_STATES_CTE} SELECT * FROM states"
US_COUNTIES_SQL = f"{PLACE_CTES} SELECT * FROM counties"
_POSTALS_CTE = """postals AS (
SELECT CASE WHEN regexp_full_match(p.postal_code, '[0-9]+') THEN TRY_CAST(p.postal_code AS INTEGER) END AS id,
       p.place_name AS name, c.id AS country_id, s.id AS state_id, k.id AS county_id, p.latitude, p.longitude
FROM postal_codes p
JOIN countries c ON c.code = p.country_code
JOIN states s ON s.code = p.country_code || '.' || p.admin_code1
JOIN counties k ON k.code = p.country_code || '.' || p.admin_code1 || '.' || p.admin_code2
WHERE p.country_code = 'US' AND p.admin_code1 IS NOT NULL AND p.admin_code2 IS NOT NULL)"""
_CITIES_CTE = """top AS (SELECT * FROM geo_places ORDER BY population DESC NULLS LAST, geonameid LIMIT 5000),
cities AS (
SELECT t.geonameid AS id, t.name AS city, c.id AS country_id, s.id AS state_id, k.id AS county_id, t.latitude, t.longitude
FROM top t
JOIN countries c ON c.code = t.country_code
JOIN states s ON s.code = t.country_code || '.' || t.admin1_code
LEFT JOIN counties k ON k.code = t.country_code || '.' || t.admin1_code || '.' || t.admin2_code)"""
ALL_PLACE_CTES = (
    f"{PLACE_CTES}, continents AS (SELECT code AS id, name FROM continent_codes), {_CITIES_CTE}, {_POSTALS_CTE}"
)
US_POSTALS_SQL = f"{ALL_PLACE_CTES} SELECT * FROM postals"
TOP_CITIES_SQL = f"{ALL_PLACE_CTES} SELECT * FROM cities"
ORPHAN_COUNTIES_SQL = f"""WITH {_COUNTRIES_CTE}, {_STATES_CTE}
SELECT a.geonameid AS id, a.concatenated AS code, a.country_code, a.state_code, c.id AS country_id
FROM admin2_codes a LEFT JOIN countries c ON c.code = a.country_code
LEFT JOIN states s ON s.code = a.country_code || '.' || a.state_code
WHERE a.concatenated IS NOT NULL AND starts_with(a.concatenated, 'US') AND s.id IS NULL"""
