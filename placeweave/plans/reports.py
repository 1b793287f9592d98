"""Reports over the raw gazetteer and the linked place tables.

Counts over large tables are pre-aggregated on their join keys before they
meet the small parent tables, so a hot key (such as ``US``) contributes one
row per partition to any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions.codes import code_leaf, code_prefix, dotted_key
from placeweave.functions.divisions import division_columns
from placeweave.functions.sketches import approx_distinct
from placeweave.operators.topk import top_k_per_group, top_k_per_group_split
from placeweave.plans.civic import current_officials
from placeweave.plans.geography import PLACE_CTES as _PLACE_CTES
from placeweave.plans.geography import build_counties, build_countries, build_states
from placeweave.sources.tables import read_table

DIGITS = "^[0-9]+$"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def exact_repeats(df: DataFrame) -> DataFrame:
    """One-row DataFrame: rows beyond the first of each group of identical rows.

    Only a digest of each row is shuffled, not its columns.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*df.columns)), 256))
    groups = df.groupBy(digest.alias("__row")).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).alias("rows"))


def _one(df: DataFrame, source: str, check: str) -> DataFrame:
    return df.select(F.lit(source).alias("source"), F.lit(check).alias("check"), F.col("rows").cast("bigint"))


def gazetteer_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Defects in the raw gazetteer that change what the place tables hold; eleven checks."""
    countries = _t(spark, root, "country_info").select(F.col("iso")).where(F.col("iso").isNotNull()).distinct()
    admin1 = _t(spark, root, "admin1_codes")
    admin2 = _t(spark, root, "admin2_codes")
    places = _t(spark, root, "geo_places")
    postals = _t(spark, root, "postal_codes")

    a1_unknown = admin1.join(countries, code_prefix("code", 2) == F.col("iso"), "left_anti").agg(
        F.count(F.lit(1)).alias("rows")
    )
    a1_repeat = admin1.groupBy("code").agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("rows")
    )
    codes = admin1.select(F.col("code").alias("__code")).distinct()
    a2 = admin2.agg(
        F.count_if(F.col("concatenated").isNull()).alias("null_code"),
        F.count_if(~code_leaf("concatenated").rlike(DIGITS)).alias("non_numeric_leaf"),
    )
    a2_orphan = admin2.join(codes, dotted_key("country_code", "state_code") == F.col("__code"), "left_anti").agg(
        F.count(F.lit(1)).alias("rows")
    )
    gp_unknown = places.join(countries, F.col("country_code") == F.col("iso"), "left_anti").agg(
        F.count(F.lit(1)).alias("rows")
    )
    gp_null = places.agg(F.count_if(F.col("population").isNull()).alias("rows"))
    us = F.col("country_code") == "US"
    pc = postals.agg(
        F.count_if(us & (F.col("admin_code1").isNull() | F.col("admin_code2").isNull())).alias("missing_admin_code"),
        F.count_if(us & ~F.col("postal_code").rlike(DIGITS)).alias("non_numeric_code"),
    )
    parts = [
        _one(a1_unknown, "admin1_codes", "unknown_country"),
        _one(a1_repeat, "admin1_codes", "repeated_code"),
        _one(a2.select(F.col("null_code").alias("rows")), "admin2_codes", "null_code"),
        _one(a2_orphan, "admin2_codes", "orphan_state"),
        _one(a2.select(F.col("non_numeric_leaf").alias("rows")), "admin2_codes", "non_numeric_leaf"),
        _one(exact_repeats(admin2), "admin2_codes", "exact_repeat"),
        _one(gp_unknown, "geo_places", "unknown_country"),
        _one(gp_null, "geo_places", "null_population"),
        _one(exact_repeats(places), "geo_places", "exact_repeat"),
        _one(pc.select(F.col("missing_admin_code").alias("rows")), "postal_codes", "missing_admin_code"),
        _one(pc.select(F.col("non_numeric_code").alias("rows")), "postal_codes", "non_numeric_code"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _states(spark: SparkSession, root: str) -> DataFrame:
    return build_states(_t(spark, root, "admin1_codes"), build_countries(_t(spark, root, "country_info")))


def state_place_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per state: places, their population, and postal codes, matched on country and state codes."""
    places = _t(spark, root, "geo_places").groupBy("country_code", "admin1_code").agg(
        F.count(F.lit(1)).alias("places"), F.coalesce(F.sum("population"), F.lit(0)).alias("population")
    )
    postals = _t(spark, root, "postal_codes").groupBy("country_code", "admin_code1").agg(
        F.count(F.lit(1)).alias("postal_codes")
    )
    s = _states(spark, root).select(F.col("id").alias("state_id"), "state_code", "country_code")
    j = s.join(
        places.withColumnRenamed("country_code", "p_cc"),
        (F.col("country_code") == F.col("p_cc")) & (F.col("state_code") == F.col("admin1_code")), "left",
    ).join(
        postals.withColumnRenamed("country_code", "z_cc"),
        (F.col("country_code") == F.col("z_cc")) & (F.col("state_code") == F.col("admin_code1")), "left",
    )
    return j.select(
        "state_id", "state_code", "country_code",
        F.coalesce("places", F.lit(0)).alias("places"),
        F.coalesce("population", F.lit(0)).alias("population"),
        F.coalesce("postal_codes", F.lit(0)).alias("postal_codes"),
    )


def county_place_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per US county: places, their population, and postal codes, matched on the dotted code."""
    countries = build_countries(_t(spark, root, "country_info"))
    states = build_states(_t(spark, root, "admin1_codes"), countries)
    counties = build_counties(_t(spark, root, "admin2_codes"), countries, states).select(
        F.col("id").alias("county_id"), "code"
    ).distinct()
    places = _t(spark, root, "geo_places").where(F.col("country_code") == "US").groupBy(
        dotted_key(F.lit("US"), "admin1_code", "admin2_code").alias("p_code")
    ).agg(F.count(F.lit(1)).alias("places"), F.coalesce(F.sum("population"), F.lit(0)).alias("population"))
    postals = _t(spark, root, "postal_codes").where(F.col("country_code") == "US").groupBy(
        dotted_key(F.lit("US"), "admin_code1", "admin_code2").alias("z_code")
    ).agg(F.count(F.lit(1)).alias("postal_codes"))
    j = counties.join(places, F.col("code") == F.col("p_code"), "left").join(
        postals, F.col("code") == F.col("z_code"), "left"
    )
    return j.select(
        "county_id", "code",
        F.coalesce("places", F.lit(0)).alias("places"),
        F.coalesce("population", F.lit(0)).alias("population"),
        F.coalesce("postal_codes", F.lit(0)).alias("postal_codes"),
    )


def continent_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per continent: countries, their total population, their states and their places.

    Countries whose continent code is not listed form one extra group with a
    null ``continent_id``.
    """
    ci = _t(spark, root, "country_info")
    continents = _t(spark, root, "continent_codes").select(F.col("code").alias("continent_id"))
    states = _states(spark, root).groupBy(F.col("country_code").alias("s_iso")).agg(F.count(F.lit(1)).alias("states"))
    places = _t(spark, root, "geo_places").groupBy(F.col("country_code").alias("p_iso")).agg(
        F.count(F.lit(1)).alias("places")
    )
    listed = continents.select(F.col("continent_id").alias("__listed"))
    per_country = (
        ci.select("iso", "continent", "population")
        .join(listed, F.col("continent") == F.col("__listed"), "left")
        .join(states, F.col("iso") == F.col("s_iso"), "left")
        .join(places, F.col("iso") == F.col("p_iso"), "left")
        .select(
            F.col("__listed").alias("continent_id"),
            "population",
            F.coalesce("states", F.lit(0)).alias("states"),
            F.coalesce("places", F.lit(0)).alias("places"),
        )
    )
    agg = per_country.groupBy("continent_id").agg(
        F.count(F.lit(1)).alias("countries"),
        F.coalesce(F.sum("population"), F.lit(0)).alias("population"),
        F.sum("states").alias("states"),
        F.sum("places").alias("places"),
    )
    groups = continents.unionByName(continents.sparkSession.range(1).select(F.lit(None).cast("string").alias("continent_id")))
    out = groups.join(agg, groups["continent_id"].eqNullSafe(agg["continent_id"]), "left").select(
        groups["continent_id"],
        F.coalesce("countries", F.lit(0)).cast("bigint").alias("countries"),
        F.coalesce("population", F.lit(0)).cast("bigint").alias("population"),
        F.coalesce("states", F.lit(0)).cast("bigint").alias("states"),
        F.coalesce("places", F.lit(0)).cast("bigint").alias("places"),
    )
    return out


def top_places_per_country(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most populous places of each country code, exact repeats collapsed.

    Exact repeats tie on (population, geonameid), so a dense rank keeps at
    most ``k`` distinct places per group together with their copies; only
    those candidates are then made distinct and numbered.  The full table is
    never shuffled for the repeat removal.
    """
    places = _t(spark, root, "geo_places").where(F.col("country_code").isNotNull() & F.col("population").isNotNull())
    order = [F.col("population").desc(), F.col("geonameid").asc()]
    candidates = top_k_per_group_split(
        places, ["country_code"], order, k, F.col("geonameid"), rank_fn=F.dense_rank
    ).drop("rank").distinct()
    ranked = top_k_per_group(candidates, ["country_code"], order, k)
    return ranked.select("country_code", F.col("rank").cast("int").alias("rank"), "geonameid", "name", "population")


# ---------------------------------------------------------------- civic to place links


def _division_ids(spark: SparkSession, root: str) -> DataFrame:
    ids = _t(spark, root, "division_ids").select("id").distinct()
    return ids.select(F.col("id").alias("ocd_id"), *division_columns("id"))


def county_slug(name_col) -> F.Column:
    """``Elm County`` -> ``elm``: lower case, a final county or parish removed, spaces as ``_``."""
    lowered = F.lower(name_col)
    trimmed = F.regexp_replace(lowered, " (county|parish)$", "")
    return F.replace(trimmed, F.lit(" "), F.lit("_"))


def division_county_link(spark: SparkSession, root: str) -> DataFrame:
    """County-level division ids linked to the counties table by state and name."""
    d = _division_ids(spark, root).where(is_county_level())
    j = d.join(_counties_by_slug(spark, root), (F.upper("state") == F.col("c_state")) & (F.col("county") == F.col("slug")), "left")
    return j.select("ocd_id", "county_id", "fips").distinct()


def is_county_level() -> F.Column:
    """Whether the columns parsed from a division id name a US county and no place in it."""
    return (F.col("country") == "us") & F.col("state").isNotNull() & F.col("county").isNotNull() & F.col("place").isNull()


def _counties_by_slug(spark: SparkSession, root: str) -> DataFrame:
    """The counties table with the state and name by which division ids refer to a county."""
    countries = build_countries(_t(spark, root, "country_info"))
    states = build_states(_t(spark, root, "admin1_codes"), countries)
    return build_counties(_t(spark, root, "admin2_codes"), countries, states).select(
        F.col("id").alias("county_id"),
        "code",
        F.col("name").alias("county_name"),
        "fips",
        F.get(F.split("code", "\\."), 1).alias("c_state"),
        county_slug(F.col("name")).alias("slug"),
    )


def officials_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Every US county with its current officials.

    Officials meet counties by the state and name in their division id.
    Counties without officials and officials without a county give a row
    each, with nulls for what is missing.
    """
    officials = current_officials(spark, root).where(is_county_level())
    counties = _counties_by_slug(spark, root).dropDuplicates(["county_id"])
    j = counties.join(officials, (F.upper("state") == F.col("c_state")) & (F.col("county") == F.col("slug")), "full")
    return j.select(
        "county_id", "code", F.col("county_name").alias("county"), "fips",
        F.col("ocdId").alias("ocd_id"), "office", F.col("name").alias("official"), "party",
    )


def division_place_link(spark: SparkSession, root: str) -> DataFrame:
    """Place-level division ids linked to US gazetteer places by state and name."""
    d = _division_ids(spark, root).where(
        (F.col("country") == "us") & F.col("state").isNotNull() & F.col("place").isNotNull()
    )
    places = _t(spark, root, "geo_places").where(F.col("country_code") == "US").select(
        "geonameid", "population", "admin1_code",
        F.replace(F.lower("asciiname"), F.lit(" "), F.lit("_")).alias("slug"),
    )
    j = d.join(places, (F.upper("state") == F.col("admin1_code")) & (F.col("place") == F.col("slug")), "left")
    return j.select("ocd_id", "geonameid", "population").distinct()


# ---------------------------------------------------------------- sketches


def approx_places_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct places per country code, from one sketch per country."""
    return _t(spark, root, "geo_places").groupBy("country_code").agg(approx_distinct("geonameid").alias("places"))


def approx_population_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of inhabited places' population per country."""
    inhabited = _t(spark, root, "geo_places").where(F.col("population") > 0)
    agg = inhabited.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("population", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "country_code", "n", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


_DIGITS = "'[0-9]+'"

GAZETTEER_QUALITY_SQL = f"""
WITH iso AS (SELECT DISTINCT iso FROM country_info WHERE iso IS NOT NULL)
SELECT 'admin1_codes' AS source, 'unknown_country' AS "check",
       (SELECT count(*) FROM admin1_codes WHERE substr(code, 1, 2) NOT IN (SELECT iso FROM iso) OR code IS NULL) AS rows
UNION ALL SELECT 'admin1_codes', 'repeated_code',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM admin1_codes GROUP BY code) WHERE n > 1)
UNION ALL SELECT 'admin2_codes', 'null_code', (SELECT count(*) FROM admin2_codes WHERE concatenated IS NULL)
UNION ALL SELECT 'admin2_codes', 'orphan_state',
       (SELECT count(*) FROM admin2_codes a WHERE NOT EXISTS
          (SELECT 1 FROM admin1_codes b WHERE b.code = a.country_code || '.' || a.state_code))
UNION ALL SELECT 'admin2_codes', 'non_numeric_leaf',
       (SELECT count(*) FROM admin2_codes WHERE NOT regexp_full_match(string_split(concatenated, '.')[-1], {_DIGITS}))
UNION ALL SELECT 'admin2_codes', 'exact_repeat', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admin2_codes)) FROM admin2_codes)
UNION ALL SELECT 'geo_places', 'unknown_country',
       (SELECT count(*) FROM geo_places WHERE country_code IS NULL OR country_code NOT IN (SELECT iso FROM iso))
UNION ALL SELECT 'geo_places', 'null_population', (SELECT count(*) FROM geo_places WHERE population IS NULL)
UNION ALL SELECT 'geo_places', 'exact_repeat', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geo_places)) FROM geo_places)
UNION ALL SELECT 'postal_codes', 'missing_admin_code',
       (SELECT count(*) FROM postal_codes WHERE country_code = 'US' AND (admin_code1 IS NULL OR admin_code2 IS NULL))
UNION ALL SELECT 'postal_codes', 'non_numeric_code',
       (SELECT count(*) FROM postal_codes WHERE country_code = 'US' AND NOT regexp_full_match(postal_code, {_DIGITS}))
"""

STATE_PLACE_ROLLUP_SQL = f"""{_PLACE_CTES}
SELECT s.id AS state_id, s.state_code, s.country_code,
  (SELECT count(*) FROM geo_places g WHERE g.country_code = s.country_code AND g.admin1_code = s.state_code) AS places,
  (SELECT coalesce(sum(population), 0) FROM geo_places g WHERE g.country_code = s.country_code AND g.admin1_code = s.state_code) AS population,
  (SELECT count(*) FROM postal_codes p WHERE p.country_code = s.country_code AND p.admin_code1 = s.state_code) AS postal_codes
FROM states s"""

COUNTY_PLACE_ROLLUP_SQL = f"""{_PLACE_CTES}, k AS (SELECT DISTINCT id, code FROM counties)
SELECT k.id AS county_id, k.code,
  (SELECT count(*) FROM geo_places g WHERE g.country_code = 'US' AND 'US.' || g.admin1_code || '.' || g.admin2_code = k.code) AS places,
  (SELECT coalesce(sum(population), 0) FROM geo_places g WHERE g.country_code = 'US' AND 'US.' || g.admin1_code || '.' || g.admin2_code = k.code) AS population,
  (SELECT count(*) FROM postal_codes p WHERE p.country_code = 'US' AND 'US.' || p.admin_code1 || '.' || p.admin_code2 = k.code) AS postal_codes
FROM k"""

CONTINENT_ROLLUP_SQL = f"""{_PLACE_CTES},
grp AS (SELECT code AS continent_id FROM continent_codes UNION ALL SELECT NULL),
per_country AS (
  SELECT c.iso, CASE WHEN c.continent IN (SELECT code FROM continent_codes) THEN c.continent END AS continent_id,
         c.population,
         (SELECT count(*) FROM states s WHERE s.country_code = c.iso) AS states,
         (SELECT count(*) FROM geo_places g WHERE g.country_code = c.iso) AS places
  FROM country_info c)
SELECT g.continent_id, count(p.iso) AS countries, coalesce(sum(p.population), 0) AS population,
       coalesce(sum(p.states), 0) AS states, coalesce(sum(p.places), 0) AS places
FROM grp g LEFT JOIN per_country p ON p.continent_id IS NOT DISTINCT FROM g.continent_id
GROUP BY g.continent_id"""

TOP_PLACES_PER_COUNTRY_SQL = """
SELECT country_code, CAST(rank AS INTEGER) AS rank, geonameid, name, population FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY population DESC, geonameid) AS rank
  FROM (SELECT DISTINCT * FROM geo_places WHERE country_code IS NOT NULL AND population IS NOT NULL))
WHERE rank <= 10"""


def _lv(level: str) -> str:
    return f"nullif(regexp_extract(id, '{level}:([A-Za-z0-9_]*)', 1), '')"


_DIVISIONS_CTE = (
    "d AS (SELECT id AS ocd_id, "
    + ", ".join(f"{_lv(lv)} AS {lv}" for lv in ("country", "state", "county", "place"))
    + " FROM (SELECT DISTINCT id FROM division_ids))"
)

DIVISION_COUNTY_LINK_SQL = f"""{_PLACE_CTES}, {_DIVISIONS_CTE},
k AS (SELECT id, fips, string_split(code, '.')[2] AS c_state,
             replace(regexp_replace(lower(name), ' (county|parish)$', ''), ' ', '_') AS slug FROM counties)
SELECT DISTINCT d.ocd_id, k.id AS county_id, k.fips
FROM d LEFT JOIN k ON upper(d.state) = k.c_state AND d.county = k.slug
WHERE d.country = 'us' AND d.state IS NOT NULL AND d.county IS NOT NULL AND d.place IS NULL"""

DIVISION_PLACE_LINK_SQL = f"""WITH {_DIVISIONS_CTE},
p AS (SELECT geonameid, population, admin1_code, replace(lower(asciiname), ' ', '_') AS slug
      FROM geo_places WHERE country_code = 'US')
SELECT DISTINCT d.ocd_id, p.geonameid, p.population
FROM d LEFT JOIN p ON upper(d.state) = p.admin1_code AND d.place = p.slug
WHERE d.country = 'us' AND d.state IS NOT NULL AND d.place IS NOT NULL"""


# ---------------------------------------------------------------- id list and postal code checks


def postal_code_places(spark: SparkSession, root: str) -> DataFrame:
    """Postal codes that name more than one place, per country.

    A postal code shared by several places cannot act as a place key; this
    lists each such code with its number of distinct place names and rows.
    """
    pc = _t(spark, root, "postal_codes")
    agg = pc.groupBy("country_code", "postal_code").agg(
        F.count_distinct("place_name").alias("places"), F.count(F.lit(1)).alias("rows")
    )
    return agg.where(F.col("places") >= 2)


def id_defects(c):
    """Defects of a division id that keep it from matching an archived key, by name."""
    return {
        "outer_blanks": c != F.trim(c),
        "no_prefix": ~F.trim(c).startswith("ocd-division/"),
        "upper_case": c != F.lower(c),
        "odd_characters": F.regexp_replace(F.trim(c), "[a-z0-9_:/.-]", "").rlike("."),
        "extra_level": c.rlike("/[a-z_]+_district:"),
        "no_country": ~c.contains("country:"),
    }


def division_id_defects(spark: SparkSession, root: str) -> DataFrame:
    """Every wanted division id row with each form defect it has, one row per defect."""
    ids = _t(spark, root, "division_ids").select("id")
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in id_defects(F.col("id")).items()])
    return ids.select(F.col("id").alias("ocd_id"), F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("defect"))


POSTAL_CODE_PLACES_SQL = """
SELECT country_code, postal_code, count(DISTINCT place_name) AS places, count(*) AS rows
FROM postal_codes GROUP BY country_code, postal_code HAVING count(DISTINCT place_name) >= 2"""

DIVISION_ID_DEFECTS_SQL = """
SELECT id AS ocd_id, defect FROM (
  SELECT id, 'outer_blanks' AS defect FROM division_ids WHERE id <> trim(id)
  UNION ALL SELECT id, 'no_prefix' FROM division_ids WHERE NOT starts_with(trim(id), 'ocd-division/')
  UNION ALL SELECT id, 'upper_case' FROM division_ids WHERE id <> lower(id)
  UNION ALL SELECT id, 'odd_characters' FROM division_ids WHERE length(regexp_replace(trim(id), '[a-z0-9_:/.-]', '', 'g')) > 0
  UNION ALL SELECT id, 'extra_level' FROM division_ids WHERE regexp_matches(id, '/[a-z_]+_district:')
  UNION ALL SELECT id, 'no_country' FROM division_ids WHERE NOT contains(id, 'country:'))"""


def unlinked_places(spark: SparkSession, root: str) -> DataFrame:
    """Places that can never enter the cities table, with why.

    ``no_country`` when the country code matches no country, ``no_state``
    when country code and first-level code match no state.  Repeated rows
    are listed as often as they occur.
    """
    countries = build_countries(_t(spark, root, "country_info"))
    states = build_states(_t(spark, root, "admin1_codes"), countries)
    places = _t(spark, root, "geo_places").select("geonameid", "country_code", "admin1_code")
    iso = countries.select(F.col("code").alias("__iso"), F.lit(True).alias("__has_country")).distinct()
    codes = states.select(F.col("code").alias("__code"), F.lit(True).alias("__has_state")).distinct()
    marked = places.join(iso, F.col("country_code") == F.col("__iso"), "left").join(
        codes, dotted_key("country_code", "admin1_code") == F.col("__code"), "left"
    )
    reason = F.when(F.col("__has_country").isNull(), "no_country").when(F.col("__has_state").isNull(), "no_state")
    return marked.select("geonameid", "country_code", "admin1_code", reason.alias("reason")).where(F.col("reason").isNotNull())


UNLINKED_PLACES_SQL = f"""{_PLACE_CTES}
SELECT g.geonameid, g.country_code, g.admin1_code,
       CASE WHEN NOT EXISTS (SELECT 1 FROM countries c WHERE c.code = g.country_code) THEN 'no_country'
            ELSE 'no_state' END AS reason
FROM geo_places g
WHERE NOT EXISTS (SELECT 1 FROM countries c WHERE c.code = g.country_code)
   OR NOT EXISTS (SELECT 1 FROM states s WHERE s.code = g.country_code || '.' || g.admin1_code)"""
