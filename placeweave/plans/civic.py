"""Civic-information queries over the response archive and the wanted id list.

Every query takes the folder holding the tables and returns a DataFrame.
The archive is decoded with declared schemas (see
:mod:`placeweave.operators.responses`); the officials table follows
:mod:`placeweave.operators.officials`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeweave.functions.divisions import division_columns, division_level
from placeweave.functions.records import canonical_json, one_json_value
from placeweave.functions.sketches import approx_distinct
from placeweave.functions.text import request_url
from placeweave.operators.officials import build_officials, explode_officials, flatten_officials, office_links, office_name_for, offices_holding
from placeweave.operators.responses import (
    archived_division_ids as archive_keys,
    classify_lines,
    decode_responses,
    decode_tolerant,
    division_entries,
    first_division_key,
    office_entries,
    probe_json,
    usable_with_first_key,
)
from placeweave.operators.topk import first_n_by
from placeweave.session import save_table
from placeweave.sources.tables import read_table

DEFAULT_BASE_URL = "https://www.googleapis.com/civicinfo/v2/representatives/"
DEFAULT_BUDGET = 10000


def _archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "response_archive")


def _wanted(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "division_ids")


# ---------------------------------------------------------------- work list


def pending_ids(wanted: DataFrame, archived: DataFrame, key: str = "id") -> DataFrame:
    """Wanted rows whose id no archived response answers.

    Every copy of an answered id goes and every copy of a pending id stays
    (``[a, a, b, b] - [b] = [a, a]``).  The archived keys are made distinct
    first, which shrinks the shuffle, and the anti join reuses that
    partitioning.
    """
    answered = archived.select(F.col("id").alias("__answered")).distinct()
    return wanted.join(answered, F.col(key) == F.col("__answered"), "left_anti")


def limit_request_budget(pending: DataFrame, n: int = DEFAULT_BUDGET, key: str = "id") -> DataFrame:
    """The first ``n`` pending rows in ascending byte order of ``key``, ranked from 1."""
    return first_n_by(pending, key, n).select(F.col("rank").cast("int").alias("rank"), F.col(key).alias("id"))


def build_requests(budget: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One API request per budgeted id; the API key is never part of the URL text."""
    return budget.select(
        F.col("id").alias("ocd_id"),
        request_url(base_url, "id").alias("url"),
        F.lit(False).alias("recursive"),
    )


def archived_division_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every division id the archive already answers, duplicates kept."""
    return archive_keys(_archive(spark, root))


def pending_division_ids(spark: SparkSession, root: str) -> DataFrame:
    """Wanted division ids that no archived response answers yet."""
    return pending_ids(_wanted(spark, root), archive_keys(_archive(spark, root))).select("id", "name")


def request_budget(spark: SparkSession, root: str, n: int = DEFAULT_BUDGET) -> DataFrame:
    """The ids the next extract run requests: first pending ids, up to the budget."""
    return limit_request_budget(pending_division_ids(spark, root), n)


def extract_requests(spark: SparkSession, root: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The request URL of every budgeted id."""
    return build_requests(request_budget(spark, root), base_url)


# ---------------------------------------------------------------- decoding views


def response_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every archived line the officials job cannot use, with the first reason."""
    classified = classify_lines(_archive(spark, root), keep=["batch", "fetched_at"])
    return classified.select(
        "batch", "fetched_at", F.explode(F.when(F.col("reason").isNotNull(), F.array("reason"))).alias("reason")
    )


def decoded_responses(spark: SparkSession, root: str) -> DataFrame:
    """Typed summary rows of the archive lines that are JSON objects."""
    decoded, _ = decode_responses(_archive(spark, root))
    return decoded.select("batch", "fetched_at", "division_ids", "offices", "officials", "kind")


def division_records(spark: SparkSession, root: str) -> DataFrame:
    """Every division named in the archive, with its name, position and office count."""
    return division_entries(_archive(spark, root)).select("id", "name", "position", "office_count")


def office_records(spark: SparkSession, root: str) -> DataFrame:
    """Every non-null office in the archive with its division."""
    return office_entries(_archive(spark, root)).select("office_index", "name", "division_id", "levels", "official_count")


def parse_divisions(ids: DataFrame, column: str = "id") -> DataFrame:
    """Division ids with their parsed country, state, county and place."""
    parsed = ids.select(F.col(column).alias("ocd_id"), *division_columns(column))
    return parsed.withColumn("valid", F.col("country").isNotNull())


def division_geography(spark: SparkSession, root: str) -> DataFrame:
    """Each wanted division id parsed into country, state, county and place."""
    return parse_divisions(_wanted(spark, root))


def precincts(spark: SparkSession, root: str) -> DataFrame:
    """Every archived division with its parsed geography."""
    entries = division_entries(_archive(spark, root))
    return entries.select(F.col("id").alias("division"), "name", *division_columns("id"))


# ---------------------------------------------------------------- current responses


def latest_usable(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row per first division key: its latest usable fetch.

    Latest means greatest ``fetched_at``, then greatest batch, then greatest
    value, so exact repeats collapse.  The max of a struct is partially
    aggregated on the map side, so a hot division costs one row per
    partition in the shuffle, not one per line.
    """
    keyed = usable_with_first_key(lines.select("batch", "fetched_at", value), value)
    best = keyed.groupBy("ocd_id").agg(F.max(F.struct("fetched_at", "batch", value)).alias("m"))
    return best.select("ocd_id", "m.batch", "m.fetched_at", F.col(f"m.{value}").alias("value"))


def compact_archive(lines: DataFrame, out: str) -> DataFrame:
    """Write the latest usable response of each division as a new JSON-lines folder.

    The chosen rows are saved to the shared checkpoint folder first, so the
    folder written and the rows returned are the same.  Fails if ``out``
    exists.
    """
    from placeweave.sinks.files import sink_archive_batch

    latest = save_table(latest_usable(lines), "latest")
    sink_archive_batch(latest, out)
    return latest


def latest_responses(spark: SparkSession, root: str) -> DataFrame:
    """The archive compacted to the latest usable response per division, written as a new folder."""
    from placeweave.session import scratch_path

    return compact_archive(_archive(spark, root), scratch_path(spark, "compacted-archive"))


def current_officials(spark: SparkSession, root: str) -> DataFrame:
    """The officials table over the latest usable response of each division only."""
    return build_officials(latest_usable(_archive(spark, root)).select("value"))


def officials_by_state_party(spark: SparkSession, root: str) -> DataFrame:
    """Officials per state and party over the current responses."""
    return current_officials(spark, root).groupBy("state", "party").agg(F.count(F.lit(1)).alias("officials"))


def contact_coverage_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state, how many current officials have a phone, email, web page or Twitter."""
    o = current_officials(spark, root)
    phone, email, url = (F.col(c) != "[]" for c in ("phones", "emails", "urls"))
    twitter = F.col("twitter").isNotNull()
    agg = o.groupBy("state").agg(
        F.count(F.lit(1)).alias("officials"),
        F.count_if(phone).alias("with_phone"),
        F.count_if(email).alias("with_email"),
        F.count_if(url).alias("with_url"),
        F.count_if(twitter).alias("with_twitter"),
        F.count_if(phone | email | url | twitter).alias("any"),
    )
    return agg.select(
        "state", "officials", "with_phone", "with_email", "with_url", "with_twitter",
        (F.col("any") / F.col("officials")).cast("double").alias("share_any"),
    )


def offices_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Distinct offices per state and government level over the current responses."""
    latest = latest_usable(_archive(spark, root))
    offices = F.from_json(
        F.col("value"), "struct<offices:array<struct<name:string, divisionId:string, levels:array<string>>>>"
    )["offices"]
    o = latest.select(F.explode(offices).alias("o")).where(F.col("o").isNotNull())
    items = o.select(
        division_level(F.col("o.divisionId"), "state").alias("state"),
        F.explode_outer(F.col("o.levels")).alias("level"),
        F.col("o.name").alias("name"),
        F.col("o.divisionId").alias("division_id"),
    )
    return items.groupBy("state", "level").agg(F.count_distinct(F.struct("name", "division_id")).alias("offices"))


# ---------------------------------------------------------------- officials views


def usable_officials(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """``doc``, ``pos`` and ``official`` for every official of every usable line."""
    keep = keep or []
    return explode_officials(classify_lines(lines, value, keep=keep + [value]), keep=keep)


def official_channels(spark: SparkSession, root: str) -> DataFrame:
    """Every social-media channel of every official, with its type in lower case too."""
    ex = usable_officials(_archive(spark, root))
    ch = ex.select(
        first_division_key(F.col("doc")).alias("ocd_id"),
        F.col("official.name").alias("official"),
        F.col("pos").cast("int").alias("position"),
        F.explode(F.col("official.channels")).alias("ch"),
    )
    return ch.select(
        "ocd_id", "official", "position",
        F.col("ch.type").alias("type"), F.lower("ch.type").alias("type_lower"), F.col("ch.id").alias("handle"),
    )


def office_official_links(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every (office, official) link of the usable lines, following every index.

    Indices outside the officials list, and repeats within one office, add
    nothing.  Null offices are skipped.
    """
    classified = classify_lines(lines, value, keep=[value])
    links = F.explode(F.when(F.col("reason").isNull(), office_links(F.col("doc"))))
    return classified.select(first_division_key(F.col("doc")).alias("ocd_id"), links.alias("link")).select(
        "ocd_id", "link.office", "link.division_id", "link.official", "link.position"
    )


def official_office_links(spark: SparkSession, root: str) -> DataFrame:
    """Every office-official link in the archive, all offices an official holds."""
    return office_official_links(_archive(spark, root))


def officials_by_office_division(spark: SparkSession, root: str) -> DataFrame:
    """Officials with the division of the office they hold."""
    ex = usable_officials(_archive(spark, root))
    holding = offices_holding(F.col("doc.offices"), F.col("pos").cast("int"))
    chosen = F.when(F.size(holding) > 0, F.get(holding, 0))
    office_division_id = chosen["divisionId"]
    base = flatten_officials(ex.withColumn("office_division_id", office_division_id).withColumn(
        "office_division", F.try_element_at(F.col("doc.divisions"), F.col("office_division_id"))["name"]
    ), keep=["office_division_id", "office_division"])
    return base.select("ocdId", "office", "name", "office_division_id", "office_division")


# ---------------------------------------------------------------- fetch coverage


def division_fetch_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per state, wanted division ids answered by the archive and still pending."""
    wanted = _wanted(spark, root).select("id").distinct()
    answered = archive_keys(_archive(spark, root)).distinct().select(F.col("id").alias("a"), F.lit(True).alias("hit"))
    marked = wanted.join(answered, F.col("id") == F.col("a"), "left").select(
        division_level(F.col("id"), "state").alias("state"), F.coalesce("hit", F.lit(False)).alias("hit")
    )
    agg = marked.groupBy("state").agg(F.count(F.lit(1)).alias("wanted"), F.count_if("hit").alias("answered"))
    return agg.select(
        "state", "wanted", "answered",
        (F.col("wanted") - F.col("answered")).alias("pending"),
        (F.col("answered") / F.col("wanted")).cast("double").alias("share_answered"),
    )


def wasted_refetches(spark: SparkSession, root: str) -> DataFrame:
    """First division keys answered in two or more batches.

    Distinct bodies are counted on a SHA-256 digest rather than the body
    itself, so large responses are not shuffled.
    """
    lines = _archive(spark, root)
    keyed = lines.select(
        "batch",
        F.unhex(F.sha2("value", 256)).alias("digest"),
        F.get(F.map_keys(decode_tolerant("value")["divisions"]), 0).alias("ocd_id"),
    ).where(F.col("ocd_id").isNotNull())
    agg = keyed.groupBy("ocd_id").agg(
        F.count_distinct("batch").alias("batches"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("digest").alias("distinct_bodies"),
    )
    return agg.where(F.col("batches") >= 2)


def batch_start(batch: Column) -> Column:
    """The UTC start time in a batch name ``extract-YYYYMMDDTHHMM``, else null."""
    stamp = F.regexp_extract(batch, r"^extract-([0-9]{8}T[0-9]{4})$", 1)
    # The zone designator pins the time to UTC whatever the session time zone is.
    utc = F.concat(stamp, F.lit("Z"))
    return F.when(stamp != "", F.try_to_timestamp(utc, F.lit("yyyyMMdd'T'HHmmX")))


def late_fetch_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per archive batch, rows fetched before the batch started and the worst lateness."""
    lines = _archive(spark, root).select("batch", "fetched_at", batch_start(F.col("batch")).alias("batch_start"))
    lateness = (F.unix_micros("batch_start") - F.unix_micros("fetched_at")) / F.lit(3_600_000_000.0)
    is_late = F.col("fetched_at") < F.col("batch_start")
    agg = lines.groupBy("batch").agg(
        F.max("batch_start").alias("batch_start"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_late).alias("late"),
        F.max(F.when(is_late, lateness)).cast("double").alias("max_lateness_hours"),
    )
    return agg.withColumn("late", F.when(F.col("batch_start").isNotNull(), F.col("late")))


# ---------------------------------------------------------------- replies


def accepted_body(status: Column, body: Column) -> Column:
    """A reply is accepted when it has status 200 and a JSON object body with ``divisions``."""
    keys = F.json_object_keys(body)
    return F.coalesce((status == 200) & F.array_contains(keys, "divisions") & one_json_value(body), F.lit(False))


def reply_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Recorded replies per request kind and status, with usable counts and latency."""
    r = read_table(spark, root, "api_replies")
    return r.groupBy("kind", "status").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_if(accepted_body(F.col("status"), F.col("body"))).alias("usable"),
        F.avg("latency_ms").cast("double").alias("mean_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )


# ---------------------------------------------------------------- canonical JSON


def compact_json_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Each line as canonical one-line JSON with sorted keys, null when not valid JSON."""
    return lines.withColumn(value, canonical_json(value))


def compact_json(spark: SparkSession, root: str) -> DataFrame:
    """Every archived response as canonical one-line JSON."""
    return compact_json_lines(_archive(spark, root)).select("batch", "fetched_at", "value")


def reencode_responses(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines with a ``divisions`` object re-encoded in the declared response schema.

    Unknown fields are dropped, null or absent fields omitted, empty lists and
    objects kept, and division keys keep their order.
    """
    from placeweave import schemas

    probe = probe_json(F.col(value))
    has_divisions = probe.isNotNull() & probe["_corrupt_record"].isNull() & F.ltrim(probe["divisions"]).startswith("{")
    flagged = lines.withColumn("__has", has_divisions)
    kept = flagged.select(
        *[c for c in lines.columns if c != value],
        F.explode(F.when(F.col("__has"), F.array(F.col(value)))).alias(value),
    )
    return kept.withColumn(value, F.to_json(F.from_json(F.col(value), schemas.RESPONSE_DDL)))


def response_reencode(spark: SparkSession, root: str) -> DataFrame:
    """Archive lines with a divisions object, re-encoded in the declared schema."""
    return reencode_responses(_archive(spark, root)).select("batch", "fetched_at", "value")


# ---------------------------------------------------------------- approximate reports


def approx_distinct_officials_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct (name, party) officials per state over the whole archive, from one sketch per state."""
    o = build_officials(_archive(spark, root).select("value"))
    person = F.to_json(F.struct("name", "party"))  # a null party differs from every text
    return o.groupBy("state").agg(approx_distinct(person).alias("distinct_officials"))


def approx_hot_divisions(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """First division keys holding at least ``share`` of the lines with divisions.

    The counts are exact, in one aggregation whose partial step runs on the
    map side; the total is a scalar subquery over the same aggregate.
    """
    keys = _archive(spark, root).select(
        F.get(F.map_keys(decode_tolerant("value")["divisions"]), 0).alias("ocd_id")
    ).where(F.col("ocd_id").isNotNull())
    counts = keys.groupBy("ocd_id").agg(F.count(F.lit(1)).alias("lines"))
    total = counts.select(F.sum("lines")).scalar()
    return counts.where(F.col("lines") >= total * F.lit(share))


# ---------------------------------------------------------------- changes between fetches


def officials_per_fetch(lines: DataFrame, value: str = "value") -> DataFrame:
    """One narrow row per usable line: its first division key, when it was fetched, and who holds which office.

    ``people`` lists each ``(name, office)`` pair once, as JSON text, so that
    lists are compared by hash.  ``digest`` tells different bodies apart.
    """
    classified = classify_lines(lines, value, keep=["batch", "fetched_at", value])
    doc = F.col("doc")
    people = F.transform(
        doc["officials"],
        lambda o, p: F.to_json(F.struct(o["name"].alias("name"), office_name_for(doc["offices"], p).alias("office"))),
    )
    fetch = F.struct(first_division_key(doc).alias("ocd_id"), F.array_distinct(people).alias("people"))
    return classified.select(
        "batch", "fetched_at", F.xxhash64(value).alias("digest"), F.explode(F.when(F.col("reason").isNull(), F.array(fetch))).alias("f")
    ).select("f.ocd_id", "fetched_at", "batch", "digest", "f.people")


def _ranked_bodies(lines: DataFrame, fetches: DataFrame, value: str) -> DataFrame:
    """``fetches`` with the place of each body, in text order, among those of one division, time and batch."""
    when = ["fetched_at", "batch"]
    several = fetches.groupBy("ocd_id", *when).agg(F.min("digest").alias("a"), F.max("digest").alias("b")).where("a < b")
    ties = several.select(*when).distinct()
    if ties.isEmpty():
        return fetches.withColumn("place", F.lit(0))
    bodies = lines.join(ties, when).select(*when, value, F.xxhash64(value).alias("digest")).distinct()
    places = bodies.select(*when, "digest", F.rank().over(Window.partitionBy(*when).orderBy(value)).alias("place"))
    return fetches.join(places, [*when, "digest"], "left").fillna(0, ["place"])


def official_changes_of(lines: DataFrame, value: str = "value") -> DataFrame:
    """Officials added or removed between consecutive usable fetches of each division.

    Fetches of one division are ordered by ``fetched_at``, then batch, then
    value; an exact repeat follows its original and so changes nothing.  Each
    line is decoded once, into a saved row that holds its officials only, and
    no body is shuffled but those fetched for one division at one time.

    A division may hold a large share of all fetches, so they are never
    ordered in one task: each fetch finds its predecessor within its hour, and
    the first fetch of an hour takes the last one of the division's previous
    non-empty hour.
    """
    fetches = _ranked_bodies(lines, save_table(officials_per_fetch(lines, value), "officials-per-fetch"), value)
    fetches = fetches.select("ocd_id", F.date_trunc("hour", "fetched_at").alias("hour"), F.struct("fetched_at", "batch", "place").alias("k"), "people")
    in_hour = Window.partitionBy("ocd_id", "hour").orderBy("k")
    followed = fetches.select("*", F.lag("people").over(in_hour).alias("before"), F.row_number().over(in_hour).alias("n"))
    by_hour = Window.partitionBy("ocd_id").orderBy("hour")
    last_of_hour = fetches.groupBy("ocd_id", "hour").agg(F.max_by("people", "k").alias("last"))
    hours = last_of_hour.select("ocd_id", "hour", F.lag("last").over(by_hour).alias("last_hour"))
    first_of_hour = followed.where("n = 1").drop("before").join(hours, ["ocd_id", "hour"]).withColumnRenamed("last_hour", "before")
    pairs = followed.where("n > 1").unionByName(first_of_hour).where(F.col("before").isNotNull())

    def marked(people: Column, change: str) -> Column:
        return F.transform(people, lambda p: F.struct(p.alias("person"), F.lit(change).alias("change")))

    added, removed = F.array_except("people", "before"), F.array_except("before", "people")
    changes = pairs.select("ocd_id", "k.fetched_at", F.explode(F.concat(marked(added, "added"), marked(removed, "removed"))).alias("c"))
    person = F.from_json("c.person", "struct<name:string, office:string>")
    return changes.select("ocd_id", "fetched_at", person["name"].alias("name"), person["office"].alias("office"), "c.change")


def official_changes(spark: SparkSession, root: str) -> DataFrame:
    """Officials who appear or disappear between consecutive usable fetches of a division."""
    return official_changes_of(_archive(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Statements of what the queries above return, over the tables registered as
# views under their own names.  They share no JSON logic with the library.

_IS_OBJECT = "(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)"
_ARCHIVED_CTE = (
    "archived AS (SELECT unnest(json_keys(value, '$.divisions')) AS id FROM response_archive "
    f"WHERE {_IS_OBJECT} AND (CASE WHEN {_IS_OBJECT} THEN json_type(value, '$.divisions') = 'OBJECT' ELSE false END))"
)
_PENDING_CTE = (
    "pending AS (SELECT w.id, w.name FROM division_ids w "
    "WHERE NOT EXISTS (SELECT 1 FROM archived a WHERE a.id = w.id))"
)

ARCHIVED_IDS_SQL = f"WITH {_ARCHIVED_CTE} SELECT id FROM archived"
PENDING_IDS_SQL = f"WITH {_ARCHIVED_CTE}, {_PENDING_CTE} SELECT id, name FROM pending"
REQUEST_BUDGET_SQL = (
    f"WITH {_ARCHIVED_CTE}, {_PENDING_CTE} "
    "SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank, id FROM pending ORDER BY id LIMIT 10000"
)


def _level_sql(column: str, level: str) -> str:
    return f"nullif(regexp_extract({column}, '{level}:([A-Za-z0-9_]*)', 1), '')"


DIVISION_GEOGRAPHY_SQL = (
    "SELECT id AS ocd_id, "
    + ", ".join(f"{_level_sql('id', lv)} AS {lv}" for lv in ("country", "state", "county", "place"))
    + f", {_level_sql('id', 'country')} IS NOT NULL AS valid FROM division_ids"
)

_ACCEPTED_SQL = (
    "(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' "
    "AND list_contains(json_keys(body), 'divisions') ELSE false END)"
)
REPLY_STATUS_SQL = f"""
SELECT kind, status, count(*) AS replies, count(*) FILTER (WHERE {_ACCEPTED_SQL}) AS usable,
       CAST(avg(latency_ms) AS DOUBLE) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM api_replies GROUP BY kind, status"""

LATE_FETCH_SQL = """
WITH b AS (
  SELECT batch, fetched_at,
         CASE WHEN regexp_full_match(batch, 'extract-[0-9]{8}T[0-9]{4}')
              THEN try_strptime(substr(batch, 9), '%Y%m%dT%H%M') END AS bs
  FROM response_archive)
SELECT batch, max(bs) AS batch_start, count(*) AS lines,
       CASE WHEN max(bs) IS NOT NULL THEN count(*) FILTER (WHERE fetched_at < bs) END AS late,
       max(CASE WHEN fetched_at < bs THEN epoch_us(bs) - epoch_us(fetched_at) END) / 3600000000.0 AS max_lateness_hours
FROM b GROUP BY batch"""

DIVISION_FETCH_COVERAGE_SQL = f"""
WITH {_ARCHIVED_CTE},
wanted AS (SELECT DISTINCT id FROM division_ids),
marked AS (SELECT {_level_sql('id', 'state')} AS state, id IN (SELECT id FROM archived) AS hit FROM wanted)
SELECT state, count(*) AS wanted, count(*) FILTER (WHERE hit) AS answered,
       count(*) - count(*) FILTER (WHERE hit) AS pending,
       CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / count(*) AS share_answered
FROM marked GROUP BY state"""
