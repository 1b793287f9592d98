"""Decoding archived API responses.

An archive line is one raw JSON response.  The officials job decodes only
the fields it reads, with a declared schema, and classifies every line:
a usable line has a null ``reason``; any other line carries the first reason,
in this order, that makes it unusable:

``not_json``        empty, truncated, or not a JSON object
``no_divisions``    ``divisions`` missing or null (error payloads land here)
``no_offices``      ``offices`` missing or null
``no_officials``    ``officials`` missing or null
``empty_divisions`` ``divisions`` is an empty object
``bad_type``        a field it reads has the wrong type (index lists of strings, a number as name)
``null_official``   ``officials`` holds a null entry
``no_country``      the first division key lacks ``country:``

Each line is parsed once with the read schema.  Only lines flagged as
corrupt by that parse (a few percent) are parsed a second time, with every
top-level field as raw text, to tell malformed text from a wrong type.
Map keys keep document order, so "first division" means first as written.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave import schemas
from placeweave.functions.records import one_json_value

REASONS = (
    "not_json", "no_divisions", "no_offices", "no_officials",
    "empty_divisions", "bad_type", "null_official", "no_country",
)


# With an option set, the optimizer parses every declared field even where few are used.  A parse of fewer fields
# would miss the wrong types of the others.
ALL_FIELDS = {"mode": "PERMISSIVE"}


def _whole(value: Column | str) -> Column:
    """The line, or null when it is not one JSON value and nothing else."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(one_json_value(value), value)


def probe_json(value: Column | str) -> Column:
    """The top-level fields as raw JSON text; its corrupt field is set only for non-objects."""
    return F.from_json(_whole(value), schemas.RESPONSE_PROBE_DDL, ALL_FIELDS)


def is_json_object(value: Column | str) -> Column:
    """True when the text parses as one JSON object."""
    p = probe_json(value)
    return p.isNotNull() & p["_corrupt_record"].isNull()


def decode_for_officials(value: Column | str) -> Column:
    """The fields the officials job reads, texts as found, with a corrupt-record field."""
    return F.from_json(_whole(value), schemas.OFFICIALS_FOUND_DDL, ALL_FIELDS)


def _is_other(found: Column, *types: str) -> Column:
    """Whether a value is there, is not null and has none of the types."""
    return F.coalesce(~F.schema_of_variant(found).isin("VOID", *types), F.lit(False))


def has_wrong_text(doc: Column) -> Column:
    """Whether a text field of :func:`decode_for_officials` holds something else, or a list of texts does."""

    def text(item: Column, *fields: str) -> Column:
        return reduce(or_, (_is_other(item[f], "STRING") for f in fields))

    def official(o: Column) -> Column:
        lists = (_is_other(o[f], "ARRAY<VOID>", "ARRAY<STRING>") for f in ("phones", "urls", "emails"))
        return reduce(or_, lists, text(o, "name", "party", "photoUrl")) | F.coalesce(
            F.exists(o["channels"], lambda c: text(c, "type", "id")), F.lit(False)
        )

    return (
        F.exists(F.map_values(doc["divisions"]), lambda d: text(d, "name"))
        | F.exists(doc["offices"], lambda o: text(o, "name", "divisionId"))
        | F.exists(doc["officials"], official)
    )


def unusable_reason(doc: Column, probe: Column) -> Column:
    """The first reason that makes a decoded line unusable, or null when it is usable.

    ``probe`` is :func:`probe_json` of the line; it is consulted only when
    the typed parse is flagged as corrupt.
    """
    raw_divisions = F.from_json(probe["divisions"], "map<string,string>")
    corrupt_reason = (
        F.when(probe.isNull() | probe["_corrupt_record"].isNotNull(), "not_json")
        .when(probe["divisions"].isNull(), "no_divisions")
        .when(probe["offices"].isNull(), "no_offices")
        .when(probe["officials"].isNull(), "no_officials")
        .when(F.coalesce(F.size(raw_divisions), F.lit(-1)) == 0, "empty_divisions")
        .otherwise("bad_type")
    )
    first_key = F.get(F.map_keys(doc["divisions"]), 0)
    return (
        F.when(doc.isNull(), "not_json")
        .when(doc["_corrupt_record"].isNotNull(), corrupt_reason)
        .when(doc["divisions"].isNull(), "no_divisions")
        .when(doc["offices"].isNull(), "no_offices")
        .when(doc["officials"].isNull(), "no_officials")
        .when(F.size(doc["divisions"]) == 0, "empty_divisions")
        .when(has_wrong_text(doc), "bad_type")
        .when(F.exists(doc["officials"], lambda o: o.isNull()), "null_official")
        .when(~first_key.contains("country:"), "no_country")
    )


def classify_lines(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Archive lines with the decoded ``doc`` and their ``reason`` (null when usable).

    ``keep`` lists input columns carried along (default: every column).
    """
    keep = list(lines.columns) if keep is None else keep
    cols = keep if value in keep else keep + [value]
    decoded = lines.select(*cols, decode_for_officials(value).alias("doc"))
    # The probe parse runs only for the few lines the typed parse flags.
    probed = decoded.withColumn(
        "_probe", F.when(F.col("doc._corrupt_record").isNotNull(), probe_json(F.col(value)))
    )
    reason = unusable_reason(F.col("doc"), F.col("_probe"))
    # Lists of other things than texts cannot be cast; their lines are not usable anyway.
    typed = F.expr(f"try_cast(doc AS {schemas.OFFICIALS_READ_DDL})")
    return probed.select(*keep, typed.alias("doc"), reason.alias("reason"))


def first_division_key(doc: Column) -> Column:
    """The first key of the ``divisions`` object, in document order."""
    return F.get(F.map_keys(doc["divisions"]), 0)


def usable_with_first_key(lines: DataFrame, value: str = "value") -> DataFrame:
    """Usable lines with their first division key as ``ocd_id``.

    The filter sits on a generator rather than a plain ``where``, so the
    optimizer cannot copy the decode into a pushed-down predicate and parse
    each line twice.
    """
    classified = classify_lines(lines, value)
    keep = [c for c in lines.columns]
    return classified.select(
        *keep,
        F.explode(F.when(F.col("reason").isNull(), F.array(first_division_key(F.col("doc"))))).alias("ocd_id"),
    )


# ---------------------------------------------------------------- tolerant views

# Division ids and list lengths without committing to the inner types.
TOLERANT_DDL = (
    "struct<kind:string, divisions:map<string,string>, offices:array<string>, "
    "officials:array<string>, _corrupt_record:string>"
)


def decode_tolerant(value: Column | str) -> Column:
    """Top-level fields with every inner value kept as raw JSON text."""
    return F.from_json(_whole(value), TOLERANT_DDL)


def archived_division_ids(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every key of every ``divisions`` object in the archive, duplicates kept."""
    divisions = F.from_json(_whole(value), "struct<divisions:map<string,string>>")["divisions"]
    return lines.select(F.explode(F.map_keys(divisions)).alias("id"))


def decode_responses(lines: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Typed summary rows of the lines that are JSON objects, and the lines that are not.

    Returns ``(decoded, rejects)``.  ``decoded`` keeps the other input columns
    and adds ``division_ids`` (keys in document order, empty when missing),
    ``offices`` and ``officials`` (entry counts, null when missing) and
    ``kind``.  ``rejects`` holds the other input columns and the raw value.
    """
    keep = [c for c in lines.columns if c != value]
    tol = decode_tolerant(value)
    probe = probe_json(value)
    with_doc = lines.select(*keep, F.col(value), tol.alias("doc"))
    # A corrupt tolerant parse is either malformed text or a top-level field
    # of the wrong kind; only the probe tells them apart.
    is_object = F.col("doc").isNotNull() & (
        F.col("doc._corrupt_record").isNull() | (probe.isNotNull() & probe["_corrupt_record"].isNull())
    )
    flagged = with_doc.withColumn("is_object", is_object)
    decoded = flagged.select(
        *keep,
        F.explode(
            F.when(
                F.col("is_object"),
                F.array(
                    F.struct(
                        F.coalesce(F.map_keys("doc.divisions"), F.array().cast("array<string>")).alias("division_ids"),
                        F.size("doc.offices").alias("offices"),
                        F.size("doc.officials").alias("officials"),
                        F.col("doc.kind").alias("kind"),
                    )
                ),
            )
        ).alias("r"),
    ).select(*keep, "r.*")
    decoded = decoded.withColumn("offices", F.when(F.col("offices") >= 0, F.col("offices"))).withColumn(
        "officials", F.when(F.col("officials") >= 0, F.col("officials"))
    )
    rejects = flagged.select(*keep, F.explode(F.when(~F.col("is_object"), F.array(F.col(value)))).alias(value))
    return decoded, rejects


def division_entries(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per ``divisions`` entry: ``position``, ``id``, ``name``, ``office_count``."""
    keep = keep or []
    divisions = decode_tolerant(value)["divisions"]
    entries = lines.select(*keep, F.posexplode(divisions).alias("position", "id", "raw"))
    parsed = F.from_json(F.col("raw"), "struct<name:string, officeIndices:array<string>>")
    return entries.select(
        *keep,
        "id",
        parsed["name"].alias("name"),
        F.col("position").cast("int").alias("position"),
        F.coalesce(F.size(parsed["officeIndices"]), F.lit(0)).alias("office_count"),
    ).withColumn("office_count", F.greatest(F.col("office_count"), F.lit(0)))


def office_entries(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per non-null ``offices`` entry with its 0-based ``office_index``."""
    keep = keep or []
    offices = decode_tolerant(value)["offices"]
    entries = lines.select(*keep, F.posexplode(offices).alias("office_index", "raw")).where(F.col("raw").isNotNull())
    parsed = F.from_json(
        F.col("raw"), "struct<name:string, divisionId:string, levels:array<string>, officialIndices:array<string>>"
    )
    return entries.select(
        *keep,
        F.col("office_index").cast("int").alias("office_index"),
        parsed["name"].alias("name"),
        parsed["divisionId"].alias("division_id"),
        F.coalesce(parsed["levels"], F.array().cast("array<string>")).alias("levels"),
        F.greatest(F.coalesce(F.size(parsed["officialIndices"]), F.lit(0)), F.lit(0)).alias("official_count"),
    )


def encode_responses(docs: DataFrame, column: str = "doc", value: str = "value") -> DataFrame:
    """Typed response rows as one-line JSON; null fields are left out and empty lists kept."""
    keep = [c for c in docs.columns if c != column]
    return docs.select(*keep, F.to_json(F.col(column)).alias(value))
