"""Declared schemas of the raw inputs, the API responses and the output tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_FLAT_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}


def ddl(text: str) -> StructType:
    """A flat ``name type, ...`` column list as a StructType (all columns nullable)."""
    fields = []
    for item in text.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _FLAT_TYPES[type_name], True))
    return StructType(fields)


# ---------------------------------------------------------------- raw gazetteer

CONTINENT_CODES = ddl("code string, name string")

COUNTRY_INFO = ddl(
    "iso string, iso3 string, iso_numeric int, fips string, country string, capital string, "
    "area_sq_km double, population bigint, continent string, tld string, currency_code string, "
    "currency_name string, phone string, postal_code_format string, postal_code_regex string, "
    "languages string, geonameid bigint, neighbours string, equivalent_fips_code string"
)

ADMIN1_CODES = ddl("code string, name string, asciiname string, geonameid bigint")

ADMIN2_CODES = ddl(
    "concatenated string, country_code string, state_code string, name string, "
    "asciiname string, geonameid bigint"
)

GEO_PLACES = ddl(
    "geonameid bigint, name string, asciiname string, alternatenames string, latitude double, "
    "longitude double, feature_class string, feature_code string, country_code string, cc2 string, "
    "admin1_code string, admin2_code string, admin3_code string, admin4_code string, "
    "population bigint, elevation int, dem int, timezone string, modification_date date"
)

POSTAL_CODES = ddl(
    "country_code string, postal_code string, place_name string, admin_name1 string, "
    "admin_code1 string, admin_name2 string, admin_code2 string, admin_name3 string, "
    "admin_code3 string, latitude double, longitude double, accuracy int"
)

RAW_GAZETTEER = {
    "continent_codes": CONTINENT_CODES,
    "country_info": COUNTRY_INFO,
    "admin1_codes": ADMIN1_CODES,
    "admin2_codes": ADMIN2_CODES,
    "geo_places": GEO_PLACES,
    "postal_codes": POSTAL_CODES,
}

# ---------------------------------------------------------------- civic inputs

DIVISION_IDS = ddl("id string, name string")
RESPONSE_ARCHIVE = ddl("batch string, fetched_at timestamp, value string")
API_REPLIES = ddl("request_key string, kind string, status int, body string, latency_ms int")
LOOKUP_ADDRESSES = ddl(
    "address_id bigint, location_name string, line1 string, line2 string, line3 string, "
    "city string, state string, zip string"
)

# ---------------------------------------------------------------- place tables

CONTINENTS = ddl("id string, name string")
COUNTRIES = ddl("id bigint, code string, name string, continent_id string")
STATES = ddl(
    "id bigint, code string, state_code string, country_code string, country_id bigint, name string"
)
COUNTIES = ddl(
    "id bigint, code string, country_id bigint, state_id bigint, name string, fips int"
)
CITIES = ddl(
    "id bigint, city string, country_id bigint, state_id bigint, county_id bigint, "
    "latitude double, longitude double"
)
POSTALS = ddl(
    "id int, name string, country_id bigint, state_id bigint, county_id bigint, "
    "latitude double, longitude double"
)

PLACE_TABLES = {
    "continents": CONTINENTS,
    "countries": COUNTRIES,
    "states": STATES,
    "counties": COUNTIES,
    "cities": CITIES,
    "postals": POSTALS,
}

# Load order of the place tables: parents before children.
PLACE_TABLE_ORDER = ["continents", "countries", "states", "counties", "cities", "postals"]

# ---------------------------------------------------------------- API responses

ADDRESS_DDL = (
    "struct<locationName:string, line1:string, line2:string, line3:string, "
    "city:string, state:string, zip:string>"
)
DIVISION_DDL = "struct<name:string, alsoKnownAs:array<string>, officeIndices:array<int>>"
OFFICE_DDL = (
    "struct<name:string, divisionId:string, levels:array<string>, roles:array<string>, "
    "sources:array<struct<name:string, official:string>>, officialIndices:array<int>>"
)
CHANNEL_DDL = "struct<type:string, id:string>"
OFFICIAL_DDL = (
    f"struct<name:string, address:array<{ADDRESS_DDL}>, party:string, phones:array<string>, "
    f"urls:array<string>, photoUrl:string, emails:array<string>, channels:array<{CHANNEL_DDL}>>"
)

# The whole declared response, by division or by address.
RESPONSE_DDL = (
    f"struct<kind:string, normalizedInput:{ADDRESS_DDL}, divisions:map<string, {DIVISION_DDL}>, "
    f"offices:array<{OFFICE_DDL}>, officials:array<{OFFICIAL_DDL}>>"
)

# Only the fields the officials job reads; a wrong type in any of them makes
# a line unusable, while unread fields may hold anything.
OFFICIALS_READ_DDL = (
    "struct<divisions:map<string, struct<name:string>>, "
    "offices:array<struct<name:string, divisionId:string, officialIndices:array<int>>>, "
    "officials:array<struct<name:string, party:string, photoUrl:string, phones:array<string>, "
    f"urls:array<string>, emails:array<string>, channels:array<{CHANNEL_DDL}>>>, "
    "_corrupt_record:string>"
)

# The same fields with every text, and every list of texts, as found, so that their types can be checked.
OFFICIALS_FOUND_DDL = (
    "struct<divisions:map<string, struct<name:variant>>, "
    "offices:array<struct<name:variant, divisionId:variant, officialIndices:array<int>>>, "
    "officials:array<struct<name:variant, party:variant, photoUrl:variant, phones:variant, "
    "urls:variant, emails:variant, channels:array<struct<type:variant, id:variant>>>>, "
    "_corrupt_record:string>"
)

# Every top-level field as raw text: fails only when the line is not a JSON object.
RESPONSE_PROBE_DDL = (
    "struct<kind:string, divisions:string, offices:string, officials:string, "
    "normalizedInput:string, _corrupt_record:string>"
)

OFFICIALS_COLUMNS = [
    "ocdId", "country", "state", "county", "place", "division", "office", "name", "party",
    "photoUrl", "phones", "emails", "urls", "twitter", "facebook", "youtube",
]
OFFICIALS = ddl(", ".join(f"{c} string" for c in OFFICIALS_COLUMNS))
