"""Parse landed JSON response bodies into feed records.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), which
keeps every key and the JSON kind of every value. A body that is not valid
JSON parses to NULL; a body that is valid but not an array (a rate-limit
error object, for example) is recognised by its kind. Both go to quarantine.

The only shuffle is the removal of bodies landed twice, keyed by source_path;
parsing is a narrow step after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.numeric import double_to_int, lenient_double
from snapmart.schemas import FEED_FIELDS, NUMERIC_FIELDS, PERCENT_FIELDS

# JSON kinds as reported in profiles.
NULL_KIND = "null"
STRING_KIND = "string"
NUMBER_KIND = "number"
BOOLEAN_KIND = "boolean"
OBJECT_KIND = "object"
ARRAY_KIND = "array"

# Quarantine reasons for bodies that carry no records.
INVALID_JSON = "invalid_json"
NOT_AN_ARRAY = "not_an_array"


def json_kind(value: Column) -> Column:
    """JSON kind of a VARIANT value: null, string, number, boolean, object or array.

    A SQL NULL (absent key) gives SQL NULL.
    """
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(schema == "VOID", F.lit(NULL_KIND))
        .when(schema == "STRING", F.lit(STRING_KIND))
        .when(schema == "BOOLEAN", F.lit(BOOLEAN_KIND))
        .when(schema.startswith("OBJECT"), F.lit(OBJECT_KIND))
        .when(schema.startswith("ARRAY"), F.lit(ARRAY_KIND))
        .otherwise(F.lit(NUMBER_KIND))
    )


def member(element: Column, key: str) -> Column:
    """The VARIANT value of a top-level key, SQL NULL when the key is absent."""
    return F.try_variant_get(element, f"$.{key}", "variant")


def string_member(element: Column, key: str) -> Column:
    """A member's text when it is a JSON string; NULL when absent, null or another kind."""
    value = member(element, key)
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def number_member(element: Column, key: str) -> Column:
    """A member as double: JSON numbers give their value, numeric strings are parsed
    leniently, anything else is NULL."""
    return lenient_double(F.try_variant_get(element, f"$.{key}", "string"))


def parse_bodies(payloads: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body, NULL if not JSON) and ``body_issue`` (NULL for arrays)."""
    doc = F.try_parse_json("body")
    return payloads.withColumn("doc", doc).withColumn(
        "body_issue",
        F.when(F.col("doc").isNull(), F.lit(INVALID_JSON)).when(
            ~F.schema_of_variant(F.col("doc")).startswith("ARRAY"), F.lit(NOT_AN_ARRAY)
        ),
    )


def distinct_bodies(payloads: DataFrame) -> DataFrame:
    """One row per landed body (rows equal in source_path are copies).

    The copies must meet in one task anyway, so the bodies are shuffled by
    source_path before parsing; parsing then runs on every shuffle partition
    instead of on as many tasks as there are input files.
    """
    first = F.row_number().over(Window.partitionBy("source_path").orderBy(F.lit(0)))
    return payloads.withColumn("_copy", first).where(F.col("_copy") == 1).drop("_copy")


def body_elements(payloads: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of every array body, copies of a body once: the kept
    body columns, ``record_position`` (0-based index) and ``element`` (VARIANT)."""
    keep = keep or ["fetch_id", "source_path", "received_at", "vs_currency"]
    if "source_path" not in keep:
        keep = [*keep, "source_path"]
    bodies = distinct_bodies(payloads.select(*keep, "body"))
    parsed = parse_bodies(bodies).where(F.col("body_issue").isNull())
    return parsed.select(
        *keep,
        F.posexplode(F.try_variant_get("doc", "$", "array<variant>")).alias("record_position", "element"),
    ).withColumn("record_position", F.col("record_position").cast("int"))


def array_bodies(payloads: DataFrame) -> DataFrame:
    """The fetch_id of every body that is an array, empty ones included."""
    return parse_bodies(payloads.select("fetch_id", "body")).where(F.col("body_issue").isNull()).select("fetch_id")


def quarantined_bodies(payloads: DataFrame) -> DataFrame:
    """Bodies that carry no record array, one row per source_path, with the reason."""
    bodies = distinct_bodies(payloads.select("fetch_id", "source_path", "received_at", "vs_currency", "body"))
    return (
        parse_bodies(bodies)
        .where(F.col("body_issue").isNotNull())
        .select("fetch_id", "source_path", "received_at", "vs_currency", F.col("body_issue").alias("reason"))
    )


def typed_feed_fields(element: Column) -> list[Column]:
    """The 24 feed fields of an element, typed: text as sent, numbers as double,
    rank truncated to int."""
    cols = []
    for name in FEED_FIELDS:
        if name in NUMERIC_FIELDS or name in PERCENT_FIELDS:
            value = number_member(element, name)
            if name == "market_cap_rank":
                value = double_to_int(value)
            cols.append(value.alias(name))
        else:
            cols.append(string_member(element, name).alias(name))
    return cols


def parse_market_payloads(payloads: DataFrame) -> DataFrame:
    """Typed feed records from raw JSON bodies, one per object element.

    Bodies landed twice (rows equal in source_path) yield their records once.
    Parsing is narrow after the one shuffle that removes copied bodies.
    Keys beyond the 24 feed fields are dropped here; the bronze landing keeps them.
    """
    elements = body_elements(payloads)
    records = elements.where(F.schema_of_variant("element").startswith("OBJECT")).select(
        "source_path",
        "record_position",
        "fetch_id",
        "vs_currency",
        "received_at",
        *typed_feed_fields(F.col("element")),
    )
    return records
