"""Bronze landing: every fetched page's records, unchanged, as JSON Lines and Parquet.

Records keep every key of the feed (``record_json``), so fields the cleaning
step does not know yet survive in bronze. Output is partitioned by ingest
date and fetch, so a rerun of one fetch touches only its own folder, and
both formats are derived from one evaluation of the parsed bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions.timefn import utc_date
from snapmart.operators.listings import LISTING_COLUMNS, listing_records, unusable_responses
from snapmart.sinks.partitions import replace_partitions
from snapmart.sources.payloads import body_elements, quarantined_bodies, string_member

BRONZE_FORMATS = ("json", "parquet")
BRONZE_COLUMNS = [
    "fetch_id",
    "source_path",
    "record_position",
    "received_at",
    "vs_currency",
    "ingest_date",
    "id",
    "symbol",
    "name",
    "record_json",
]


class UnknownFormatError(ValueError):
    """Raised for a bronze output format other than json, parquet or both."""


def resolve_formats(output_format: str) -> tuple[str, ...]:
    """'json', 'parquet' or 'both' to the formats to write; anything else fails before writing."""
    if output_format == "both":
        return BRONZE_FORMATS
    if output_format in BRONZE_FORMATS:
        return (output_format,)
    raise UnknownFormatError(f"unknown output format {output_format!r}; use json, parquet or both")


def bronze_records(raw_payloads: DataFrame) -> DataFrame:
    """One row per element of every array body, in array order, copies of a body once.

    id, symbol and name are the element's string values as sent; record_json
    is the whole element as JSON text, nested keys included.
    """
    elements = body_elements(raw_payloads)
    rows = elements.select(
        "fetch_id",
        "source_path",
        "record_position",
        "received_at",
        "vs_currency",
        utc_date(F.col("received_at")).alias("ingest_date"),
        string_member(F.col("element"), "id").alias("id"),
        string_member(F.col("element"), "symbol").alias("symbol"),
        string_member(F.col("element"), "name").alias("name"),
        F.to_json(F.col("element")).alias("record_json"),
    )
    return rows


def write_bronze(
    records: DataFrame, roots: dict[str, str], output_format: str = "both", fetches: DataFrame | None = None
) -> None:
    """Write bronze records under one root per format, partitioned by ingest date and fetch.

    Existing partitions of other fetches are left alone (dynamic partition
    overwrite), so landing the same fetch twice replaces it instead of
    doubling it. fetches holds the fetch_id of
    every fetch in records, when the caller has them without parsing. JSON is written as JSON Lines with NULL fields kept;
    Parquet is snappy-compressed.
    """
    formats = resolve_formats(output_format)
    for fmt in formats:
        if fmt not in roots:
            raise UnknownFormatError(f"no output root given for format {fmt!r}")
    writer_base = records.select(*BRONZE_COLUMNS)
    fetches = records.select("fetch_id").distinct() if fetches is None else fetches
    # Parquet goes first; JSON is then written from it instead of from the parsed bodies again.
    for fmt in sorted(formats, reverse=True):
        writer = (
            writer_base.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ingest_date", "fetch_id")
        )
        if fmt == "json":
            writer.option("ignoreNullFields", "false").json(roots[fmt])
        else:
            writer.option("compression", "snappy").parquet(roots[fmt])
            landed = records.sparkSession.read.schema(writer_base.schema).parquet(roots[fmt])
            writer_base = landed.join(fetches, "fetch_id", "left_semi").select(*BRONZE_COLUMNS)


def write_quarantine(raw_payloads: DataFrame, path: str) -> DataFrame:
    """Write bodies that are not record arrays, with their reason; returns them.

    Each fetch has its own folder, which a rerun replaces.
    """
    bad = quarantined_bodies(raw_payloads)
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("fetch_id").parquet(path)
    return bad


def land_listings(responses: DataFrame, root: str) -> DataFrame:
    """Write each listing as one bronze snapshot with its whole records, and unusable responses with their
    reason to quarantine; returns the records as landed.

    A listing has a folder of its own in both places. Landing it again, with responses
    that came in since, replaces those folders and leaves other listings alone.
    """
    spark, records = responses.sparkSession, listing_records(responses)
    replace_partitions(records, f"{root}/listings", "listing_id")
    replace_partitions(unusable_responses(responses), f"{root}/quarantine", "listing_id")
    landed = spark.read.schema(records.schema).parquet(f"{root}/listings")
    return landed.join(responses.select("listing_id").distinct(), "listing_id", "left_semi").select(*LISTING_COLUMNS)
