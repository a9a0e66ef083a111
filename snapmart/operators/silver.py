"""The whole cleaned history: every fetch once, whatever its format, and in declared types."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.numeric import decimal_overflow_bound
from snapmart.operators.cleaning import clean_records, dedupe_records
from snapmart.schemas import AUDIT_EXTRA_COLUMNS, CLEAN_COLUMNS, DECLARED_DECIMALS, DECLARED_TEXT_LENGTHS, ROI_TYPE, STAGING_COLUMNS
from snapmart.settings import DEFAULT, Settings
from snapmart.sources.payloads import member, number_member, parse_bodies, string_member, typed_feed_fields

HISTORY_COLUMNS = [
    "fetch_id", "source_path", "position", "source_format", "vs_currency", "fetched_at", *STAGING_COLUMNS,
    "price_change_percentage_7d_in_currency", "price_change_percentage_30d_in_currency", "fully_diluted_valuation", "roi",
]


def json_records(raw_payloads: DataFrame) -> DataFrame:
    """Records of each fetch's first array body (by source_path), with the fields that Parquet rows have and more."""
    # Bodies meet by fetch before they are parsed, so each is shuffled and parsed once.
    bodies = parse_bodies(raw_payloads.select("fetch_id", "source_path", "received_at", "vs_currency", "body").repartition("fetch_id"))
    first = F.row_number().over(Window.partitionBy("fetch_id").orderBy(F.col("body_issue").isNotNull(), "source_path"))
    chosen = bodies.withColumn("_n", first).where("_n = 1 and body_issue is null")
    elements = chosen.select(
        "fetch_id", "source_path", "vs_currency", F.col("received_at").alias("fetched_at"),
        F.posexplode(F.try_variant_get("doc", "$", "array<variant>")).alias("row_position", "element"),
    ).where(F.schema_of_variant("element").startswith("OBJECT"))
    element = F.col("element")
    roi = member(element, "roi")
    parts = F.struct(number_member(roi, "times").alias("times"), string_member(roi, "currency").alias("currency"), number_member(roi, "percentage").alias("percentage"))
    return elements.select(
        *[c for c in elements.columns if c != "element"], *typed_feed_fields(element),
        *[number_member(element, name).alias(name) for name in (*AUDIT_EXTRA_COLUMNS[:2], "fully_diluted_valuation")],
        F.when(F.schema_of_variant(roi).startswith("OBJECT"), parts).cast(ROI_TYPE).alias("roi"),
    )


def complete_silver_history(quote_rows: DataFrame, raw_payloads: DataFrame, run_ts: datetime, settings: Settings = DEFAULT) -> DataFrame:
    """Clean records of every landed fetch: its Parquet rows, or those of its JSON body where it has none."""
    parquet = dedupe_records(quote_rows).withColumn("fully_diluted_valuation", F.lit(None).cast("double"))
    only_json = json_records(raw_payloads).join(quote_rows.select("fetch_id").distinct(), "fetch_id", "left_anti")
    clean = [
        clean_records(rows, run_ts, settings).withColumnRenamed("row_position", "position").withColumn("source_format", F.lit(name)).select(*HISTORY_COLUMNS)
        for name, rows in (("parquet", parquet), ("json", only_json))
    ]
    return clean[0].unionByName(clean[1])


def _misfit(name: str) -> Column:
    """Whether a value can't be stored in its declared type; NULL values can."""
    value = F.col(name)
    if name in DECLARED_TEXT_LENGTHS:
        return F.coalesce(F.length(value) > DECLARED_TEXT_LENGTHS[name], F.lit(False))
    return F.coalesce(F.isnan(value) | (F.abs(value) >= decimal_overflow_bound(*DECLARED_DECIMALS[name])), F.lit(False))


def typed_silver(clean: DataFrame) -> DataFrame:
    """Clean rows with every declared type applied, and ``issues``: what did not fit or met no constraint.

    Numbers become decimals, rounded half away from zero from their decimal text; values
    that don't fit become NULL. ``left_out`` marks records that lack an id, symbol or name then, or
    have a rank below 1: the declared constraints allow none of them.
    """
    declared = {**DECLARED_DECIMALS, **DECLARED_TEXT_LENGTHS}
    issues = [F.when(_misfit(name), F.concat(F.lit("does_not_fit:"), F.lit(name))) for name in declared]
    typed = {}
    for name in declared:
        value = F.when(~_misfit(name), F.col(name))
        if name in DECLARED_DECIMALS:
            value = value.cast("string").try_cast("decimal({}, {})".format(*DECLARED_DECIMALS[name]))
        typed[name] = value
    rows = clean.select("*", F.array_compact(F.array(*issues)).alias("issues")).withColumns(typed)
    broken = [F.when(F.col(name).isNull(), F.concat(F.lit("missing:"), F.lit(name))) for name in ("id", "symbol", "name")]
    broken = F.array_compact(F.array(*broken, F.when(F.col("market_cap_rank") <= 0, F.lit("rank_not_positive"))))
    return rows.withColumn("issues", F.concat("issues", broken)).withColumn("left_out", F.size(broken) > 0)


def typed_silver_history(clean: DataFrame) -> DataFrame:
    """The clean rows that meet the declared constraints, in the declared types."""
    return typed_silver(clean).where("not left_out").select(*CLEAN_COLUMNS)


def typed_silver_issues(clean: DataFrame) -> DataFrame:
    """One row per record and reason for records left out and values made NULL, for a quarantine table."""
    # Filtering afterwards keeps the optimizer from repeating every column's cleaning in a filter before it.
    found = typed_silver(clean).select("source_path", "row_position", "fetched_at", "left_out", F.explode_outer("issues").alias("reason"))
    return found.where(F.col("reason").isNotNull())
