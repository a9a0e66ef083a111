"""Whole market listings from the responses of paged calls.

A listing walks the pages of the endpoint one call after another. Calls fail and are
retried, and assets move across page borders meanwhile, so a listing is put together
here: the newest usable response of each page counts, and the newest record of each
asset. Responses are shuffled once, by listing, before they are parsed; all later steps
work within a listing, which is at most a few thousand records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.sources.payloads import parse_bodies, typed_feed_fields

LISTING_COLUMNS = [
    "listing_id",
    "response_id",
    "page",
    "record_position",
    "vs_currency",
    "requested_at",
    "id",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "price_change_percentage_24h",
    "complete",
]

# Reasons why a response is set aside; those of the body come from the payload parser.
TIMEOUT = "timeout"
HTTP_ERROR = "http_error"


def judged_responses(responses: DataFrame) -> DataFrame:
    """The responses, partitioned by listing, with ``doc`` (the parsed body) and
    ``issue``: why it is unusable, NULL for an array body with status 200."""
    status = F.col("http_status")
    parsed = parse_bodies(responses.repartition("listing_id"))
    issue = F.when(status.isNull(), F.lit(TIMEOUT)).when(status != 200, F.lit(HTTP_ERROR)).otherwise(F.col("body_issue"))
    return parsed.withColumn("issue", issue)


def unusable_responses(responses: DataFrame) -> DataFrame:
    """The responses that carry no records, each once, as sent, with the reason."""
    bad = judged_responses(responses).where(F.col("issue").isNotNull()).select(
        "listing_id", "response_id", "page", "vs_currency", "requested_at", "http_status", "body", F.col("issue").alias("reason")
    )
    return bad.dropDuplicates(["listing_id", "response_id"])


def listing_records(responses: DataFrame) -> DataFrame:
    """One row per asset of every listing: all feed fields typed, the whole record as JSON, and ``complete``.

    Of a page, the usable response requested last counts, ties going to the greater
    response_id. Of an id that several pages hold, the record of the latest response
    counts, then the greatest position; records without an id all stay. A listing is
    complete when each page from 1 to the highest one requested has a usable response.
    """
    newest = [F.desc("requested_at"), F.desc("response_id")]
    per_page = Window.partitionBy("listing_id", "page").orderBy(F.col("issue").isNull().desc(), *newest)
    pages = judged_responses(responses).withColumn("_n", F.row_number().over(per_page)).where("_n = 1")
    whole = Window.partitionBy("listing_id")
    usable = F.count_if(F.col("issue").isNull() & (F.col("page") >= 1)).over(whole)
    pages = pages.withColumn("complete", usable == F.max("page").over(whole)).where(F.col("issue").isNull())
    elements = pages.select(
        "listing_id", "response_id", "page", "vs_currency", "requested_at", "complete",
        F.posexplode(F.try_variant_get("doc", "$", "array<variant>")).alias("record_position", "element"),
    ).where(F.schema_of_variant("element").startswith("OBJECT"))
    records = elements.select(
        *[c for c in elements.columns if c != "element"], *typed_feed_fields(F.col("element")), F.to_json("element").alias("record_json")
    )
    moved = Window.partitionBy("listing_id", "id").orderBy(*newest, F.desc("record_position"))
    return records.withColumn("_n", F.row_number().over(moved)).where("_n = 1 or id is null").drop("_n")
