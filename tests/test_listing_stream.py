"""Marts of whole listings while their responses arrive, over several stops. All responses are made up for the test."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from snapmart.streaming.listings import listing_mart_stream, read_listing_marts

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)
RESPONSES = "listing_id long, response_id long, requested_at timestamp, vs_currency string, page int, http_status int, body string"


def test_late_pages_and_retries_replace_marts(spark, scratch_dir):
    def arrive(*rows):
        """Lands responses (listing, response, page, status, records as (id, rank, cap)), runs the stream, returns the marts."""
        made = []
        for listing, number, page, status, records in rows:
            body = json.dumps([{"id": name, "market_cap_rank": rank, "market_cap": cap} for name, rank, cap in records])
            made.append((listing, number, T0 + timedelta(seconds=number), "usd", page, status, body))
        table = spark.createDataFrame(made, RESPONSES)
        table.write.mode("append").parquet(f"{scratch_dir}/landing")
        listing_mart_stream(spark, f"{scratch_dir}/landing", table.schema, f"{scratch_dir}/out", T0, buckets=2).awaitTermination()
        return {(r.listing_id, r.id, r.market_dominance_pct, r.complete) for r in read_listing_marts(spark, f"{scratch_dir}/out").collect()}

    first = arrive((1, 1, 1, 200, [("a", 1, 60.0)]), (1, 2, 2, 500, []), (2, 3, 1, 200, [("b", 2, 5.0)]), (3, 4, 1, 200, [("c", 1, 1.0)]))
    assert first == {(1, "a", 100.0, False), (2, "b", 100.0, True), (3, "c", 100.0, True)}
    # The lost page comes with an unranked asset, and a retry empties listing 2; listing 3 stays.
    second = arrive((1, 5, 2, 200, [("d", None, 40.0)]), (2, 6, 1, 200, []))
    assert second == {(1, "a", 60.0, True), (3, "c", 100.0, True)}
    # The same responses again change nothing.
    assert arrive((1, 1, 1, 200, [("a", 1, 60.0)]), (1, 2, 2, 500, [])) == second
    bad = spark.read.parquet(f"{scratch_dir}/out/quarantine").collect()
    assert [(r.response_id, r.reason) for r in bad] == [(2, "http_error")]
