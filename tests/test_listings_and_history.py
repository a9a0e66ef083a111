"""Market listings, stored partitions and the complete and typed history, on small built inputs."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from snapmart.operators import history, silver
from snapmart.plans import catalog, refresh, stores
from snapmart.sinks import bronze, partitions
from snapmart.sources import tables

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)
RESPONSES = "listing_id long, response_id long, requested_at timestamp, vs_currency string, page int, http_status int, body string"


def files_below(folder):
    return {str(p): p.stat().st_mtime_ns for p in Path(folder.removeprefix("file:")).rglob("*.parquet")}


def responses(spark, rows):
    """Made-up responses: (listing, response, page, status, ids or body text)."""
    made = []
    for i, (listing, number, page, status, body) in enumerate(rows):
        if isinstance(body, list):
            body = json.dumps([{"id": name, "current_price": "1.5", "market_cap_rank": number} if name != 7 else 7 for name in body])
        made.append((listing, number, T0 + timedelta(seconds=i), "usd", page, status, body))
    return spark.createDataFrame(made, RESPONSES)


def test_listing_of_retries_lost_pages_and_moved_assets(spark, scratch_dir):
    table = responses(spark, [
        (1, 10, 1, 429, '{"error": "slow down"}'), (1, 11, 1, 200, ["a", "b", None]), (1, 12, 2, 200, ["b", "c", 7, None]), (1, 13, 3, 200, []),
        (2, 20, 1, 200, ["a"]), (2, 21, 2, None, None), (2, 22, 2, 200, '[{"id": "cut'), (2, 23, 3, 200, ["z", "a", "z"]),
        (3, 30, 1, 200, '{"status": "error"}'), (4, 40, 1, 200, ["old"]), (4, 41, 1, 200, ["new"]),
    ])
    got = bronze.land_listings(table.union(table.limit(3)), scratch_dir).collect()
    assert sorted((r.listing_id, r.response_id, r.record_position, r.id or "", r.complete) for r in got) == [
        (1, 11, 0, "a", True), (1, 11, 2, "", True), (1, 12, 0, "b", True), (1, 12, 1, "c", True), (1, 12, 3, "", True),
        (2, 23, 1, "a", False), (2, 23, 2, "z", False), (4, 41, 0, "new", True),
    ]
    assert {r.current_price for r in got} == {1.5}
    bad = spark.read.parquet(f"{scratch_dir}/quarantine").collect()
    assert sorted((r.response_id, r.reason) for r in bad) == [(10, "http_error"), (21, "timeout"), (22, "invalid_json"), (30, "not_an_array")]

    # The lost page of listing 2 arrives later; the other listings keep their files.
    before = files_below(f"{scratch_dir}/listings")
    late = table.where("listing_id = 2").union(responses(spark, [(2, 24, 2, 200, ["q"])]).withColumn("requested_at", F.lit(T0 + timedelta(hours=1))))
    assert sorted((r.id, r.complete) for r in bronze.land_listings(late, scratch_dir).collect()) == [("a", True), ("q", True), ("z", True)]
    after = files_below(f"{scratch_dir}/listings")
    kept = {path: time for path, time in before.items() if "listing_id=2" not in path}
    assert kept.items() <= after.items() and len(kept) == 2
    assert bronze.land_listings(table.limit(0), f"{scratch_dir}/none").count() == 0


def test_state_merge_touches_only_its_buckets(spark, data_root, scratch_dir):
    clean = catalog.clean_market_snapshot(spark, f"{data_root}/odd")
    parts = [clean.where(f"pmod(crc32(source_path), 3) = {i}") for i in (2, 0, 1)]
    for part in [*parts, parts[0]]:
        state = partitions.upsert_latest_state(spark, part, scratch_dir, 16)
    assert sorted(map(str, state.collect())) == sorted(map(str, history.latest_asset_state(clean).collect()))
    before = files_below(scratch_dir)
    one = clean.where("id is not null").limit(1).withColumn("fetched_at", F.lit(datetime(2030, 1, 1, tzinfo=timezone.utc)))
    state = partitions.upsert_latest_state(spark, one, scratch_dir, 16)
    assert state.where("fetched_at > '2029-01-01'").count() == 1
    assert len({Path(p).parent for p, t in files_below(scratch_dir).items() if before.get(p) != t}) == 1


def test_rewriting_a_month_or_day_replaces_only_that(spark, data_root, scratch_dir):
    folder = f"{data_root}/odd"
    months = catalog.monthly_silver_partitions(spark, folder)
    for _ in range(2):
        partitions.replace_partitions(months, f"{scratch_dir}/silver", "fetch_month")
    before = files_below(f"{scratch_dir}/silver")
    partitions.replace_partitions(months.where("fetch_month = '2024-02-01'"), f"{scratch_dir}/silver", "fetch_month")
    changed = {p for p, t in files_below(f"{scratch_dir}/silver").items() if before.get(p) != t}
    assert changed and all("fetch_month=2024-02-01" in p for p in changed)
    assert spark.read.parquet(f"{scratch_dir}/silver").count() == months.count()


def test_stored_marts_and_quarantine_are_replaced_by_day(spark, data_root, scratch_dir):
    quotes = tables.quote_rows(spark, f"{data_root}/odd")
    for _ in range(2):
        stores.store_mart_history(quotes, f"{scratch_dir}/mart", T0)
        passed = stores.store_quarantine(quotes, f"{scratch_dir}/quarantine")
    assert spark.read.parquet(f"{scratch_dir}/mart").count() == catalog.backfill_mart_history(spark, f"{data_root}/odd").count()
    defects = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert defects.count() == catalog.quarantine_bad_records(spark, f"{data_root}/odd").count()
    bad = defects.select("source_path", "row_position").distinct().count()
    assert passed.count() + bad == quotes.select("source_path", "row_position").distinct().count()
    before = files_below(f"{scratch_dir}/mart")
    day = spark.read.parquet(f"{scratch_dir}/mart").first().snapshot_date
    stores.store_mart_history(quotes.where(F.to_date("fetched_at") == F.lit(day)), f"{scratch_dir}/mart", T0)
    changed = [p for p, t in files_below(f"{scratch_dir}/mart").items() if before.get(p) != t]
    assert changed and all(f"snapshot_date={day}" in p for p in changed)


def test_fetches_landed_only_as_json_reach_the_history(spark, data_root):
    folder = f"{data_root}/odd"
    got = catalog.complete_silver_history(spark, folder)
    kept = catalog.bronze_format_dedup(spark, folder)
    key = ["fetch_id", "position", "source_format", "id", "current_price"]
    assert sorted(map(str, got.select(key).collect())) == sorted(map(str, kept.select(key).collect()))
    audit = catalog.write_audit_copy(spark, folder).withColumnRenamed("row_position", "position")
    same = [c for c in audit.columns if c != "landed_at"]
    parquet = got.where("source_format = 'parquet'")
    assert parquet.select(same).exceptAll(audit.select(same)).isEmpty() and parquet.count() == audit.count()


def test_json_extras(spark):
    """A made-up body with quoted numbers and an roi that is no object."""
    rows = [{"id": "a", "fully_diluted_valuation": "12.5", "price_change_percentage_7d_in_currency": 3, "roi": {"times": "2", "currency": "btc", "percentage": 9}},
            {"id": "b", "fully_diluted_valuation": "n/a", "roi": 5}, {"id": "c", "roi": None}]
    bodies = spark.createDataFrame([(1, T0, "usd", 1, 100, path, body) for path, body in (("a.json", "oops"), ("b.json", json.dumps(rows)), ("c.json", "[{}]"))],
                                   "fetch_id long, received_at timestamp, vs_currency string, page int, per_page int, source_path string, body string")
    got = {r.id: (r.fully_diluted_valuation, r.price_change_percentage_7d_in_currency, r.roi and tuple(r.roi)) for r in silver.json_records(bodies.union(bodies)).collect()}
    assert got == {"a": (12.5, 3.0, (2.0, "btc", 9.0)), "b": (None, None, None), "c": (None, None, None)}


def test_typed_history(spark, data_root, scratch_dir):
    folder = f"{data_root}/odd"
    clean = catalog.clean_market_snapshot(spark, folder).where("source_path like 'raw/%' and row_position < 10").orderBy("source_path", "row_position").limit(40).cache()
    price = F.when(F.col("row_position") % 3 == 0, 1.000000005).when(F.col("row_position") % 3 == 1, 1e12).otherwise(0.1)
    made = clean.withColumns({"current_price": price, "name": F.when(F.col("row_position") % 5 == 0, F.repeat(F.lit("n"), 256)).otherwise("n"), "symbol": F.lit("S"),
                              "id": F.lit("i"), "market_cap_rank": F.when(F.col("row_position") == 1, 0).otherwise(3)})
    rows = silver.typed_silver_history(made).collect()
    assert {r.row_position for r in rows} == {r.row_position for r in clean.collect() if r.row_position % 5 and r.row_position != 1}
    expected = {0: Decimal("1.00000001"), 1: None, 2: Decimal("0.10000000")}
    assert all(r.current_price == expected[r.row_position % 3] for r in rows)
    reasons = {(r.reason, r.left_out) for r in silver.typed_silver_issues(made).collect()}
    stores.store_typed_silver(tables.quote_rows(spark, folder), f"{scratch_dir}/typed", f"{scratch_dir}/left-out", T0)
    assert spark.read.parquet(f"{scratch_dir}/typed").count() == catalog.typed_silver_history(spark, folder).count()
    assert not spark.read.parquet(f"{scratch_dir}/left-out").isEmpty()
    assert {("does_not_fit:current_price", False), ("does_not_fit:name", True), ("missing:name", True), ("rank_not_positive", True)} <= reasons


def test_stage_metadata_is_the_same_after_a_rerun(spark, data_root, scratch_dir):
    folder, seen = f"{data_root}/sf0.001", []
    for _ in range(2):
        stages = refresh.refresh_stages(spark, folder, scratch_dir, T0).collect()
        seen.append([(r.stage, r.status, r.records, r.raw_file, r.raw_size_kb, r.target, r.output_size_kb) for r in stages])
        assert all(r.started_at and r.duration_seconds >= 0 for r in stages)
    assert seen[0] == seen[1] and [r[0] for r in seen[0]] == refresh.STAGES
    chosen = catalog.select_latest_snapshot(spark, folder).first().file_path
    size = tables.landed_files(spark, folder).where(F.col("file_path") == chosen).first().size_bytes
    assert seen[0][1][3] == chosen and abs(seen[0][1][4] - size / 1024) <= 0.005001
    logged = [json.loads(r.metadata) for r in spark.read.parquet(f"{scratch_dir}/pipeline_runs").where("pipeline_stage = 'transform'").collect()]
    assert all(m["raw_file"] == chosen and m["output_size_kb"] == seen[0][1][6] for m in logged)
