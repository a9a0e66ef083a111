"""How streams store what they compute: few files a batch, and only changed snapshots anew. All rows are made up for the test."""

from __future__ import annotations

import glob
import json
from datetime import datetime, timedelta, timezone

import pytest

from pyspark.sql import functions as F

from snapmart.schemas import QUOTE_ROWS_SCHEMA, RAW_PAYLOADS_SCHEMA
from snapmart.streaming import jobs, listings

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)


@pytest.fixture()
def plain_shuffles(spark):
    """Every shuffle keeps its eight partitions, however few rows they have."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def land(spark, folder, schema, rows):
    made = [tuple({"landed_at": T0, "fetched_at": T0, "received_at": T0, "vs_currency": "usd", **row}.get(name) for name in schema.names) for row in rows]
    spark.createDataFrame(made, schema).coalesce(1).write.mode("append").parquet(folder)


def quote(snapshot: int, position: int, cap: float) -> dict:
    return {
        "source_path": f"raw/{snapshot}", "fetch_id": snapshot, "row_position": position, "id": f"a{snapshot}-{position}",
        "market_cap": str(cap), "market_cap_rank": "1", "current_price": "1",
    }


def files(folder: str) -> set[str]:
    return set(glob.glob(f"{folder}/**/*.parquet", recursive=True))


def test_silver_gets_few_files_for_each_day(spark, scratch_dir, plain_shuffles):
    land(spark, f"{scratch_dir}/in", QUOTE_ROWS_SCHEMA, [quote(n, 0, 1.0) for n in range(60)])
    jobs.bronze_to_silver(spark, f"{scratch_dir}/in", f"{scratch_dir}/silver", f"{scratch_dir}/checkpoint", T0).awaitTermination()
    assert jobs.read_silver(spark, f"{scratch_dir}/silver").count() == 60
    assert len(files(f"{scratch_dir}/silver")) <= jobs.FILES_PER_PARTITION


def test_summaries_share_files_and_the_newest_counts(spark, scratch_dir):
    def run():
        paths = [f"{scratch_dir}/{name}" for name in ("in", "silver", "gold", "checkpoint")]
        jobs.snapshot_summary_refresh(spark, *paths, T0).awaitTermination()
        return {r.source_path: r.total_market_cap for r in jobs.read_snapshots(spark, paths[2]).collect()}

    land(spark, f"{scratch_dir}/in", QUOTE_ROWS_SCHEMA, [quote(n, 0, 1.0) for n in range(30)])
    assert run() == {f"raw/{n}": 1.0 for n in range(30)}
    first = files(f"{scratch_dir}/gold")
    assert len(first) <= jobs.FILES_PER_PARTITION
    land(spark, f"{scratch_dir}/in", QUOTE_ROWS_SCHEMA, [quote(7, 1, 2.0)])
    assert run() == {f"raw/{n}": 3.0 if n == 7 else 1.0 for n in range(30)}
    assert first < files(f"{scratch_dir}/gold")


def test_marts_share_files_and_the_newest_counts(spark, scratch_dir):
    def run():
        paths = [f"{scratch_dir}/{name}" for name in ("in", "silver", "gold", "checkpoint")]
        jobs.snapshot_mart_refresh(spark, *paths, T0).awaitTermination()
        return {(r.source_path, r.row_position): r.market_dominance_pct for r in jobs.read_snapshots(spark, paths[2]).collect()}

    land(spark, f"{scratch_dir}/in", QUOTE_ROWS_SCHEMA, [quote(n, 0, 1.0) for n in range(30)])
    whole = {(f"raw/{n}", 0): 100.0 for n in range(30)}
    assert run() == whole
    assert len(files(f"{scratch_dir}/gold")) <= jobs.FILES_PER_PARTITION
    land(spark, f"{scratch_dir}/in", QUOTE_ROWS_SCHEMA, [quote(7, 1, 3.0), quote(8, 0, 1.0)])
    assert run() == whole | {("raw/7", 0): 25.0, ("raw/7", 1): 75.0}


def test_parsed_records_get_few_files_for_each_day(spark, scratch_dir, plain_shuffles):
    body = json.dumps([{"id": "a"}, {"id": "b"}])
    land(spark, f"{scratch_dir}/in", RAW_PAYLOADS_SCHEMA, [{"source_path": f"raw/{n}", "fetch_id": n, "body": body} for n in range(60)])
    paths = [f"{scratch_dir}/{name}" for name in ("in", "records", "quarantine", "checkpoint")]
    jobs.payload_landing_stream(spark, *paths).awaitTermination()
    assert spark.read.parquet(paths[1]).count() == 120
    assert len(files(paths[1])) <= jobs.FILES_PER_PARTITION


def test_new_listings_leave_the_files_of_others(spark, scratch_dir):
    schema = "listing_id long, response_id long, requested_at timestamp, vs_currency string, page int, http_status int, body string"
    for listing in (1, 2):
        body = json.dumps([{"id": "a", "market_cap_rank": 1, "market_cap": listing}])
        made = spark.createDataFrame([(listing, listing, T0 + timedelta(seconds=listing), "usd", 1, 200, body)], schema)
        made.write.mode("append").parquet(f"{scratch_dir}/in")
        before = files(f"{scratch_dir}/out/mart")
        listings.listing_mart_stream(spark, f"{scratch_dir}/in", made.schema, f"{scratch_dir}/out", T0, buckets=1).awaitTermination()
        assert before < files(f"{scratch_dir}/out/mart")
    assert {(r.listing_id, r.market_cap) for r in listings.read_listing_marts(spark, f"{scratch_dir}/out").collect()} == {(1, 1.0), (2, 2.0)}


def test_each_version_of_the_latest_state_has_few_files(spark, scratch_dir):
    land(spark, f"{scratch_dir}/in", QUOTE_ROWS_SCHEMA, [quote(n, 0, 1.0) for n in range(60)])
    jobs.latest_state_stream(spark, f"{scratch_dir}/in", f"{scratch_dir}/state", f"{scratch_dir}/checkpoint", T0).awaitTermination()
    assert jobs.read_state(spark, f"{scratch_dir}/state").count() == 60
    assert len(files(f"{scratch_dir}/state")) <= jobs.FILES_PER_PARTITION


def test_a_month_of_snapshots_lands_in_few_files(spark, scratch_dir, plain_shuffles):
    rows = [quote(n, 0, 1.0) | {"fetched_at": T0 + timedelta(days=n)} for n in range(30)]
    land(spark, f"{scratch_dir}/in", QUOTE_ROWS_SCHEMA, rows)
    paths = [f"{scratch_dir}/{name}" for name in ("in", "silver", "gold", "checkpoint")]
    jobs.snapshot_summary_refresh(spark, *paths, T0).awaitTermination()
    assert len(files(paths[1])) <= jobs.FILES_PER_PARTITION
    # A copy and a new row of an old snapshot: only the new one counts.
    land(spark, f"{scratch_dir}/in", QUOTE_ROWS_SCHEMA, [rows[3], rows[3] | {"row_position": 1}])
    jobs.snapshot_summary_refresh(spark, *paths, T0).awaitTermination()
    assert jobs.read_silver(spark, paths[1]).count() == 31
    assert {r.fetch_id: r.total_market_cap for r in jobs.read_snapshots(spark, paths[2]).collect()} == {n: 2.0 if n == 3 else 1.0 for n in range(30)}


def test_a_month_of_marts_keeps_silver_in_few_files(spark, scratch_dir, plain_shuffles):
    land(spark, f"{scratch_dir}/in", QUOTE_ROWS_SCHEMA, [quote(n, 0, 1.0) | {"fetched_at": T0 + timedelta(days=n)} for n in range(30)])
    paths = [f"{scratch_dir}/{name}" for name in ("in", "silver", "gold", "checkpoint")]
    jobs.snapshot_mart_refresh(spark, *paths, T0).awaitTermination()
    assert len(files(paths[1])) <= jobs.FILES_PER_PARTITION
    assert jobs.read_snapshots(spark, paths[2]).count() == 30


def plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_stored_keys_do_not_pass_the_driver(spark, scratch_dir):
    rows = spark.range(100)
    rows.write.parquet(f"{scratch_dir}/table")
    found = jobs.new_rows(spark, spark.range(90, 110), f"{scratch_dir}/table", ["id"], F.lit(True))
    assert "Broadcast" not in plan(found) and found.count() == 10


def test_marts_of_listings_do_not_pass_the_driver(spark, scratch_dir, monkeypatch):
    plans, write = [], listings.write_version
    monkeypatch.setattr(listings, "write_version", lambda rows, *rest: (plans.append(plan(rows)), write(rows, *rest)))
    schema = "listing_id long, response_id long, requested_at timestamp, vs_currency string, page int, http_status int, body string"
    made = spark.createDataFrame([(1, 1, T0, "usd", 1, 200, json.dumps([{"id": "a", "market_cap_rank": 1, "market_cap": 1}]))], schema)
    made.write.parquet(f"{scratch_dir}/in")
    listings.listing_mart_stream(spark, f"{scratch_dir}/in", made.schema, f"{scratch_dir}/out", T0).awaitTermination()
    assert len(plans) == 1 and "Broadcast" not in plans[0]


def test_the_latest_state_is_kept_once(spark, scratch_dir):
    paths = [f"{scratch_dir}/{name}" for name in ("in", "state", "checkpoint")]
    newest = quote(1, 0, 2.0) | {"fetched_at": T0 + timedelta(days=1)}
    for row in (newest, quote(1, 0, 1.0)):
        land(spark, paths[0], QUOTE_ROWS_SCHEMA, [row])
        jobs.latest_state_stream(spark, *paths, T0).awaitTermination()
    assert [r.market_cap for r in jobs.read_state(spark, paths[1]).collect()] == [2.0]
    assert not glob.glob(f"{paths[2]}/state/*")
