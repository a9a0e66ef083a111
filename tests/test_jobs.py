"""Jobs with outputs and operators without DuckDB SQL, checked on small built inputs."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from snapmart.operators import checks, history
from snapmart.plans import catalog, refresh
from snapmart.sinks import bronze
from snapmart.sinks.tables import publish_table
from snapmart.sources import landing, payloads

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)


def test_failed_key_check_keeps_previous_table(spark, scratch_dir):
    good = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    assert publish_table(spark, good, "keyed_demo", scratch_dir, key=["id"]) == 2
    bad = spark.createDataFrame([("a", 1), ("a", 3), (None, 4)], "id string, v int")
    with pytest.raises(checks.KeyViolationError):
        publish_table(spark, bad, "keyed_demo", scratch_dir, key=["id"])
    assert sorted(r.id for r in spark.table("keyed_demo").collect()) == ["a", "b"]


def _landed(spark, rows):
    return spark.createDataFrame(
        rows, "file_path string, fetch_id bigint, file_format string, size_bytes bigint, modified_at timestamp"
    )


def test_latest_snapshot_rules(spark):
    t = T0
    two_parquet = _landed(spark, [
        ("raw/2024-03-01/a_f1.parquet", 1, "parquet", 10, t + timedelta(hours=2)),
        ("raw/2024-03-01/b_f2.parquet", 2, "parquet", 10, t + timedelta(hours=1)),
        ("raw/2024-03-01/c_f3.json", 3, "json", 10, t + timedelta(hours=5)),
        ("watch/2024-03-01/z_f9.parquet", 9, "parquet", 10, t + timedelta(hours=9)),
        ("raw/2024-03-01/d.csv", None, "csv", 10, t + timedelta(hours=9)),
    ])
    assert landing.require_latest_snapshot(two_parquet).file_path == "raw/2024-03-01/a_f1.parquet"
    json_only = _landed(spark, [
        ("raw/x_f1.json", 1, "json", 0, t), ("raw/y_f2.json", 2, "json", 10, t + timedelta(hours=1)),
    ])
    assert landing.require_latest_snapshot(json_only).file_path == "raw/y_f2.json"
    tie = _landed(spark, [("raw/a.json", 1, "json", 1, t), ("raw/b.json", 2, "json", 1, t)])
    assert landing.require_latest_snapshot(tie).file_path == "raw/b.json"
    assert landing.require_latest_snapshot(two_parquet, as_of=t + timedelta(hours=1, minutes=30)).fetch_id == 2
    with pytest.raises(landing.NoRawDataError):
        landing.require_latest_snapshot(two_parquet.limit(0))


def _bodies(spark, items):
    rows = [(i + 1, T0, "usd", 1, 100, path, body) for i, (path, body) in enumerate(items)]
    return spark.createDataFrame(
        rows,
        "fetch_id bigint, received_at timestamp, vs_currency string, page int, per_page int,"
        " source_path string, body string",
    )


def test_payload_parsing_tolerates_quoted_numbers_and_bad_bodies(spark):
    # Made-up response bodies: a good array, a copy of it, an error object and cut-off text.
    good = json.dumps([
        {"id": "a", "symbol": "aa", "name": " A ", "current_price": "2.5", "market_cap_rank": 7.9, "extra": {"k": 1}},
        {"id": 5, "current_price": "n/a", "market_cap": 10},
        3,
    ])
    raw = _bodies(spark, [("raw/g.json", good), ("raw/g.json", good), ("raw/e.json", '{"status": "rate limited"}'),
                          ("raw/c.json", '[{"id": "x"')])
    recs = {r.record_position: r for r in payloads.parse_market_payloads(raw).collect()}
    assert sorted(recs) == [0, 1]
    assert (recs[0].id, recs[0].name, recs[0].current_price, recs[0].market_cap_rank) == ("a", " A ", 2.5, 7)
    assert (recs[1].id, recs[1].current_price, recs[1].market_cap) == (None, None, 10.0)
    bad = {r.source_path: r.reason for r in payloads.quarantined_bodies(raw).collect()}
    assert bad == {"raw/e.json": payloads.NOT_AN_ARRAY, "raw/c.json": payloads.INVALID_JSON}
    landed = bronze.bronze_records(raw).collect()
    assert len(landed) == 3
    assert json.loads(next(r for r in landed if r.record_position == 0).record_json)["extra"] == {"k": 1}


def test_bronze_round_trip_and_unknown_format(spark, scratch_dir):
    good = json.dumps([{"id": "a", "symbol": "aa", "name": "A", "current_price": 1.5}])
    raw = _bodies(spark, [("raw/g.json", good)])
    with pytest.raises(bronze.UnknownFormatError):
        bronze.write_bronze(bronze.bronze_records(raw), {}, "xml")
    roots = {"json": f"{scratch_dir}/json", "parquet": f"{scratch_dir}/parquet"}
    records = bronze.bronze_records(raw)
    bronze.write_bronze(records, roots, "both")
    bronze.write_bronze(records, roots, "both")
    for fmt in ("json", "parquet"):
        back = spark.read.format(fmt).load(roots[fmt]).collect()
        assert len(back) == 1 and back[0].id == "a"


def test_refresh_stops_at_first_failure(spark, data_root, scratch_dir):
    out = f"{scratch_dir}/refresh"
    empty_tables = f"{scratch_dir}/tables"
    folder = f"{data_root}/sf0.001"
    for name in ["quote_rows", "raw_payloads", "fetch_requests", "pipeline_runs"]:
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{empty_tables}/{name}.parquet")
    spark.read.parquet(f"{folder}/landed_files.parquet").where("file_path LIKE 'watch/%'").write.parquet(
        f"{empty_tables}/landed_files.parquet"
    )
    result = refresh.run_full_refresh(spark, empty_tables, out, T0).collect()
    assert [(r.stage, r.status) for r in result] == [("ingest", "success"), ("transform", "failed")]
    log = spark.read.parquet(f"{out}/pipeline_runs").collect()
    assert sorted((r.pipeline_stage, r.status) for r in log) == [("ingest", "success"), ("transform", "failed")]
    assert not refresh.refresh_succeeded(refresh.run_full_refresh(spark, empty_tables, out, T0))


def test_tier_migrations_match_a_plain_lag(spark, data_root):
    clean = catalog.clean_market_snapshot(spark, f"{data_root}/odd")
    w = Window.partitionBy("vs_currency", "id").orderBy("fetched_at", "source_path", "row_position")
    brute = (
        clean.where(F.col("id").isNotNull())
        .withColumn("from_category", F.lag("market_cap_category").over(w))
        .withColumn("prev_source_path", F.lag("source_path").over(w))
        .where(F.col("from_category") != F.col("market_cap_category"))
        .select("vs_currency", "id", "source_path", "row_position", "fetched_at", "prev_source_path",
                "from_category", F.col("market_cap_category").alias("to_category"))
    )
    for seconds in (60, 3600, 86400 * 30):
        got = history.tier_migrations(clean, bucket_seconds=seconds)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, brute.collect()))


def test_latest_state_ignores_arrival_order(spark, data_root):
    clean = catalog.clean_market_snapshot(spark, f"{data_root}/odd")
    whole = history.merge_latest_state(None, clean)
    early, late = clean.randomSplit([0.5, 0.5], seed=7)
    merged = history.merge_latest_state(history.merge_latest_state(None, late), early)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))


def test_percentiles_within_allowed_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = catalog.fetch_latency_percentiles(spark, folder).collect()
    req = spark.read.parquet(f"{folder}/fetch_requests.parquet")
    kind = F.when(F.col("ids").isNotNull(), "poll").otherwise("page")
    values = {}
    for r in req.select(F.to_date("requested_at").alias("d"), kind.alias("k"), "elapsed_ms").collect():
        values.setdefault((r.d, r.k), []).append(r.elapsed_ms)
    import math

    for row in got:
        data = sorted(values[(row.call_date, row.kind)])
        n = len(data)
        assert row.calls == n
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(data) if x == v]
            assert any(abs(rank - target) <= 0.01 * n + 1e-9 for rank in ranks)


def test_market_pages_source_from_saved_pages(spark, data_root):
    from snapmart.sources.market_api import saved_pages_fetch, source_with_fetch

    folder = f"{data_root}/sf0.001"
    saved = {
        (r.vs_currency, r.page): r.body
        for r in spark.read.parquet(f"{folder}/raw_payloads.parquet").select("vs_currency", "page", "body").collect()
    }
    spark.dataSource.register(source_with_fetch(saved_pages_fetch(saved)))
    currencies = sorted({c for c, _ in saved})
    pages = (
        spark.read.format("market_pages")
        .option("currencies", ",".join(currencies))
        .option("pages", str(max(p for _, p in saved)))
        .load()
    )
    rows = pages.collect()
    assert len(rows) == len(currencies) * max(p for _, p in saved)
    assert {(r.vs_currency, r.page) for r in rows if r.http_status == 200} == set(saved)
    landed = pages.where("http_status = 200").withColumns(
        {"fetch_id": F.lit(1).cast("long"), "received_at": F.current_timestamp(),
         "source_path": F.concat_ws("/", "vs_currency", F.col("page").cast("string"))}
    )
    assert payloads.parse_market_payloads(landed).count() > 0
