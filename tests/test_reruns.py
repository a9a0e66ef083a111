"""Reruns, replays and rare inputs: nothing is doubled, cut or overlooked. All inputs are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from snapmart.operators.checks import KeyViolationError
from snapmart.operators.cleaning import clean_records
from snapmart.operators.history import latest_asset_state
from snapmart.plans import catalog, refresh
from snapmart.sinks import bronze
from snapmart.sinks.runlog import RunLog
from snapmart.sources import tables
from snapmart.streaming import jobs

NOW = datetime(2024, 7, 1, tzinfo=timezone.utc)


def test_run_log_keeps_long_errors_and_large_counts(spark, scratch_dir):
    log = RunLog(spark, f"{scratch_dir}/log")
    with pytest.raises(ValueError):
        with log.stage("mart"):
            raise ValueError("x" * 5000)
    log.append("ingest", "success", 3_000_000_000)
    rows = {r.pipeline_stage: r for r in log.read().collect()}
    assert rows["mart"].error_message == "ValueError: " + "x" * 5000
    assert rows["ingest"].records_processed == 3_000_000_000


def test_replayed_state_batch_changes_nothing(spark, data_root, scratch_dir):
    rows = clean_records(tables.quote_rows(spark, f"{data_root}/sf0.001"), NOW)
    path, updates = f"{scratch_dir}/state", latest_asset_state(rows)
    jobs.write_state(spark, updates.limit(50), path, 0)
    jobs.write_state(spark, updates, path, 1)
    first = sorted(map(str, jobs.read_state(spark, path).collect()))
    jobs.write_state(spark, updates, path, 1)
    assert sorted(map(str, jobs.read_state(spark, path).collect())) == first


def test_quarantine_is_replaced_by_a_rerun(spark, data_root, scratch_dir):
    payloads = tables.raw_payloads(spark, f"{data_root}/sf0.001").limit(2).withColumn("body", F.lit("no json"))
    for _ in range(2):
        bad = bronze.write_quarantine(payloads, f"{scratch_dir}/bad").count()
        assert bad and spark.read.parquet(f"{scratch_dir}/bad").count() == bad


def test_mart_query_fails_on_a_repeated_id(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    chosen = catalog.select_latest_snapshot(spark, folder).first().file_path
    for name in ("landed_files", "raw_payloads"):
        tables.read_table(spark, folder, name).write.parquet(f"{scratch_dir}/{name}.parquet")
    quotes = tables.quote_rows(spark, folder)
    same = F.when(F.col("source_path") == chosen, "twin").otherwise(F.col("id"))
    quotes.withColumn("id", same).write.parquet(f"{scratch_dir}/quote_rows.parquet")
    with pytest.raises(KeyViolationError):
        catalog.build_analytics_mart(spark, scratch_dir)


def test_refresh_twice_gives_the_same_files(spark, data_root, scratch_dir):
    def sizes():
        layout = refresh.Layout(scratch_dir)
        names = ("bronze/parquet", "bronze/manifest", "audit")
        return [spark.read.parquet(layout.path(n)).count() for n in names] + [spark.read.json(layout.path("bronze/json")).count()]

    seen = []
    for _ in range(2):
        result = refresh.run_full_refresh(spark, f"{data_root}/sf0.001", scratch_dir, NOW)
        assert refresh.refresh_succeeded(result)
        seen.append(sizes())
    assert seen[0] == seen[1] and seen[0][0] == seen[0][-1]
    logged = spark.read.parquet(f"{scratch_dir}/pipeline_runs").where("pipeline_stage = 'ingest'").first()
    assert "output_size_kb" in logged.metadata


def test_json_snapshot_gets_an_audit_copy(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.01"
    files = tables.landed_files(spark, folder).where("file_format = 'json' and size_bytes > 0")
    bodies = tables.raw_payloads(spark, folder)
    whole = bodies.join(bronze.bronze_records(bodies).select("source_path").distinct(), "source_path", "left_semi")
    files.join(whole.select(F.col("source_path").alias("file_path")), "file_path", "left_semi").write.parquet(f"{scratch_dir}/in/landed_files.parquet")
    for name in ("quote_rows", "raw_payloads"):
        tables.read_table(spark, folder, name).write.parquet(f"{scratch_dir}/in/{name}.parquet")
    staged = refresh.transform_and_load(spark, f"{scratch_dir}/in", refresh.Layout(scratch_dir), NOW)
    assert staged and spark.read.parquet(f"{scratch_dir}/audit").count() == staged


def test_segment_digest_is_one_row(spark, data_root):
    digest = catalog.segment_digest(spark, f"{data_root}/sf0.01").collect()
    segments = catalog.build_market_segments(spark, f"{data_root}/sf0.01").collect()
    assert len(digest) == 1 and digest[0].segments_count == len(segments)
    assert [s.name for s in digest[0].segments] == sorted(s.segment for s in segments)
