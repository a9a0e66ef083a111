"""The full refresh: ingest, bronze to silver, mart, segments and summary, in order.

Every stage is also a function of its own, so a team can run one stage
alone. ``run_full_refresh`` runs them in one Spark application, logs each
attempt (failures included) to the run log, and stops at the first failure:
earlier stages stay written, later ones keep their previous outputs.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snapmart.operators import gold
from snapmart.operators.landing_reports import landing_manifest
from snapmart.plans.staging import snapshot_records, staging_rows
from snapmart.settings import DEFAULT, Settings
from snapmart.sinks import audit, bronze
from snapmart.sinks.runlog import FAILED, SUCCESS, RunLog
from snapmart.sinks.tables import publish_table, register_view, table_folder
from snapmart.sources import tables
from snapmart.sources.landing import PARQUET, latest_snapshot, require_latest_snapshot

STAGING_TABLE = "staging_crypto_market"
MART_TABLE = "crypto_analytics_mart"
SEGMENT_TABLE = "market_segment_analysis"
SUMMARY_VIEW = "crypto_market_summary"
ACTIVITY_VIEW = "pipeline_activity"

STAGES = ["ingest", "transform", "mart", "segments", "summary"]

MART_COMMENT = "Leading assets (rank <= top n) with market dominance, price trend and liquidity class"
MART_COLUMN_COMMENTS = {
    "market_dominance_pct": "Share of the snapshot's total market cap, in percent",
    "price_trend_category": "24h change: strong_gain, moderate_gain, moderate_loss or strong_loss",
    "liquidity_category": "Turnover (volume / cap): high, medium or low liquidity",
}
SEGMENT_COMMENT = "Per rank tier: counts, totals, rounded means, rank range and sentiment"
SUMMARY_COMMENT = "One-row market overview, re-evaluated from staging on every read"


@dataclass(frozen=True)
class Layout:
    """Where a refresh writes: one output root holding every layer."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze_roots(self) -> dict[str, str]:
        return {"json": self.path("bronze/json"), "parquet": self.path("bronze/parquet")}


def ingest(spark: SparkSession, tables_root: str, layout: Layout, output_format: str = "both") -> int:
    """Land every fetched page's records as bronze; returns the rows landed.

    An unknown output format is rejected before anything is written. Bodies
    that are not record arrays go to quarantine, and a manifest is written
    per fetch.
    """
    bronze.resolve_formats(output_format)
    payloads = tables.raw_payloads(spark, tables_root)
    observed = Observation("bronze")
    records = bronze.bronze_records(payloads).observe(observed, F.count(F.lit(1)).alias("rows"))
    bronze.write_bronze(records, layout.bronze_roots, output_format, payloads.select("fetch_id"))
    bronze.write_quarantine(payloads, layout.path("bronze/quarantine"))
    landing_manifest(
        tables.landed_files(spark, tables_root), tables.quote_rows(spark, tables_root), payloads
    ).write.mode("overwrite").parquet(layout.path("bronze/manifest"))
    return int(observed.get["rows"])


def transform_and_load(
    spark: SparkSession,
    tables_root: str,
    layout: Layout,
    run_ts: datetime,
    as_of: datetime | None = None,
    settings: Settings = DEFAULT,
) -> int:
    """Bronze to silver: replace staging with the latest snapshot, cleaned; keep an audit copy."""
    landed = tables.landed_files(spark, tables_root)
    rows = staging_rows(
        landed, tables.quote_rows(spark, tables_root), tables.raw_payloads(spark, tables_root), run_ts, as_of, settings
    )
    count = publish_table(spark, rows, STAGING_TABLE, layout.path("tables"))
    chosen = require_latest_snapshot(landed, as_of)
    records = snapshot_records(chosen, tables.quote_rows(spark, tables_root), tables.raw_payloads(spark, tables_root))
    if chosen.file_format != PARQUET:
        records = audit.as_landed_rows(records)
    audit.write_audit(audit.audit_rows(records, run_ts, settings), layout.path("audit"))
    return count


def build_mart(spark: SparkSession, layout: Layout, settings: Settings = DEFAULT) -> int:
    """Publish the analytics mart from staging; fails (keeping the old mart) on a NULL or repeated id."""
    mart = gold.analytics_mart(spark.table(STAGING_TABLE), settings)
    return publish_table(
        spark, mart, MART_TABLE, layout.path("tables"), key=["id"], comment=MART_COMMENT,
        column_comments=MART_COLUMN_COMMENTS,
    )


def build_segments(spark: SparkSession, layout: Layout, run_ts: datetime, settings: Settings = DEFAULT) -> int:
    """Publish segment statistics from staging; the key is the segment name."""
    segments = gold.market_segments(spark.table(STAGING_TABLE), run_ts, settings)
    return publish_table(
        spark, segments, SEGMENT_TABLE, layout.path("tables"), key=["segment"], comment=SEGMENT_COMMENT,
        column_comments={"segment_sentiment": "From the unrounded mean 24h change: bullish, neutral or bearish"},
    )


def segment_digest(spark: SparkSession) -> DataFrame:
    """One row on the published segments: their number, total count, and name, count and sentiment of each."""
    return gold.segment_digest(spark.table(SEGMENT_TABLE))


def build_summary_view(spark: SparkSession) -> int:
    """Register the market summary as a view over staging (it follows every reload)."""
    register_view(
        spark,
        SUMMARY_VIEW,
        f"""SELECT count(*) AS total_cryptocurrencies,
                   sum(market_cap) AS total_market_cap,
                   avg(price_change_percentage_24h) AS avg_price_change_24h,
                   count_if(price_change_percentage_24h > 0) AS gainers,
                   count_if(price_change_percentage_24h < 0) AS losers,
                   max(processed_at) AS last_updated
            FROM {STAGING_TABLE}""",
        SUMMARY_COMMENT,
    )
    return 1


def register_activity_view(spark: SparkSession, run_log_path: str, rows: int = 100) -> None:
    """The newest run-log rows without metadata, as a view re-evaluated on every read."""
    register_view(
        spark,
        ACTIVITY_VIEW,
        f"""SELECT run_id, run_timestamp, pipeline_stage, status, records_processed,
                   duration_seconds, error_message
            FROM parquet.`{run_log_path}`
            ORDER BY run_timestamp DESC, run_id DESC
            LIMIT {int(rows)}""",
    )


#: What each stage publishes; the summary is a view, which writes no files.
TARGETS = {"transform": STAGING_TABLE, "mart": MART_TABLE, "segments": SEGMENT_TABLE, "summary": SUMMARY_VIEW}


def folder_size_kb(spark: SparkSession, path: str) -> float:
    """Size of all files below a folder, whatever storage it is in."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    storage = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return round(storage.getContentSummary(folder).getLength() / 1024, 1) if storage.exists(folder) else 0.0


def written(spark: SparkSession, layout: Layout, stage: str) -> dict:
    """The folder a stage has just written and its size: the bronze layer, or the new version of a table."""
    if stage == "summary":
        return {}
    path = layout.path("bronze") if stage == "ingest" else table_folder(spark, TARGETS[stage])
    return {"output_path": path, "output_size_kb": folder_size_kb(spark, path)}


def chosen_file(landed: DataFrame, as_of: datetime | None = None) -> dict:
    """Path and size in KB (rounded half up to 2 decimals) of the snapshot file that a refresh reads, if there is one."""
    chosen = latest_snapshot(landed, as_of).select("file_path").join(landed, "file_path").select("file_path", "size_bytes").first()
    if chosen is None:
        return {}
    size = (Decimal(chosen.size_bytes) / 1024).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return {"raw_file": chosen.file_path, "raw_size_kb": float(size)}


STAGE_SCHEMA = (
    "stage_order int, stage string, status string, records long, raw_file string, raw_size_kb double, target string, "
    "output_path string, output_size_kb double, started_at timestamp, duration_seconds double"
)


def refresh_stages(
    spark: SparkSession,
    tables_root: str,
    out_root: str,
    run_ts: datetime,
    as_of: datetime | None = None,
    settings: Settings = DEFAULT,
    output_format: str = "both",
) -> DataFrame:
    """Run every stage in order; one row per stage attempted, with what it read and wrote and its times.

    The first failure (no raw data, a missing required column, a NULL or
    repeated mart id) ends the run; its row is 'failed' with NULL records. The run log
    keeps the same details with each stage.
    """
    layout = Layout(out_root)
    log = RunLog(spark, layout.path("pipeline_runs"))
    steps = {
        "ingest": lambda: ingest(spark, tables_root, layout, output_format),
        "transform": lambda: transform_and_load(spark, tables_root, layout, run_ts, as_of, settings),
        "mart": lambda: build_mart(spark, layout, settings),
        "segments": lambda: build_segments(spark, layout, run_ts, settings),
        "summary": lambda: build_summary_view(spark),
    }
    results = []
    for order, stage in enumerate(STAGES, start=1):
        started, clock = datetime.now(timezone.utc), time.monotonic()
        details = {"stage": stage, "run_ts": run_ts.isoformat(), "target": TARGETS.get(stage), "started_at": started.isoformat()}
        status, records = FAILED, None
        try:
            with log.stage(stage, details) as result:
                details = result["metadata"]
                if stage == "transform":
                    details |= chosen_file(tables.landed_files(spark, tables_root), as_of)
                result["records"] = steps[stage]()
                details |= written(spark, layout, stage)
            status, records = SUCCESS, int(result["records"])
        except Exception:
            pass  # the run log has the error
        results.append(
            (order, stage, status, records, details.get("raw_file"), details.get("raw_size_kb"), details["target"],
             details.get("output_path"), details.get("output_size_kb"), started, round(time.monotonic() - clock, 2))
        )
        if status == FAILED:
            break
    register_activity_view(spark, log.path)
    return spark.createDataFrame(results, STAGE_SCHEMA)


def run_full_refresh(
    spark: SparkSession,
    tables_root: str,
    out_root: str,
    run_ts: datetime,
    as_of: datetime | None = None,
    settings: Settings = DEFAULT,
    output_format: str = "both",
) -> DataFrame:
    """Run every stage in order, see refresh_stages; stage_order, stage, status and records of each."""
    stages = refresh_stages(spark, tables_root, out_root, run_ts, as_of, settings, output_format)
    return stages.select("stage_order", "stage", "status", "records")


def refresh_succeeded(results: DataFrame) -> bool:
    """Overall success of a refresh, for a process exit status."""
    return results.where(F.col("status") != SUCCESS).limit(1).count() == 0
