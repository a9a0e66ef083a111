"""Ready-to-run queries over a folder of landing tables.

Each function takes a SparkSession and the folder holding the landing tables
(``quote_rows``, ``raw_payloads``, ``landed_files``, ``fetch_requests``,
``pipeline_runs``, each ``<name>.parquet``) and returns a lazy DataFrame.
Parameters default to the published behaviour; ``RUN_TS`` pins the processing
stamp so that reruns give identical rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from snapmart.operators import alerts, checks, cleaning, forecast, gold, history, landing_reports, prices, runlog, silver
from snapmart.plans import refresh
from snapmart.plans.staging import staging_rows
from snapmart.settings import DEFAULT, Settings
from snapmart.sinks import audit, bronze
from snapmart.sinks.tables import new_output_folder
from snapmart.sources import landing, payloads, tables

# Processing stamp used when a caller gives none: one fixed instant per run.
RUN_TS = datetime(2024, 7, 1, tzinfo=timezone.utc)


def _staging(spark: SparkSession, root: str, run_ts=RUN_TS, as_of=None, settings: Settings = DEFAULT):
    return staging_rows(
        tables.landed_files(spark, root),
        tables.quote_rows(spark, root),
        tables.raw_payloads(spark, root),
        run_ts,
        as_of,
        settings,
    )


# --- silver -----------------------------------------------------------------


def clean_market_snapshot(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Every landed Parquet record, cleaned: typed measures, tiers and metrics."""
    return cleaning.clean_market_snapshot(tables.quote_rows(spark, root), run_ts)


def select_latest_snapshot(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The raw snapshot file a refresh reads; fails when there is none."""
    landed = tables.landed_files(spark, root)
    landing.require_latest_snapshot(landed, as_of)
    return landing.latest_snapshot(landed, as_of)


def transform_and_load_staging(spark: SparkSession, root: str, run_ts=RUN_TS, as_of=None) -> DataFrame:
    """The staging rows of one refresh: the latest raw snapshot, cleaned."""
    return _staging(spark, root, run_ts, as_of)


def parse_market_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Typed feed records from every landed JSON body."""
    return payloads.parse_market_payloads(tables.raw_payloads(spark, root))


# --- gold -------------------------------------------------------------------


def build_analytics_mart(spark: SparkSession, root: str, run_ts=RUN_TS, as_of=None) -> DataFrame:
    """Top-50 mart of the latest refresh, by rank then id; fails on a null or repeated id."""
    mart = gold.analytics_mart(_staging(spark, root, run_ts, as_of))
    checks.assert_unique_key(mart, ["id"], "analytics mart")
    return gold.order_mart(mart)


def build_market_segments(spark: SparkSession, root: str, run_ts=RUN_TS, as_of=None) -> DataFrame:
    """Segment statistics of the latest refresh, in tier order."""
    return gold.order_segments(gold.market_segments(_staging(spark, root, run_ts, as_of), run_ts))


def segment_digest(spark: SparkSession, root: str, run_ts=RUN_TS, as_of=None) -> DataFrame:
    """One row: number of segments, their total count, and each segment's name, count and sentiment."""
    return gold.segment_digest(gold.market_segments(_staging(spark, root, run_ts, as_of), run_ts))


def build_market_summary(spark: SparkSession, root: str, run_ts=RUN_TS, as_of=None) -> DataFrame:
    """One-row market overview of the latest refresh."""
    return gold.market_summary(_staging(spark, root, run_ts, as_of))


# --- landing ----------------------------------------------------------------


def land_bronze_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every array body's elements as bronze rows (id, symbol, name as sent, full JSON)."""
    return bronze.bronze_records(tables.raw_payloads(spark, root))


def landing_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch: landing time, record count and its files with sizes in KB."""
    return landing_reports.landing_manifest(
        tables.landed_files(spark, root), tables.quote_rows(spark, root), tables.raw_payloads(spark, root)
    )


def bronze_format_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One copy of every landed record across both formats."""
    return landing_reports.bronze_format_dedup(tables.quote_rows(spark, root), tables.raw_payloads(spark, root))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Which keys the feed's JSON records carry, and with which value kinds."""
    return landing_reports.schema_drift_report(tables.raw_payloads(spark, root))


def fetch_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily call outcomes with retry counts."""
    return landing_reports.fetch_error_summary(tables.fetch_requests(spark, root))


def fetch_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily latency percentiles of page calls and polls."""
    return landing_reports.fetch_latency_percentiles(tables.fetch_requests(spark, root))


def duplicate_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Landed files ingested more than once, with surplus rows."""
    return landing_reports.duplicate_ingest_report(tables.quote_rows(spark, root), tables.raw_payloads(spark, root))


def late_arrival_report(spark: SparkSession, root: str, max_delay_seconds: int = 3600) -> DataFrame:
    """Snapshots whose file arrived long after the fetch."""
    return landing_reports.late_arrival_report(tables.quote_rows(spark, root), max_delay_seconds)


def landing_folder_audit(spark: SparkSession, root: str) -> DataFrame:
    """Strays, empty files, orphans and unlisted sources of the landing folders."""
    return landing_reports.landing_folder_audit(
        tables.landed_files(spark, root),
        tables.quote_rows(spark, root),
        tables.raw_payloads(spark, root),
        tables.fetch_requests(spark, root),
    )


def cross_format_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Record-by-record comparison of fetches landed in both formats."""
    return landing_reports.cross_format_consistency_check(
        tables.quote_rows(spark, root), tables.raw_payloads(spark, root)
    )


def latest_snapshot_per_currency(spark: SparkSession, root: str) -> DataFrame:
    """Per currency, the newest first-page snapshot that landed rows."""
    return landing_reports.latest_snapshot_per_currency(
        tables.quote_rows(spark, root), tables.fetch_requests(spark, root)
    )


def approx_distinct_assets_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct assets quoted per day and currency."""
    return landing_reports.approx_distinct_assets_per_day(tables.quote_rows(spark, root))


def approx_change_quantiles_by_tier(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Approximate daily quantiles of the 24h change per rank tier."""
    return landing_reports.approx_change_quantiles_by_tier(_clean(spark, root, run_ts))


# --- history ----------------------------------------------------------------


def _clean(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    return history.clean_history(tables.quote_rows(spark, root), run_ts)


def backfill_mart_history(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """The analytics mart of every landed snapshot."""
    return history.mart_history(_clean(spark, root, run_ts))


def backfill_segment_history(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Segment statistics of every landed snapshot."""
    return history.segment_history(_clean(spark, root, run_ts), run_ts)


def backfill_summary_history(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """The market overview of every landed snapshot."""
    return history.summary_history(_clean(spark, root, run_ts))


def asset_share_history(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Every asset's share of its snapshot's market cap."""
    return history.asset_share_history(_clean(spark, root, run_ts))


def mart_label_counts(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Mart rows per snapshot by trend and liquidity class."""
    return history.mart_label_counts(history.mart_history(_clean(spark, root, run_ts)))


def upsert_latest_asset_state(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Each asset's newest quote per currency, merged from all landed records.

    Copies need no removal first (a copy is never newer than itself), which
    saves a shuffle of the whole table.
    """
    clean = cleaning.clean_records(tables.quote_rows(spark, root), run_ts)
    return history.merge_latest_state(None, clean)


def monthly_silver_partitions(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """The whole cleaned history with its month of fetch."""
    return history.with_fetch_month(cleaning.clean_market_snapshot(tables.quote_rows(spark, root), run_ts))


def tier_migrations(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Changes of an asset's rank tier between consecutive quotes."""
    return history.tier_migrations(cleaning.clean_market_snapshot(tables.quote_rows(spark, root), run_ts))


def top_assets_by_cap(spark: SparkSession, root: str, n: int = 100, run_ts=RUN_TS) -> DataFrame:
    """Per snapshot, the n largest assets by market cap."""
    return history.top_assets_by_cap(_clean(spark, root, run_ts), n)


def write_audit_copy(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Every transformed record with all raw and derived columns."""
    return audit.audit_rows(tables.quote_rows(spark, root), run_ts)


def complete_silver_history(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Every landed fetch cleaned once, those that landed only as JSON included."""
    return silver.complete_silver_history(tables.quote_rows(spark, root), tables.raw_payloads(spark, root), run_ts)


def typed_silver_history(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """The cleaned history in the declared column types, without records that break a constraint."""
    return silver.typed_silver_history(cleaning.clean_market_snapshot(tables.quote_rows(spark, root), run_ts))


# --- price history ----------------------------------------------------------


def daily_price_bars(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Opening, high, low and closing price per asset, currency and day."""
    return prices.daily_price_bars(cleaning.clean_market_snapshot(tables.quote_rows(spark, root), run_ts))


def asset_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """How much each asset's price varies from day to day, and its deepest fall."""
    return prices.asset_risk_profile(daily_price_bars(spark, root))


def asset_return_correlations(spark: SparkSession, root: str, min_days: int = 20) -> DataFrame:
    """Which assets move together: correlation of daily returns for every pair."""
    return prices.asset_return_correlations(daily_price_bars(spark, root), min_days)


def daily_market_state(spark: SparkSession, root: str) -> DataFrame:
    """The whole market at each day's end, from the latest bar of every known asset."""
    return prices.daily_market_state(daily_price_bars(spark, root))


def market_move_attribution(spark: SparkSession, root: str) -> DataFrame:
    """A cap-weighted market index and each asset's part in its daily moves."""
    return prices.market_move_attribution(daily_price_bars(spark, root))


def price_forecast_model(spark: SparkSession, root: str) -> DataFrame:
    """Forecast closes of the last fifth of the history and of the day after it, with their errors."""
    return forecast.price_forecasts(daily_price_bars(spark, root))


def volume_spike_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Days on which an asset's trading volume was far above its usual level."""
    return alerts.volume_spike_alerts(daily_price_bars(spark, root))


def price_threshold_alerts(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """One alert each time an asset's price crosses a user's threshold."""
    clean = cleaning.clean_market_snapshot(tables.quote_rows(spark, root), run_ts)
    return alerts.price_threshold_alerts(clean, tables.price_thresholds(spark, root))


# --- checks -----------------------------------------------------------------


def key_uniqueness_check(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Asset ids NULL or repeated within a snapshot, and whether they block the mart."""
    return checks.key_uniqueness_check(_clean(spark, root, run_ts))


def required_fields_check(spark: SparkSession, root: str) -> DataFrame:
    """Missing required fields per snapshot and in the run log."""
    return checks.required_fields_check(tables.quote_rows(spark, root), tables.pipeline_runs(spark, root))


def rank_validity_check(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Cleaned records with a rank of zero or below."""
    return checks.rank_validity_check(cleaning.clean_market_snapshot(tables.quote_rows(spark, root), run_ts))


def declared_type_conformance(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Values that do not fit the staging table's declared types."""
    return checks.declared_type_conformance(cleaning.clean_market_snapshot(tables.quote_rows(spark, root), run_ts))


def freshness_check(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Snapshots whose quotes are older than an hour before the fetch."""
    return checks.freshness_check(_clean(spark, root, run_ts))


def price_range_check(spark: SparkSession, root: str, min_price=None, max_price=None, run_ts=RUN_TS) -> DataFrame:
    """Records with a missing, non-positive or out-of-bounds price."""
    clean = cleaning.clean_market_snapshot(tables.quote_rows(spark, root), run_ts)
    return checks.price_range_check(clean, min_price, max_price)


def rank_tie_report(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Ranks shared by several assets within a snapshot."""
    return checks.rank_tie_report(_clean(spark, root, run_ts))


def quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw records that cannot feed the gold layer, one row per defect."""
    return checks.record_defects(cleaning.dedupe_records(tables.quote_rows(spark, root)))


def layer_reconciliation(spark: SparkSession, root: str, run_ts=RUN_TS, as_of=None, **expected: int) -> DataFrame:
    """One refresh's layer counts against expectations (expected_staged, expected_mart, expected_segments,
    expected_missing)."""
    return checks.layer_reconciliation(_staging(spark, root, run_ts, as_of), run_ts, **expected)


def load_freshness(spark: SparkSession, root: str, run_ts=RUN_TS, as_of=None) -> DataFrame:
    """Staging row count and last processing time."""
    return checks.load_freshness(_staging(spark, root, run_ts, as_of))


def layer_row_counts(spark: SparkSession, root: str, run_ts=RUN_TS, as_of=None) -> DataFrame:
    """Row counts of staging and the gold tables of one refresh."""
    return checks.layer_row_counts(_staging(spark, root, run_ts, as_of), run_ts)


def metric_spot_check(spark: SparkSession, root: str, run_ts=RUN_TS, as_of=None) -> DataFrame:
    """Rounded volatility and turnover of the leading staged assets."""
    return checks.metric_spot_check(_staging(spark, root, run_ts, as_of))


def staging_leaders(spark: SparkSession, root: str, run_ts=RUN_TS, as_of=None) -> DataFrame:
    """The first five staged assets by rank."""
    return checks.staging_leaders(_staging(spark, root, run_ts, as_of))


def dominance_leaders(spark: SparkSession, root: str, run_ts=RUN_TS, as_of=None) -> DataFrame:
    """The first ten mart assets by rank, with rounded dominance."""
    return checks.dominance_leaders(_staging(spark, root, run_ts, as_of))


# --- run log ----------------------------------------------------------------


def recent_run_activity(spark: SparkSession, root: str) -> DataFrame:
    """The newest 100 run-log rows without metadata."""
    return runlog.recent_run_activity(tables.pipeline_runs(spark, root))


def stage_run_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Executions, records and durations per stage and status."""
    return runlog.stage_run_statistics(tables.pipeline_runs(spark, root))


def run_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Failed stage executions with their error and fetch."""
    return runlog.run_failure_report(tables.pipeline_runs(spark, root))


def parse_run_metadata(spark: SparkSession, root: str) -> DataFrame:
    """The run log's JSON metadata as typed columns."""
    return runlog.parse_run_metadata(tables.pipeline_runs(spark, root))


def run_fetch_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Each logged stage execution traced to its call and landed rows."""
    return runlog.run_fetch_lineage(
        tables.pipeline_runs(spark, root), tables.fetch_requests(spark, root), tables.quote_rows(spark, root)
    )


def log_stage_runs(spark: SparkSession, root: str) -> DataFrame:
    """The run log as recorded per stage execution, status normalised."""
    return runlog.run_log_entries(tables.pipeline_runs(spark, root))


# --- jobs with outputs ------------------------------------------------------


def run_full_refresh(spark: SparkSession, root: str, run_ts=RUN_TS, as_of=None) -> DataFrame:
    """Run every refresh stage in order into a new folder under the shared
    checkpoint folder; one row per stage attempted."""
    return refresh.run_full_refresh(spark, root, new_output_folder(spark, "refresh"), run_ts, as_of)


def refresh_stage_metadata(spark: SparkSession, root: str, run_ts=RUN_TS, as_of=None) -> DataFrame:
    """Run a full refresh and report what each stage read and wrote, and when."""
    return refresh.refresh_stages(spark, root, new_output_folder(spark, "refresh"), run_ts, as_of)


def ingest_market_listing(spark: SparkSession, root: str) -> DataFrame:
    """Land every listing of the market as one bronze snapshot, unusable responses in quarantine; the landed records."""
    return bronze.land_listings(tables.listing_responses(spark, root), new_output_folder(spark, "listings"))


def export_staging_to_database(spark: SparkSession, root: str, run_ts=RUN_TS, as_of=None) -> DataFrame:
    """The rows a database export of staging writes (see sinks.database.export_table)."""
    return _staging(spark, root, run_ts, as_of)
