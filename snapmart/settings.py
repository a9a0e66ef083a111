"""Tunable parameters of the market-snapshot pipeline.

Every threshold the cleaning and gold steps use is a field here, so a team
can change a tier bound or the rank sentinel without touching the code.
The defaults reproduce the published behaviour of the pipeline.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    # Null defaults applied after numeric coercion.
    supply_default: float = 0.0
    rank_sentinel: int = 999

    # Rank tiers: rank <= large_cap_max is large, <= mid_cap_max is mid.
    large_cap_max: int = 10
    mid_cap_max: int = 50

    # Mart cut-off: rank <= mart_top_n (a predicate, not a row limit).
    mart_top_n: int = 50

    # 24h price trend bounds, strict: > strong_gain, > moderate_gain, > moderate_loss.
    trend_strong_gain: float = 10.0
    trend_moderate_gain: float = 0.0
    trend_moderate_loss: float = -10.0

    # Turnover (volume / cap) bounds, strict: > high, > medium.
    liquidity_high: float = 0.5
    liquidity_medium: float = 0.1

    # Segment means are rounded to these decimals.
    segment_price_scale: int = 8
    segment_change_scale: int = 2
    segment_volatility_scale: int = 2
    segment_liquidity_scale: int = 4

    # Rows shown by the activity view of the run log.
    activity_rows: int = 100

    # Rows per insert batch when exporting to a database.
    export_batch_size: int = 1000

    # Quote currency and page size of the market endpoint.
    vs_currency: str = "usd"
    per_page: int = 100

    # Bronze output formats.
    bronze_formats: tuple[str, ...] = field(default=("json", "parquet"))


DEFAULT = Settings()
