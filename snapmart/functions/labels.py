"""Ordered-threshold classifiers for rank tiers, price trends, liquidity and sentiment.

Each classifier is one CASE expression whose branches are tested in order;
NULL inputs fall through to the last label unless a rule says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapmart.settings import DEFAULT, Settings

# Labels, as published in the gold tables.
UNRANKED = "unranked"
LARGE_CAP = "large_cap"
MID_CAP = "mid_cap"
SMALL_CAP = "small_cap"
TIER_ORDER = [LARGE_CAP, MID_CAP, SMALL_CAP]

STRONG_GAIN = "strong_gain"
MODERATE_GAIN = "moderate_gain"
MODERATE_LOSS = "moderate_loss"
STRONG_LOSS = "strong_loss"

HIGH_LIQUIDITY = "high_liquidity"
MEDIUM_LIQUIDITY = "medium_liquidity"
LOW_LIQUIDITY = "low_liquidity"

BULLISH = "bullish"
BEARISH = "bearish"
NEUTRAL = "neutral"


def first_match(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Label of the first rule whose condition holds, else ``default``."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def rank_tier(rank: Column, settings: Settings = DEFAULT) -> Column:
    """Tier of a market-cap rank: NULL or >= sentinel unranked, then large, mid, small."""
    return first_match(
        [
            (rank.isNull() | (rank >= settings.rank_sentinel), UNRANKED),
            (rank <= settings.large_cap_max, LARGE_CAP),
            (rank <= settings.mid_cap_max, MID_CAP),
        ],
        SMALL_CAP,
    )


def price_trend(change_pct: Column, settings: Settings = DEFAULT) -> Column:
    """Trend of the 24h change; bounds are strict and NULL is a strong loss."""
    return first_match(
        [
            (change_pct > settings.trend_strong_gain, STRONG_GAIN),
            (change_pct > settings.trend_moderate_gain, MODERATE_GAIN),
            (change_pct > settings.trend_moderate_loss, MODERATE_LOSS),
        ],
        STRONG_LOSS,
    )


def liquidity_class(turnover: Column, settings: Settings = DEFAULT) -> Column:
    """Class of volume / cap; bounds are strict and NULL is low liquidity."""
    return first_match(
        [
            (turnover > settings.liquidity_high, HIGH_LIQUIDITY),
            (turnover > settings.liquidity_medium, MEDIUM_LIQUIDITY),
        ],
        LOW_LIQUIDITY,
    )


def sentiment(mean_change: Column) -> Column:
    """Sentiment of an unrounded mean change: above zero bullish, below bearish, else neutral."""
    return first_match([(mean_change > 0, BULLISH), (mean_change < 0, BEARISH)], NEUTRAL)


def tier_order(tier: Column) -> Column:
    """Sort key placing large, mid and small cap in that order, others last."""
    expr = None
    for i, label in enumerate(TIER_ORDER):
        expr = F.when(tier == label, F.lit(i)) if expr is None else expr.when(tier == label, F.lit(i))
    return expr.otherwise(F.lit(len(TIER_ORDER)))
