"""Cleaning and gold models on a hand-built snapshot whose expected values are derived by hand.

The snapshot is made up for the test: ten assets whose values sit on every
tier, trend and liquidity boundary, with NULLs and unparsable text.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from snapmart.functions.numeric import lenient_double
from snapmart.operators import cleaning, gold
from snapmart.schemas import FEED_FIELDS

RUN_TS = datetime(2024, 1, 31, tzinfo=timezone.utc)

# id, symbol, name, price, cap, rank, volume, high, low, change %, ath, max_supply
ROWS = [
    ("a01", "aa", " Alpha ", "100", "4000", "1", "400", "110", "90", "10", "200", "21"),
    ("a02", "bb", "Beta\t", "50", "2000", "10", "1000", "55", "50", "10.5", "50", None),
    ("a03", "cc", "Gamma", "20", "1000", "11", "750", "21", "20", "0", "80", None),
    ("a04", "dd", "Delta", "0", "1000", "50", "250", "1", "0", "-10", "10", None),
    ("a05", "ee", "Epsilon", "10", "500", "50", None, None, "9", None, "0", None),
    ("a06", "ff", "Zeta", "abc", None, "20", "100", "2", "1", "-2", "4", None),
    ("a07", "gg", "Eta", "2.5", "500", "51", "50", "3", "2", "0.004", "5", None),
    ("a08", "hh", "Theta", "1", "0", "998", "10", "1", "1", "0.002", "1", None),
    ("a09", "ii", "Iota", "4", "600", None, "60", "5", "4", "-20", "8", None),
    ("a10", "jj", "Kappa", "8", "400", "1200", "100", "8", "6", "5", "16", None),
]
COLS = [
    "id", "symbol", "name", "current_price", "market_cap", "market_cap_rank", "total_volume",
    "high_24h", "low_24h", "price_change_percentage_24h", "ath", "max_supply",
]


@pytest.fixture()
def raw(spark):
    df = spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in COLS))
    for c in FEED_FIELDS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df


@pytest.fixture()
def staging(raw):
    return cleaning.clean_records(raw, RUN_TS)


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_cleaning_metrics_and_tiers(staging):
    rows = by_id(staging)
    expected = {
        "a01": (1, "large_cap", 20.0, -50.0, 0.1),
        "a02": (10, "large_cap", 10.0, 0.0, 0.5),
        "a03": (11, "mid_cap", 5.0, -75.0, 0.75),
        "a04": (50, "mid_cap", 0.0, -100.0, 0.25),
        "a05": (50, "mid_cap", None, 0.0, None),
        "a06": (20, "mid_cap", 0.0, None, 0.0),
        "a07": (51, "small_cap", 40.0, -50.0, 0.1),
        "a08": (998, "small_cap", 0.0, 0.0, 0.0),
        "a09": (999, "unranked", 25.0, -50.0, 0.1),
        "a10": (1200, "unranked", 25.0, -50.0, 0.25),
    }
    for key, (rank, tier, vol, dist, turn) in expected.items():
        r = rows[key]
        assert r["market_cap_rank"] == rank
        assert r["market_cap_category"] == tier
        for got, want in [(r["price_volatility_24h"], vol), (r["distance_from_ath_pct"], dist), (r["volume_to_mcap_ratio"], turn)]:
            assert got == pytest.approx(want) if want is not None else got is None
    assert rows["a01"]["name"] == "Alpha" and rows["a02"]["name"] == "Beta"
    assert rows["a01"]["symbol"] == "AA"
    assert rows["a02"]["max_supply"] == 0.0 and rows["a01"]["total_supply"] == 0.0
    assert rows["a01"]["processed_at"] == datetime(2024, 1, 31)


def test_mart_shares_and_labels(staging):
    rows = by_id(gold.analytics_mart(staging))
    assert sorted(rows) == ["a01", "a02", "a03", "a04", "a05"]
    expected = {
        "a01": (40.0, "moderate_gain", "low_liquidity"),
        "a02": (20.0, "strong_gain", "medium_liquidity"),
        "a03": (10.0, "moderate_loss", "high_liquidity"),
        "a04": (10.0, "strong_loss", "medium_liquidity"),
        "a05": (5.0, "strong_loss", "low_liquidity"),
    }
    for key, (share, trend, liquidity) in expected.items():
        assert rows[key]["market_dominance_pct"] == pytest.approx(share)
        assert rows[key]["price_trend_category"] == trend
        assert rows[key]["liquidity_category"] == liquidity


def test_segments(staging):
    rows = {r["segment"]: r for r in gold.market_segments(staging, RUN_TS).collect()}
    large, mid, small = rows["large_cap"], rows["mid_cap"], rows["small_cap"]
    assert (large.crypto_count, large.total_market_cap, large.avg_price, large.avg_price_change_24h) == (2, 6000, 75, 10.25)
    assert (large.avg_volatility, large.avg_liquidity_ratio, large.total_volume) == (15, 0.3, 1400)
    assert (large.best_rank, large.worst_rank, large.segment_sentiment) == (1, 10, "bullish")
    assert (mid.crypto_count, mid.total_market_cap, mid.avg_price, mid.avg_price_change_24h) == (4, 2500, 10, -4)
    assert (mid.avg_volatility, mid.avg_liquidity_ratio, mid.total_volume) == (1.67, 0.3333, 1100)
    assert (mid.best_rank, mid.worst_rank, mid.segment_sentiment) == (11, 50, "bearish")
    assert (small.crypto_count, small.avg_price, small.avg_price_change_24h, small.segment_sentiment) == (2, 1.75, 0.0, "bullish")
    assert (small.avg_volatility, small.avg_liquidity_ratio, small.best_rank, small.worst_rank) == (20, 0.05, 51, 998)
    ordered = [r.segment for r in gold.order_segments(gold.market_segments(staging, RUN_TS)).collect()]
    assert ordered == ["large_cap", "mid_cap", "small_cap"]


def test_summary(staging):
    (row,) = gold.market_summary(staging).collect()
    assert row.total_cryptocurrencies == 10 and row.total_market_cap == 10000
    assert row.avg_price_change_24h == pytest.approx(-0.721556, abs=1e-6)
    assert (row.gainers, row.losers) == (5, 3)


def test_empty_input_gives_one_summary_row(staging):
    empty = staging.limit(0)
    assert gold.analytics_mart(empty).count() == 0
    assert gold.market_segments(empty, RUN_TS).count() == 0
    (row,) = gold.market_summary(empty).collect()
    assert tuple(row) == (0, None, None, 0, 0, None)


def test_neutral_when_changes_are_zero_or_null(spark, staging):
    flat = staging.withColumn(
        "price_change_percentage_24h",
        F.when(F.col("market_cap_category") == "large_cap", F.lit(0.0)).otherwise(F.lit(None).cast("double")),
    )
    rows = {r.segment: r.segment_sentiment for r in gold.market_segments(flat, RUN_TS).collect()}
    assert rows == {"large_cap": "neutral", "mid_cap": "neutral", "small_cap": "neutral"}


def test_zero_total_cap_gives_null_dominance(staging):
    zero = staging.withColumn("market_cap", F.lit(0.0))
    assert {r.market_dominance_pct for r in gold.analytics_mart(zero).collect()} == {None}


def test_nan_denominators_count_as_missing(spark):
    # Made-up record whose price, cap and ath are NaN text.
    raw = spark.createDataFrame(
        [("x", "xx", "X", "NaN", "NaN", "3", "5", "2", "1", "NaN")],
        "id string, symbol string, name string, current_price string, market_cap string, market_cap_rank string,"
        " total_volume string, high_24h string, low_24h string, ath string",
    ).withColumns({"total_supply": F.lit(None).cast("string"), "max_supply": F.lit(None).cast("string")})
    (row,) = cleaning.clean_records(raw, RUN_TS).collect()
    assert (row.price_volatility_24h, row.distance_from_ath_pct, row.volume_to_mcap_ratio) == (0.0, 0.0, 0.0)


def test_missing_required_columns_are_all_named(spark, raw):
    with pytest.raises(cleaning.MissingColumnsError) as err:
        cleaning.clean_records(raw.drop("ath", "low_24h"), RUN_TS)
    assert err.value.missing == ["low_24h", "ath"]
    optional = cleaning.clean_records(raw.drop("image", "atl"), RUN_TS)
    assert dict(optional.dtypes)["atl"] == "double"


def test_results_ignore_partitioning(staging):
    one = sorted(map(tuple, gold.market_segments(staging.coalesce(1), RUN_TS).collect()))
    many = sorted(map(tuple, gold.market_segments(staging.repartition(7), RUN_TS).collect()))
    assert one == many


def test_numbers_in_text_may_stand_between_white_space_and_before_any_line_end(spark):
    texts = [" 12.5 ", "\t1e-05\n", "12\u0085", "12  ", "\u008512", "12 5", "12d", "NaN", "", None]
    values = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string").coalesce(1)
    found = [r[0] for r in values.orderBy("i").select(lenient_double(F.col("text"))).collect()]
    assert found == [12.5, 1e-05, 12.0, 12.0, None, None, None, None, None, None]
