"""Price history per asset: daily bars, and what follows from them.

Quotes are condensed to one bar per asset, currency and day first. The first and last
quote of a day are minima and maxima over structs, so each task reduces its own rows
before the shuffle, however often one asset is polled. Everything else works on bars,
of which an asset has one a day.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from snapmart.functions.timefn import utc_date
from snapmart.operators.history import ASSET_KEY, RECORD_ORDER

#: Assets of one side of a block of correlations; a task compares two such groups.
GROUP_ASSETS = 400


def by_day() -> WindowSpec:
    """The bars of one asset and currency in order."""
    return Window.partitionBy(*ASSET_KEY).orderBy("day")


def all_of_day() -> WindowSpec:
    return Window.partitionBy("vs_currency", "day")


def daily_price_bars(clean: DataFrame) -> DataFrame:
    """Opening, high, low and closing price of each asset, currency and UTC day, with the
    last quote's cap and volume and the number of quotes.

    Quotes without an id or a positive price are left out. Their order is that of the
    fetch, then source_path and row_position, so late files change nothing.
    """
    quotes = clean.where(F.col("id").isNotNull() & (F.col("current_price") > 0))
    bars = quotes.groupBy(*ASSET_KEY, utc_date(F.col("fetched_at")).alias("day")).agg(
        F.min(F.struct(*RECORD_ORDER, "current_price")).alias("_first"),
        F.max(F.struct(*RECORD_ORDER, "current_price", "market_cap", "total_volume")).alias("_last"),
        F.max("current_price").alias("high"),
        F.min("current_price").alias("low"),
        F.count(F.lit(1)).alias("quotes"),
    )
    return bars.select(
        *ASSET_KEY, "day", F.col("_first.current_price").alias("open"), "high", "low",
        F.col("_last.current_price").alias("close"), "_last.market_cap", "_last.total_volume", "quotes",
    )


def of_day_before(name: str) -> Column:
    """The value of the bar of the calendar day before; NULL if that day has none."""
    return F.when(F.lag("day").over(by_day()) == F.date_sub("day", 1), F.lag(name).over(by_day()))


def daily_returns(bars: DataFrame) -> DataFrame:
    """Bars with ``return_pct``, the change of the close since the day before, in percent (NULL after a gap)."""
    return bars.withColumn("return_pct", (F.col("close") / of_day_before("close") - 1) * 100)


def asset_risk_profile(bars: DataFrame) -> DataFrame:
    """Per asset and currency: days and returns known, their deviation, the worst one, and the deepest fall from a peak."""
    peak = F.max("close").over(by_day().rowsBetween(Window.unboundedPreceding, 0))
    fallen = daily_returns(bars).withColumn("fall_pct", (peak - F.col("close")) / peak * 100)
    return fallen.groupBy(*ASSET_KEY).agg(
        F.count(F.lit(1)).alias("days"),
        F.count("return_pct").alias("returns"),
        F.stddev_samp("return_pct").alias("volatility_pct"),
        F.min("return_pct").alias("worst_return_pct"),
        F.max("fall_pct").alias("max_drawdown_pct"),
    )


def daily_market_state(bars: DataFrame) -> DataFrame:
    """Every known asset on every day: its latest bar so far, its share of the market and its rank by cap.

    An asset appears from its first bar to the newest day of its currency. Old bars stay
    valid until a newer one comes.
    """
    newest = bars.groupBy("vs_currency").agg(F.max("day").alias("_newest"))
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day()), 1), F.col("_newest"))
    # One small row a currency.
    shown = bars.join(newest, "vs_currency").withColumn("_until", until).select(
        *ASSET_KEY, F.explode(F.sequence("day", "_until")).alias("day"), F.col("day").alias("quoted_on"), "close", "market_cap"
    )
    total = F.sum("market_cap").over(all_of_day())
    share = F.when(total != 0, F.col("market_cap") / total * 100)
    rank = F.rank().over(all_of_day().orderBy(F.desc_nulls_last("market_cap")))
    return shown.select(
        *ASSET_KEY, "day", "quoted_on", F.date_diff("day", "quoted_on").alias("age_days"), "close", "market_cap",
        share.alias("market_dominance_pct"), F.when(F.col("market_cap").isNotNull(), rank).alias("cap_rank"),
    )


def market_move_attribution(bars: DataFrame) -> DataFrame:
    """Each asset's part in the daily move of a cap-weighted index, and the index, which starts from 100.

    An asset takes part in a day if it has a bar on the day before too, with a positive
    cap, which is its weight.
    """
    moves = daily_returns(bars).withColumn("_cap", of_day_before("market_cap")).where("_cap > 0")
    weighted = moves.withColumn("weight_pct", F.col("_cap") / F.sum("_cap").over(all_of_day()) * 100)
    weighted = weighted.withColumn("contribution_pct", F.col("weight_pct") * F.col("return_pct") / 100)
    # The index has one row a currency and day.
    days = weighted.groupBy("vs_currency", "day").agg(F.sum("contribution_pct").alias("market_return_pct"))
    so_far = Window.partitionBy("vs_currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    index = days.withColumn("index_level", 100 * F.product(1 + F.col("market_return_pct") / 100).over(so_far))
    return weighted.join(index, ["vs_currency", "day"]).select(
        *ASSET_KEY, "day", "weight_pct", "return_pct", "contribution_pct", "market_return_pct", "index_level"
    )


def asset_return_correlations(bars: DataFrame, min_days: int = 20) -> DataFrame:
    """Correlation of the daily returns of every two assets with at least ``min_days`` days in common.

    Assets are dealt into groups, and each pair of groups is compared in a task of its
    own as two small matrices of assets by days, so no row is made for a pair and day.
    The correlation is NULL if either asset's returns hardly differ on the common days.
    """
    returns = daily_returns(bars).where(F.col("return_pct").isNotNull()).select(*ASSET_KEY, "day", "return_pct")
    counts = returns.groupBy("vs_currency").agg(F.ceil(F.count_distinct("id") / GROUP_ASSETS).alias("groups"))
    group = F.pmod(F.xxhash64("id"), F.col("groups"))
    dealt = returns.join(counts, "vs_currency").withColumn("own", group)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1))
    dealt = dealt.withColumn("other", other).select(
        "vs_currency", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "day", "return_pct"
    )

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        days, day = np.unique(table["day"].cast(pa.int32()).to_numpy(), return_inverse=True)
        ids = sorted(set(table["id"].to_pylist()))
        places = {name: i for i, name in enumerate(ids)}
        row = np.array([places[name] for name in table["id"].to_pylist()])
        values, known, groups = np.zeros((len(ids), len(days))), np.zeros((len(ids), len(days)), bool), np.zeros(len(ids), np.int64)
        values[row, day], known[row, day], groups[row] = table["return_pct"].to_numpy(), True, table["own"].to_numpy()
        crossing, found = key[1].as_py() != key[2].as_py(), []
        for i in range(len(ids) - 1):
            common = known[i] & known[i + 1 :]
            n = common.sum(axis=1)
            pairs = np.flatnonzero((n >= min_days) & ((groups[i + 1 :] != groups[i]) | (not crossing)))
            if len(pairs):
                found.append((i, i + 1 + pairs, n[pairs], correlations(values[i], values[i + 1 + pairs], common[pairs])))
        a = [ids[i] for i, others, *_ in found for _ in others]
        b = [ids[j] for _, others, *_ in found for j in others]
        n, r = (np.concatenate([x[k] for x in found] or [np.zeros(0)]) for k in (2, 3))
        return pa.table({
            "vs_currency": pa.array([key[0].as_py()] * len(a), pa.string()), "id_a": pa.array(a, pa.string()), "id_b": pa.array(b, pa.string()),
            "common_days": pa.array(n.astype(np.int64)), "correlation": pa.array(r, pa.float64(), from_pandas=True),
        })

    schema = "vs_currency string, id_a string, id_b string, common_days long, correlation double"
    return dealt.groupBy("vs_currency", "low", "high").applyInArrow(compare, schema)


def correlations(one: np.ndarray, others: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Pearson correlation of one series with each other one over their common days; NaN where one hardly varies."""
    n = common.sum(axis=1, keepdims=True)
    spreads, centred = [], []
    for values in (np.broadcast_to(one, others.shape), others):
        spreads.append(np.where(common, values, -np.inf).max(axis=1) - np.where(common, values, np.inf).min(axis=1))
        centred.append(np.where(common, values - np.where(common, values, 0).sum(axis=1, keepdims=True) / n, 0))
    x, y = centred
    with np.errstate(invalid="ignore", divide="ignore"):
        r = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return np.where(np.minimum(*spreads) < 1e-9, np.nan, np.clip(r, -1, 1))
