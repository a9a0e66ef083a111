"""Bars, risk, market state, index, correlations, alerts and forecasts against plain calculations."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from statistics import correlation, stdev

import pytest

from snapmart.operators import forecast, prices
from snapmart.plans import catalog

from tests.frames import assert_same_rows

ONE_DAY = timedelta(days=1)
BARS = "vs_currency string, id string, day date, open double, high double, low double, close double, market_cap double, total_volume double, quotes long"


@pytest.fixture(scope="module")
def quotes(spark, data_root):
    clean = catalog.clean_market_snapshot(spark, f"{data_root}/odd")
    return [r for r in clean.collect() if r.id is not None and (r.current_price or 0) > 0]


@pytest.fixture(scope="module")
def bars(spark, data_root):
    return catalog.daily_price_bars(spark, f"{data_root}/odd").collect()


def made_up_bars(spark, series, volumes=None, caps=None):
    """Bars of one currency from a list of closes per asset; None is a day without quotes."""
    rows = []
    for name, closes in series.items():
        for i, close in enumerate(closes):
            if close is not None:
                volume, cap = (table[name][i] if table else 1.0 for table in (volumes, caps))
                rows.append(("usd", name, date(2024, 1, 1) + i * ONE_DAY, close, close, close, close, cap, volume, 1))
    return spark.createDataFrame(rows, BARS)


def by_asset(bars):
    series = defaultdict(dict)
    for b in bars:
        series[b.vs_currency, b.id][b.day] = b
    return series


def returns_of(days):
    return {d: (b.close / days[d - ONE_DAY].close - 1) * 100 for d, b in days.items() if d - ONE_DAY in days}


def test_bars(quotes, bars):
    days = defaultdict(list)
    for q in quotes:
        days[q.vs_currency, q.id, q.fetched_at.astimezone(timezone.utc).date()].append(q)
    expected = []
    for key, rows in days.items():
        rows.sort(key=lambda q: (q.fetched_at, q.source_path, q.row_position))
        found = [q.current_price for q in rows]
        expected.append((*key, found[0], max(found), min(found), found[-1], rows[-1].market_cap, rows[-1].total_volume, len(rows)))
    assert_same_rows(bars, expected)


def test_risk_profile(spark, data_root, bars):
    expected = []
    for key, days in by_asset(bars).items():
        closes, moves = [days[d].close for d in sorted(days)], list(returns_of(days).values())
        fall = max((a - b) / a * 100 for i, a in enumerate(closes) for b in closes[i:])
        expected.append((*key, len(closes), len(moves), stdev(moves) if len(moves) > 1 else None, min(moves, default=None), fall))
    assert_same_rows(catalog.asset_risk_profile(spark, f"{data_root}/odd").collect(), expected)


def test_market_state_keeps_old_bars_and_ranks_ties_alike(spark):
    caps = {"a": [5.0, 0, 8.0], "b": [5.0, None, 1.0], "c": [None, None, None]}
    table = made_up_bars(spark, {"a": [1.0, None, 2.0], "b": [3.0, 4.0, None], "c": [None, 9.0, None]}, caps=caps)
    got = {(r.id, r.day.day): (r.quoted_on.day, r.age_days, r.close, r.market_cap, r.market_dominance_pct, r.cap_rank) for r in prices.daily_market_state(table).collect()}
    assert got == {
        ("a", 1): (1, 0, 1.0, 5.0, 50.0, 1), ("b", 1): (1, 0, 3.0, 5.0, 50.0, 1), ("a", 2): (1, 1, 1.0, 5.0, 100.0, 1),
        ("b", 2): (2, 0, 4.0, None, None, None), ("c", 2): (2, 0, 9.0, None, None, None),
        ("a", 3): (3, 0, 2.0, 8.0, 100.0, 1), ("b", 3): (2, 1, 4.0, None, None, None), ("c", 3): (2, 1, 9.0, None, None, None),
    }


def test_market_index(spark, data_root, bars):
    parts, index, expected = defaultdict(dict), defaultdict(lambda: 100.0), []
    for (currency, name), days in by_asset(bars).items():
        for d, move in returns_of(days).items():
            if (cap := days[d - ONE_DAY].market_cap or 0) > 0:
                parts[currency, d][name] = (cap, move)
    for (currency, d), assets in sorted(parts.items()):
        total = sum(cap for cap, _ in assets.values())
        whole = sum(cap / total * move for cap, move in assets.values())
        index[currency] *= 1 + whole / 100
        expected += [(currency, name, d, cap / total * 100, move, cap / total * move, whole, index[currency]) for name, (cap, move) in assets.items()]
    assert_same_rows(catalog.market_move_attribution(spark, f"{data_root}/odd").collect(), expected, rel=1e-7)


@pytest.mark.parametrize("group", [400, 3])
def test_correlations(spark, monkeypatch, group):
    monkeypatch.setattr(prices, "GROUP_ASSETS", group)
    series = {f"a{i}": [None if (i * 7 + d) % 11 == 0 else 50 + i + 9 * math.sin(d * (1 + i % 4)) for d in range(60)] for i in range(9)}
    series |= {"flat": [3.0] * 60, "short": [1.0, 2.0, 1.5], "double": [None if x is None else 2 * x for x in series["a1"]]}
    table = made_up_bars(spark, series)
    moves = {name: returns_of(days) for (_, name), days in by_asset(table.collect()).items()}
    expected = []
    for a in moves:
        for b in moves:
            if a < b and len(common := sorted(moves[a].keys() & moves[b].keys())) >= 20:
                x, y = [moves[a][d] for d in common], [moves[b][d] for d in common]
                expected.append(("usd", a, b, len(common), None if "flat" in (a, b) else correlation(x, y)))
    got = prices.asset_return_correlations(table).collect()
    assert_same_rows(got, expected, rel=1e-7)
    assert any(r.id_b == "double" and abs(r.correlation - 1) < 1e-9 for r in got)


def test_threshold_alerts_equal_a_plain_walk(spark, data_root, quotes):
    folder = f"{data_root}/odd"
    wanted = {}
    for t in sorted(spark.read.parquet(f"{folder}/price_thresholds.parquet").collect(), key=lambda t: t.threshold_id):
        key = (t.user_id, t.asset_id.strip().lower(), t.vs_currency, (t.direction or "").strip().lower(), t.level)
        if t.level and t.level > 0:
            known = wanted.setdefault(key, [t.threshold_id, t.created_at])
            known[1] = min(known[1], t.created_at)
    series, expected = defaultdict(list), set()
    for q in sorted(quotes, key=lambda q: (q.fetched_at, q.source_path, q.row_position)):
        series[q.vs_currency, q.id].append(q)
    for (user, asset, currency, direction, level), (number, created) in wanted.items():
        for (own, name), rows in series.items():
            if own == currency and name.lower() == asset:
                for a, b in zip(rows, rows[1:]):
                    before, now = a.current_price, b.current_price
                    if b.fetched_at > created and (before < level <= now if direction == "above" else before > level >= now):
                        expected.add((number, b.source_path, b.row_position, before, now))
    got = catalog.price_threshold_alerts(spark, folder).collect()
    assert {(r.threshold_id, r.source_path, r.row_position, r.previous_price, r.price) for r in got} == expected
    assert len(got) == len(expected) > 0


def test_forecast_beats_no_change_on_a_trend(spark):
    """Later days of made-up series that rise or fall steadily; one day is unknown."""
    series = {f"c{i}": [10 * (1 + (i - 3) / 100) ** d for d in range(60)] for i in range(7)}
    series["c1"][30] = None
    got = forecast.price_forecasts(made_up_bars(spark, series)).toPandas()
    assert got.day.min() > date(2024, 2, 16) and set(got.id) == set(series)
    known = got.dropna(subset=["close"])
    assert known.error_pct.mean() < 0.3 * known.unchanged_error_pct.mean()
    assert len(got) - len(known) == 7
    assert forecast.price_forecasts(made_up_bars(spark, {"x": [1.0]})).count() == 0
    assert forecast.price_forecasts(made_up_bars(spark, series).limit(0)).count() == 0
