"""Forecasts of the next day's closing price from an asset's recent moves."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.operators.history import ASSET_KEY
from snapmart.operators.prices import by_day, of_day_before

#: Single days whose moves are features, and the days of the longer mean.
LAGS, MEAN_DAYS = 3, 7
#: Logarithmic moves beyond this bound count as this bound, so that faulty quotes don't rule the fit.
MOST = 0.5
FEATURES = [*(f"move_{i}" for i in range(LAGS)), "mean_move", "cap_move"]


def bounded(move: Column) -> Column:
    return F.when(move.isNotNull(), F.greatest(F.least(move, F.lit(MOST)), F.lit(-MOST)))


def lagged_features(bars: DataFrame) -> DataFrame:
    """Per asset and day the moves known at its close, the close, and the next day's close (NULL if unknown).

    A move that a gap hides counts as none.
    """
    cap = F.when((F.col("market_cap") > 0) & (of_day_before("market_cap") > 0), F.log(F.col("market_cap") / of_day_before("market_cap")))
    moves = bars.withColumns({"move_0": bounded(F.log(F.col("close") / of_day_before("close"))), "cap_move": bounded(cap)}).na.fill(0.0, ["move_0", "cap_move"])
    week = Window.partitionBy(*ASSET_KEY).orderBy(F.unix_date("day")).rangeBetween(1 - MEAN_DAYS, 0)
    past = Window.partitionBy(*ASSET_KEY).orderBy(F.unix_date("day"))
    lags = {f"move_{i}": F.coalesce(F.sum("move_0").over(past.rangeBetween(-i, -i)), F.lit(0.0)) for i in range(1, LAGS)}
    following = F.when(F.lead("day").over(by_day()) == F.date_add("day", 1), F.lead("close").over(by_day()))
    return moves.withColumns({**lags, "mean_move": F.avg("move_0").over(week), "next_close": following}).select(
        *ASSET_KEY, "day", "close", "next_close", *FEATURES
    )


def price_forecasts(bars: DataFrame, trained_share: float = 0.8) -> DataFrame:
    """Forecast closes for the days after the training period, beside the real ones where known.

    One linear model for all assets predicts the logarithmic move to the next day. It is
    fitted on the first ``trained_share`` of the time span only, by sums that Spark adds
    up over all rows, so the errors of later days are honest. ``error_pct`` is the
    forecast's error, ``unchanged_error_pct`` that of expecting no change. Without two
    days in a row in the training period there are no forecasts.
    """
    rows = lagged_features(bars).withColumn("move", bounded(F.log(F.col("next_close") / F.col("close"))))
    first, last = bars.agg(F.min(F.unix_date("day")), F.max(F.unix_date("day"))).first()
    end = 0 if first is None else first + round((last - first) * trained_share)
    # The move to the last training day must be known by then.
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    known = table.where((F.unix_date("day") < end) & F.col("move").isNotNull())
    later = table.where(F.unix_date("day") >= end)
    if known.isEmpty():
        later, predicted = later.limit(0), F.lit(0.0)
    else:
        later = LinearRegression(labelCol="move", predictionCol="predicted", regParam=1e-6, solver="normal").fit(known).transform(later)
        predicted = F.col("predicted")
    forecast = F.col("close") * F.exp(predicted)
    return later.select(
        *ASSET_KEY, F.date_add("day", 1).alias("day"), F.col("close").alias("previous_close"), forecast.alias("forecast_close"),
        F.col("next_close").alias("close"), (F.abs(forecast / F.col("next_close") - 1) * 100).alias("error_pct"),
        (F.abs(F.col("close") / F.col("next_close") - 1) * 100).alias("unchanged_error_pct"),
    )
