"""What customers will spend next, with a backtest of the forecast.

Customers who buy about equally often form a level. What the middle customer of
a level went on to spend in earlier periods is the forecast for the level now:
the single value with the smallest mean absolute error.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.operators.models import customer_days

#: Days added to a customer's history, so that a first purchase yesterday is no daily habit.
SETTLING_DAYS = 90


def _levels(days: DataFrame, as_of: datetime.date, horizon_days: int) -> DataFrame:
    """Per customer known on ``as_of``: spend per horizon and the level of
    purchases per horizon, in steps of a factor 1.4."""
    horizons = (F.datediff(F.lit(as_of), F.min(S.DATE)) + SETTLING_DAYS) / horizon_days
    known = days.filter(F.col(S.DATE) <= F.lit(as_of)).groupBy(S.CUSTOMER)
    return known.agg(
        F.greatest(F.sum("__spend").cast("double") / horizons, F.lit(0.0)).alias("usual"),
        F.floor(2 * F.log2(F.sum("__n") / horizons + 0.1)).cast("int").alias("level"),
    )


def _spent_after(days: DataFrame, as_of: datetime.date, horizon_days: int) -> DataFrame:
    """Per customer with a purchase in the horizon after ``as_of``: revenue in it."""
    until = as_of + datetime.timedelta(days=horizon_days)
    later = days.filter((F.col(S.DATE) > F.lit(as_of)) & (F.col(S.DATE) <= F.lit(until)))
    return later.groupBy(S.CUSTOMER).agg(F.sum("__spend").cast(S.SUM_MONEY).alias("revenue"))


def forecast_revenue(days: DataFrame, as_of: datetime.date, horizon_days: int = 180, periods: int = 3) -> DataFrame:
    """Per customer known on ``as_of`` the revenue expected in the horizon after
    it, learned from up to ``periods`` earlier horizons of all customers.

    Levels that no earlier period had are expected to go on as usual."""
    days = days.filter(F.col(S.DATE) <= F.lit(as_of))  # nothing later may be learned from
    earlier = []
    for period in range(1, periods + 1):
        start = as_of - datetime.timedelta(days=horizon_days * period)
        outcome = _spent_after(days, start, horizon_days)
        earlier.append(_levels(days, start, horizon_days).join(outcome, S.CUSTOMER, "left").fillna(0, ["revenue"]))
    outcome = F.percentile_approx(F.col("revenue").cast("double"), 0.5, 1000)
    typical = reduce(DataFrame.unionAll, earlier).groupBy("level").agg(F.greatest(outcome, F.lit(0.0)).alias("typical"))
    now = _levels(days, as_of, horizon_days)
    # One row per factor 1.4 in purchases: a few dozen.
    return now.join(F.broadcast(typical), "level", "left").select(S.CUSTOMER, F.coalesce("typical", "usual").alias("expected"))


def customer_value_forecast(clean: DataFrame, horizon_days: int = 180) -> DataFrame:
    """Per customer the revenue predicted for the next ``horizon_days``, and for
    the last ones both what the same method would have predicted before them
    and what was spent. The backtest is null for customers who were new then."""
    days = customer_days(clean)
    latest = days.agg(F.max(S.DATE)).first()[0]
    if latest is None:
        schema = f"{S.CUSTOMER} string, predicted_revenue double, backtest_revenue double, actual_revenue decimal(20,2)"
        return clean.sparkSession.createDataFrame([], schema)
    before = latest - datetime.timedelta(days=horizon_days)
    predicted = forecast_revenue(days, latest, horizon_days).withColumnRenamed("expected", "predicted_revenue")
    backtest = forecast_revenue(days, before, horizon_days).withColumnRenamed("expected", "backtest_revenue")
    actual = _spent_after(days, before, horizon_days)
    return predicted.join(backtest, S.CUSTOMER, "left").join(actual, S.CUSTOMER, "left").select(
        S.CUSTOMER, "predicted_revenue", "backtest_revenue", F.coalesce("revenue", F.lit(0)).cast(S.SUM_MONEY).alias("actual_revenue")
    )
