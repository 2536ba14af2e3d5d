"""Top-down forecasting of daily orders per city.

A single city's history is too sparse to estimate weekly or yearly seasonality. Both are estimated
from shop-wide totals, and the shop-wide forecast is then allocated across cities.
"""

from datetime import date

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    greatest,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from cartwright.functions.dates import utc_day
from cartwright.operators.joins import join_dimension
from cartwright.sources.readers import read_table
from cartwright.sources.schema import CUSTOMER, ORDERS
from cartwright.sources.scratch import materialize

# Exactly 52 weeks, so that a one-year lag falls on the same weekday.
_SEASONAL_PERIOD_DAYS = 364
_RECENT_DAYS = 56
# Floor for an order's weight in its city's long-run share. Weights have a six-month half-life.
_MIN_WEIGHT = 0.003
# Prior strengths: the number of orders at which the data and the prior carry equal weight.
_WEEKDAY_PRIOR = 5
_SEASON_PRIOR = 200
_SHARE_PRIOR = 20_000


def forecast_daily_orders(
    spark: SparkSession, data_dir: str, *, start: str = "2025-12-01", days: int = 28
) -> DataFrame:
    """Forecast each city's daily orders from ``start`` onwards, alongside the actual counts.

    The forecast uses all orders before ``start`` and no later ones. A city's share of the total
    is its recent share, shrunk towards its long-run share when there are few recent orders.
    """
    if not 1 <= days <= _SEASONAL_PERIOD_DAYS:
        raise ValueError(f"a forecast covers 1 to {_SEASONAL_PERIOD_DAYS} days")
    start_date = lit(date.fromisoformat(start))
    day_offset, count = col("ahead"), col("count")
    orders = read_table(spark, data_dir, ORDERS).select(
        "order_id",
        "customer_id",
        datediff(utc_day("order_date"), start_date).alias("ahead"),
    )
    customer_cities = read_table(spark, data_dir, CUSTOMER).select(
        "customer_id", "city"
    )
    orders_with_city = join_dimension(
        orders.filter(day_offset < days), customer_cities, "customer_id"
    )
    daily_counts = materialize(orders_with_city.groupBy("city", "ahead").count())
    history = daily_counts.filter(day_offset < 0)

    total_forecast = lit(forecast_series(_daily_totals(history), days).tolist())

    recent_orders = F.sum(when(day_offset >= -_RECENT_DAYS, count).otherwise(0))
    decayed_orders = F.sum(
        count
        * greatest(F.pow(2, day_offset / (_SEASONAL_PERIOD_DAYS / 2)), lit(_MIN_WEIGHT))
    )
    total_recent, total_decayed = history.agg(
        zeroifnull(recent_orders), zeroifnull(decayed_orders)
    ).first()
    share = (recent_orders + _SHARE_PRIOR * decayed_orders / total_decayed) / (
        total_recent + _SHARE_PRIOR
    )
    return (
        history.groupBy("city")
        .agg(share.alias("share"))
        .select("city", "share", posexplode(total_forecast).alias("ahead", "expected"))
        .join(daily_counts.filter(day_offset >= 0), ["city", "ahead"], "left")
        .select(
            "city",
            date_add(start_date, day_offset).alias("order_day"),
            zeroifnull(count).alias("actual_orders"),
            (col("share") * col("expected")).alias("forecast_orders"),
        )
    )


def forecast_series(history: np.ndarray, days: int) -> np.ndarray:
    """Forecast daily totals as recent level * weekday effect * seasonal factor.

    ``history`` must span whole weeks. The seasonal factor compares the same period in earlier
    years with the weeks preceding it, so it also captures growth. Spikes such as sale days are
    excluded from all estimates.
    """
    day_offsets = np.arange(-len(history), 0)
    non_spike = _non_spike_mask(history)
    last_year_mask = non_spike & (day_offsets >= -_SEASONAL_PERIOD_DAYS)
    weekday_totals = (
        np.bincount(day_offsets[last_year_mask] % 7, history[last_year_mask], 7)
        + _WEEKDAY_PRIOR
    )
    weekday_means = weekday_totals / np.bincount(
        day_offsets[last_year_mask] % 7, minlength=7
    )

    def estimate_level(start: int, length: int) -> float:
        window = np.arange(start, start + length)
        window = window[non_spike[window]]
        return (
            history[window].sum() / weekday_means[window % 7].sum()
            if len(window)
            else 0.0
        )

    baseline_level = seasonal_level = _SEASON_PRIOR / (days * weekday_means.mean())
    for period_start in range(
        -_SEASONAL_PERIOD_DAYS, _RECENT_DAYS - len(history) - 1, -_SEASONAL_PERIOD_DAYS
    ):
        if history[: period_start - _RECENT_DAYS + 7].any():
            baseline_level += estimate_level(period_start - _RECENT_DAYS, _RECENT_DAYS)
            seasonal_level += estimate_level(period_start, days)
    return (
        estimate_level(-_RECENT_DAYS, _RECENT_DAYS)
        * weekday_means[np.arange(days) % 7]
        * seasonal_level
        / baseline_level
    )


def _daily_totals(daily_counts: DataFrame) -> np.ndarray:
    """Collect all shop-wide daily order counts, zero-padded to whole weeks and at least a year."""
    totals = dict(daily_counts.groupBy("ahead").sum("count").collect())
    history = np.zeros(-7 * (min([-_SEASONAL_PERIOD_DAYS, *totals]) // 7))
    history[list(totals)] = list(totals.values())
    return history


def _non_spike_mask(history: np.ndarray) -> np.ndarray:
    """Flag days that are not far above the same-weekday mean of the four weeks on either side."""
    weeks = history.reshape(-1, 7)
    padded = np.pad(weeks, ((4, 4), (0, 0)), mode="reflect")
    local_mean = (sliding_window_view(padded, 9, axis=0).sum(axis=-1) - weeks) / 8
    return (weeks <= 2 * local_mean + 4 * np.sqrt(local_mean + 1)).ravel()
