"""Monthly revenue forecasting per category.

Individual categories are too noisy to estimate their own seasonality. Trend and seasonality are therefore
estimated from total shop revenue, and each category keeps its share of the last twelve months. A single
mistyped amount can exceed a category's entire monthly revenue, so such spikes are capped first.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidytill.functions.dates import year_month
from tidytill.functions.money import money_sum, money_total, safe_ratio
from tidytill.operators.summaries import union_by_name
from tidytill.reports.enrichment import categorize_orders
from tidytill.reports.selection import filter_completed, filter_dated
from tidytill.sources.tables import checkpoint

HORIZON = 3

_MONTHS_PER_YEAR = 12
_MAX_SPIKE_RATIO = 1.25

# Each seasonal index has only one observation per year, so growth factors are damped slightly toward 1.
_DAMPING = 0.9


def _trim_inactive_history(history: np.ndarray) -> np.ndarray:
    """Return the months after the last full year without revenue, to ignore outlier dates such as 1970-01-01."""
    active_months = np.flatnonzero(history)
    period_starts = active_months[
        np.diff(active_months, prepend=-np.inf) > _MONTHS_PER_YEAR
    ]
    return history[period_starts[-1] :] if len(period_starts) else history[:0]


def growth_factors(history: np.ndarray, horizon: int) -> list[float]:
    """Forecast the next `horizon` months of a monthly series as multiples of its trailing twelve-month mean.

    The trend is the mean year-over-year change, which is unaffected by seasonality. A month's seasonal index
    is the ratio of actual to trend values for the same month in earlier years.
    """
    history = _trim_inactive_history(history)
    year_total = history[-_MONTHS_PER_YEAR:].sum()
    if year_total <= 0:
        return [1.0] * horizon
    num_months = len(history)
    num_recent = min(len(history), _MONTHS_PER_YEAR)
    slope = (
        (history[_MONTHS_PER_YEAR:] - history[:-_MONTHS_PER_YEAR]).mean()
        / _MONTHS_PER_YEAR
        if num_months > _MONTHS_PER_YEAR
        else 0.0
    )
    level = year_total / num_recent
    trend = np.maximum(
        level
        + slope
        * (np.arange(num_months + horizon) - (num_months - (num_recent + 1) / 2)),
        level / 10,
    )
    factors = []
    for month in range(num_months, num_months + horizon):
        same_month = np.arange(month % _MONTHS_PER_YEAR, num_months, _MONTHS_PER_YEAR)
        seasonal_index = (
            history[same_month].sum() / trend[same_month].sum()
            if len(same_month)
            else 1.0
        )
        factors.append(
            float(
                max(trend[month] * seasonal_index, 0.0) * _MONTHS_PER_YEAR / year_total
            )
        )
    return factors


def _cap_spikes(monthly: DataFrame) -> DataFrame:
    """Add `capped`: revenue capped slightly above the value expected from the other categories in that month."""
    other_revenue = F.sum("revenue").over(Window.partitionBy("month")) - F.col(
        "revenue"
    )
    median_ratio = F.median(safe_ratio("revenue", "others")).over(
        Window.partitionBy("category")
    )
    capped = F.least(
        F.col("revenue").cast("double"),
        _MAX_SPIKE_RATIO * median_ratio * F.col("others"),
    )
    return monthly.withColumn(
        "others", F.when(other_revenue > 0, other_revenue.cast("double"))
    ).withColumn("capped", capped)


def _forecast_from_origin(monthly: DataFrame, origin: int, horizon: int) -> DataFrame:
    """Forecast the `horizon` months after `origin` for each category, using only data up to and including `origin`."""
    history = _cap_spikes(monthly.filter(F.col("month") <= origin))
    monthly_totals = dict(history.groupBy("month").agg(money_total("capped")).collect())
    history_months = range(min(monthly_totals, default=origin), origin + 1)
    factors = growth_factors(
        np.array([monthly_totals.get(month, 0.0) for month in history_months]), horizon
    )
    last_year = (
        history.filter(F.col("month") > origin - _MONTHS_PER_YEAR)
        .groupBy("category")
        .agg(
            money_total("capped").alias("capped"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )
    categories = (
        monthly.select("category")
        .distinct()
        .join(last_year, "category", "left")
        .fillna(0.0)
    )
    return categories.select(
        "*", F.posexplode(F.lit(factors)).alias("step", "factor")
    ).select(
        "category",
        (F.col("step") + origin + 1).alias("month"),
        F.greatest(
            F.col("capped") / _MONTHS_PER_YEAR * F.pow("factor", _DAMPING), F.lit(0.0)
        ).alias("forecast_revenue"),
        (F.col("revenue") / _MONTHS_PER_YEAR).alias("baseline_revenue"),
    )


def forecast_revenue(
    orders: DataFrame, catalog: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Backtest the last `horizon` months and forecast the next `horizon` months for each category.

    Returns `actual_revenue`, `forecast_revenue` and `baseline_revenue` (the trailing twelve-month mean).
    """
    monthly = checkpoint(
        categorize_orders(filter_dated(filter_completed(orders)), catalog)
        .groupBy(
            "category",
            F.expr(
                f"year(order_date) * {_MONTHS_PER_YEAR} + month(order_date) - 1"
            ).alias("month"),
        )
        .agg(money_sum(times="listings").alias("revenue"))
    )
    (latest_month,) = monthly.selectExpr("coalesce(max(month), 0)").first()
    forecasts = union_by_name(
        _forecast_from_origin(monthly, origin, horizon)
        for origin in (latest_month - horizon, latest_month)
    )
    return forecasts.join(monthly, ["category", "month"], "left").select(
        "category",
        year_month(
            F.expr(
                f"make_date(month DIV {_MONTHS_PER_YEAR}, month % {_MONTHS_PER_YEAR} + 1, 1)"
            )
        ).alias("order_year_month"),
        F.when(
            F.col("month") <= latest_month, F.expr("double(coalesce(revenue, 0))")
        ).alias("actual_revenue"),
        "forecast_revenue",
        "baseline_revenue",
    )


def evaluate(forecasts: DataFrame) -> dict[str, float]:
    """Return the total absolute error of the model and of the twelve-month mean baseline on the held-out months."""
    errors = forecasts.selectExpr(
        "sum(abs(forecast_revenue - actual_revenue)) AS model_error",
        "sum(abs(baseline_revenue - actual_revenue)) AS baseline_error",
    )
    return errors.first().asDict()
