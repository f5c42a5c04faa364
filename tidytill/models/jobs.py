"""Jobs that train a model, log its evaluation metrics on held-out data, and return its predictions."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidytill.models import amounts, categories, churn, completion, forecast, segments
from tidytill.models.recommendations import NUM_RECOMMENDATIONS, Recommender
from tidytill.reports.customers import buying_profiles
from tidytill.reports.selection import recency_cutoff
from tidytill.shop import Shop
from tidytill.sources.tables import checkpoint

log = logging.getLogger(__name__)


def _log_evaluation(
    model_name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], dict[str, float]],
) -> DataFrame:
    predictions = checkpoint(predictions)
    log.info("%s, on held-out data: %s", model_name, evaluate(predictions))
    return predictions


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each past buyer's probability of completing no order in the next 90 days.

    Predictions are made as of 90 days before the latest order date, using only earlier orders, so `churned` holds
    the actual outcome. Logs the ROC AUC of the model and of a baseline that ranks by inactivity alone.
    """
    shop = Shop(spark, data_dir)
    predictions = churn.predict_churn(
        shop.unfilled_orders, recency_cutoff(shop.latest_date)
    )
    return _log_evaluation("Churn", predictions, churn.evaluate).drop("days_inactive")


def order_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each open order's completion probability, for weighting pending revenue.

    The model is trained on settled orders from before the last 90 days. Orders from the last 90 days are also
    scored, and the settled ones are used for the logged calibration and ROC AUC.
    """
    shop = Shop(spark, data_dir)
    predictions = completion.predict_completion(
        shop.unfilled_orders, shop.catalog, recency_cutoff(shop.latest_date)
    )
    return _log_evaluation("Order completion", predictions, completion.evaluate)


def learned_amount_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing amounts from the product's price and the customer's typical order size.

    Known amounts from the last 90 days are held out and also predicted; `row_role` distinguishes them from imputed
    rows. Logs the held-out mean absolute error of the model and of the product median baseline.
    """
    shop = Shop(spark, data_dir)
    predictions = amounts.predict_amounts(
        shop.unfilled_orders, shop.catalog, recency_cutoff(shop.latest_date)
    )
    return _log_evaluation("Order amounts", predictions, amounts.evaluate).drop(
        "median_amount"
    )


def customer_segments(
    spark: SparkSession, data_dir: str, count: int = segments.NUM_SEGMENTS
) -> DataFrame:
    """Cluster buyers into `count` segments that can be targeted separately.

    Runs k-means on log-transformed, standardised recency, frequency and spend. Segment 0 has the most
    recent buyers. Logs each segment's size and centroid.
    """
    orders, latest_date, _ = Shop(spark, data_dir).tallied_orders()
    profiles = buying_profiles(orders, latest_date)
    segmented = segments.segment_customers(profiles, count)
    for segment in sorted(segments.describe_segments(segmented).collect()):
        log.info("Customer segment: %s", segment.asDict())
    return segmented


def product_recommendations(
    spark: SparkSession, data_dir: str, picks: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend products to each past buyer, based on purchases by customers with the same preferred category.

    Returns up to `picks` products that are new to the customer, ranked by score. The last 90 days are held out
    to log the hit rate of the model and of a best-seller baseline.
    """
    shop = Shop(spark, data_dir)
    recommender = Recommender(
        shop.unfilled_orders, shop.catalog, recency_cutoff(shop.latest_date), picks
    )
    return _log_evaluation(
        "Recommendations", recommender.recommend(), recommender.evaluate
    )


def category_revenue_forecast(
    spark: SparkSession, data_dir: str, horizon: int = forecast.HORIZON
) -> DataFrame:
    """Forecast each category's completed revenue `horizon` months ahead, for purchasing and budgeting.

    The last `horizon` months are also backtested and returned with their actual revenue.
    Logs the backtest error of the model and of a twelve-month mean baseline.
    """
    shop = Shop(spark, data_dir)
    forecasts = forecast.forecast_revenue(shop.orders, shop.catalog, horizon)
    return _log_evaluation("Revenue forecast", forecasts, forecast.evaluate).drop(
        "baseline_revenue"
    )


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the missing categories of ordered products from the product name alone.

    Every fifth labelled catalogue name is held out, predicted and returned with its `true_category`. Logs the
    accuracy on the held-out names.
    """
    shop = Shop(spark, data_dir)
    predictions = categories.predict_categories(shop.unfilled_orders, shop.catalog)
    return _log_evaluation("Product categories", predictions, categories.evaluate)
