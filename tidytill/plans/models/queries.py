"""Model queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidytill import schema
from tidytill.operators.regression import least_squares
from tidytill.plans.models import customers, forecast, orders, products
from tidytill.sources.tables import order_history, raw_orders, spellings


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict return probabilities for the last six months of orders, training on the rest."""
    return orders.return_risk(order_history(spark, data_dir))


def impute_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from the other order fields to impute missing values."""
    return orders.predicted_ratings(
        raw_orders(spark, data_dir), spellings(spark, data_dir)
    )


def order_value_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress order value on age, quantity, price, discount and rating within each category."""
    history = order_history(spark, data_dir)
    fits = least_squares(
        history, "net_amount", schema.NUMBER_FIELDS, by=["product_category"]
    )
    return fits.withColumnRenamed("row_count", "order_count")


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into five clusters by frequency, order value, discount use and recency."""
    return customers.behaviour_clusters(order_history(spark, data_dir))


def customer_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability for the last six months from earlier orders."""
    return customers.churn_risk(order_history(spark, data_dir))


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product name, including those with none after cleaning."""
    return products.predicted_categories(order_history(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue per category from trend and seasonality, with a three-month backtest."""
    return forecast.category_forecast(order_history(spark, data_dir))
