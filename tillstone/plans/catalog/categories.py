"""Text-based classification of products into categories."""

from pyspark.sql import DataFrame, SparkSession

from tillstone.search.classifier import predict_leave_one_out
from tillstone.sources.tables import read_table


def learn_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category by leave-one-out text classification to flag miscategorized products."""
    predictions = predict_leave_one_out(
        read_table(spark, data_dir, "products"), "category"
    )
    return predictions.selectExpr(
        "id",
        "label AS category",
        "predicted AS predicted_category",
        "confidence",
        "predicted = label AS agrees",
    )
