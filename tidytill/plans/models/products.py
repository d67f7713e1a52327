"""Product category classification from product names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.operators.classification import predict_labels
from tidytill.operators.typical import typical_values
from tidytill.runtime.workspace import checkpoint


def predicted_categories(orders: DataFrame) -> DataFrame:
    """Return each product name's most frequent category and the one predicted from its words.

    ``role`` is ``unlabelled`` if no order has a category for the product, ``test`` if the name's
    length is a multiple of five (the holdout set), and ``train`` otherwise.
    """
    products = checkpoint(
        typical_values(orders, ["product_name"], modes=["product_category"]).selectExpr(
            "product_name",
            "product_category AS known_category",
            """CASE WHEN product_category IS NULL THEN 'unlabelled'
                    WHEN length(product_name) % 5 = 0 THEN 'test'
                    ELSE 'train' END AS role""",
        )
    )
    examples = products.withColumn(
        "taught", F.expr("if(role = 'train', known_category, NULL)")
    )
    return predict_labels(
        examples, "product_name", "taught", "predicted_category"
    ).drop("taught")
