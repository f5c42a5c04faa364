"""Market basket analysis of products that a customer buys on the same day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.operators.cooccurrence import count_cooccurrences
from tidytill.operators.joins import lookup_join
from tidytill.reports.selection import filter_purchases
from tidytill.sources.tables import checkpoint, checkpoint_with_size

MIN_BASKETS = 2


def bought_together(
    orders: DataFrame, catalog: DataFrame, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Return catalog product pairs that co-occur in at least `min_baskets` baskets, with confidence and lift.

    A basket is the set of products that one customer bought on one day. It holds distinct product
    codes, so its size is bounded by the catalog size regardless of the number of orders.
    """
    product_names = catalog.selectExpr("product_name AS product").dropna().distinct()
    product_codes = checkpoint_with_size(
        product_names.withColumn("code", F.monotonically_increasing_id())
    )
    baskets = checkpoint(
        lookup_join(filter_purchases(orders), product_codes, ["product"], "inner")
        .select("customer_id", "order_date", "code")
        .distinct()
        .groupBy("customer_id", "order_date")
        .agg(F.sort_array(F.collect_list("code")).alias("codes"))
        .select("codes")
    )
    support = (
        baskets.selectExpr("explode(codes) AS code")
        .groupBy("code")
        .count()
        .join(product_codes.rows, "code")
    )

    def alias_support(side: str) -> DataFrame:
        return support.selectExpr(
            f"code AS item_{side}", f"struct(product, count AS baskets) AS {side}"
        )

    return (
        count_cooccurrences(baskets, "codes")
        .filter(f"together >= {min_baskets}")
        .join(alias_support("a"), "item_a")
        .join(alias_support("b"), "item_b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "together")
        .selectExpr(
            "a.product AS product_a",
            "b.product AS product_b",
            "together AS num_baskets",
            "together / a.baskets AS confidence_a",
            "together / b.baskets AS confidence_b",
            f"together * {baskets.count()}D / (CAST(a.baskets AS DOUBLE) * b.baskets) AS lift",
        )
    )
