"""Product recommendations based on purchases by customers with the same preferred category.

A customer's preferred category (`taste`) is the one in which they bought the most distinct products. A product's
score is its purchase rate among customers with that preference, smoothed toward its global purchase rate.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidytill.operators.joins import lookup_join
from tidytill.operators.rows import first_per_key, top_per_group
from tidytill.operators.summaries import merge_single_row_summaries
from tidytill.reports.enrichment import deduplicate_catalog
from tidytill.reports.selection import date_literal, filter_purchases
from tidytill.sources.tables import checkpoint, checkpoint_with_size, stage

NUM_RECOMMENDATIONS = 5

# Smoothing strength: the global purchase rate acts as a prior with the weight of this many customers.
_PRIOR_CUSTOMERS = 30

# Grouping by customer barely reduces the row count, so a task holds nearly all of its input in memory.
_ROWS_PER_TASK = 300_000


def _repartition_by_keys(df: DataFrame, num_rows: int, *keys: str) -> DataFrame:
    """Repartition by `keys` into enough partitions for `num_rows` rows, with at least one per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(num_cores, math.ceil(num_rows / _ROWS_PER_TASK)), *keys)


def _copartitioned_join(
    left: DataFrame, right: DataFrame, num_rows: int, *keys: str
) -> DataFrame:
    return _repartition_by_keys(left, num_rows, *keys).join(
        _repartition_by_keys(right, num_rows, *keys), list(keys)
    )


class Recommender:
    """Recommender trained on purchases of catalogue products before `cutoff` and evaluated on later purchases."""

    def __init__(
        self,
        orders: DataFrame,
        catalog: DataFrame,
        cutoff: date | None,
        top_k: int = NUM_RECOMMENDATIONS,
    ):
        self.picks = top_k
        product_categories = deduplicate_catalog(catalog).selectExpr(
            "product", "concat('likes ', coalesce(category, '')) AS taste"
        )
        matched = lookup_join(
            filter_purchases(orders),
            checkpoint_with_size(product_categories),
            ["product"],
            "inner",
        )
        purchases = stage(
            _repartition_by_keys(matched, orders.count(), "customer_id", "product")
            .groupBy("customer_id", "product", "taste")
            .agg((F.min("order_date") < date_literal(cutoff)).alias("is_earlier"))
        )
        self.num_bought = purchases.count()
        self.owned = purchases.filter("is_earlier").select("customer_id", "product")
        self.bought_later = purchases.filter("NOT is_earlier").select(
            "customer_id", "product"
        )
        category_counts = (
            _repartition_by_keys(
                purchases.filter("is_earlier"), self.num_bought, "customer_id"
            )
            .groupBy("customer_id", "taste")
            .count()
            .withColumn(
                "num_owned", F.sum("count").over(Window.partitionBy("customer_id"))
            )
        )
        preference_order = [
            F.desc("count"),
            F.xxhash64("customer_id", "taste"),
            "taste",
        ]
        self.customers = checkpoint(
            first_per_key(category_counts, ["customer_id"], preference_order).drop(
                "count"
            )
        )
        self.num_customers = self.customers.count()
        self.charts = checkpoint_with_size(self._charts())

    def _charts(self) -> DataFrame:
        """Rank products per preferred category and globally ('everyone'). The catalogue size bounds each ranking."""
        cohort = F.expr("explode(array(taste, 'everyone'))")
        cohort_sizes = (
            self.customers.withColumn("chart", cohort)
            .groupBy("chart")
            .agg(F.expr("count(*) AS customers"))
        )
        cohort_purchases = _copartitioned_join(
            self.owned, self.customers, self.num_bought, "customer_id"
        ).withColumn("chart", cohort)
        buyer_counts = cohort_purchases.groupBy("chart", "product").agg(
            F.expr("count(*) AS buyers")
        )
        global_rate = "max(IF(chart = 'everyone', buyers / customers, NULL)) OVER (PARTITION BY product)"
        score = f"(buyers + {_PRIOR_CUSTOMERS} * {global_rate}) / (customers + {_PRIOR_CUSTOMERS})"
        return (
            buyer_counts.join(cohort_sizes, "chart")
            .selectExpr("chart", "product", f"{score} AS score")
            .withColumn(
                "place",
                F.row_number().over(
                    Window.partitionBy("chart").orderBy(F.desc("score"), "product")
                ),
            )
        )

    def _best_unowned(self, *cohort_exprs: str) -> DataFrame:
        """Return each customer's top unpurchased products from the rankings selected by the SQL `cohort_exprs`.

        A customer with n purchased products needs only the top n + `self.picks` of each ranking, so the number
        of candidates scales with purchases rather than with customers times products.
        """
        candidate_ranks = self.customers.withColumn(
            "chart", F.explode(F.array(*map(F.expr, cohort_exprs)))
        ).selectExpr(
            "customer_id",
            "chart",
            f"explode(sequence(1, int(num_owned) + {self.picks})) AS place",
        )
        candidates = lookup_join(
            candidate_ranks, self.charts, ["chart", "place"], "inner"
        ).drop("chart", "place")
        num_rows = self.num_bought + len(cohort_exprs) * (
            self.num_bought + self.picks * self.num_customers
        )
        # Purchased products are unioned in with a null score, which excludes them from the candidates.
        unpurchased = (
            _repartition_by_keys(
                candidates.unionByName(self.owned, allowMissingColumns=True),
                num_rows,
                "customer_id",
            )
            .groupBy("customer_id", "product")
            .agg(F.expr("IF(count(score) = count(*), max(score), NULL) AS score"))
            .filter("score IS NOT NULL")
        )
        top_products = top_per_group(
            unpurchased,
            ["customer_id"],
            [F.desc("score"), "product"],
            self.picks,
            "pick_rank",
        )
        return top_products.select("customer_id", "pick_rank", "product", "score")

    def recommend(self) -> DataFrame:
        """Return up to `self.picks` products per customer, ranked by the higher of the cohort and global scores."""
        return self._best_unowned("taste", "'everyone'")

    def evaluate(self, recommendations: DataFrame) -> dict[str, float]:
        """Return the hit rates of the recommendations and of a best-seller baseline.

        The hit rate is the fraction of customers who bought one of their recommendations, among those who bought
        any recommendable product in the held-out period.
        """
        ground_truth = lookup_join(self.bought_later, self.charts, ["product"], "semi")
        num_rows = self.num_bought + self.picks * self.num_customers

        def count_customers(df: DataFrame, alias: str) -> DataFrame:
            return _repartition_by_keys(
                df, self.num_customers, "customer_id"
            ).selectExpr(f"count(DISTINCT customer_id) AS {alias}")

        def count_hits(predictions: DataFrame, alias: str) -> DataFrame:
            return count_customers(
                _copartitioned_join(
                    ground_truth, predictions, num_rows, "customer_id", "product"
                ),
                alias,
            )

        counts = merge_single_row_summaries(
            count_customers(ground_truth, "buyers"),
            count_hits(recommendations, "model"),
            count_hits(self._best_unowned("'everyone'"), "popular"),
        )
        rates = (
            "try_divide(model, buyers) AS hit_rate",
            "try_divide(popular, buyers) AS best_seller_hit_rate",
        )
        return counts.selectExpr("buyers", *rates).first().asDict()
