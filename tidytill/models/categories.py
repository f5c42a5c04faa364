"""Predict a product's category from its name.

Each character n-gram votes for the categories of the training names that contain it. The vote weight rises
steeply with the n-gram's category purity, so the product type outweighs brands, attributes and pasted notes.
Using n-grams rather than whole words makes the classifier robust to misspellings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidytill.operators.joins import lookup_join
from tidytill.operators.ranking import rank_rows
from tidytill.operators.rows import first_per_key
from tidytill.reports.enrichment import deduplicate_catalog
from tidytill.reports.products import orders_per_product
from tidytill.sources.tables import checkpoint, checkpoint_with_size

HOLD_OUT_EVERY = 5

_NGRAM_LENGTH = 4
_VOTE_EXPONENT = 4
_VOTE_SCALE = 1000


def _extract_char_ngrams(df: DataFrame, key: str) -> DataFrame:
    """Return (key, run) for each distinct character n-gram in the space-padded words of a row's `product`."""
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("product"), F.lit(r"([\p{L}\p{N}]+)"))
    )
    starts = f"sequence(1, greatest(length(word) + 3 - {_NGRAM_LENGTH}, 1))"
    ngrams = f"transform(words, word -> transform({starts}, i -> substr(concat(' ', word, ' '), i, {_NGRAM_LENGTH})))"
    return df.withColumn("words", words).selectExpr(
        key, f"explode(array_distinct(flatten({ngrams}))) AS run"
    )


def classify(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Train on (product, category) rows and add a `predicted_category` for each `product` in `df`."""
    purity = F.col("count") / (F.sum("count").over(Window.partitionBy("run")) + 1)
    ngram_weights = checkpoint_with_size(
        _extract_char_ngrams(train_df, "category")
        .groupBy("run", "category")
        .count()
        .select(
            "run",
            "category",
            F.floor(F.pow(purity, _VOTE_EXPONENT) * _VOTE_SCALE).alias("vote"),
        )
        .filter("vote > 0")
    )
    majority_class = (
        train_df.groupBy("category")
        .count()
        .orderBy(F.desc("count"), "category")
        .limit(1)
        .select("category")
    )

    indexed = checkpoint(df.withColumn("text_no", F.monotonically_increasing_id()))
    votes = lookup_join(
        _extract_char_ngrams(indexed, "text_no"), ngram_weights, ["run"], "inner"
    )
    category_scores = votes.groupBy("text_no", "category").agg(
        F.sum("vote").alias("votes")
    )
    top_categories = first_per_key(
        category_scores, ["text_no"], [F.desc("votes"), "category"]
    )
    return indexed.join(top_categories, "text_no", "left").select(
        *df.columns,
        F.coalesce("category", majority_class.scalar()).alias("predicted_category"),
    )


def predict_categories(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Predict categories for ordered products with no catalog label and for held-out catalog products."""
    labelled = deduplicate_catalog(catalog.filter("category IS NOT NULL")).select(
        "product", "category"
    )
    labelled = checkpoint(rank_rows(labelled, ["product"], "position"))
    is_held_out = F.col("position") % HOLD_OUT_EVERY == 0
    inference_df = (
        labelled.join(orders_per_product(orders), "product", "full")
        .filter(F.col("position").isNull() | is_held_out)
        .selectExpr(
            "product",
            "IF(position IS NULL, 'unlabelled', 'held_out') AS row_role",
            "coalesce(num_rows, 0) AS num_rows",
            "category AS true_category",
        )
    )
    return classify(inference_df, labelled.filter(~is_held_out))


def evaluate(predictions: DataFrame) -> dict[str, float]:
    """Return the number of held-out products and the classification accuracy on them."""
    metrics = predictions.selectExpr(
        "count(true_category) AS held_out",
        "avg(int(predicted_category = true_category)) AS accuracy",
    )
    return metrics.first().asDict()
