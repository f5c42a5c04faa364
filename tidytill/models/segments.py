"""Customer segmentation by recency, frequency and spend (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.functions.draws import DEFAULT_SEED
from tidytill.functions.money import money_total
from tidytill.session import run_concurrently
from tidytill.sources.tables import checkpoint

NUM_SEGMENTS = 5

_FEATURE_COLUMNS = ("recency_days", "frequency", "total_spend")
_SCALED_COLUMNS = ("x", "y", "z")
_POINTS_PER_TASK = 500_000
_NUM_RESTARTS = 4


def _standardize_features(profiles: DataFrame) -> DataFrame:
    """Add `_SCALED_COLUMNS`: the log-transformed features, scaled to zero mean and unit variance."""
    log_exprs = [
        f"ln(1 + greatest(double({feature}), 0))" for feature in _FEATURE_COLUMNS
    ]
    bounds = profiles.selectExpr(
        *(
            f"{agg_func}({log_expr})"
            for log_expr in log_exprs
            for agg_func in ("min", "max")
        )
    ).first()
    # Min-max scale to [0, 1] first, so that a very small variance is not lost to rounding.
    normalized = {
        column: f"(({log_expr} - {low}D) / {high - low}D)"
        for column, log_expr, low, high in zip(
            _SCALED_COLUMNS, log_exprs, bounds[::2], bounds[1::2]
        )
        if low != high
    }
    moments = (
        money_total(f"pow({value}, {power})")
        for value in normalized.values()
        for power in (1, 2)
    )
    count, *sums = profiles.agg(F.count("*"), *moments).first()
    standardized = dict.fromkeys(_SCALED_COLUMNS, F.lit(0.0))
    for (column, value), total, sum_squares in zip(
        normalized.items(), sums[::2], sums[1::2]
    ):
        mean = total / count
        standardized[column] = F.expr(
            f"({value} - {mean}D) / sqrt({sum_squares / count - mean**2}D)"
        )
    return profiles.withColumns(standardized)


def _fit_centroids(
    points: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    """Fit k-means on the distinct points, refine the best of several coarse runs, and return the sorted centroids.

    The points are partitioned and sorted deterministically, because initialisation depends on row order.
    """
    weighted_points = checkpoint(
        points.groupBy(*_SCALED_COLUMNS)
        .agg(F.expr("count(*) AS weight"))
        .repartition(points.count() // _POINTS_PER_TASK + 1, *_SCALED_COLUMNS)
        .sortWithinPartitions(*_SCALED_COLUMNS)
        .select("weight", array_to_vector(F.array(*_SCALED_COLUMNS)).alias("features"))
    )
    if weighted_points.isEmpty():
        return [[0.0] * len(_SCALED_COLUMNS)]

    def fit(run: int, tolerance: float) -> KMeansModel:
        # The default block solver fails if there are fewer distinct points than segments.
        k_means = KMeans(
            k=num_segments,
            seed=seed + run,
            weightCol="weight",
            maxIter=60,
            tol=tolerance,
            solver="row",
        )
        return k_means.fit(weighted_points)

    coarse_models = run_concurrently(
        points.sparkSession, *(partial(fit, run, 0.01) for run in range(_NUM_RESTARTS))
    )
    best_run = min(
        range(_NUM_RESTARTS),
        key=lambda run: float(f"{coarse_models[run].summary.trainingCost:.8g}"),
    )
    return sorted(
        [round(float(value), 10) for value in centroid]
        for centroid in fit(best_run, 1e-9).clusterCenters()
    )


def segment_customers(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each `buying_profiles` row the `segment` of its nearest centroid; segment 0 has the most recent buyers."""
    points = _standardize_features(checkpoint(profiles))
    distances = F.array(
        *(
            F.expr(
                " + ".join(
                    f"pow({column} - ({value}D), 2)"
                    for column, value in zip(_SCALED_COLUMNS, centroid)
                )
            )
            for centroid in _fit_centroids(points, num_segments, seed)
        )
    )
    nearest_segment = (F.array_position(distances, F.array_min(distances)) - 1).cast(
        "int"
    )
    return points.select(
        "customer_id",
        "recency_days",
        "frequency",
        F.col("total_spend").cast("double"),
        nearest_segment.alias("segment"),
    )


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and centroid in the original units (days, orders and spend)."""
    centroid = (
        F.expr(f"round(expm1(avg(ln(1 + greatest({feature}, 0)))), 1) AS {feature}")
        for feature in _FEATURE_COLUMNS
    )
    return segmented.groupBy("segment").agg(F.expr("count(*) AS customers"), *centroid)
