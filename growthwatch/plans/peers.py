"""Peer analysis jobs: company segmentation and anomaly scoring."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.functions.arrays import array_mean
from growthwatch.functions.growth import ALERT
from growthwatch.functions.money import money_sum
from growthwatch.metrics import HEADCOUNT, METRICS
from growthwatch.operators.totals import monthly_series
from growthwatch.plans.office import DataContext
from growthwatch.settings import DEFAULT_MONTHS, DEFAULT_RUN, Period, Run
from growthwatch.sources.books import Source
from growthwatch.storage.scratch import materialize

# Try random initialisation first, because k-means|| tends to give single outliers their own clusters.
CLUSTERING_STARTS = ("random", "k-means||", "k-means||", "k-means||")
MIN_EXPLAINED_VARIATION = 1 / 6
# K-means converges once no centroid moves further than this, which is about half a percent of sales.
CENTRE_TOLERANCE = 0.005

# Minimum headcount of each peer group.
SIZE_CLASSES = {"large": 250, "medium": 50, "small": 10, "micro": 1}
# The interquartile range of a standard normal distribution.
NORMAL_IQR = 1.349
# Most small companies keep the same headcount. Without this floor any change would have an infinite z-score.
MIN_SPREAD = 0.1
# Keeps the correlation matrix invertible when metrics are perfectly correlated.
CORRELATION_SHRINKAGE = 0.9


def _cluster_shapes(
    shapes: DataFrame, feature_columns: Sequence[Column], segments: int
) -> DataFrame:
    """Cluster the sales shapes with k-means and add the cluster id as `segment`.

    If a fit leaves a cluster empty or explains little variance, retry with other initialisations and keep the best.
    """
    distinct_shapes = F.theta_sketch_estimate(F.theta_sketch_agg(F.xxhash64("shape")))
    distinct_count, total_ss = shapes.agg(
        distinct_shapes, F.count("*") * sum(map(F.var_pop, feature_columns))
    ).first()
    segments = min(segments, distinct_count)
    if segments < 2 or not total_ss:
        return shapes.withColumn("segment", F.lit(0))
    features = array_to_vector("shape").alias("features")
    # KMeans fails if initialisation finds too few distinct centroids. Deduplicate shapes into weighted points, and
    # run one k-means|| step per centroid, because a step finds only one when there is an extreme outlier.
    points = shapes.groupBy("shape").count().select(features, "count")
    estimator = KMeans(
        k=segments,
        initSteps=segments,
        maxIter=100,
        tol=CENTRE_TOLERANCE,
        weightCol="count",
        predictionCol="segment",
    )

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            1 - model.summary.trainingCost / total_ss,
        )

    models = []
    for seed, init_mode in enumerate(CLUSTERING_STARTS):
        models.append(estimator.setSeed(seed).setInitMode(init_mode).fit(points))
        if score_model(models[-1]) >= (segments, MIN_EXPLAINED_VARIATION):
            break
    return max(models, key=score_model).transform(shapes.select("*", features))


def growth_segments(
    spark: SparkSession,
    source: Source,
    *,
    months: Period = DEFAULT_MONTHS,
    segments: int = 5,
    workspace: str | None = None,
) -> DataFrame:
    """Cluster companies by the shape of their monthly sales, such as flat, rising or seasonal, regardless of size.

    A shape is the vector of mean-centred log totals, so only companies with positive sales in every
    month are included. Each segment's size and centroid are written to the workspace.
    """
    context = DataContext(spark, source, workspace)
    month_count = len(months.months())
    log_totals = F.sort_array(
        F.collect_list(F.struct("month_start", F.log("total").alias("log")))
    )["log"]
    shapes = materialize(
        monthly_series(
            *context.books.open("sales_docs", "companies", period=months), months
        )
        .filter(F.col("total") > 0)
        .groupBy("company_id")
        .agg(
            money_sum("total").alias("sales_total"),
            log_totals.alias("logs"),
            array_mean(log_totals).alias("mean"),
        )
        .filter(F.size("logs") == month_count)
        .select(
            "company_id",
            "sales_total",
            F.transform("logs", lambda x: x - F.col("mean")).alias("shape"),
        )
    )
    feature_columns = [F.col("shape")[month] for month in range(month_count)]
    segmented = _cluster_shapes(shapes, feature_columns, segments)
    centroid = F.array(*map(F.avg, feature_columns))
    centroids = segmented.groupBy("segment").agg(
        F.count("*").alias("size"), centroid.alias("centre")
    )
    context.workspace.table("growth_segments").replace(centroids)
    return segmented.select("company_id", "sales_total", "segment")


def _compute_metric_changes(evaluation: DataFrame) -> DataFrame:
    """Return each company's peer group, alert count, and change in each metric as a column named after it.

    A change is a difference of inverse hyperbolic sines, which is like a log ratio but is also
    defined for zero and negative totals.
    """
    change = F.asinh("current_total") - F.asinh("previous_total")
    headcount = F.max(
        F.when(
            F.col("metric") == HEADCOUNT.name,
            F.coalesce("previous_total", "current_total"),
        )
    )
    size_class_cases = [
        F.when(headcount >= min_headcount, name)
        for name, min_headcount in SIZE_CLASSES.items()
    ]
    return (
        evaluation.groupBy("company_id")
        .agg(
            F.coalesce(*size_class_cases, F.lit("no_staff")).alias("peer_group"),
            F.count_if(F.col("outcome") == ALERT).cast("int").alias("alert_count"),
            *[
                F.max(F.when(F.col("metric") == metric.name, change)).alias(metric.name)
                for metric in METRICS
            ],
        )
        .dropna(how="all", subset=[metric.name for metric in METRICS])
    )


def _standardise_changes(changes: DataFrame) -> DataFrame:
    """Convert each change to a robust z-score, using the peer group's median and interquartile range."""
    metric_names = [metric.name for metric in METRICS]
    peer_quartiles = changes.groupBy("peer_group").agg(
        *[
            F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"{name}_quartiles")
            for name in metric_names
        ]
    )

    def compute_z_score(name: str) -> Column:
        q1, median, q3 = (F.col(f"{name}_quartiles")[i] for i in range(3))
        return (F.col(name) - median) / F.greatest(
            (q3 - q1) / NORMAL_IQR, F.lit(MIN_SPREAD)
        )

    return changes.join(F.broadcast(peer_quartiles), "peer_group").select(
        "company_id",
        "peer_group",
        "alert_count",
        *[compute_z_score(name).alias(f"{name}_z") for name in metric_names],
    )


def _mahalanobis_distance(scores: DataFrame) -> Column:
    """Return the Mahalanobis distance of a row's three z-scores, normalised for the number of non-null metrics.

    Setting a missing metric's score and correlations to 0 is exactly equivalent to excluding it.
    """
    z_scores = [F.col(f"{metric.name}_z") for metric in METRICS]
    x, y, z = filled_scores = [F.coalesce(score, F.lit(0.0)) for score in z_scores]
    # Bound the scores so that the outliers being detected do not distort the correlations.
    pairs = combinations([F.tanh(score / 3) for score in filled_scores], 2)
    correlation_exprs = [
        F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
        for a, b in pairs
    ]
    correlations = scores.agg(*correlation_exprs).first()
    xy, xz, yz = (
        F.when(
            a.isNotNull() & b.isNotNull(), CORRELATION_SHRINKAGE * (correlation or 0.0)
        ).otherwise(0.0)
        for (a, b), correlation in zip(combinations(z_scores, 2), correlations)
    )
    # Each term is the residual of one score after regressing it on the preceding scores.
    y_resid, y_variance = y - xy * x, 1 - xy * xy
    beta_zy = (yz - xy * xz) / y_variance
    z_resid = z - xz * x - beta_zy * y_resid
    z_variance = 1 - xz * xz - beta_zy * beta_zy * y_variance
    squared_distance = (
        x * x + y_resid * y_resid / y_variance + z_resid * z_resid / z_variance
    )
    return F.sqrt(
        squared_distance / sum(score.isNotNull().cast("int") for score in z_scores)
    )


def unusual_growth_scores(
    spark: SparkSession,
    source: Source,
    *,
    run: Run = DEFAULT_RUN,
    workspace: str | None = None,
) -> DataFrame:
    """Compute each company's multivariate anomaly score against peers of similar size, to rank alerts for review.

    The score accounts for correlation between metrics, so sales that jump while purchases fall score
    higher than both rising. About 1 is typical. `main_metric` is the metric with the largest absolute z-score.
    """
    run.period.require_one_month()
    evaluation = DataContext(spark, source, workspace).evaluation(METRICS, run)
    scores = _standardise_changes(materialize(_compute_metric_changes(evaluation)))
    magnitudes = [
        F.struct(
            F.abs(f"{metric.name}_z").alias("size"), F.lit(metric.name).alias("name")
        )
        for metric in METRICS
    ]
    return scores.withColumns(
        {
            "main_metric": F.greatest(*magnitudes)["name"],
            "score": _mahalanobis_distance(scores),
        }
    )
