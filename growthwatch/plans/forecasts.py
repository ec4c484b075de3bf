"""Next-month sales forecasting.

A single model is trained across all companies. Each historical company-month is a training example,
with features normalised to the company's own sales level, so companies with a short history still
get a prediction. Both models are convex and are fitted in a few distributed passes, so results are
deterministic for the same source data.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthwatch.functions.arrays import array_median
from growthwatch.functions.dates import month_index, month_total_column_name
from growthwatch.functions.growth import meets_growth_threshold
from growthwatch.functions.money import money_sum
from growthwatch.operators.companies import join_companies
from growthwatch.operators.totals import group_purchases_and_sales
from growthwatch.settings import DEFAULT_MONTHS, DEFAULT_THRESHOLD, Period, shift_month
from growthwatch.sources.books import SourceTables, Source
from growthwatch.storage.scratch import materialize

FEATURES = (
    "latest",
    "quarter",
    "long_run",
    "trend",
    "row_count_shift",
    "purchases_shift",
    "regularity",
)
REGULARISATION = 1e-4
# Number of recent monthly totals per company used to compute the sales features.
LOOKBACK_MONTHS = 12
# Shrinks the slope towards zero for short histories; with eight months of data it is halved.
TREND_SHRINKAGE = 42


def _clip_log_ratio(log_ratio: Column) -> Column:
    """Clip a log ratio to [-1, 1] so that a mistyped amount cannot skew the model. Nulls become 0."""
    return F.least(
        F.greatest(F.coalesce(log_ratio, F.lit(0.0)), F.lit(-1.0)), F.lit(1.0)
    )


def _trailing_median(window_size: int) -> Column:
    return array_median(
        F.slice("recent", 1, window_size), F.least(F.col("seen"), F.lit(window_size))
    )


def _with_features(series: DataFrame) -> DataFrame:
    """Add the feature columns, `level` (median of the last six log totals) and `seen` (months in the lookback).

    Each uses only the current and preceding months.
    """
    company_window = Window.partitionBy("company_id").orderBy("month")
    cumulative_window = company_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    level, month_count = F.col("level"), F.col("seen")
    # Deviations from the level are clipped before averaging to limit the lasting effect of an outlier month.
    deviations = [F.col("deviations")[lag] for lag in range(LOOKBACK_MONTHS)]
    mean_lag = (month_count - 1) / 2
    lag_sum_squares = month_count * (month_count * month_count - 1) / 12
    slope_numerator = sum(
        deviation * (mean_lag - lag) for lag, deviation in enumerate(deviations)
    )
    features = {
        "latest": deviations[0],
        "quarter": _trailing_median(3) - level,
        "long_run": sum(deviations) / month_count,
        "trend": slope_numerator / (lag_sum_squares + TREND_SHRINKAGE),
        "row_count_shift": F.col("log_rows")
        - F.avg("log_rows").over(cumulative_window),
        "purchases_shift": F.col("log_purchases")
        - F.avg("log_purchases").over(cumulative_window),
        "regularity": F.log(
            F.count("*").over(cumulative_window)
            / (F.col("month") - F.min("month").over(cumulative_window) + 1)
        ),
    }
    return (
        series.withColumn(
            "recent",
            F.array(
                *[
                    F.lag("log_total", lag).over(company_window)
                    for lag in range(LOOKBACK_MONTHS)
                ]
            ),
        )
        .withColumn(
            "seen", F.least(F.row_number().over(company_window), F.lit(LOOKBACK_MONTHS))
        )
        .withColumn("level", _trailing_median(6))
        .withColumn(
            "deviations",
            F.array(
                *[
                    _clip_log_ratio(F.col("recent")[lag] - level)
                    for lag in range(LOOKBACK_MONTHS)
                ]
            ),
        )
        .withColumns({name: _clip_log_ratio(features[name]) for name in FEATURES})
    )


def _build_examples(source_tables: SourceTables, months: Period) -> DataFrame:
    """Return features and `next_total` for each company-month with positive sales, excluding the period's last month."""
    purchases, sales, companies = source_tables.open(
        "purchase_docs", "sales_docs", "companies", period=months
    )
    totals = group_purchases_and_sales(purchases, sales, months).agg(
        money_sum("sold").alias("total"),
        F.log1p(F.sum("sold")).alias("log_total"),
        F.log(F.count("sold")).alias("log_rows"),
        F.log(F.sum("bought")).alias("log_purchases"),
    )
    next_month_window = (
        Window.partitionBy("company_id").orderBy("month").rangeBetween(1, 1)
    )
    series = (
        join_companies(totals, companies)
        .withColumn("month", month_index("month_start"))
        .withColumn("next_total", F.max("total").over(next_month_window))
        .filter((F.col("total") > 0) & (F.col("month_start") < months.last_month))
    )
    columns = [
        "company_id",
        "month_start",
        "total",
        "next_total",
        "level",
        "seen",
        *FEATURES,
    ]
    return materialize(_with_features(series).select(*columns))


def _fit_linear_predictor(
    examples: DataFrame, months: Period, label: Column, family: str
) -> Column:
    """Fit a GLM on examples whose outcome precedes the target month and return its linear predictor.

    Examples are weighted by their months of history, since a level estimated from few months is mostly
    noise. Returns a constant 0 if the training set has fewer than two distinct labels.
    """
    past_examples = examples.filter(F.col("month_start") < shift_month(months.end, -1))
    training = past_examples.select(
        *FEATURES, "seen", label.cast("double").alias("label")
    ).dropna(subset="label")
    if not training.agg(F.max("label") > F.min("label")).first()[0]:
        return F.lit(0.0)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        training
    )
    model = GeneralizedLinearRegression(
        family=family, regParam=REGULARISATION, weightCol="seen"
    ).fit(vectors)
    weights = model.coefficients.toArray().tolist()
    return sum(
        (F.col(name) * weight for name, weight in zip(FEATURES, weights)),
        F.lit(model.intercept),
    )


def _select_predictions(
    examples: DataFrame, months: Period, *result_columns: Column
) -> DataFrame:
    previous_month = shift_month(months.end, -1)
    return examples.filter(F.col("month_start") == previous_month).select(
        "company_id",
        F.col("total").alias(month_total_column_name(previous_month)),
        F.col("next_total").alias(month_total_column_name(months.end)),
        *result_columns,
    )


def sales_forecast(
    spark: SparkSession, source: Source, *, months: Period = DEFAULT_MONTHS
) -> DataFrame:
    """Forecast sales for the period's last month from the preceding months' sales and purchases.

    Covers companies with positive sales in the previous month. The output includes both months' actual
    totals, in columns named by month, but the target month's total is never used by the model.
    """
    examples = _build_examples(SourceTables(spark, source), months)
    label = F.when(
        F.col("next_total") > 0, _clip_log_ratio(F.log1p("next_total") - F.col("level"))
    )
    forecast = F.expm1(
        F.col("level")
        + _clip_log_ratio(_fit_linear_predictor(examples, months, label, "gaussian"))
    )
    return _select_predictions(
        examples, months, F.greatest(forecast, F.lit(0.0)).alias("forecast")
    )


def alert_likelihood(
    spark: SparkSession,
    source: Source,
    *,
    months: Period = DEFAULT_MONTHS,
    threshold: Decimal = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Estimate the probability that each company's sales growth meets the threshold in the period's last month.

    `score` is predicted from earlier months only; `grew` is the actual outcome in the source data.
    """
    examples = _build_examples(SourceTables(spark, source), months)
    grew = meets_growth_threshold("next_total", "total", threshold)
    score = 1 / (1 + F.exp(-_fit_linear_predictor(examples, months, grew, "binomial")))
    return _select_predictions(
        examples, months, grew.alias("grew"), score.alias("score")
    )
