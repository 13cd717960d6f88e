"""Forecast each branch's card sales for the next two weeks.

The last two weeks alone are a noisy predictor, so a single linear model shared by all branches
combines them with lag features from earlier periods.
"""

from datetime import date

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.dates import date_literal
from stockflow.functions.quantities import sum_or_zero
from stockflow.models import artifacts
from stockflow.scratch import materialize

PERIOD_DAYS = 14
# Each feature is the mean over one group of lags, measured in periods before the target period.
_LAGS = ((1,), (2,), (3, 4), (5, 6, 7, 8))
_MAX_LAG = _LAGS[-1][-1]


def forecast_demand(sales_df: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Train on sales through ``cutoff`` and forecast the next period for every branch.

    Returns the ``forecast``, the period's ``actual`` sales to date, and the previous period's sales
    as a naive ``baseline``. Reports the mean absolute error of the forecast and the baseline, the
    number of training ``examples``, and ``repeats_baseline``, which is true if no model was fitted
    because the labels had no variance.
    """
    periods_df = materialize(sales_by_period(sales_df, cutoff))
    model, example_count = train(periods_df)
    artifacts.save_model(model, folder)
    scores_df = artifacts.save_scores(
        score(artifacts.load_model(folder), periods_df), folder
    )
    mae_df = scores_df.agg(
        *(
            F.avg(F.abs(F.col(prediction_col) - F.col("actual"))).alias(
                f"{prediction_col}_mae"
            )
            for prediction_col in ("forecast", "baseline")
        )
    )
    training_metrics = {
        "examples": example_count,
        "repeats_baseline": isinstance(model, SQLTransformer),
    }
    artifacts.report_metrics(
        sales_df.sparkSession, folder, mae_df.first().asDict() | training_metrics
    )
    return scores_df


def sales_by_period(sales_df: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per branch known at the cutoff, with a ``units`` map of sales by period.

    Period 0 follows the cutoff, period 1 ends on it, and so on back to the branch's ``oldest``.
    """
    period = F.floor(F.datediff(date_literal(cutoff), "dt") / PERIOD_DAYS) + 1
    return (
        sales_df.filter(F.col("vsp").isNotNull())
        .filter(F.col("dt") <= F.date_add(date_literal(cutoff), PERIOD_DAYS))
        .groupBy("vsp", period.cast("int").alias("period"))
        .agg(sum_or_zero("expense_cnt").alias("units"))
        .groupBy("vsp")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("period", "units"))).alias(
                "units"
            ),
            F.max("period").alias("oldest"),
        )
        .filter(F.col("oldest") >= 1)
    )


def train(periods_df: DataFrame) -> tuple[Transformer, int]:
    """Fit a linear regression on every branch and period up to the cutoff that has a prior period.

    Returns the model and the number of training examples. Falls back to predicting the previous
    period's sales if there are too few examples or the labels have no variance.
    """
    target = F.col("target")
    mean_sales = F.greatest(_mean_units(target, range(1, _MAX_LAG + 1)), F.lit(0.0))
    train_df = (
        periods_df.withColumn("target", F.explode(F.sequence(F.lit(1), "oldest")))
        .filter(target < F.col("oldest"))
        .select(
            _features(target).alias("features"),
            _units_in_period(target).cast("double").alias("label"),
            # Variance grows with sales volume; without weights, one large branch would dominate.
            (1 / (mean_sales + 1)).alias("weight"),
        )
    )
    example_count, label_stddev = train_df.agg(F.count("*"), F.stddev("label")).first()
    if not label_stddev:
        baseline_sql = "SELECT *, DOUBLE(baseline) AS prediction FROM __THIS__"
        return SQLTransformer(statement=baseline_sql), example_count
    estimator = LinearRegression(
        weightCol="weight", fitIntercept=False, regParam=0.01, solver="normal"
    )
    return estimator.fit(train_df), example_count


def score(model: Transformer, periods_df: DataFrame) -> DataFrame:
    features_df = periods_df.select(
        "vsp",
        _features(F.lit(0)).alias("features"),
        _units_in_period(F.lit(0)).alias("actual"),
        _units_in_period(F.lit(1)).alias("baseline"),
    )
    forecast = F.greatest("prediction", F.lit(0.0))
    return model.transform(features_df).select(
        "vsp", forecast.alias("forecast"), "actual", "baseline"
    )


def _units_in_period(period: Column) -> Column:
    return F.zeroifnull(F.try_element_at("units", period))


def _mean_units(target: Column, lags: range | tuple[int, ...]) -> Column:
    """Return mean sales over the lagged periods in which the branch existed, or null if none."""
    period_count = sum((target + lag <= F.col("oldest")).cast("int") for lag in lags)
    return F.try_divide(
        sum(_units_in_period(target + lag).cast("double") for lag in lags), period_count
    )


def _features(target: Column) -> Column:
    """Build the lag feature vector, imputing lags that predate a branch with its oldest known mean."""
    means = [_mean_units(target, lags) for lags in _LAGS]
    return array_to_vector(
        F.array(*(F.coalesce(*means[n::-1]) for n in range(len(means))))
    )
