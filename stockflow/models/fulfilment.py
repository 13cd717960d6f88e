"""Predict the probability that an urgent request is fulfilled, based on past decisions.

The three review rules only flag requests. This model ranks them, using features available when
each request was submitted.
"""

from datetime import date

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.dates import date_literal
from stockflow.history import History
from stockflow.models import artifacts
from stockflow.plans.requests import is_urgent, previous_requests, with_recent_turnover
from stockflow.scratch import materialize
from stockflow.settings import DEFAULTS, Settings


def rank_requests(
    history: History, split_date: date, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train on urgent requests before ``split_date`` and score those on or after it.

    Returns ``(id, score, served)`` and reports the area under the ROC curve.
    """
    features_df = materialize(build_request_features(history, settings))
    is_train = F.col("dt") < date_literal(split_date)
    artifacts.save_model(train(features_df.filter(is_train)), folder)
    predictions_df = score(artifacts.load_model(folder), features_df.filter(~is_train))
    scores_df = artifacts.save_scores(predictions_df, folder)
    artifacts.report_metrics(
        scores_df.sparkSession, folder, {"roc_auc": _area_under_roc(scores_df)}
    )
    return scores_df


def build_request_features(
    history: History, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``(id, dt, served, inputs)`` for every urgent request that has a timestamp.

    No feature uses a status or data from after the request. A request's own delivery is sometimes
    misdated before the request, so it is subtracted from recent deliveries to avoid target leakage.
    """
    lookback_days = settings.repeat_days
    urgent_df = history.requests.filter(is_urgent() & F.col("dttm").isNotNull()).select(
        "id", "vsp", "dttm", "order_count", "balance"
    )
    deliveries_df = history.deliveries.select(
        "id", F.struct("dt", "delivery_cnt").alias("own")
    )
    own_delivery_count = F.when(
        F.datediff("dt", "own.dt").between(1, lookback_days), F.col("own.delivery_cnt")
    )
    features = F.array(
        F.col("days_since").isNotNull().cast("double"),
        F.coalesce("days_since", F.lit(lookback_days)) / lookback_days,
        F.col("vsp").isNull().cast("double"),
        _scale_count(F.col("order_count")),
        _scale_count(F.col("balance")),
        (F.col("balance") > settings.surplus_floor).cast("double"),
        _scale_count(F.col("sold")),
        _scale_count(F.col("delivered") - F.zeroifnull(own_delivery_count)),
    )
    label = F.col("own").isNotNull().cast("int")
    return (
        with_recent_turnover(urgent_df, history, lookback_days)
        .join(previous_requests(history.requests, settings), "id", "left")
        .join(deliveries_df, "id", "left")
        .select("id", "dt", label.alias("served"), features.alias("inputs"))
    )


def train(train_df: DataFrame) -> Transformer:
    """Fit a logistic regression, falling back to a constant score if either class is missing."""
    positive_rate = train_df.agg(F.avg("served")).first()[0]
    if positive_rate in (None, 0, 1):
        constant_score = 0.5 if positive_rate is None else positive_rate
        return SQLTransformer(
            statement=f"SELECT *, DOUBLE({constant_score}) AS score FROM __THIS__"
        )
    return LogisticRegression(labelCol="served", regParam=0.01, tol=1e-4).fit(
        _with_feature_vector(train_df)
    )


def score(model: Transformer, features_df: DataFrame) -> DataFrame:
    predictions_df = model.transform(_with_feature_vector(features_df))
    if "probability" in predictions_df.columns:
        predictions_df = predictions_df.withColumn(
            "score", vector_to_array("probability")[1]
        )
    return predictions_df.select("id", "score", "served")


def _scale_count(count: Column) -> Column:
    """Log-transform a count to limit the influence of outliers; null and negative counts become 0."""
    return F.log1p(F.greatest(count.cast("double"), F.lit(0.0)))


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("inputs"))


def _area_under_roc(scores_df: DataFrame) -> float | None:
    if scores_df.agg(F.avg("served")).first()[0] in (None, 0, 1):
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="served"
    )
    return evaluator.evaluate(scores_df)
