"""Predict the delivery lead time, in days, of a branch's request.

Lead time depends on how remote the division is and on whether the request is urgent. The model is
the median lead time of each such group: the median minimises absolute error and is robust to
outlier dates. Groups with few deliveries fall back to the order type median, then the overall one.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.dates import date_literal
from stockflow.functions.keys import extract_division_code
from stockflow.models import artifacts
from stockflow.operators.joins import join_dimension, lookup
from stockflow.plans.deliveries import with_outcome

_MIN_DELIVERIES = 3


def predict_lead_times(
    requests: DataFrame, deliveries: DataFrame, split_date: date, output_dir: str
) -> DataFrame:
    """Train on deliveries made before ``split_date`` and score requests made on or after it.

    Returns ``(id, predicted_days, wait_days)`` and reports the mean absolute error of the model
    and of a baseline that always predicts the overall median.
    """
    spark = requests.sparkSession
    request_features = requests.select("id", "vsp", "dttm", "order_type")
    lead_times = with_outcome(request_features, deliveries).filter(
        F.col("wait_days") >= 0
    )
    request_date = F.to_date("dttm")
    train_df = lead_times.filter(
        F.date_add(request_date, "wait_days") < date_literal(split_date)
    )
    train(train_df).write.parquet(f"{output_dir}/model")
    model = spark.read.parquet(f"{output_dir}/model")
    scored = score(model, lead_times.filter(request_date >= date_literal(split_date)))
    prediction_cols = ["predicted_days", "median_days"]
    scores = artifacts.save_scores(
        scored.select("id", *prediction_cols, "wait_days"), output_dir
    )
    mae = scores.agg(
        *(F.avg(F.abs(F.col(name) - F.col("wait_days"))) for name in prediction_cols)
    )
    artifacts.report_metrics(
        spark, output_dir, dict(zip(("model_mae", "median_mae"), mae.first()))
    )
    return scores.drop("median_days")


def train(lead_times: DataFrame) -> DataFrame:
    """Compute median ``days`` per order type and division; a null in either marks a rollup row."""
    medians = (
        lead_times.withColumn("division", _division())
        .rollup("order_type", "division")
        .agg(F.median("wait_days").alias("days"), F.count("*").alias("deliveries"))
    )
    return medians.filter(
        F.col("order_type").isNull() | (F.col("deliveries") >= _MIN_DELIVERIES)
    )


def score(model: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``predicted_days`` and the overall ``median_days``. An empty model predicts 0."""
    rollups = model.filter(F.col("division").isNull())
    overall_median = (
        rollups.filter(F.col("order_type").isNull()).agg(F.max("days")).scalar()
    )
    order_type_medians = rollups.select("order_type", F.col("days").alias("kind_days"))
    joined = lookup(
        requests.withColumn("division", _division()), model, ["order_type", "division"]
    )
    return (
        join_dimension(joined, order_type_medians, ["order_type"])
        .withColumn("median_days", F.coalesce(overall_median, F.lit(0.0)))
        .withColumn("predicted_days", F.coalesce("days", "kind_days", "median_days"))
        .select(*requests.columns, "predicted_days", "median_days")
    )


def _division() -> Column:
    return F.coalesce(extract_division_code("vsp"), F.lit(""))
