"""Save and load a training job's artifacts: ``model``, ``scores`` and ``metrics.json``."""

import json
import logging
from collections.abc import Mapping

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from stockflow.files import SharedPath

logger = logging.getLogger(__name__)


def save_model(model: Transformer, folder: str) -> None:
    PipelineModel([model]).save(f"{folder}/model")


def load_model(folder: str) -> PipelineModel:
    return PipelineModel.load(f"{folder}/model")


def save_scores(scores_df: DataFrame, folder: str) -> DataFrame:
    """Write the scores to Parquet and return a DataFrame backed by the written files."""
    scores_df.write.parquet(f"{folder}/scores")
    return scores_df.sparkSession.read.schema(scores_df.schema).parquet(
        f"{folder}/scores"
    )


def report_metrics(
    spark: SparkSession, folder: str, metrics: Mapping[str, float | None]
) -> None:
    logger.info("Quality of the model in %s: %s", folder, metrics)
    SharedPath(spark, folder).publish("metrics.json", json.dumps(metrics, indent=1))


def read_metrics(spark: SparkSession, folder: str) -> dict[str, float | None]:
    return json.loads((SharedPath(spark, folder) / "metrics.json").read_text())
