"""Helpers for collecting Spark's execution metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    jobs: int = 0
    files_listed: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    stages: list = field(default_factory=list, repr=False)


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Measure the Spark jobs run in the block. The yielded metrics are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = JobMetrics()
    catalog_metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    listed_before = catalog_metrics.METRIC_FILES_DISCOVERED().getCount()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = set()
    for job_id in job_ids:
        planned_ids = set(tracker.getJobInfo(job_id).stageIds)
        retained_ids = set(filter(tracker.getStageInfo, planned_ids))
        # In long sessions, Spark evicts skipped stages from the status store first, even recent
        # ones. They ran no tasks, so the totals are unaffected.
        assert (
            len(planned_ids - retained_ids)
            <= status_store.job(job_id).numSkippedStages()
        )
        stage_ids |= retained_ids
    stages = [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    metrics.jobs = len(job_ids)
    metrics.files_listed = (
        catalog_metrics.METRIC_FILES_DISCOVERED().getCount() - listed_before
    )
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.rows_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.stages = stages


def get_peak_task_metrics(
    spark: SparkSession, metrics: JobMetrics
) -> tuple[float, float]:
    """Return the maximum peak execution memory (bytes) and shuffle records read across tasks."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 1)
    quantiles[0] = 1.0
    summaries = (
        status_store.taskSummary(stage.stageId(), stage.attemptId(), quantiles)
        for stage in metrics.stages
    )
    stage_metrics = [summary.get() for summary in summaries if summary.isDefined()]
    return (
        max(stage.peakExecutionMemory().head() for stage in stage_metrics),
        max(stage.shuffleReadMetrics().readRecords().head() for stage in stage_metrics),
    )
