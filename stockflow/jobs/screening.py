"""Validate new inputs before loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.plans.quality import input_faults
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.reports import export_report


def quarantine_inputs(
    tickets: DataFrame,
    auto_sheet: DataFrame,
    urgent_sheet: DataFrame,
    requests: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find data quality faults in the three inputs, write them to a new folder and return them.

    The output contains ``faults`` (one row per input row and fault), ``counts`` (per source and
    fault) and, for each source, the invalid raw rows with a list of their faults.
    """
    detected = input_faults(tickets, auto_sheet, urgent_sheet, requests, settings)
    detected.write.parquet(f"{folder}/faults")
    faults = detected.sparkSession.read.schema(detected.schema).parquet(
        f"{folder}/faults"
    )

    counts = faults.groupBy("source_name", "fault").agg(F.count("*").alias("row_count"))
    export_report(counts, f"{folder}/counts")
    sources = {
        "tickets": tickets,
        "auto_sheet": auto_sheet,
        "urgent_sheet": urgent_sheet,
    }
    for name, raw in sources.items():
        source_faults = faults.filter(F.col("source_name") == name)
        faults_by_row = source_faults.groupBy("row_no").agg(
            F.sort_array(F.collect_list("fault")).alias("faults")
        )
        raw.join(faults_by_row, "row_no").write.parquet(f"{folder}/{name}")
    return faults
