"""Preprocess raw documents into token files for training.

Each stage takes the previous stage's output and the directory of the input tables. Results are
checkpointed to Parquet, so losing an executor recomputes at most one stage. Each checkpoint is
deleted once the next stage has written its own.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.decontamination import Benchmark, decontaminate
from stockflow.llm.jaccard_join import drop_near_duplicates
from stockflow.llm.language_id import fit_language_models, identify_language
from stockflow.llm.mixing import mix_sources
from stockflow.llm.queries import MIXTURE, read_table, write_and_verify
from stockflow.scratch import run_steps
from stockflow.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail language identification, including null or letter-free texts.

    The models are trained on documents with a ``lang`` label. If none is labelled, only null and
    letter-free texts are dropped.
    """
    return docs.filter(
        ~identify_language("text", fit_language_models(docs))["rejected"]
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping one row per cluster: the one with the lowest id.

    Texts with no words, including null and empty texts, are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table. Keep null and empty texts."""
    return decontaminate(docs, Benchmark(read_table(spark, sf_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to fill its budget, dropping texts with no words.

    One document copy per source may be truncated, so ``n_chars`` is recomputed.
    """
    mixed_df = mix_sources(docs, MIXTURE).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return mixed_df if "n_chars" in docs.columns else mixed_df.drop("n_chars")


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Write token ids for all rows, including duplicates, and return a per-row read-back report.

    A null or empty text is encoded as just the EOS token. Rows are ordered by ``doc_id``, so
    upsampled copies are adjacent; a data loader should sample documents through the shard index.
    """
    return write_and_verify(docs, out)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return ``doc_id, start, n_tokens, ids_crc32``.

    Token files are written to the new directory ``out``; if omitted, they are deleted when the
    application exits. Extra columns pass through all stages except the last. Empty input produces
    an empty result.
    """
    stages = dict(STAGES) | {"token_output": partial(write_token_files, out=out)}
    steps = [partial(stage, spark, sf_dir=sf_dir) for stage in stages.values()]
    return run_steps(read_table(spark, sf_dir, "documents"), steps)


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("out", help="a new folder for the token files")
    options = parser.parse_args()
    report_df = run(build_session(), options.folder, options.out)
    report_df.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
