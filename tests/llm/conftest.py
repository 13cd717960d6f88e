import random
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test twice: with default settings and with broadcast joins disabled."""
    if request.param == "shuffled":
        monkeypatch.setattr("stockflow.llm.tasks.BROADCAST_ROWS", -1)
        request.getfixturevalue("shuffled_joins")


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    return _write_tables(spark, tmp_path_factory.mktemp("odd-corpus"), "true")


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return _write_tables(spark, tmp_path_factory.mktemp("empty-corpus"), "false")


def _write_tables(spark, folder, predicate: str) -> str:
    documents = create_edge_case_documents(spark)
    html = F.concat(F.lit("<article><p>"), "text")
    benchmark_rows = [
        (1, generate_prose(10, 32)),
        (1, generate_prose(10, 32)),
        (None, generate_prose(11, 32)),
        (2, None),
        (3, ""),
    ]
    label_rows = [(10, 1), (11, 1), (11, 1), (1, 0), (4, 0), (None, 1), (12, None)]
    tables = {
        "documents": documents,
        "pages": documents.select("doc_id", "lang", html).toDF(
            "page_id", "url", "html"
        ),
        "benchmark": spark.createDataFrame(benchmark_rows, "item_id long, text string"),
        "embeddings": spark.createDataFrame(
            _make_edge_case_vectors(), "vec_id long, embedding array<float>"
        ),
        "labels": spark.createDataFrame(
            label_rows, "doc_id long, quality int"
        ).withColumn("toxic", 1 - F.col("quality")),
    }
    for name, df in tables.items():
        writer = with_conflicting_columns(df).filter(predicate).coalesce(1).write
        writer.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _make_edge_case_vectors() -> list[tuple]:
    """Return tied and duplicate vectors, duplicate and null ids, and each kind of invalid vector."""
    rng = random.Random(0)
    rows = [
        (n % 70, [rng.randint(-2, 2) / 50 for _ in range(4)] * 16) for n in range(90)
    ]
    invalid_vectors = [
        None,
        [],
        [0.5] * 63,
        *([0.5] * 63 + [last] for last in (None, nan, -inf, 1e30)),
    ]
    return [*rows, *rows[:9], (None, rows[0][1]), *enumerate(invalid_vectors)]
