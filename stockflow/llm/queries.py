"""Queries that run each corpus operator on a full input table with production settings.

The input folder contains ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings``,
each stored as ``NAME.parquet``. Where a query has a SQL equivalent, it is in the ``sql`` folder
under the query's name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.clustering import KMeansConfig, cluster_vectors
from stockflow.llm.decontamination import Benchmark, benchmark_matches
from stockflow.llm.exact_dedup import ExactDedupConfig, mark_exact_duplicates
from stockflow.llm.filter_audit import Labels, DuplicateFilter, audit_filters
from stockflow.llm.html_extraction import fit_block_model, extract_main_text
from stockflow.llm.jaccard_join import jaccard_join
from stockflow.llm.language_id import fit_language_models, identify_language
from stockflow.llm.mixing import Mixture, plan_mix
from stockflow.llm.page_examples import generate_synthetic_pages
from stockflow.llm.pii import find_pii, fit_pii_model
from stockflow.llm.pii_examples import generate_synthetic_examples
from stockflow.llm.pii_patterns import BASE_KINDS
from stockflow.llm.quality import assess_quality, examples_from_ratings, fit_line_model
from stockflow.llm.secret_scan import BASE_RULES, find_secrets
from stockflow.llm.spans import format_spans
from stockflow.llm.tasks import text_or_empty
from stockflow.llm.token_shards import TokenShards
from stockflow.llm.tokenizing import Vocabulary
from stockflow.llm.unit_dedup import Units, remove_duplicate_units
from stockflow.scratch import create_scratch_folder

MIXTURE = Mixture(weights=(1, 2, 3), scale=1.0, max_epochs=3)
PASSAGES = Units("line", passage_words=51)
CASE_INSENSITIVE_DEDUP = ExactDedupConfig(ignore_case=True)
TOPICS = KMeansConfig(clusters=16, dimensions=64, passes=3, scale=64, seed=1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_word_vocabulary(folder: str | None = None) -> Vocabulary:
    return Vocabulary.from_file(
        "word_bpe_49k.json", end_id=1, ignores_spaces=True, folder=folder
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts of regex-matched PII and all detected PII spans for each document."""
    spans = find_pii("text", fit_pii_model(generate_synthetic_examples(spark)))
    spans_df = read_table(spark, folder, "documents").select(
        "doc_id", spans.alias("found")
    )
    return _build_span_report(
        spans_df, F.filter("found", lambda span: span.by_pattern), BASE_KINDS
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and overlap scores."""
    matches = benchmark_matches(
        "text", Benchmark(read_table(spark, folder, "benchmark"))
    )
    matches_df = read_table(spark, folder, "documents").select(
        "doc_id", matches.alias("matches")
    )
    return matches_df.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.array_join("matches.item_id", ",").alias("items"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
        F.coalesce(F.array_max("matches.question_overlap"), F.lit(0.0)).alias(
            "overlap"
        ),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them from training."""
    documents_df = read_table(spark, folder, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    prediction = identify_language(
        "text", fit_language_models(documents_df.filter(~held_out))
    )
    return documents_df.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    ).select(
        "doc_id",
        "held_out",
        F.col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        (~F.col("verdict.rejected")).alias("kept"),
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return match counts for the base rules and all detected secret spans for each document."""
    kinds = [rule.kind for rule in BASE_RULES]
    spans = find_secrets("text")
    spans_df = read_table(spark, folder, "documents").select(
        "doc_id", spans.alias("found")
    )
    return _build_span_report(
        spans_df, F.filter("found", lambda span: span.kind.isin(kinds)), kinds
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping first occurrences, and report removed spans.

    Duplicate passages of over 50 words are also removed, even if they start mid-line. Line and
    passage removals are counted separately.
    """
    documents_df = read_table(spark, folder, "documents").select("doc_id", "text")
    removed_chars = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    spans = F.transform("removed", lambda span: F.concat_ws(":", span.start, span.end))
    return remove_duplicate_units(documents_df, PASSAGES).select(
        "doc_id",
        F.size("removed_passages").cast("long").alias("n_removed_passages"),
        F.size("removed_units").cast("long").alias("n_line_runs"),
        removed_chars.alias("removed_chars"),
        F.array_join(spans, ",").alias("removed_spans"),
        "text",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document with source weights 1, 2, 3, 1, ..."""
    plan_df = plan_mix(read_table(spark, folder, "documents"), MIXTURE)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write all documents as token ids to ``out`` (default: scratch folder) and read them back."""
    return write_and_verify(read_table(spark, folder, "documents"), out)


def write_and_verify(documents: DataFrame, out: str | None = None) -> DataFrame:
    """Write token shards and read back ``doc_id, start, n_tokens, ids_crc32``."""
    spark = documents.sparkSession
    shards = TokenShards(
        spark, out or f"{create_scratch_folder(spark, 'tokens')}/corpus"
    )
    written_shards = shards.write(documents, load_word_vocabulary())
    return written_shards.checksums().select("doc_id", "start", "n_tokens", "ids_crc32")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using a CRF fit on ``labels``."""
    documents_df = read_table(spark, folder, "documents")
    model = fit_line_model(
        examples_from_ratings(documents_df, read_table(spark, folder, "labels"))
    )
    quality_df = documents_df.select(
        "doc_id", assess_quality("text", model).alias("verdict")
    )
    n_lines = (
        F.size("verdict.boilerplate_lines").cast("long").alias("n_boilerplate_lines")
    )
    return quality_df.select("doc_id", "verdict.*", n_lines).drop("boilerplate_lines")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    text = extract_main_text("html", fit_block_model(generate_synthetic_pages(spark)))
    pages_df = read_table(spark, folder, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return pages_df.withColumn("n_chars", F.length("text").cast("long"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles.
    """
    return jaccard_join(read_table(spark, folder, "documents")).rows


def audit_filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per language, what each step removes for every ordering of five filters.

    A document fails A if it has under 100 words, B if under 80% of them are distinct, C if over 10%
    of its characters are A-Z, D if it has a markup symbol, and E if it duplicates an earlier text.
    """
    text = text_or_empty("text")
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    filters = {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)).cast("long")
        < 80 * F.size(words).cast("long"),
        "C": 10 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > F.length(text),
        "D": text.rlike("[#$%&*|]"),
        "E": DuplicateFilter("text"),
    }
    label_conditions = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    labels = Labels(read_table(spark, folder, "labels"), label_conditions)
    return audit_filters(
        read_table(spark, folder, "documents"), filters, "lang", labels
    ).steps()


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring ASCII case."""
    digest = CASE_INSENSITIVE_DEDUP.full_hash(F.col("text")).alias("text_sha256")
    documents_df = read_table(spark, folder, "documents").select(
        "doc_id", "text", digest
    )
    marked_df = mark_exact_duplicates(documents_df, CASE_INSENSITIVE_DEDUP)
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each valid vector to one of 16 clusters and report squared distance and inertia."""
    clustering = cluster_vectors(read_table(spark, folder, "embeddings"), TOPICS)
    clusters_df = clustering.centroids.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    inertia = F.lit(clustering.inertia).cast("long").alias("inertia")
    return clustering.members.join(F.broadcast(clusters_df), "cluster", "left").select(
        "vec_id", "cluster", "distance", "cluster_inertia", inertia, "centroid_sha256"
    )


def _build_span_report(
    rows: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span.kind == kind)).cast("long")

    return rows.withColumn("base", base_spans).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        F.size("found").cast("long").alias("n_spans"),
    )
