"""Extract recurring topics from the reasons that branches give for urgent tickets.

Reasons are only a few words long and often cover two subjects, which is too little text for a
mixture model. Instead, reasons are split into clauses, and each clause is assigned its most
frequent informative word as a keyword. Clauses that share a keyword form a topic, so the number
of topics does not have to be chosen in advance.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.text import blanks_to_null
from stockflow.operators.joins import lookup
from stockflow.operators.ranking import last_per_key
from stockflow.plans.intake import request_type
from stockflow.plans.regions import UNKNOWN_REGION
from stockflow.plans.requests import is_urgent
from stockflow.scratch import materialize
from stockflow.settings import DEFAULTS, Settings

OTHER_TOPIC = "other"

# Russian noun and adjective endings; stripping them maps a word's inflected forms to one stem.
_SUFFIX_PATTERN = r"(?<=\p{L}{3})(ами|ями|ого|его|ому|ему|ов|ев|ам|ям|ах|ях|ом|ем|ых|их|[аеиоуыьюяй]+)\z"
_CLAUSE_DELIMITER_PATTERN = r"[,;:.!?()\r\n]+"
_WORD_PATTERN = r"\p{L}{3,}"


def extract_reason_topics(
    tickets: DataFrame,
    least_tickets: int = 3,
    common_word_share: float = 0.2,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count ``tickets`` per region and topic, with their ``share`` of those that give a reason.

    Only the latest version of a ticket is counted, once per topic it mentions. Each topic is named
    by a keyword and has its most frequent clause as an example. Words in fewer than
    ``least_tickets`` tickets are ignored, and words in over ``common_word_share`` of tickets are
    used only as a fallback. Clauses without a keyword are assigned to ``OTHER_TOPIC``.
    """
    ticket_clauses = materialize(_extract_clauses(tickets, settings))
    clause_counts = ticket_clauses.groupBy("clause").agg(F.count("*").alias("uses"))
    common_threshold = (
        ticket_clauses.select("row_no").distinct().count() * common_word_share
    )
    clause_keywords = materialize(
        _with_keyword(clause_counts, least_tickets, common_threshold)
    )
    topics = clause_keywords.groupBy("stem").agg(
        F.min(F.struct(-F.col("uses"), "clause", "word")).alias("typical")
    )
    topic_counts = (
        lookup(ticket_clauses, clause_keywords.select("clause", "stem"), ["clause"])
        .groupBy("tb", "stem")
        .agg(F.count_distinct("row_no").alias("tickets"))
    )
    totals = ticket_clauses.groupBy("tb").agg(
        F.count_distinct("row_no").alias("all_tickets")
    )
    return (
        topic_counts.join(topics, "stem")
        .join(totals, "tb")
        .select(
            "tb",
            F.col("typical.word").alias("topic"),
            F.col("typical.clause").alias("example"),
            "tickets",
            (F.col("tickets") / F.col("all_tickets")).alias("share"),
        )
    )


def _extract_clauses(tickets: DataFrame, settings: Settings) -> DataFrame:
    """Return ``(row_no, tb, clause)`` for the distinct clauses of each urgent ticket's reasons."""
    # A form may be filled in more than once, so extract every reason.
    pattern = F.lit(
        f"(?:{settings.reason_label}): ([^\\n]+?) (?:{settings.stock_label}):"
    )
    versions = blanks_to_null(tickets).select(
        "id",
        F.when(F.col("id").isNull(), F.col("row_no")).alias("unidentified"),
        "row_no",
        request_type(settings).alias("order_type"),
        F.coalesce("tb", F.lit(UNKNOWN_REGION)).alias("tb"),
        F.array_join(F.regexp_extract_all("full_desc", pattern), "\n").alias("reasons"),
    )
    clauses = F.split(
        F.translate(F.lower("reasons"), "ё", "е"), _CLAUSE_DELIMITER_PATTERN
    )
    cleaned = F.transform(
        clauses, lambda clause: F.trim(F.regexp_replace(clause, r"(?U)\s+", " "))
    )
    return (
        last_per_key(versions, ["id", "unidentified"], ["row_no"])
        .filter(is_urgent())
        .select("row_no", "tb", F.explode(F.array_distinct(cleaned)).alias("clause"))
        .filter(F.col("clause") != "")
    )


def _with_keyword(
    clauses: DataFrame, min_frequency: int, common_threshold: float
) -> DataFrame:
    """Add each clause's keyword as ``word``, along with its ``stem``."""
    words = (
        clauses.withColumn(
            "word", F.explode(F.regexp_extract_all("clause", F.lit(_WORD_PATTERN), 0))
        )
        .filter(~F.col("word").isin(StopWordsRemover.loadDefaultStopWords("russian")))
        .groupBy(
            "clause",
            "uses",
            F.regexp_replace("word", _SUFFIX_PATTERN, "").alias("stem"),
        )
        .agg(F.min("word").alias("word"))
    )
    stem_frequencies = words.groupBy("stem").agg(F.sum("uses").alias("reach"))
    score = F.struct(
        F.col("reach") <= common_threshold, "reach", F.length("stem"), "stem", "word"
    )
    keywords = (
        lookup(words, stem_frequencies, ["stem"])
        .filter(F.col("reach") >= min_frequency)
        .groupBy("clause")
        .agg(F.max(score).alias("best"))
    )
    return clauses.join(keywords, "clause", "left").select(
        *clauses.columns,
        F.coalesce("best.stem", F.lit("")).alias("stem"),
        F.coalesce("best.word", F.lit(OTHER_TOPIC)).alias("word"),
    )
